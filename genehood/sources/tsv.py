"""Tab-separated tables with a header row, which give back every value as it was.

A table is stored as lines of text.  A backslash, tab, line feed and carriage return inside a
value are written as ``\\\\``, ``\\t``, ``\\n`` and ``\\r``, and a NULL as ``\\N``; nothing is
quoted or trimmed, and an empty text stays an empty field.  Reading binds columns by the
header *of each file*: files may list the columns in any order and have extra ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genehood.session import writer_tasks

#: Characters that would end a field or a line, and what stands for them.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
NULL = r"\N"

#: Stands for nothing.  Put before a row of values that reads like the header.
NOT_A_HEADER = r"\e"

# Rows of one partition value written by one task: large values are split in
# chunks of this many consecutive rows (by their order column), small ones stay whole.
PARTITION_CHUNK = 1 << 22


def _replaced(text: Column, pairs: Mapping[str, str]) -> Column:
    return reduce(lambda x, pair: F.replace(x, F.lit(pair[0]), F.lit(pair[1])), pairs.items(), text)


def escape(value: Column) -> Column:
    """The field that stands for ``value``."""
    return F.coalesce(_replaced(value.cast("string"), {"\\": r"\\", **ESCAPES}), F.lit(NULL))


def unescape(field: Column) -> Column:
    """The text that :func:`escape` turned into ``field``; fields without a backslash are their own value."""
    marks = {mark: char for char, mark in ESCAPES.items()} | {NOT_A_HEADER: ""}
    between = F.transform(F.split(field, r"\\\\"), lambda part: _replaced(part, marks))
    return (F.when(field == NULL, F.lit(None).cast("string"))
             .when(F.contains(field, F.lit("\\")), F.array_join(between, "\\")).otherwise(field))


def _lines(df: DataFrame, columns: Sequence[str], names: Mapping[str, str]) -> tuple[Column, Column]:
    """The header line, and the line of each row."""
    header = F.concat_ws("\t", *[escape(F.lit(names.get(c, c))) for c in columns])
    line = F.concat_ws("\t", *[escape(F.col(f"`{c}`")) for c in columns])
    return header, F.when(line == header, F.concat(F.lit(NOT_A_HEADER), line)).otherwise(line)


def write_tsv(df: DataFrame, out_dir: str, names: Mapping[str, str] | None = None) -> None:
    """Replace the table in ``out_dir`` by ``df``, in its order; every part file starts with the header.

    ``names`` renames columns on the way out (``{"start_bp": "start"}``), so files keep the
    column names earlier runs used.  A table without rows still has its header.
    """
    header, line = _lines(df, df.columns, names or {})
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # of its part file
    df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value")) \
      .write.mode("overwrite").text(out_dir)
    spark = df.sparkSession
    if spark.read.text(out_dir).isEmpty():
        spark.range(1).select(header.alias("value")).coalesce(1).write.mode("overwrite").text(out_dir)


def write_tsv_per_value(df: DataFrame, out_dir: str, key: str, names: Mapping[str, str] | None = None,
                        order: str | None = None) -> None:
    """One table per value of ``key``, in a folder ``<key>=<value>/``, without that column.

    Only the values present in ``df`` are replaced.  Rows are gathered by value, so each gets few
    files; with ``order``, a number that is not part of the table, a value holding many rows is
    written by several tasks.  Every run of rows written by one task starts with the header.
    """
    columns = [c for c in df.columns if c not in (key, order)]
    header, line = _lines(df, columns, names or {})
    chunk = F.floor(F.col(order) / F.lit(PARTITION_CHUNK)) if order else F.lit(0)
    together = (key, "_chunk") if order else (key,)
    place = F.row_number().over(Window.partitionBy(*together).orderBy("_order"))
    (df.select(key, chunk.cast("long").alias("_chunk"), (F.col(order) if order else F.lit(0)).alias("_order"),
               line.alias("_line"))
       .repartition(writer_tasks(df.sparkSession), *together).withColumn("_place", place)
       .sortWithinPartitions(key, "_chunk", "_place")
       .select(key, F.when(F.col("_place") == 1, F.concat(header, F.lit("\n"), "_line")).otherwise(F.col("_line")).alias("value"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).text(out_dir))


def file_path_column() -> Column:
    """The decoded local or remote path of the file a row was read from."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def partition_value(path: Column, column: str) -> Column:
    """The value of a ``<column>=<value>`` folder in ``path``, or NULL."""
    raw = F.regexp_extract(path, rf"/{column}=([^/]*)/", 1)
    return F.when(raw != "", F.url_decode(F.regexp_replace(raw, r"\+", "%2B")))


def read_named_tsv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    file_names: Mapping[str, str] | None = None,
    optional: Sequence[str] = (),
    escaped: bool = True,
) -> DataFrame:
    """Read tab-separated files, binding each file's columns by its first line.

    ``schema`` gives the output columns and types; ``file_names`` maps an output column to the
    name its file header uses when they differ.  Other columns of a file are ignored;
    ``optional`` ones it lacks come back NULL, and any other that it lacks fails the job with
    the column's and the file's name.  With ``escaped`` off, for tables written by hand, every
    character stands for itself and an empty field is NULL.  Returns ``path`` plus the schema's
    columns; values that do not parse as their type become NULL.
    """
    file_names = dict(file_names or {})
    wanted = [file_names.get(f.name, f.name) for f in schema.fields]
    value_of = unescape if escaped else lambda field: F.when(field != "", field)
    lines = spark.read.text(paths).select(
        file_path_column().alias("path"), F.regexp_replace("value", "\r$", "").alias("_line"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_at"))
    names = F.transform(F.split("_header", "\t", -1), value_of)
    required = F.array(*[F.lit(n) for f, n in zip(schema.fields, wanted) if f.name not in optional])
    lacking = F.array_except(required, "_names")
    headers = (lines.where("_start = 0").groupBy("path").agg(F.min_by("_line", "_at").alias("_header"))
                    .withColumn("_names", names)
                    .withColumn("_names", F.when(F.size(lacking) == 0, F.col("_names")).otherwise(F.raise_error(
                        F.concat(F.when(F.size(lacking) == len(wanted) - len(optional), "no header, ").otherwise(""),
                                 F.lit("no column "), F.array_join(lacking, ", "), F.lit(" in "), "path")).cast("array<string>"))))
    blank = (F.col("_line") == "") & (F.size("_names") > 1)
    rows = (lines.select("path", "_line").join(headers, "path").where((F.col("_line") != F.col("_header")) & ~blank)
                 .withColumn("_fields", F.split("_line", "\t", -1)))
    cols = []
    for field, name in zip(schema.fields, wanted):
        place = F.array_position("_names", F.lit(name)).cast("int")
        value = value_of(F.when(place > 0, F.get("_fields", place - 1)))
        if not isinstance(field.dataType, T.StringType):
            value = value.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return rows.select("path", *cols)
