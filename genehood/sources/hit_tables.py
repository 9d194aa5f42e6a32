"""Profile-search hit tables: parsing raw search output, writing and reading cleaned tables.

A raw hit table has comment lines starting with '#' and one hit per other
line: 19 fields separated by runs of white space, the last one (the target
description) holding the rest of the line with its inner spaces.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genehood import schemas
from genehood.functions.paths import genome_of_path
from genehood.functions.text import is_blank, strip_ws
from genehood.sources.tables import union_tables
from genehood.sources.tsv import file_path_column, partition_value, read_named_tsv, write_tsv, write_tsv_per_value

N_FIELDS = 19

FILE_NAMES = dict(zip(schemas.HIT_COLUMNS, schemas.HIT_FILE_COLUMNS))

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"

# A well-formed hit line: four names, seven numbers, seven integers, then a
# non-empty description, separated by white-space runs.  Matching the whole line
# once is far cheaper than checking 19 split fields one by one.
HIT_LINE = (r"^\s*" + r"\S+\s+" * 4 + (_NUMBER + r"\s+") * 7 + (_INTEGER + r"\s+") * 7 + r"\S")


def split_hit_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every non-comment, non-blank line with its fields and whether it parses.

    Returns ``path, line_no, line, n_fields, ok``, the 19 typed columns and those in ``keep``.  A
    line is well formed when it has 19 fields with numbers where numbers are
    due, and its integers fit in 32 bits.
    """
    body = lines.filter(~F.col("line").startswith("#") & ~is_blank(F.col("line")))
    fields = F.split(strip_ws(F.col("line")), r"\s+", N_FIELDS)
    fits = F.forall(F.slice(fields, 12, 7), lambda x: x.try_cast("int").isNotNull())
    parsed = body.select("path", "line_no", "line", *keep, fields.alias("_f"),
                         (F.col("line").rlike(HIT_LINE) & fits).alias("ok"))
    cols = []
    for i, (name, dtype) in enumerate(zip(schemas.HIT_COLUMNS, schemas.HIT_TYPES)):
        value = F.get("_f", i)
        cols.append((value if isinstance(dtype, T.StringType) else value.try_cast(dtype)).alias(name))
    return parsed.select("path", "line_no", "line", F.size("_f").cast("int").alias("n_fields"),
                         F.coalesce("ok", F.lit(False)).alias("ok"), *cols, *keep)


def parse_hit_lines(lines: DataFrame) -> DataFrame:
    """Well-formed hits of a hit-table line table: ``genome`` and the 19 columns."""
    return (split_hit_lines(lines).filter("ok")
            .select(genome_of_path(F.col("path"), "hits").alias("genome"), *schemas.HIT_COLUMNS))


def malformed_hit_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither comments, blank, nor a 19-field hit: ``path, line_no, line, n_fields``."""
    return split_hit_lines(lines).filter(~F.col("ok")).select("path", "line_no", "line", "n_fields")


def write_hit_tables(hits: DataFrame, out_dir: str, order: str | None = None) -> None:
    """One tab-separated hit table per genome, under ``out_dir/genome=<name>/``,
    with the 19 column names of the search output as header.  Only the genomes
    present in ``hits`` are replaced; ``order`` (for example ``line_no``)
    spreads a large genome over several writers."""
    write_tsv_per_value(hits.select("genome", *schemas.HIT_COLUMNS, *([order] if order else [])), out_dir, "genome",
                        FILE_NAMES, order)


def write_combined_hits(hits: DataFrame, out_dir: str) -> None:
    """The hits of all genomes as one tab-separated table with a genome column."""
    write_tsv(hits.select("genome", *schemas.HIT_COLUMNS), out_dir, FILE_NAMES)


def read_hits_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read cleaned hit tables (per genome or combined) as typed hit rows.

    Columns are bound by each file's header.  The genome comes from a
    ``genome`` column when the table has one, else from a ``genome=<name>``
    folder, else from the file name.
    """
    schema = T.StructType([T.StructField("genome", T.StringType())] + schemas.HITS.fields[1:])
    raw = read_named_tsv(spark, paths, schema, FILE_NAMES, optional=["genome"])
    genome = F.coalesce(F.col("genome"), partition_value(F.col("path"), "genome"),
                        genome_of_path(F.col("path"), "hits"))
    return raw.select(genome.alias("genome"), *schemas.HIT_COLUMNS)


def combine_run_tables(spark: SparkSession, runs: Mapping[str, str | Sequence[str]], out_dir: str) -> DataFrame:
    """Write the cleaned hit tables of separate runs as one table under one header.

    ``runs`` names each run and the place of its tables, which may list their columns in any
    order and have further ones; a column that one lacks fails the job.  Every row of every run
    is kept, with the run's name in the first column ``run``.  Returns the written table's rows.
    """
    tables = [read_hits_tsv(spark, paths).withColumn("run", F.lit(run)) for run, paths in runs.items()]
    columns = ["run", *schemas.HITS.fieldNames()]
    write_tsv(union_tables(tables, columns), out_dir, FILE_NAMES)
    kinds = T.StructType([T.StructField("run", T.StringType()), *schemas.HITS.fields])
    return read_named_tsv(spark, out_dir, kinds, FILE_NAMES).select(*columns)


def read_hit_table_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Well-formed hits of raw hit-table files (plain or compressed text).

    Lines are independent, so files are read by as many tasks as their splits.
    Returns ``genome`` and the 19 columns, like :func:`parse_hit_lines`.
    """
    lines = spark.read.text(paths).select(file_path_column().alias("path"),
                                          F.lit(None).cast("long").alias("line_no"),
                                          F.col("value").alias("line"))
    return parse_hit_lines(lines)
