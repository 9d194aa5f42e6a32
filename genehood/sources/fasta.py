"""FASTA records: reading them from line tables or raw files, writing them wrapped.

A record is a header line starting with '>' and the sequence lines after it.
Lines lose trailing white space (so CRLF files read like LF files), blank lines
are skipped, and lines before a file's first header belong to no record.

Line tables are read without giving a file to a single task.  Lines are cut
into blocks of ``line_no``; inside a block each line is tagged with the last
header at or before it and the lines of each record are concatenated into a
*fragment*.  Almost every record lies inside one block and is finished there,
with no further shuffle or join.  Only the fragments at block edges (at most
two per block) are regrouped, so the text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genehood.functions.text import rstrip_ws
from genehood.operators.ordered import DEFAULT_BLOCK
from genehood.session import materialize, writer_tasks
from genehood.sources.tables import file_lines

WRAP_WIDTH = 75


def fasta_records(lines: DataFrame, block: int = DEFAULT_BLOCK, only: DataFrame | None = None) -> DataFrame:
    """Records of a line table ``(path, line_no, line)``.

    Returns ``path, record_no, header, sequence`` where ``record_no`` is the
    ``line_no`` of the record's header line.  The result does not depend on
    how the lines are split into files or partitions.

    ``only`` (``path, record_no``) limits the result to those records.  Of the
    others just the header lines are regrouped; they show where a record that
    continues in a later block ends.
    """
    text = (lines.select("path", "line_no", rstrip_ws(F.col("line")).alias("text"))
                 .filter(F.col("text") != ""))
    is_header = F.col("text").startswith(">")
    within = (Window.partitionBy("path", "_blk").orderBy("line_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = (text.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block)).cast("long"))
                  .withColumn("_start", F.max(F.when(is_header, F.col("line_no"))).over(within)))
    if only is not None:
        wanted = (only.select("path", F.col("record_no").alias("_start"))
                      .distinct().withColumn("_keep", F.lit(True)))
        tagged = (tagged.join(wanted, ["path", "_start"], "left")
                        .filter(F.col("_start").isNull() | F.col("_keep") | is_header)
                        .drop("_keep"))

    # One fragment per (block, record): the record's lines inside this block.
    # A NULL _start marks lines continuing a record begun in an earlier block.
    fragments = (tagged.groupBy("path", "_blk", "_start").agg(
        F.max(F.when(is_header, F.expr("substring(text, 2)"))).alias("header"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(
                    F.when(~is_header, F.struct(F.col("line_no"), F.col("text"))))),
                lambda x: x["text"]),
            "").alias("piece"),
        F.min("line_no").alias("_first"),
    ).withColumn("_last", F.max("_start").over(Window.partitionBy("path", "_blk"))))

    # A record that starts in a block and is not its last one ends inside it.
    whole = (fragments.filter(F.col("_start") != F.col("_last"))
                      .select("path", F.col("_start").alias("record_no"), "header",
                              F.col("piece").alias("sequence")))

    # The rest are at most two fragments per block: the block's last record and
    # the lines continuing an earlier record.  A continuation belongs to the
    # last record started before it, in this or an earlier block.
    edges = fragments.filter(F.col("_start").isNull() | (F.col("_start") == F.col("_last")))
    earlier = (Window.partitionBy("path").orderBy("_blk", "_first")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spanning = (edges.withColumn("record_no", F.max("_start").over(earlier))
                     .filter(F.col("record_no").isNotNull())
                     .groupBy("path", "record_no")
                     .agg(F.max("header").alias("header"),
                          F.array_join(
                              F.transform(F.array_sort(F.collect_list(F.struct("_first", "piece"))),
                                          lambda x: x["piece"]),
                              "").alias("sequence")))
    records = whole.unionByName(spanning)
    if only is not None:
        records = records.join(only.select("path", "record_no").distinct(), ["path", "record_no"], "left_semi")
    return records


def header_records(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Only the header of every record: ``path, record_no, header``, then the columns in ``keep``.

    Each header line opens exactly one record, so this needs no shuffle; it is
    all the ORF table needs.
    """
    return (lines.filter(F.col("line").startswith(">"))
                 .select("path", F.col("line_no").alias("record_no"),
                         F.regexp_replace(rstrip_ws(F.col("line")), "^>", "").alias("header"), *keep))


def read_fasta(lines: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per FASTA record of a line table: ``path, header, sequence``."""
    return fasta_records(lines, block).select("path", "header", "sequence")


def read_fasta_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per FASTA record of raw text files (plain or compressed): ``path, header, sequence``."""
    return read_fasta(materialize(file_lines(spark, paths)))


def fasta_lines(
    proteins: DataFrame,
    order: tuple[str, ...] = ("path", "record_no"),
    width: int = WRAP_WIDTH,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Lay out proteins as FASTA text, one row per written line.

    ``proteins`` holds ``genome, protein, sequence`` and the columns of
    ``order`` (the order of proteins within a genome's file).  Each protein
    writes ``>protein`` and then its sequence cut into lines of ``width``
    letters.  Returns ``genome, line_no, line`` with ``line_no`` counting from
    1 within each genome.  Line numbers come from a running sum of line counts
    computed per block of proteins, so one large genome is not one task.
    """
    order = list(order)
    pieces = F.regexp_extract_all(F.col("sequence"), F.lit(f"(.{{1,{width}}})"), 1)
    laid = proteins.select(
        "genome", *order,
        F.concat(F.array(F.concat(F.lit(">"), F.col("protein"))), pieces).alias("_lines"),
    ).withColumn("_n", F.size("_lines").cast("long"))
    blk_of = F.floor(F.col(order[-1]) / F.lit(block)).cast("long")
    laid = laid.withColumn("_blk", blk_of)
    block_keys = ["genome", *order[:-1], "_blk"]
    within = (Window.partitionBy(*block_keys).orderBy(order[-1])
              .rowsBetween(Window.unboundedPreceding, -1))
    laid = laid.withColumn("_local", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    before = (Window.partitionBy("genome").orderBy(*block_keys[1:])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (laid.groupBy(*block_keys).agg(F.sum("_n").alias("_bn"))
                   .withColumn("_offset", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
                   .drop("_bn"))
    return (laid.join(offsets, block_keys, "inner")
                .select("genome", (F.col("_offset") + F.col("_local")).alias("_base"),
                        F.posexplode("_lines").alias("_pos", "line"))
                .select("genome", (F.col("_base") + F.col("_pos") + 1).cast("long").alias("line_no"),
                        "line"))


def fasta_text(proteins: DataFrame, name: str = "protein", width: int = WRAP_WIDTH) -> F.Column:
    """The FASTA text of one record: ``>name``, then the sequence in lines of ``width``."""
    pieces = F.regexp_extract_all(F.col("sequence"), F.lit(f"(.{{1,{width}}})"), 1)
    return F.array_join(F.concat(F.array(F.concat(F.lit(">"), F.col(name))), pieces), "\n")


def write_fasta_files(
    proteins: DataFrame,
    out_dir: str,
    key: str = "genome",
    name: str = "protein",
    order: tuple[str, ...] = ("path", "record_no"),
    width: int = WRAP_WIDTH,
    replace_partitions: bool = False,
) -> None:
    """Write FASTA text per ``key`` (one folder ``<key>=<value>/`` each).

    Each row written is one whole record, so no record is ever split between part files.  Rows
    are dealt to tasks by ranges of ``key`` and ``order``: a value with many records is written
    by several tasks, and its part files, read by name, give the records in ``order``.  With
    ``replace_partitions`` only the values present in ``proteins`` are replaced.
    """
    writer = (proteins.select(key, *order, fasta_text(proteins, name, width).alias("text"))
                      .repartitionByRange(writer_tasks(proteins.sparkSession), key, *order).sortWithinPartitions(key, *order)
                      .select(key, "text")
                      .write.mode("overwrite").partitionBy(key))
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.text(out_dir)
