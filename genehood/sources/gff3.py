"""Clusters and their genes as GFF3 annotation, for genome browsers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genehood import schemas
from genehood.operators.neighbors import cluster_rows

#: Characters, besides letters and digits, that stand for themselves in a sequence name.
PLAIN = ".:^*$@!+_?|-"


def escape(text: Column) -> Column:
    """``text`` with ``%XX`` for every UTF-8 byte that a sequence name may not hold."""
    spaced = F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    return reduce(lambda coded, char: F.replace(coded, F.lit(f"%{ord(char):02X}"), F.lit(char)), PLAIN, spaced)


def gff3_lines(kept: DataFrame, t: int = 2) -> DataFrame:
    """The lines ``(genome, line_no, line)`` of each genome's file, from the rows kept at distance ``t``.

    After the version line, each cluster has a ``gene_group`` line, followed by a ``gene`` line
    for every protein in it.  A genome without clusters has no file.
    """
    # The rows that were dropped lay further than t from all others, so the runs are those of all rows.
    runs = cluster_rows(kept.select(*schemas.ANNOTATED_COLUMNS), t)
    cluster = ["genome", "scaffold", "cluster_start"]
    # One aggregate gives a row for each gene, for each cluster and for each genome's first line.
    rows = runs.groupingSets([[*map(F.col, [*cluster, "protein_id", "protein"])], [*map(F.col, cluster)], [F.col("genome")]],
                             *cluster, "protein_id", "protein").agg(
        F.grouping("protein").alias("_is_group"), F.grouping("scaffold").alias("_is_first"),
        F.min("start_bp").alias("start_bp"), F.max("end_bp").alias("end_bp"), F.min("strand").alias("strand"),
        F.array_sort(F.collect_set("gene_name")).alias("names"))
    is_group = F.col("_is_group") == 1
    scaffold = escape(F.col("scaffold"))
    group = F.concat(scaffold, F.lit(":"), F.col("cluster_start").cast("string"))
    gene = F.concat(F.lit("ID="), escape(F.col("protein")), F.lit(";Parent="), group, F.lit(";Name="),
                    F.array_join(F.transform("names", escape), "/"))
    fields = F.concat_ws("\t", scaffold, F.lit("."), F.when(is_group, "gene_group").otherwise("gene"), "start_bp", "end_bp",
                         F.lit("."), F.when(is_group, ".").when(F.col("strand") > 0, "+").otherwise("-"), F.lit("."),
                         F.when(is_group, F.concat(F.lit("ID="), group)).otherwise(gene))
    order = Window.partitionBy("genome").orderBy(F.desc("_is_first"), "scaffold", "cluster_start", F.desc("_is_group"),
                                                 "protein_id", "protein")
    return rows.select("genome", F.row_number().over(order).cast("long").alias("line_no"),
                       F.when(F.col("_is_first") == 1, "##gff-version 3").otherwise(fields).alias("line"))


def write_gff3_files(lines: DataFrame, out_dir: str) -> None:
    """One file per genome, in a folder ``genome=<name>/``; only the genomes in ``lines`` are replaced.

    A file must be whole to be opened in a browser, so one task streams each genome's lines.
    """
    (lines.repartition("genome").sortWithinPartitions("genome", "line_no").select("genome", F.col("line").alias("value"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("genome").text(out_dir))
