"""Run inventory: which genomes are listed, called, searched, finished or pending.

Each genome's progress is read from the files that exist: the input listing,
the gene caller's protein files and the search's hit tables.  A file counts as
present even when it was cut short, as a skip-if-present rule would see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.functions.paths import genome_of_path, genome_of_path_by_kind
from genehood.functions.text import strip_ws

FINISHED_MARK = "# [ok]"


def file_genomes(lines: DataFrame, kind: str) -> DataFrame:
    """Distinct ``path, genome`` of the files of a line table."""
    return (lines.select("path").distinct()
                 .select("path", genome_of_path(F.col("path"), kind).alias("genome")))


def searched_genomes(protein_lines: DataFrame, hit_lines: DataFrame) -> DataFrame:
    """Genomes that have both a protein file and a hit table."""
    called, searched = file_genomes(protein_lines, "proteins"), file_genomes(hit_lines, "hits")
    return called.select("genome").intersect(searched.select("genome"))


def genome_ids(inputs: DataFrame, protein_lines: DataFrame, hit_lines: DataFrame) -> DataFrame:
    """``path, kind, genome`` for every distinct input, protein and hit file path."""
    parts = [
        inputs.select("path").distinct().withColumn("kind", F.lit("input")),
        protein_lines.select("path").distinct().withColumn("kind", F.lit("proteins")),
        hit_lines.select("path").distinct().withColumn("kind", F.lit("hits")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("path", "kind", genome_of_path_by_kind(F.col("path"), F.col("kind")).alias("genome"))


def register_inputs(inputs: DataFrame) -> DataFrame:
    """One row per listed genome: the earliest-listed path, its time and the path count.

    Repeated listing rows count once; ties in time go to the smaller path.
    """
    listed = (inputs.select("path", "listed_at").distinct()
                    .withColumn("genome", genome_of_path(F.col("path"), "input")))
    return (listed.groupBy("genome")
                  .agg(F.min(F.struct("listed_at", "path")).alias("_first"),
                       F.count_distinct("path").alias("n_paths"))
                  .select("genome", F.col("_first.path").alias("path"),
                          F.col("_first.listed_at").alias("listed_at"), "n_paths"))


def duplicate_genome_ids(inputs: DataFrame) -> DataFrame:
    """Listed genomes reached through two or more distinct paths, with those paths."""
    paths = (inputs.select("path").distinct()
                   .withColumn("genome", genome_of_path(F.col("path"), "input")))
    return (paths.groupBy("genome")
                 .agg(F.count(F.lit(1)).alias("n_paths"),
                      F.array_sort(F.collect_list("path")).alias("paths"))
                 .filter(F.col("n_paths") >= 2))


def pending_genomes(inputs: DataFrame, done: DataFrame) -> DataFrame:
    """Rows of ``inputs`` whose genome has no row in ``done`` (both have ``genome``)."""
    return inputs.join(done.select("genome").distinct(), "genome", "left_anti")


def pending_gene_calls(registered: DataFrame, protein_lines: DataFrame) -> DataFrame:
    """Registered genomes with no protein file yet: ``genome, path``."""
    called = file_genomes(protein_lines, "proteins")
    return pending_genomes(registered, called).select("genome", "path")


def pending_searches(protein_lines: DataFrame, hit_lines: DataFrame) -> DataFrame:
    """Genomes with a protein file but no hit table: ``genome, protein_path``."""
    searched = file_genomes(hit_lines, "hits").select("genome")
    called = (file_genomes(protein_lines, "proteins").groupBy("genome")
                                                     .agg(F.min("path").alias("protein_path")))
    return pending_genomes(called, searched)


def incomplete_hit_files(hit_lines: DataFrame) -> DataFrame:
    """Hit tables whose last line is not the search's completion mark.

    Returns ``path, genome, n_lines, last_line`` (the last line untrimmed).
    """
    per_file = (hit_lines.groupBy("path")
                         .agg(F.count(F.lit(1)).alias("n_lines"),
                              F.max_by("line", "line_no").alias("last_line")))
    return (per_file.filter(strip_ws(F.col("last_line")) != F.lit(FINISHED_MARK))
                    .select("path", genome_of_path(F.col("path"), "hits").alias("genome"),
                            "n_lines", "last_line"))


def stored_output_gaps(expected: DataFrame, stored: DataFrame, sources: DataFrame) -> DataFrame:
    """How the stored rows of each genome differ from the rows its source files give.

    Both tables have ``genome`` and the same columns; rows match if all are equal, and repeated
    rows count as often as they occur.  Covers every genome of ``sources`` (``genome``) and of the
    stored rows.  ``state`` is ``unknown`` without a source file, ``whole`` if nothing is missing or
    surplus, ``missing`` if nothing is stored, else ``partial``.
    """
    columns = expected.columns
    sides = (expected.select(*columns, F.lit(1).alias("_expected"), F.lit(0).alias("_stored"))
             .unionByName(stored.select(*columns, F.lit(0).alias("_expected"), F.lit(1).alias("_stored"))))
    rows = sides.groupBy(*columns).agg(F.sum("_expected").alias("_e"), F.sum("_stored").alias("_s"))
    none = F.lit(0).cast("long")
    genomes = rows.groupBy("genome").agg(
        F.sum("_e").alias("n_expected"), F.sum("_s").alias("n_stored"),
        F.sum(F.greatest(F.col("_e") - F.col("_s"), none)).alias("n_missing"),
        F.sum(F.greatest(F.col("_s") - F.col("_e"), none)).alias("n_surplus"))
    counts = ["n_expected", "n_stored", "n_missing", "n_surplus"]
    known = sources.select("genome").distinct().withColumn("_known", F.lit(True))
    state = (F.when(F.col("_known").isNull(), "unknown")
              .when((F.col("n_missing") == 0) & (F.col("n_surplus") == 0), "whole")
              .when(F.col("n_stored") == 0, "missing").otherwise("partial"))
    return (genomes.join(known, "genome", "full").fillna(0, counts)
                   .select("genome", *counts, state.alias("state")))
