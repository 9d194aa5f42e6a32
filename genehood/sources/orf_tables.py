"""ORF coordinate tables: tab-separated ``genome protein start end strand``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood import schemas
from genehood.sources.tsv import partition_value, read_named_tsv, write_tsv, write_tsv_per_value

FILE_NAMES = dict(zip(["genome", "protein", "start_bp", "end_bp", "strand"], schemas.ORF_FILE_COLUMNS))


def write_orf_tables(orfs: DataFrame, out_dir: str, order: str | None = None) -> None:
    """One ORF table per genome under ``out_dir/genome_part=<name>/``; each file keeps
    the genome column, so a table read on its own still names its genome.
    Only the genomes present in ``orfs`` are replaced.  ``order`` (for example
    the header's line number) spreads a large genome over several writers."""
    cols = ["genome", F.col("genome").alias("genome_part"), "protein", "start_bp", "end_bp", "strand"]
    write_tsv_per_value(orfs.select(*cols, *([order] if order else [])), out_dir, "genome_part", FILE_NAMES, order)


def write_combined_orfs(orfs: DataFrame, out_dir: str) -> None:
    """The ORFs of all genomes as one table under one header."""
    write_tsv(orfs.select("genome", "protein", "start_bp", "end_bp", "strand"), out_dir, FILE_NAMES)


def read_orf_table(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ORF tables back as typed rows, binding columns by each file's header.

    Genome names stay text (a genome named ``007`` stays ``007``).
    """
    raw = read_named_tsv(spark, paths, schemas.ORFS, FILE_NAMES, optional=["genome"])
    genome = F.coalesce(F.col("genome"), partition_value(F.col("path"), "genome_part"))
    return raw.select(genome.alias("genome"), "protein", "start_bp", "end_bp", "strand")
