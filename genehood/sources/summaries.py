"""The distance summary as tab-separated text: written by a run, loaded by later analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from genehood import schemas
from genehood.sources.tsv import read_named_tsv, write_tsv


def write_summary(summary: DataFrame, out_dir: str) -> None:
    """Write the rows in genomic order, with the column names earlier runs used."""
    write_tsv(summary.orderBy("genome", "scaffold", *schemas.ROW_ORDER), out_dir, schemas.SUMMARY_FILE_NAMES)


def read_summary(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The rows of written summaries, every value as it was; a missing column fails the job."""
    return read_named_tsv(spark, paths, schemas.SUMMARY, schemas.SUMMARY_FILE_NAMES).drop("path")
