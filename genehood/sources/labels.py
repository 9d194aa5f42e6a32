"""The gene label table: which gene name and plot colour each model stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood import schemas
from genehood.sources.tsv import read_named_tsv

LABEL_FILE_NAMES = {"query_name": "hmm_name", "gene_name": "gene", "color": "color"}


def read_metadata(labels: DataFrame) -> DataFrame:
    """Labels as ``query_name, gene_name, color``, bound by column name.

    ``labels`` has the columns ``hmm_name``, ``gene`` and ``color`` in any
    order; other columns are ignored and values are kept exactly.
    """
    return labels.select(*[F.col(src).cast("string").alias(dst) for dst, src in LABEL_FILE_NAMES.items()])


def read_metadata_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-written tab-separated label file with a header row (columns in any order).

    Quotes, backslashes and blanks belong to the values; an empty field is NULL.
    """
    return read_named_tsv(spark, path, schemas.LABELS, LABEL_FILE_NAMES, escaped=False).drop("path")
