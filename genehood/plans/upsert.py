"""A stored per-genome table kept current by replacing whole genomes.

The table is Parquet partitioned by ``genome``.  A merge writes the new rows of
a set of genomes with dynamic partition overwrite: one job commit replaces
exactly those genomes' folders and leaves every other genome untouched, so
re-applying a merge changes nothing.  Each merged genome also gets one marker
row, so a genome whose new result is empty still replaces its old rows;
:func:`read_genome_table` hides the markers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genehood.session import writer_tasks

MARKER = "_marker"


def merge_genomes(rows: DataFrame, genomes: DataFrame, table_dir: str) -> None:
    """Replace the stored rows of every genome in ``genomes`` by its ``rows``.

    ``rows`` must only hold genomes listed in ``genomes``; a listed genome
    without rows ends up with none.  Rows are hit-sized summaries, so each
    genome is gathered into one writer and gets one file per merge.
    """
    payload = [c for c in rows.columns if c != "genome"]
    data = rows.select("genome", *payload, F.lit(False).alias(MARKER))
    markers = genomes.select("genome").distinct().select(
        "genome", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in payload],
        F.lit(True).alias(MARKER))
    (data.unionByName(markers)
         .repartition(writer_tasks(rows.sparkSession), "genome")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("genome").parquet(table_dir))


def read_genome_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The stored rows (markers removed) with the columns of ``schema``.

    The schema is given, so partition values are read as the declared text
    type: a genome named ``007`` stays ``007``.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(MARKER, T.BooleanType())])
    raw = spark.read.schema(full).parquet(table_dir)
    return raw.filter(~F.col(MARKER)).select(*schema.fieldNames())


def read_genome_table_if_any(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """As :func:`read_genome_table`; no rows where nothing has been stored yet."""
    try:
        return read_genome_table(spark, table_dir, schema)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
