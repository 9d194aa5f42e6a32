"""Small input tables built by the tests.  All names, sequences and scores are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from genehood import schemas

LABELS = T.StructType([T.StructField("gene", T.StringType()), T.StructField("color", T.StringType()),
                       T.StructField("hmm_name", T.StringType())])
INPUTS = T.StructType([T.StructField("path", T.StringType()), T.StructField("bytes", T.LongType()),
                       T.StructField("listed_at", T.TimestampType())])


def lines_df(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """A line table of text files: one row per line, numbered from 1."""
    rows = []
    for path, text in files.items():
        parts = text.split("\n")
        if parts and parts[-1] == "":
            parts = parts[:-1]
        rows += [(path, i + 1, line) for i, line in enumerate(parts)]
    return spark.createDataFrame(rows, schemas.LINES)


def hit_line(target: str, query: str, score: float, evalue: str = "1e-30", desc: str = "-") -> str:
    """One row of a profile-search hit table."""
    return (f"{target:<20} -          {query:<12} -    {evalue} {score} 0.1 {evalue} {score - 1} 0.2"
            f" 1.0 1 0 0 1 1 1 1 {desc}")


def orf_header(name: str, start: int, end: int, strand: int) -> str:
    return f">{name} # {start} # {end} # {strand} # ID=1_1;partial=00"


def protein_file(genes: list[tuple[str, int, int, int]], seq: str = "MKV*") -> str:
    return "".join(f"{orf_header(*g)}\n{seq}\n" for g in genes)


def hit_file(hits: list[tuple[str, str, float]]) -> str:
    body = "".join(hit_line(t, q, s) + "\n" for t, q, s in hits)
    return f"# target name  accession  query name\n{body}#\n# [ok]\n"


def write_tables(spark: SparkSession, out: str, faa: dict[str, str] | None = None,
                 tbl: dict[str, str] | None = None, hmm: dict[str, str] | None = None,
                 labels: list[tuple[str, str | None, str]] | None = None,
                 inputs: list[tuple[str, int | None, dt.datetime]] | None = None) -> str:
    """Write a tables folder the jobs can read."""
    lines_df(spark, faa or {}).write.parquet(f"{out}/faa_lines.parquet")
    lines_df(spark, tbl or {}).write.parquet(f"{out}/tbl_lines.parquet")
    lines_df(spark, hmm or {}).write.parquet(f"{out}/hmm_lines.parquet")
    spark.createDataFrame(labels or [], LABELS).write.parquet(f"{out}/gene_labels.parquet")
    spark.createDataFrame(inputs or [], INPUTS).write.parquet(f"{out}/genome_inputs.parquet")
    return out
