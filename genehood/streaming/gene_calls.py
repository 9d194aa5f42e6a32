"""Streaming gene calls: ORF rows appended as protein files of new genomes arrive.

The source is a folder where line-table files (``path, line_no, line`` in
Parquet) of protein FASTA files land.  Only header lines carry ORF
coordinates, so each micro-batch is a filter and a projection with no
shuffle.  The Parquet file sink and the checkpoint together record which
source files were processed, so a restart neither drops nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from genehood import schemas
from genehood.operators.gene_calls import orf_rows
from genehood.sources.fasta import header_records


def orf_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of ORF rows from protein line files landing in ``source_dir``."""
    reader = spark.readStream.schema(schemas.LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return orf_rows(header_records(reader.parquet(source_dir)))


def start_gene_call_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append ORF rows of newly arrived files to the Parquet table ``sink_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling the folder.
    """
    writer = (orf_stream(spark, source_dir, max_files_per_trigger).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink_dir)
