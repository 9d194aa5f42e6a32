"""Streaming hit tables: the neighbour-filtered summary updated as hit files arrive.

The source is a folder where line-table files (``path, line_no, line`` in
Parquet) of raw hit tables land, each table whole in one write; ORFs and labels are static
tables.  Each micro-batch:

1. parses its lines and quarantines malformed ones (per batch, replaced on a
   replay);
2. replaces, in a stored hit table partitioned by genome, the rows of every
   hit table it carries (one that arrives again replaces its earlier copy whole, also
   when it has fewer lines; of several copies in a batch the last written counts);
3. recomputes the distance summary of exactly the genomes it touched and
   merges them into the stored summary table.

Every write replaces whole genome partitions, so replaying a batch after a
restart changes nothing; the checkpoint records which files were processed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from genehood import schemas
from genehood.functions.paths import genome_of_path
from genehood.operators import hits as hit_ops, neighbors
from genehood.plans.upsert import merge_genomes, read_genome_table, read_genome_table_if_any
from genehood.session import remove_dir
from genehood.sources.hit_tables import split_hit_lines

STORED_HITS = T.StructType([T.StructField("genome", T.StringType()), T.StructField("path", T.StringType()),
                             T.StructField("line_no", T.LongType())]
                           + schemas.HITS.fields[1:])

#: When a line arrived, and the write that brought it: its file's path without the number of the part.
ARRIVED = "_arrived"
WRITE = "_write"
PART = r"/part-[0-9]+-([^/]*?)(-c[0-9]+)?(\.[^/]*)$"


class HitStreamTables:
    """Folders of the stream's stored tables below ``out_dir``."""

    def __init__(self, out_dir: str):
        base = out_dir.rstrip("/")
        self.hits = f"{base}/hits"
        self.summary = f"{base}/summary"
        self.quarantine = f"{base}/quarantine"
        self.work = f"{base}/work"


def process_hit_batch(batch: DataFrame, batch_id: int, orfs: DataFrame, labels: DataFrame,
                      tables: HitStreamTables, threshold: int) -> None:
    """Apply one micro-batch of hit-table lines to the stored tables."""
    spark = batch.sparkSession
    batch = batch.persist()
    copies = batch.groupBy("path").agg(F.max_by(WRITE, F.struct(ARRIVED, WRITE)).alias(WRITE))
    lines = batch.join(copies, ["path", WRITE], "left_semi")
    parsed = split_hit_lines(lines).withColumn("genome", genome_of_path(F.col("path"), "hits"))
    (parsed.filter(~F.col("ok")).select("path", "line_no", "line", "n_fields", F.lit(batch_id).alias("batch_id"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("batch_id").parquet(tables.quarantine))

    files = batch.select("path").distinct().withColumn("genome", genome_of_path(F.col("path"), "hits"))
    genomes = files.select("genome").distinct()
    arrived = parsed.filter("ok").select("genome", "path", "line_no", *schemas.HIT_COLUMNS)
    kept_old = (read_genome_table_if_any(spark, tables.hits, STORED_HITS)
                .join(genomes, "genome", "left_semi").join(files, "path", "left_anti"))
    # The new hits of the touched genomes are fixed in a written table before
    # their partitions are replaced, since they are computed from those partitions.
    staged = f"{tables.work}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
    kept_old.select(*STORED_HITS.fieldNames()).unionByName(arrived.select(*STORED_HITS.fieldNames())) \
        .write.parquet(staged)
    new_hits = spark.read.schema(STORED_HITS).parquet(staged)
    merge_genomes(new_hits, genomes, tables.hits)

    touched_orfs = orfs.join(genomes, "genome", "left_semi")
    annotated = hit_ops.annotate_hits(hit_ops.project_hits(new_hits), touched_orfs, labels)
    merge_genomes(neighbors.find_operons(annotated, threshold), genomes, tables.summary)
    remove_dir(spark, staged)
    batch.unpersist()


def start_hit_stream(
    spark: SparkSession,
    source_dir: str,
    orfs: DataFrame,
    labels: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    threshold: int = 2,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; the summary is read with :func:`read_hit_stream_summary`."""
    tables = HitStreamTables(out_dir)
    reader = spark.readStream.schema(schemas.LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrived = (F.col("_metadata.file_modification_time").alias(ARRIVED),
               F.regexp_replace("_metadata.file_path", PART, "/$1").alias(WRITE))
    writer = (reader.parquet(source_dir).select("*", *arrived).writeStream
              .foreachBatch(lambda df, i: process_hit_batch(df, i, orfs, labels, tables, threshold))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_hit_stream_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current distance summary kept by the stream."""
    return read_genome_table(spark, HitStreamTables(out_dir).summary, schemas.SUMMARY)
