"""The neighbour-filtered summary kept right while files arrive, are replaced and are withdrawn.

The source is a folder where Parquet files of changes land.  A change gives one generation of
a protein file or hit table: a row for each line, and one row without a line that announces
the generation, or says that the file is withdrawn.  The highest generation of a path
replaces all earlier ones.

Each micro-batch adds its rows to stored gene and hit tables, keeps each file's highest
generation, and recomputes the summary of exactly the genomes whose files changed.  What is
stored depends only on the changes seen so far, not on their order, their division into
batches or repeats, and every write replaces whole genomes, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from genehood import schemas
from genehood.functions.paths import genome_of_path
from genehood.operators import gene_calls, hits as hit_ops, neighbors
from genehood.plans.upsert import merge_genomes, read_genome_table_if_any
from genehood.session import materialize
from genehood.sources import fasta
from genehood.sources.hit_tables import split_hit_lines

CHANGES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("withdrawn", T.BooleanType()),
    T.StructField("line_no", T.LongType()),  # NULL in the row that announces the generation
    T.StructField("line", T.StringType()),
])

#: What identifies a stored row; ``line_no`` is NULL in the row that stands for the file itself.
FILE_ROW = [T.StructField("genome", T.StringType()), *[CHANGES[c] for c in ("path", "generation", "line_no")]]
STORED_GENES = T.StructType(FILE_ROW + schemas.ORFS.fields[1:])
STORED_HITS = T.StructType(FILE_ROW + schemas.HITS.fields[1:])

HIT_FILE = r"\.hmmtbl(\.(gz|bz2|zst))?$"


class MaintainedTables:
    """Folders of the stored tables below ``out_dir``."""

    def __init__(self, out_dir: str):
        base = out_dir.rstrip("/")
        self.genes, self.hits, self.summary = f"{base}/genes", f"{base}/hits", f"{base}/summary"
        self.quarantine = f"{base}/quarantine"


def _merged(folder: str, schema: T.StructType, changes: DataFrame, rows: DataFrame, genomes: DataFrame) -> DataFrame:
    """Store the highest generation of every file of ``genomes``, of the stored rows and the new ones; returns its rows."""
    announced = changes.where("line_no IS NULL").select("genome", "path", "generation")
    new = rows.unionByName(announced, allowMissingColumns=True).select(*schema.fieldNames())
    old = read_genome_table_if_any(new.sparkSession, folder, schema).join(genomes, "genome", "left_semi")
    every = old.select(*schema.fieldNames()).unionByName(new).persist()
    latest = every.groupBy("path").agg(F.max("generation").alias("generation"))
    # Computed before it replaces the partitions that it is read from.
    kept = materialize(every.join(latest, ["path", "generation"], "left_semi")
                            .dropDuplicates(["path", "line_no"]).select(*schema.fieldNames()))
    every.unpersist()
    merge_genomes(kept, genomes, folder)
    return kept.where("line_no IS NOT NULL")


def apply_changes(batch: DataFrame, batch_id: int, labels: DataFrame, tables: MaintainedTables, threshold: int) -> None:
    """Apply one micro-batch of file changes to the stored tables."""
    is_hits = F.contains("path", F.lit(".hmmtbl")) & F.col("path").rlike(HIT_FILE)
    genome = F.when(is_hits, genome_of_path(F.col("path"), "hits")).otherwise(genome_of_path(F.col("path"), "proteins"))
    # Sequence lines, most of every protein file, tell nothing about a gene's place.
    telling = F.col("line_no").isNull() | F.col("line").startswith(">") | is_hits
    changes = batch.where(telling).withColumn("genome", genome).persist()
    genomes = materialize(changes.select("genome").distinct())
    lines = changes.where("line_no IS NOT NULL AND NOT coalesce(withdrawn, false)")

    parsed = split_hit_lines(lines.where(is_hits), keep=["genome", "generation"])
    (parsed.where("NOT ok").select("path", "generation", "line_no", "line", "n_fields", F.lit(batch_id).alias("batch_id"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("batch_id").parquet(tables.quarantine))
    headers = fasta.header_records(lines.where(~is_hits), keep=["generation"])
    called = gene_calls.orf_rows(headers, keep=["record_no", "path", "generation"]).withColumnRenamed("record_no", "line_no")

    genes = _merged(tables.genes, STORED_GENES, changes.where(~is_hits), called, genomes)
    hits = _merged(tables.hits, STORED_HITS, changes.where(is_hits), parsed.where("ok"), genomes)
    annotated = materialize(hit_ops.annotate_hits(hit_ops.project_hits(hits), genes, labels))
    merge_genomes(neighbors.find_operons(annotated, threshold), genomes, tables.summary)
    changes.unpersist()


def start_change_stream(spark: SparkSession, source_dir: str, labels: DataFrame, out_dir: str, checkpoint_dir: str,
                        threshold: int = 2, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; :func:`read_maintained_summary` reads its result."""
    tables = MaintainedTables(out_dir)
    reader = spark.readStream.schema(CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(lambda df, i: apply_changes(df, i, labels, tables, threshold))
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_maintained_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distance summary over the files that remain."""
    return read_genome_table_if_any(spark, MaintainedTables(out_dir).summary, schemas.SUMMARY)
