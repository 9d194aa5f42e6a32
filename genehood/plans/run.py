"""A whole run: protein files, hit tables and labels in; result tables out.

The run has two per-genome stages and a final analysis:

1. *gene calls*: ORF table and cleaned protein FASTA of every genome that has
   a protein file;
2. *hit tables*: typed, tab-separated hits of every genome that has a hit
   table, with malformed lines quarantined;
3. *summary*: the distance summary over the stage outputs, its
   tab-separated export, the combined hit and ORF tables and the gene tracks.

Stage outputs are written per genome (``<stage>/<key>=<genome>/``) with dynamic
partition overwrite, so a write replaces exactly the genomes it holds.  After
a stage commits, the part files of its genomes are recorded in a manifest with
their sizes.  A restarted run reads only input files of genomes whose output
differs from that record: output left by a stop before the record, and output
that lost a part file or was cut short since, is replaced.  Final tables are
rewritten whole each time, never appended to.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genehood import schemas
from genehood.functions.paths import genome_of_path
from genehood.operators import gene_calls, hits as hit_ops, inventory, layout, neighbors
from genehood.plans.analysis import Analysis, FileAnalysis
from genehood.session import fresh_dir, materialize
from genehood.sources import fasta, hit_tables, orf_tables
from genehood.sources.summaries import write_summary
from genehood.sources.tsv import partition_value

MANIFEST = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("genome", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("files", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                     T.StructField("bytes", T.LongType())]))),
])

GENE_CALLS = "gene_calls"
HIT_TABLES = "hit_tables"


@dataclass(frozen=True)
class RunLayout:
    """Where a run keeps its outputs below ``out_dir``."""

    out_dir: str

    def path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    @property
    def manifest(self) -> str:
        return self.path("manifest")

    @property
    def orfs(self) -> str:
        return self.path("orfs")

    @property
    def proteins(self) -> str:
        return self.path("proteins")

    @property
    def hits(self) -> str:
        return self.path("hits")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def combined_hits(self) -> str:
        return self.path("hit_summary")

    @property
    def combined_orfs(self) -> str:
        return self.path("orf_summary")

    @property
    def summary_tsv(self) -> str:
        return self.path("filtered_summary")

    @property
    def summary(self) -> str:
        return self.path("summary_table")

    @property
    def tracks(self) -> str:
        return self.path("tracks")

    def outputs(self, stage: str) -> list[tuple[str, str]]:
        """Folders a stage writes per genome, with the column that names the genome in them."""
        return {GENE_CALLS: [(self.orfs, "genome_part"), (self.proteins, "genome")],
                HIT_TABLES: [(self.hits, "genome")]}[stage]

    def work(self, label: str) -> str:
        return self.path(f"work/{label}-{uuid.uuid4().hex[:12]}")


def _missing(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)


def finished_genomes(spark: SparkSession, run: RunLayout, stage: str) -> DataFrame:
    """Genomes all of whose ``stage`` outputs are as an earlier attempt recorded them."""
    try:
        manifest = spark.read.schema(MANIFEST).parquet(run.manifest)
        manifest.limit(0).collect()
    except AnalysisException as exc:
        if not _missing(exc):
            raise
        manifest = spark.createDataFrame([], MANIFEST)
    records = manifest.filter(F.col("stage") == stage)
    finished = records.select("genome").distinct()
    for folder, column in run.outputs(stage):
        present = _written_files(spark, folder, column).withColumnRenamed("files", "present")
        same = F.coalesce("present", F.array().cast(MANIFEST["files"].dataType)) == F.col("files")
        intact = records.filter(F.col("output") == _output_name(folder)).join(present, "genome", "left").filter(same)
        finished = finished.join(intact, "genome", "left_semi")
    return finished


def _written_files(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """The names and sizes of each genome's part files below ``folder``; their contents aren't read."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    except AnalysisException as exc:
        if not _missing(exc):
            raise
        return spark.createDataFrame([], T.StructType([MANIFEST["genome"], MANIFEST["files"]]))
    file = F.struct(F.substring_index("path", "/", -1).alias("name"), F.col("length").alias("bytes"))
    return (files.select(partition_value(F.col("path"), column).alias("genome"), file.alias("file"))
                 .groupBy("genome").agg(F.array_sort(F.collect_list("file")).alias("files")))


def _pending(analysis: Analysis, run: RunLayout, stage: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """The genomes not finished in ``stage``, fixed in a written table, and the lines of their files."""
    spark = analysis.spark
    files, finished = analysis.files(kind), finished_genomes(spark, run, stage)
    path = run.work(f"{stage}-pending")
    inventory.pending_genomes(files, finished).write.parquet(path)
    todo = spark.read.schema("genome string, path string").parquet(path)
    return todo.select("genome").distinct(), analysis.lines_of(kind, None if finished.isEmpty() else todo)


def _record_finished(todo: DataFrame, run: RunLayout, stage: str) -> None:
    """Record what the stage wrote for ``todo``; a genome without any row has no files."""
    for folder, column in run.outputs(stage):
        written = todo.join(_written_files(todo.sparkSession, folder, column), "genome", "left")
        (written.select(F.lit(stage).alias("stage"), "genome", F.lit(_output_name(folder)).alias("output"),
                        F.coalesce("files", F.array().cast(MANIFEST["files"].dataType)).alias("files"))
                .write.mode("append").parquet(run.manifest))


def _output_name(folder: str) -> str:
    return folder.rsplit("/", 1)[1]


def run_gene_calls(analysis: Analysis, run: RunLayout) -> DataFrame:
    """Stage 1 for unfinished genomes: ORF tables and cleaned protein FASTA.

    Returns the genomes processed by this attempt.
    """
    todo, lines = _pending(analysis, run, GENE_CALLS, "proteins")
    orf_tables.write_orf_tables(gene_calls.orf_rows(fasta.header_records(lines), keep=["record_no"]), run.orfs,
                                order="record_no")
    proteins = gene_calls.clean_proteins(fasta.fasta_records(lines), keep_order=True)
    fasta.write_fasta_files(proteins, run.proteins, replace_partitions=True)
    _record_finished(todo, run, GENE_CALLS)
    return todo


def run_hit_tables(analysis: Analysis, run: RunLayout) -> DataFrame:
    """Stage 2 for unfinished genomes: typed hit tables.  The quarantine keeps the malformed
    lines of finished genomes and takes in those of the others.

    Returns the genomes processed by this attempt.
    """
    todo, lines = _pending(analysis, run, HIT_TABLES, "hits")
    parsed = hit_tables.split_hit_lines(lines).withColumn("genome", genome_of_path(F.col("path"), "hits"))
    hit_tables.write_hit_tables(parsed.filter("ok").select("genome", "line_no", *schemas.HIT_COLUMNS), run.hits,
                                order="line_no")
    bad = parsed.filter("NOT ok").select("path", "line_no", "line", "n_fields", "genome")
    kept = inventory.pending_genomes(_quarantined(analysis.spark, run, bad.schema), todo)
    materialize(kept.select(*bad.columns).unionByName(bad)).write.mode("overwrite").parquet(run.quarantine)
    _record_finished(todo, run, HIT_TABLES)
    return todo


def _quarantined(spark: SparkSession, run: RunLayout, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(run.quarantine)
    except AnalysisException as exc:
        if not _missing(exc):
            raise
        return spark.createDataFrame([], schema)


def _stage_orfs(spark: SparkSession, run: RunLayout) -> DataFrame:
    try:
        return orf_tables.read_orf_table(spark, run.orfs)
    except AnalysisException as exc:
        if not _missing(exc):
            raise
        return spark.createDataFrame([], schemas.ORFS)


def _stage_hits(spark: SparkSession, run: RunLayout) -> DataFrame:
    try:
        return hit_tables.read_hits_tsv(spark, run.hits)
    except AnalysisException as exc:
        if not _missing(exc):
            raise
        return spark.createDataFrame([], schemas.HITS)


def run_summary(analysis: Analysis, run: RunLayout, distance_threshold: int,
                anchor_gene: str | None) -> DataFrame:
    """Stage 3: the distance summary over all stage outputs, and its exports."""
    spark = analysis.spark
    orfs, hits = _stage_orfs(spark, run), _stage_hits(spark, run)
    orf_tables.write_combined_orfs(orfs, run.combined_orfs)
    hit_tables.write_combined_hits(hits, run.combined_hits)
    annotated = materialize(hit_ops.annotate_hits(hit_ops.project_hits(hits), orfs, analysis.labels))
    neighbors.find_operons(annotated, distance_threshold).write.mode("overwrite").parquet(run.summary)
    summary = spark.read.parquet(run.summary)
    write_summary(summary, run.summary_tsv)
    tracks = (layout.cluster_figure_data(summary, anchor_gene) if anchor_gene
              else layout.gene_tracks(summary))
    tracks.write.mode("overwrite").parquet(run.tracks)
    return summary


def gene_cluster_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    distance_threshold: int = neighbors.NO_FILTER,
    anchor_gene: str | None = None,
) -> DataFrame:
    """Run everything over the inputs in ``tables_dir``, writing below ``out_dir``.

    Defaults match a plain run: no distance filtering and no anchor gene.
    Re-running with the same ``out_dir`` resumes: genomes finished by an earlier
    attempt are reused, the others are (re)done.  Returns the distance summary.
    """
    return run_analysis(Analysis(spark, tables_dir), out_dir, distance_threshold, anchor_gene)


def run_analysis(
    analysis: Analysis,
    out_dir: str | None = None,
    distance_threshold: int = neighbors.NO_FILTER,
    anchor_gene: str | None = None,
) -> DataFrame:
    """The three stages over any :class:`Analysis` (tables folder or raw files)."""
    neighbors.check_threshold(distance_threshold)
    run = RunLayout(out_dir or fresh_dir(analysis.spark, "run"))
    run_gene_calls(analysis, run)
    run_hit_tables(analysis, run)
    return run_summary(analysis, run, distance_threshold, anchor_gene)


def run_pipeline(
    spark: SparkSession,
    proteins: str | list[str],
    hit_tables_paths: str | list[str],
    metadata: str,
    out_dir: str,
    libraries: str | list[str] | None = None,
    distance_threshold: int = neighbors.NO_FILTER,
    anchor_gene: str | None = None,
) -> DataFrame:
    """A whole run from the tools' raw output files: protein FASTA, raw hit
    tables and a tab-separated label file (profile libraries are optional)."""
    analysis = FileAnalysis(spark, proteins, hit_tables_paths, libraries or [], metadata)
    try:
        return run_analysis(analysis, out_dir, distance_threshold, anchor_gene)
    finally:
        analysis.close()


def restart_report(analysis: Analysis) -> DataFrame:
    """Genomes that cannot contribute yet: ``stage, genome, path``.

    ``gene_calls``: listed genomes without a protein file; ``search``: genomes
    with a protein file but no hit table.
    """
    registered = inventory.register_inputs(analysis.genome_inputs)
    calls = inventory.pending_gene_calls(registered, analysis.protein_lines)
    searches = inventory.pending_searches(analysis.protein_lines, analysis.hit_lines)
    return (calls.select(F.lit("gene_calls").alias("stage"), "genome", "path")
            .unionByName(searches.select(F.lit("search").alias("stage"), "genome",
                                         F.col("protein_path").alias("path"))))


def check_outputs(analysis: Analysis, orfs: DataFrame, hits: DataFrame) -> DataFrame:
    """Compare stored gene rows and hit rows with what the input files give now.

    One row per ``output`` (``orfs`` or ``hits``) and genome; see
    :func:`~genehood.operators.inventory.stored_output_gaps`.
    """
    gaps = {"orfs": inventory.stored_output_gaps(analysis.orfs, orfs, analysis.files("proteins")),
            "hits": inventory.stored_output_gaps(analysis.hits, hits, analysis.files("hits"))}
    both = [gap.select(F.lit(name).alias("output"), "*") for name, gap in gaps.items()]
    return both[0].unionByName(both[1])


def check_run(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Which genomes of the run in ``out_dir`` are missing, partial or outdated; see :func:`check_outputs`."""
    run = RunLayout(out_dir)
    return check_outputs(Analysis(spark, tables_dir), _stage_orfs(spark, run), _stage_hits(spark, run))


def resume_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    distance_threshold: int = neighbors.NO_FILTER,
    anchor_gene: str | None = None,
) -> DataFrame:
    """Finish a stopped run in ``out_dir``, reporting genomes still waiting for files.

    The report is written to ``out_dir/pending``; the returned summary equals
    what an uninterrupted run gives.
    """
    run = RunLayout(out_dir or fresh_dir(spark, "run"))
    restart_report(Analysis(spark, tables_dir)).write.mode("overwrite").parquet(run.path("pending"))
    return gene_cluster_run(spark, tables_dir, run.out_dir, distance_threshold, anchor_gene)
