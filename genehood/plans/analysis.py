"""The neighbourhood analysis of one set of input tables, as lazily built DataFrames.

:class:`Analysis` names every intermediate table of a run once, so reports and
exports that share a step share its plan.  Nothing is computed until an
action runs on one of the returned DataFrames.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood import schemas
from genehood.functions.paths import genome_of_path
from genehood.operators import gene_calls, hits as hit_ops, inventory, neighbors
from genehood.session import fresh_dir, materialize, remove_dir
from genehood.sources import fasta, gene_tables, hit_tables, labels as label_source, models, tables

DEFAULT_THRESHOLD = 2
WIDE_THRESHOLD = 20


class Analysis:
    """Derived tables of the inputs stored in ``tables_dir`` (see :mod:`genehood.sources.tables`).

    ``gene_table`` names a folder where :func:`~genehood.sources.gene_tables.store_gene_table`
    put the genes of these inputs; gene coordinates then come from there.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, gene_table: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.gene_table = gene_table

    def _read(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    # Inputs
    @cached_property
    def protein_lines(self) -> DataFrame:
        return self._read(tables.PROTEIN_LINES)

    @cached_property
    def hit_lines(self) -> DataFrame:
        return self._read(tables.HIT_LINES)

    @cached_property
    def library_lines(self) -> DataFrame:
        return self._read(tables.LIBRARY_LINES)

    @cached_property
    def gene_labels(self) -> DataFrame:
        return self._read(tables.GENE_LABELS)

    @cached_property
    def genome_inputs(self) -> DataFrame:
        return self._read(tables.GENOME_INPUTS)

    def files(self, kind: str) -> DataFrame:
        """``path, genome`` of the protein files (``proteins``) or hit tables (``hits``)."""
        return inventory.file_genomes(self.protein_lines if kind == "proteins" else self.hit_lines, kind)

    def lines_of(self, kind: str, files: DataFrame | None = None) -> DataFrame:
        """The lines of ``files``, or of all files of the kind."""
        lines = self.protein_lines if kind == "proteins" else self.hit_lines
        return lines if files is None else tables.lines_of_files(lines, files)

    # Gene calls
    @cached_property
    def records(self) -> DataFrame:
        """Whole FASTA records (with sequences) of the protein files."""
        return fasta.fasta_records(self.protein_lines)

    @cached_property
    def headers(self) -> DataFrame:
        return fasta.header_records(self.protein_lines)

    @cached_property
    def orfs(self) -> DataFrame:
        if self.gene_table:
            return gene_tables.open_gene_table(self.spark, self.gene_table)
        return gene_calls.orf_rows(self.headers)

    @cached_property
    def proteins(self) -> DataFrame:
        return gene_calls.clean_proteins(self.records)

    # Hits
    @cached_property
    def hits(self) -> DataFrame:
        return hit_tables.parse_hit_lines(self.hit_lines)

    @cached_property
    def projected(self) -> DataFrame:
        return hit_ops.project_hits(self.hits)

    @cached_property
    def labels(self) -> DataFrame:
        return label_source.read_metadata(self.gene_labels)

    @cached_property
    def catalogue(self) -> DataFrame:
        return models.model_catalogue(self.library_lines)

    @cached_property
    def annotated(self) -> DataFrame:
        """Labelled hits with coordinates, computed once: every neighbourhood
        table reads them, and recomputing them would rescan the protein files."""
        return materialize(hit_ops.annotate_hits(self.projected, self.orfs, self.labels))

    def summary(self, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
        """Distance summary at ``threshold`` (-1: every row, edges NULL)."""
        return neighbors.find_operons(self.annotated, threshold)

    @cached_property
    def kept(self) -> DataFrame:
        """Rows kept by the proximity filter at the default threshold of 2 genes,
        computed once for the layout tables built from them."""
        return materialize(self.summary(DEFAULT_THRESHOLD))

    @cached_property
    def with_distances(self) -> DataFrame:
        """Every annotated row with its neighbour distances (NULL at edges)."""
        return neighbors.neighbor_distances(self.annotated)


class FileAnalysis(Analysis):
    """The same derived tables, read from the tools' raw output files.

    ``proteins`` are FASTA files, ``hit_tables`` raw search tables, ``libraries``
    profile-HMM files and ``labels`` a tab-separated label file; each may be a
    folder, a glob or a list.  Protein and hit files are first stored as line
    tables below the shared folder, which fixes their line numbers; call
    :meth:`close` to delete those once no derived table is needed any more.
    A restarted run lists all files, but opens only those it still needs.
    """

    def __init__(self, spark: SparkSession, proteins, hit_tables_paths, libraries, labels_path: str):
        super().__init__(spark, fresh_dir(spark, "raw-lines"))
        self._paths = {tables.PROTEIN_LINES: proteins, tables.HIT_LINES: hit_tables_paths,
                       "libraries": libraries, "labels": labels_path}

    def _read(self, name: str) -> DataFrame:
        tables.file_lines(self.spark, self._paths[name]).write.parquet(f"{self.tables_dir}/{name}.parquet")
        return super()._read(name)

    def files(self, kind: str) -> DataFrame:
        paths = self._paths[tables.PROTEIN_LINES if kind == "proteins" else tables.HIT_LINES]
        return tables.listed_files(self.spark, paths).select("path", genome_of_path(F.col("path"), kind).alias("genome"))

    def lines_of(self, kind: str, files: DataFrame | None = None) -> DataFrame:
        if files is None:
            return super().lines_of(kind)
        wanted, folder = [row.path for row in files.select("path").collect()], f"{self.tables_dir}/pending-{kind}.parquet"
        if wanted:
            tables.file_lines(self.spark, wanted).write.parquet(folder)
            return self.spark.read.parquet(folder)
        return self.spark.createDataFrame([], schemas.LINES)

    @cached_property
    def labels(self) -> DataFrame:
        return label_source.read_metadata_tsv(self.spark, self._paths["labels"])

    @cached_property
    def catalogue(self) -> DataFrame:
        return models.read_model_files(self.spark, self._paths["libraries"])

    def close(self) -> None:
        """Delete the stored line tables."""
        remove_dir(self.spark, self.tables_dir)
