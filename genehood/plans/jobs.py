"""Ready-made jobs over a folder of input tables.

Every job takes a session and the folder holding the input tables (see
:mod:`genehood.sources.tables`) and returns a DataFrame.  Jobs that must also
write files take an optional output folder; without one they write below the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood import schemas
from genehood.operators import (best, cutoffs, gene_calls, hits as hit_ops, inventory, layout, neighbors,
                                reports, sketches)
from genehood.plans import run as run_plan
from genehood.plans.analysis import DEFAULT_THRESHOLD, WIDE_THRESHOLD, Analysis
from genehood.session import fresh_dir, materialize
from genehood.sources import fasta, gff3, hit_tables, orf_tables
from genehood.sources.summaries import write_summary

ANCHOR_GENE = "lqsA"

#: Genes with a column of their own in comparative tables.
MATRIX_GENES = ("lqsA", "lqsB", "lqsC", "lqsD", "lqsE", "lqsF", "lqsG", "lqsH",
                "lqaK", "lqaR", "lqaT", "lqaZ", "sigX")

#: Genes shown on either side of a cluster.
FLANK = 20


# Reading and preparing the inputs

def read_fasta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the protein files: ``path, header, sequence``."""
    return Analysis(spark, tables_dir).records.select("path", "header", "sequence")


def prepare_gene_calls(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """ORF rows of every protein file, after writing the per-genome ORF tables,
    cleaned protein FASTA and the combined ORF table (genomes already written
    in ``out_dir`` are skipped)."""
    a = Analysis(spark, tables_dir)
    run = run_plan.RunLayout(out_dir or fresh_dir(spark, "gene-calls"))
    run_plan.run_gene_calls(a, run)
    orf_tables.write_combined_orfs(orf_tables.read_orf_table(spark, run.orfs), run.combined_orfs)
    return a.orfs


def clean_hit_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed hits of every hit table, after writing per-genome tables, the
    quarantine of malformed lines and the combined table with a genome column."""
    a = Analysis(spark, tables_dir)
    run = run_plan.RunLayout(out_dir or fresh_dir(spark, "hit-tables"))
    run_plan.run_hit_tables(a, run)
    hit_tables.write_combined_hits(hit_tables.read_hits_tsv(spark, run.hits), run.combined_hits)
    return a.hits


def clean_proteins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proteins named by their header's first field: ``genome, protein, sequence``."""
    return gene_calls.clean_proteins(Analysis(spark, tables_dir).records)


def write_fasta(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned proteins laid out as FASTA lines per genome (75 letters a line),
    after writing one FASTA text per genome."""
    a = Analysis(spark, tables_dir)
    proteins = gene_calls.clean_proteins(a.records, keep_order=True)
    fasta.write_fasta_files(proteins, out_dir or fresh_dir(spark, "fasta"))
    return fasta.fasta_lines(proteins)


def merge_model_libraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalogue row per model record of the profile libraries."""
    return Analysis(spark, tables_dir).catalogue


def read_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gene label table as ``query_name, gene_name, color``."""
    return Analysis(spark, tables_dir).labels


def project_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits reduced to the analysed columns, protein names split."""
    return Analysis(spark, tables_dir).projected


def malformed_hit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit-table lines that are not comments and do not read as a 19-field hit."""
    return hit_tables.malformed_hit_lines(Analysis(spark, tables_dir).hit_lines)


def malformed_orf_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein records whose header cannot give an ORF row."""
    return gene_calls.malformed_orf_headers(Analysis(spark, tables_dir).headers)


# Hits, coordinates and labels

def locate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits with their gene's coordinates, labelled or not."""
    a = Analysis(spark, tables_dir)
    return hit_ops.locate_hits(a.projected, a.orfs)


def annotate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits with coordinates, gene name and colour."""
    return Analysis(spark, tables_dir).annotated


def trusted_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits scoring at least their model's trusted cutoff."""
    a = Analysis(spark, tables_dir)
    return hit_ops.trusted_hits(a.projected, a.catalogue)


# Neighbourhoods

def clustered_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits within two genes of another hit on their scaffold, with distances."""
    return Analysis(spark, tables_dir).kept


def clustered_hits_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`clustered_hits` with a window of twenty genes."""
    return Analysis(spark, tables_dir).summary(WIDE_THRESHOLD)


def trusted_clustered_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighbour filter over hits that meet their model's trusted cutoff."""
    a = Analysis(spark, tables_dir)
    trusted = hit_ops.trusted_hits(a.projected, a.catalogue).drop("tc_seq")
    annotated = materialize(hit_ops.annotate_hits(trusted, a.orfs, a.labels))
    return neighbors.find_operons(annotated, DEFAULT_THRESHOLD)


def single_model_clustered_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighbour filter after keeping each gene's best-scoring model only."""
    a = Analysis(spark, tables_dir)
    return neighbors.find_operons(materialize(best.best_hits(a.annotated, "orf")), DEFAULT_THRESHOLD)


def hit_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of labelled hits whose successive ordinals differ by at most two."""
    return neighbors.hit_clusters(Analysis(spark, tables_dir).annotated, DEFAULT_THRESHOLD)


def codirectional_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of labelled hits on one strand whose successive ordinals differ by at most two."""
    return neighbors.codirectional_clusters(Analysis(spark, tables_dir).annotated, DEFAULT_THRESHOLD)


def anchor_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled hits within two genes of an anchor-gene hit on their scaffold."""
    return neighbors.anchor_neighbourhoods(Analysis(spark, tables_dir).annotated, ANCHOR_GENE, DEFAULT_THRESHOLD)


def cluster_intergenic_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base pairs without any gene before each called gene of a cluster."""
    a = Analysis(spark, tables_dir)
    return neighbors.cluster_intergenic_gaps(a.annotated, a.orfs, DEFAULT_THRESHOLD)


def scaffold_edge_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters reaching the first or last called gene of their scaffold."""
    a = Analysis(spark, tables_dir)
    return neighbors.scaffold_edge_clusters(a.annotated, a.orfs, DEFAULT_THRESHOLD)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, scaffolds and genomes kept at each window from 0 to 20 genes."""
    return reports.threshold_sweep(spark, Analysis(spark, tables_dir).with_distances, WIDE_THRESHOLD)


def legacy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unfiltered table older runs produced at threshold 2."""
    return reports.legacy_summary(Analysis(spark, tables_dir).with_distances.select(*schemas.SUMMARY_COLUMNS),
                                  DEFAULT_THRESHOLD)


def best_hits_genome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best labelled hit per genome and model."""
    return best.best_hits(Analysis(spark, tables_dir).annotated, "genome")


def best_hits_scaffold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best labelled hit per genome, scaffold and model."""
    return best.best_hits(Analysis(spark, tables_dir).annotated, "scaffold")


def best_hits_orf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best labelled hit per genome and gene."""
    return best.best_hits(Analysis(spark, tables_dir).annotated, "orf")


def genomic_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows numbered in genomic order for export."""
    return neighbors.genomic_order(Analysis(spark, tables_dir).kept).select(*schemas.SUMMARY_COLUMNS, "position")


# Layout

def scaffold_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scaffold with kept hits: first start to last end."""
    return layout.scaffold_spans(Analysis(spark, tables_dir).kept)


def genome_scaffold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaffolds with kept hits per genome."""
    return layout.genome_scaffold_counts(Analysis(spark, tables_dir).kept)


def gene_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered kept genes of every scaffold."""
    return layout.gene_tracks(Analysis(spark, tables_dir).kept)


def anchor_orientation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each genome is mirrored so the anchor gene points forward."""
    return layout.anchor_orientation(Analysis(spark, tables_dir).kept, ANCHOR_GENE)


def oriented_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept genes mirrored inside their scaffold span where the genome is inverted."""
    kept = Analysis(spark, tables_dir).kept
    return layout.oriented_genes(kept, layout.anchor_orientation(kept, ANCHOR_GENE), layout.scaffold_spans(kept))


def cluster_figure_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything needed to draw one figure per genome, one panel per scaffold."""
    return layout.cluster_figure_data(Analysis(spark, tables_dir).kept, ANCHOR_GENE)


def gene_order_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of gene labels along scaffolds, in the anchor's direction."""
    return layout.gene_order_patterns(Analysis(spark, tables_dir).kept, ANCHOR_GENE)


# Reports

def cluster_gene_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled genes each genome carries in its kept neighbourhoods."""
    return reports.cluster_gene_content(Analysis(spark, tables_dir).kept)


def genomes_lacking_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genomes with kept neighbourhoods but no kept anchor gene."""
    return reports.genomes_lacking_anchor(Analysis(spark, tables_dir).kept, ANCHOR_GENE)


def orphan_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits without an ORF row in their genome."""
    a = Analysis(spark, tables_dir)
    return reports.orphan_hits(a.projected, a.orfs, a.protein_lines)


def unlisted_model_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models with hits but no label row."""
    a = Analysis(spark, tables_dir)
    return reports.unlisted_model_hits(a.hits, a.labels)


def ambiguous_protein_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein names used by several genomes."""
    return reports.ambiguous_protein_names(Analysis(spark, tables_dir).orfs)


def below_cutoff_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genomes whose hit tables hold hits under the trusted cutoff."""
    a = Analysis(spark, tables_dir)
    return reports.below_cutoff_hits(a.projected, a.catalogue)


def model_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit and genome counts, best score and label status per model."""
    a = Analysis(spark, tables_dir)
    return reports.model_hit_counts(a.hits, a.labels)


def genome_hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes, hits, labelled hits and kept hits per genome."""
    a = Analysis(spark, tables_dir)
    return reports.genome_hit_summary(a.protein_lines, a.hit_lines, a.orfs, a.hits, a.annotated, a.kept)


def cooccurring_gene_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of labelled genes found together in a cluster."""
    return reports.cooccurring_gene_pairs(neighbors.hit_clusters(Analysis(spark, tables_dir).annotated,
                                                                 DEFAULT_THRESHOLD))


def cluster_protein_sequences(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Protein sequences of kept hits, after writing one FASTA file per gene label.

    Only the kept genes' records are assembled: their header lines name the
    (path, record) pairs to keep before the protein text is regrouped.
    """
    a = Analysis(spark, tables_dir)
    headers = gene_calls.clean_proteins(a.headers.withColumn("sequence", F.lit("")), keep_order=True)
    wanted = headers.join(a.kept.select("genome", "protein").distinct(), ["genome", "protein"], "left_semi")
    proteins = gene_calls.clean_proteins(fasta.fasta_records(a.protein_lines, only=wanted))
    seqs = reports.cluster_protein_sequences(a.kept, proteins)
    named = seqs.withColumn("record_name", F.concat_ws("|", "genome", "protein", "query_name"))
    fasta.write_fasta_files(named, out_dir or fresh_dir(spark, "gene-fasta"), key="gene_name",
                            name="record_name", order=("genome", "protein", "query_name"))
    return seqs


def gene_presence_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which genes the kept neighbourhoods of each searched genome hold, one column per gene."""
    a = Analysis(spark, tables_dir)
    return reports.gene_presence_matrix(a.kept, inventory.searched_genomes(a.protein_lines, a.hit_lines), MATRIX_GENES)


def cluster_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genome's fullest cluster and the labelled genes it lacks."""
    a = Analysis(spark, tables_dir)
    return reports.cluster_completeness(neighbors.hit_clusters(a.annotated, DEFAULT_THRESHOLD), a.kept, a.labels)


def candidate_cluster_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled models whose hits lie beside clusters more often than genes in general."""
    a = Analysis(spark, tables_dir)
    return reports.candidate_cluster_genes(a.projected, a.orfs, a.annotated, a.kept, a.labels,
                                           inventory.searched_genomes(a.protein_lines, a.hit_lines), DEFAULT_THRESHOLD)


def cluster_region_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every called gene in and around each cluster, with its models and protein sequence."""
    a = Analysis(spark, tables_dir)
    clusters = neighbors.hit_clusters(a.annotated, DEFAULT_THRESHOLD)
    regions = materialize(neighbors.cluster_regions(clusters, a.orfs, FLANK))
    headers = gene_calls.clean_proteins(a.headers.withColumn("sequence", F.lit("")), keep_order=True)
    wanted = headers.join(regions.select("genome", "protein"), ["genome", "protein"], "left_semi")
    proteins = gene_calls.clean_proteins(fasta.fasta_records(a.protein_lines, only=wanted))
    return reports.cluster_region_genes(regions, a.hits, proteins)


def calibrate_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled model the score that best separates clustered from isolated hits."""
    a = Analysis(spark, tables_dir)
    return cutoffs.calibrate_cutoffs(a.annotated, a.catalogue, DEFAULT_THRESHOLD)


def export_gff3(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the clusters' GFF3 annotation, after writing one file per genome."""
    lines = materialize(gff3.gff3_lines(Analysis(spark, tables_dir).kept, DEFAULT_THRESHOLD))
    gff3.write_gff3_files(lines, out_dir or fresh_dir(spark, "gff3"))
    return lines


def score_quantiles_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th score percentiles per model."""
    return sketches.score_quantiles_per_model(Analysis(spark, tables_dir).hits)


def approx_genomes_per_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct genomes per gene label."""
    return sketches.approx_genomes_per_gene(Analysis(spark, tables_dir).annotated)


# Inventory and restarts

def genome_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genome of every input, protein and hit file path."""
    a = Analysis(spark, tables_dir)
    return inventory.genome_ids(a.genome_inputs, a.protein_lines, a.hit_lines)


def register_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listed genomes with the file each run uses."""
    return inventory.register_inputs(Analysis(spark, tables_dir).genome_inputs)


def duplicate_genome_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed genomes reached through several paths."""
    return inventory.duplicate_genome_ids(Analysis(spark, tables_dir).genome_inputs)


def pending_gene_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed genomes with no protein file yet."""
    a = Analysis(spark, tables_dir)
    return inventory.pending_gene_calls(inventory.register_inputs(a.genome_inputs), a.protein_lines)


def pending_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genomes with a protein file but no hit table."""
    a = Analysis(spark, tables_dir)
    return inventory.pending_searches(a.protein_lines, a.hit_lines)


def incomplete_hit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit tables left unfinished by a stopped search."""
    return inventory.incomplete_hit_files(Analysis(spark, tables_dir).hit_lines)


# Whole runs

def gene_cluster_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole run with its defaults (no filtering, no anchor)."""
    return run_plan.gene_cluster_run(spark, tables_dir, out_dir)


def resume_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finish a stopped run in ``out_dir``; equals an uninterrupted run."""
    return run_plan.resume_run(spark, tables_dir, out_dir)


def write_tsv_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the distance summary (threshold 2) as tab-separated text with the
    column names earlier runs used; returns the exported rows."""
    kept = Analysis(spark, tables_dir).kept
    write_summary(kept, out_dir or fresh_dir(spark, "summary-tsv"))
    return kept
