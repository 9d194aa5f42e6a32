"""Distances between neighbouring hits on a scaffold, the proximity filter and clusters.

Distances count genes, not base pairs: the difference of the gene ordinals of
two successive hit rows of one scaffold, rows ordered by gene ordinal, model
and gene label.  "Upstream" is the lower ordinal whatever the strand.  Two
models hitting one gene, or a repeated label row, give rows at distance 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genehood import schemas
from genehood.operators.gene_calls import called_genes
from genehood.operators.ordered import carry_forward_max, number_rows, neighbor_values

SCAFFOLD = ["genome", "scaffold"]

# Gene ordinals of one scaffold handled by one block of the ordered helpers.
ORDINAL_BLOCK = 1 << 12

NO_FILTER = -1


def row_order(rows: DataFrame) -> list[str]:
    """The order of a scaffold's rows, with all other columns breaking ties.

    Rows that still tie are equal, so evaluating the order twice cannot mix them up.
    """
    return [*schemas.ROW_ORDER, *(c for c in rows.columns if c not in (*SCAFFOLD, *schemas.ROW_ORDER))]


def neighbor_distances(annotated: DataFrame, block: int = ORDINAL_BLOCK,
                       within: Sequence[str] = SCAFFOLD) -> DataFrame:
    """Add ``upstream_dist`` and ``downstream_dist`` among the rows that agree on ``within``; NULL at the edges."""
    with_nb = neighbor_values(annotated, within, row_order(annotated), "_nb_prev", "_nb_next", block)
    return (with_nb.withColumn("upstream_dist", F.col("protein_id") - F.col("_nb_prev"))
                   .withColumn("downstream_dist", F.col("_nb_next") - F.col("protein_id"))
                   .drop("_nb_prev", "_nb_next"))


def fill_edge_distances(df: DataFrame, t: int) -> DataFrame:
    """A missing neighbour counts as ``t + 1``: just out of range."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(t + 1).cast("long"))
                           for c in ("upstream_dist", "downstream_dist")})


def proximity_filter(df: DataFrame, t: int) -> DataFrame:
    """Keep rows with a neighbour at most ``t`` genes away on either side."""
    return df.filter((F.col("upstream_dist") <= t) | (F.col("downstream_dist") <= t))


def check_threshold(t: int) -> int:
    if not isinstance(t, int) or t < NO_FILTER:
        raise ValueError(f"distance threshold must be -1 (no filtering) or >= 0, not {t!r}")
    return t


def find_operons(annotated: DataFrame, distance_threshold: int = NO_FILTER,
                 block: int = ORDINAL_BLOCK) -> DataFrame:
    """Distance summary of annotated hits.

    ``-1`` keeps every row and leaves edge distances NULL; ``t >= 0`` fills
    edges with ``t + 1`` and keeps rows with a neighbour within ``t`` genes.
    """
    t = check_threshold(distance_threshold)
    summary = neighbor_distances(annotated, block)
    if t != NO_FILTER:
        summary = proximity_filter(fill_edge_distances(summary, t), t)
    return summary.select(*schemas.SUMMARY_COLUMNS)


def cluster_rows(annotated: DataFrame, t: int, block: int = ORDINAL_BLOCK) -> DataFrame:
    """Tag each row with ``cluster_start``: the first gene ordinal of its run.

    A run continues while each row's ordinal exceeds the previous row's by at
    most ``t``; a larger step, or the scaffold edge, starts a new run.
    """
    with_dist = neighbor_distances(annotated, block)
    starts = F.when(F.col("upstream_dist").isNull() | (F.col("upstream_dist") > t), F.col("protein_id"))
    return carry_forward_max(with_dist, SCAFFOLD, "protein_id", starts, "cluster_start", block)


def hit_clusters(annotated: DataFrame, t: int = 2, block: int = ORDINAL_BLOCK) -> DataFrame:
    """One row per run of at least two rows: its ordinal range, sizes and genes."""
    tagged = cluster_rows(annotated, t, block)
    return (tagged.groupBy("genome", "scaffold", "cluster_start")
                  .agg(F.min("protein_id").alias("first_protein_id"),
                       F.max("protein_id").alias("last_protein_id"),
                       F.count(F.lit(1)).alias("n_rows"),
                       F.count_distinct("protein_id").alias("n_proteins"),
                       F.array_sort(F.collect_set("gene_name")).alias("genes"))
                  .filter(F.col("n_rows") > 1)
                  .select("genome", "scaffold", "first_protein_id", "last_protein_id",
                          "n_rows", "n_proteins", "genes"))


def genomic_order(summary: DataFrame, out: str = "position") -> DataFrame:
    """Number rows 1..n by genome, scaffold (binary order), ordinal, model and label.

    Repeated rows of one gene and model come in window order: the first copy
    carries the gap to the previous gene, later copies sit at distance 0.
    """
    return number_rows(summary, ["genome", "scaffold", *schemas.ROW_ORDER,
                                 F.col("upstream_dist").desc(), F.col("downstream_dist").asc()], out)


def codirectional_clusters(annotated: DataFrame, t: int = 2, block: int = ORDINAL_BLOCK) -> DataFrame:
    """Runs of labelled hits that stay on one strand, with successive ordinals at most ``t`` apart.

    Genes of one operon are transcribed in one direction, so a run also ends
    where the strand changes.  Runs of a single row are dropped.  Returns
    ``genome, scaffold, strand, first_protein_id, last_protein_id, n_rows,
    n_proteins, genes``.
    """
    with_prev = neighbor_values(annotated, SCAFFOLD, row_order(annotated), "_prev", "_next", block, carry=["strand"])
    gap = F.col("protein_id") - F.col("_prev")
    starts = F.when(F.col("_prev").isNull() | (gap > t) | (F.col("strand") != F.col("_prev_strand")),
                    F.col("protein_id"))
    tagged = carry_forward_max(with_prev.drop("_next"), SCAFFOLD, "protein_id", starts, "run_start", block)
    # A gene called on both strands may end one run and start another.
    return (tagged.groupBy("genome", "scaffold", "run_start", "strand")
                  .agg(F.min("protein_id").alias("first_protein_id"),
                       F.max("protein_id").alias("last_protein_id"),
                       F.count(F.lit(1)).alias("n_rows"),
                       F.count_distinct("protein_id").alias("n_proteins"),
                       F.array_sort(F.collect_set("gene_name")).alias("genes"))
                  .filter(F.col("n_rows") > 1)
                  .select("genome", "scaffold", "strand", "first_protein_id", "last_protein_id",
                          "n_rows", "n_proteins", "genes"))


def anchor_neighbourhoods(annotated: DataFrame, anchor_gene: str, t: int = 2,
                          block: int = ORDINAL_BLOCK) -> DataFrame:
    """Rows within ``t`` genes of a row of ``anchor_gene`` on the same scaffold.

    The nearest anchor at or before each row and the nearest at or after it
    come from running maxima over the ordinal (the second over the negated
    ordinal), so this as-of lookup needs neither a range join nor a per-scaffold
    task.  Adds ``anchor_dist``, the distance in genes to the nearest anchor
    (0 for the anchor rows themselves).
    """
    is_anchor = F.col("gene_name") == F.lit(anchor_gene)
    before = carry_forward_max(annotated, SCAFFOLD, "protein_id",
                               F.when(is_anchor, F.col("protein_id")), "_anchor_before", block)
    flipped = before.withColumn("_neg_id", -F.col("protein_id"))
    after = carry_forward_max(flipped, SCAFFOLD, "_neg_id",
                              F.when(is_anchor, F.col("_neg_id")), "_neg_anchor_after", block)
    dist = F.least(F.col("protein_id") - F.col("_anchor_before"),
                   -F.col("_neg_anchor_after") - F.col("protein_id"))
    return (after.withColumn("anchor_dist", dist)
                 .filter(F.col("anchor_dist") <= t)
                 .select(*schemas.ANNOTATED_COLUMNS, "anchor_dist"))


def cluster_regions(clusters: DataFrame, orfs: DataFrame, flank: int = 0) -> DataFrame:
    """Called genes from ``flank`` genes before each cluster to ``flank`` genes after it.

    A gene near two clusters appears for each.  Clusters are laid out as gene ordinals, at most
    a few per hit, so genes are joined by equality and never compared with every cluster of
    their scaffold.  Adds ``first_protein_id`` and ``last_protein_id``, which name the cluster.
    """
    ordinals = F.sequence(F.col("first_protein_id") - flank, F.col("last_protein_id") + flank)
    places = clusters.select("genome", "scaffold", "first_protein_id", "last_protein_id",
                             F.explode(ordinals).alias("protein_id"))
    return places.join(called_genes(orfs), ["genome", "scaffold", "protein_id"])


def cluster_intergenic_gaps(annotated: DataFrame, orfs: DataFrame, t: int = 2,
                            block: int = ORDINAL_BLOCK) -> DataFrame:
    """Base pairs without any gene before each called gene of a cluster.

    Clusters are those of :func:`hit_clusters`; all genes called between their ends count,
    hit or not.  One row per gene after the first of its cluster: ``genome, scaffold,
    first_protein_id`` (the cluster), ``protein_id``, ``prev_protein_id`` and ``gap_bp``, the
    base pairs between the gene's start and the furthest end of the cluster's earlier genes
    (0 if they touch, negative if they overlap).
    """
    order = Window.partitionBy("genome", "scaffold", "first_protein_id").orderBy("protein_id", "start_bp", "end_bp")
    reached = F.max("end_bp").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (cluster_regions(hit_clusters(annotated, t, block), orfs)
            .select("genome", "scaffold", "first_protein_id", "protein_id",
                    F.lag("protein_id").over(order).alias("prev_protein_id"),
                    (F.col("start_bp") - reached - 1).alias("gap_bp"))
            .filter(F.col("prev_protein_id").isNotNull()))


def scaffold_edge_clusters(annotated: DataFrame, orfs: DataFrame, t: int = 2,
                           block: int = ORDINAL_BLOCK) -> DataFrame:
    """Clusters that reach the first or last called gene of their scaffold.

    Such clusters may continue beyond an assembly break.  The scaffold's
    ordinal range comes from all called genes (a mergeable min/max per
    scaffold), not only the hit ones.  Returns the cluster's ``genome,
    scaffold, first_protein_id, last_protein_id``, the scaffold's
    ``scaffold_first`` and ``scaffold_last`` ordinals, and ``at_start`` and
    ``at_end``.
    """
    called = (called_genes(orfs)
                  .groupBy("genome", "scaffold")
                  .agg(F.min("protein_id").alias("scaffold_first"), F.max("protein_id").alias("scaffold_last")))
    clusters = hit_clusters(annotated, t, block).select("genome", "scaffold", "first_protein_id", "last_protein_id")
    return (clusters.join(called, ["genome", "scaffold"], "inner")
                    .withColumn("at_start", F.col("first_protein_id") == F.col("scaffold_first"))
                    .withColumn("at_end", F.col("last_protein_id") == F.col("scaffold_last"))
                    .filter(F.col("at_start") | F.col("at_end")))
