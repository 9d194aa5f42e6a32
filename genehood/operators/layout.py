"""Gene-track layout: scaffold spans, tracks, anchor orientation and mirroring.

These are the tables behind one figure per genome with one panel per scaffold.
All of them aggregate per genome or per scaffold with mergeable aggregates
(``min_by``/``max_by``/``count_distinct``), except the track arrays, which hold
one element per kept row of a scaffold by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood import schemas


def _order_key() -> F.Column:
    return F.struct(*[F.col(c) for c in schemas.ROW_ORDER])


def scaffold_spans(summary: DataFrame) -> DataFrame:
    """Start of the first row and end of the last row of each scaffold (by ordinal).

    Not minimum and maximum: a last gene nested in its predecessor ends the
    span early.  One span per scaffold however many clusters it holds.
    """
    return (summary.groupBy("genome", "scaffold")
                   .agg(F.min_by("start_bp", _order_key()).alias("span_start"),
                        F.max_by("end_bp", _order_key()).alias("span_end"))
                   .withColumn("span_length", F.col("span_end") - F.col("span_start") + 1))


def genome_scaffold_counts(summary: DataFrame) -> DataFrame:
    """Number of scaffolds carrying rows in each genome."""
    return summary.groupBy("genome").agg(F.count_distinct("scaffold").alias("n_scaffolds"))


def _features(df: DataFrame) -> F.Column:
    feature = F.struct(*[F.col(c).cast(f.dataType).alias(c)
                         for c, f in zip(schemas.FEATURE_FIELDS, schemas.FEATURE.fields)])
    keyed = F.struct(_order_key().alias("k"), feature.alias("f"))
    return F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["f"])


def gene_tracks(summary: DataFrame) -> DataFrame:
    """Per scaffold, the ordered features to draw (coordinates as given)."""
    return summary.groupBy("genome", "scaffold").agg(_features(summary).alias("features"))


def anchor_orientation(summary: DataFrame, anchor_gene: str | None = None) -> DataFrame:
    """Per genome, whether its tracks are mirrored so the anchor gene points forward.

    ``invert`` is true when the genome's first anchor row (by scaffold, gene
    ordinal, model) lies on strand -1.  Genomes without an anchor row, and all
    genomes when no anchor is given, are not inverted.
    """
    genomes = summary.select("genome").distinct()
    if anchor_gene is None:
        return genomes.withColumn("invert", F.lit(False))
    first = (summary.filter(F.col("gene_name") == F.lit(anchor_gene))
                    .groupBy("genome")
                    .agg(F.min_by("strand", F.struct("scaffold", "protein_id", "query_name")).alias("_strand")))
    return (genomes.join(first, "genome", "left")
                   .select("genome", F.coalesce(F.col("_strand") == -1, F.lit(False)).alias("invert")))


def oriented_genes(summary: DataFrame, orientation: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows with coordinates mirrored inside their scaffold span where ``invert``.

    ``x' = span_start + span_end - x``: start and end swap and strand flips.
    Mirroring twice gives back the input coordinates.
    """
    joined = (summary.join(orientation, "genome", "inner")
                     .join(spans.select("genome", "scaffold", "span_start", "span_end"),
                           ["genome", "scaffold"], "inner"))
    inv = F.col("invert")
    total = F.col("span_start") + F.col("span_end")
    return joined.select(
        "genome", "scaffold", "protein_id", "query_name", "gene_name",
        F.when(inv, total - F.col("end_bp")).otherwise(F.col("start_bp")).alias("start_bp"),
        F.when(inv, total - F.col("start_bp")).otherwise(F.col("end_bp")).alias("end_bp"),
        F.when(inv, -F.col("strand")).otherwise(F.col("strand")).cast("int").alias("strand"),
        "color", "invert",
    )


def cluster_figure_data(summary: DataFrame, anchor_gene: str | None = None) -> DataFrame:
    """One row per scaffold panel: panel count, orientation, span and oriented features."""
    spans = scaffold_spans(summary)
    orientation = anchor_orientation(summary, anchor_gene)
    oriented = oriented_genes(summary, orientation, spans)
    tracks = oriented.groupBy("genome", "scaffold").agg(_features(oriented).alias("features"))
    return (tracks.join(spans, ["genome", "scaffold"], "inner")
                  .join(genome_scaffold_counts(summary), "genome", "inner")
                  .join(orientation, "genome", "inner")
                  .select("genome", "scaffold", F.col("n_scaffolds").alias("panels"), "invert",
                          "span_start", "span_length", "features"))


def gene_order_patterns(summary: DataFrame, anchor_gene: str | None = None) -> DataFrame:
    """Distinct orders of gene labels along scaffolds, read in the anchor's direction.

    Each scaffold's labels, ordered by ordinal, model and label (repeats
    included), are reversed for inverted genomes and joined with '>'.
    """
    keyed = F.struct(_order_key().alias("k"), F.col("gene_name").alias("g"))
    per_scaffold = summary.groupBy("genome", "scaffold").agg(
        F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["g"]).alias("_genes"))
    oriented = per_scaffold.join(anchor_orientation(summary, anchor_gene), "genome", "inner")
    genes = F.when(F.col("invert"), F.reverse("_genes")).otherwise(F.col("_genes"))
    return (oriented.select("genome", F.array_join(genes, ">").alias("pattern"))
                    .groupBy("pattern")
                    .agg(F.count(F.lit(1)).alias("n_scaffolds"),
                         F.count_distinct("genome").alias("n_genomes")))
