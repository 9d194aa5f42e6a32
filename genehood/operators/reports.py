"""Quality and coverage reports over hits, genes, labels and kept neighbourhoods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.operators.gene_calls import called_genes
from genehood.operators.inventory import file_genomes
from genehood.sources.models import model_cutoffs


def orphan_hits(projected: DataFrame, orfs: DataFrame, protein_lines: DataFrame) -> DataFrame:
    """Hits with no ORF of the same genome and protein, and whether the genome
    has a protein file at all."""
    coords = orfs.select("genome", "protein")
    orphans = projected.join(coords, ["genome", "protein"], "left_anti")
    called = file_genomes(protein_lines, "proteins").select("genome").distinct() \
        .withColumn("has_protein_file", F.lit(True))
    return (orphans.join(called, "genome", "left")
                   .select("genome", "protein", "query_name", "full_score",
                           F.coalesce("has_protein_file", F.lit(False)).alias("has_protein_file")))


def unlisted_model_hits(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Models with hits but no label row: hit and genome counts."""
    listed = labels.select("query_name").distinct()
    return (hits.join(listed, "query_name", "left_anti")
                .groupBy("query_name")
                .agg(F.count(F.lit(1)).alias("n_hits"), F.count_distinct("genome").alias("n_genomes")))


def ambiguous_protein_names(orfs: DataFrame) -> DataFrame:
    """Protein names used by two or more genomes."""
    return (orfs.select("protein", "genome").distinct()
                .groupBy("protein").agg(F.count(F.lit(1)).alias("n_genomes"))
                .filter(F.col("n_genomes") >= 2))


def below_cutoff_hits(projected: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Genomes holding hits under their model's trusted cutoff: ``genome, n_below, n_hits``."""
    cutoffs = model_cutoffs(catalogue)
    below = F.col("tc_seq").isNotNull() & (F.col("full_score") < F.col("tc_seq"))
    return (projected.join(cutoffs, "query_name", "left")
                     .groupBy("genome")
                     .agg(F.count_if(below).alias("n_below"), F.count(F.lit(1)).alias("n_hits"))
                     .filter(F.col("n_below") > 0))


def model_hit_counts(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Per model: hits, genomes, best score, smallest E-value and whether it is labelled."""
    listed = labels.select("query_name").distinct().withColumn("labelled", F.lit(True))
    per_model = hits.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.count_distinct("genome").alias("n_genomes"),
        F.max("full_score").alias("max_full_score"),
        F.min("full_evalue").alias("min_full_evalue"),
    )
    return (per_model.join(listed, "query_name", "left")
                     .withColumn("labelled", F.coalesce("labelled", F.lit(False))))


def genome_hit_summary(
    protein_lines: DataFrame, hit_lines: DataFrame, orfs: DataFrame, hits: DataFrame,
    annotated: DataFrame, kept: DataFrame,
) -> DataFrame:
    """Per genome with a protein or hit file: genes, hits, labelled hits, kept hits
    and kept scaffolds (0 when absent)."""
    genomes = (file_genomes(protein_lines, "proteins").select("genome")
               .unionByName(file_genomes(hit_lines, "hits").select("genome")).distinct())
    counts = [
        orfs.groupBy("genome").agg(F.count(F.lit(1)).alias("n_orfs")),
        hits.groupBy("genome").agg(F.count(F.lit(1)).alias("n_hits")),
        annotated.groupBy("genome").agg(F.count(F.lit(1)).alias("n_annotated")),
        kept.groupBy("genome").agg(F.count(F.lit(1)).alias("n_kept"),
                                   F.count_distinct("scaffold").alias("n_kept_scaffolds")),
    ]
    out = genomes
    for c in counts:
        out = out.join(c, "genome", "left")
    names = ["n_orfs", "n_hits", "n_annotated", "n_kept", "n_kept_scaffolds"]
    return out.select("genome", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def cluster_gene_content(kept: DataFrame) -> DataFrame:
    """Per genome and gene label: kept rows and distinct proteins."""
    return kept.groupBy("genome", "gene_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("protein").alias("n_proteins"))


def genomes_lacking_anchor(kept: DataFrame, anchor_gene: str) -> DataFrame:
    """Genomes with kept rows but none of the anchor gene: ``genome, n_rows``."""
    return (kept.groupBy("genome")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.max((F.col("gene_name") == F.lit(anchor_gene)).cast("int")).alias("_has"))
                .filter(F.col("_has") == 0)
                .select("genome", "n_rows"))


def threshold_sweep(spark: SparkSession, with_distances: DataFrame, max_t: int = 20) -> DataFrame:
    """Rows, scaffolds and genomes kept by the proximity filter for t = 0..max_t.

    A row is kept at ``t`` when its nearer neighbour is at most ``t`` genes
    away, so each row, scaffold and genome is counted from the smallest ``t``
    that keeps it.  Histograms of those smallest values (at most ``max_t + 2``
    rows each) are expanded over the thresholds, so the hits are read once.
    """
    nearest = F.least("upstream_dist", "downstream_dist")
    rows = with_distances.select("genome", "scaffold", nearest.alias("d"))
    scaffolds = rows.groupBy("genome", "scaffold").agg(F.min("d").alias("d"))
    genomes = scaffolds.groupBy("genome").agg(F.min("d").alias("d"))

    def cumulative(df: DataFrame, name: str) -> DataFrame:
        hist = (df.filter(F.col("d") <= max_t)
                  .groupBy("d").agg(F.count(F.lit(1)).alias("n")))
        return (hist.select(F.explode(F.sequence(F.col("d").cast("int"), F.lit(max_t))).alias("t"), "n")
                    .groupBy("t").agg(F.sum("n").alias(name)))

    spine = spark.range(0, max_t + 1).select(F.col("id").cast("int").alias("t"))
    out = spine
    for df, name in ((rows, "n_rows"), (scaffolds, "n_scaffolds"), (genomes, "n_genomes")):
        out = out.join(cumulative(df, name), "t", "left")
    return out.select("t", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                             for n in ("n_rows", "n_scaffolds", "n_genomes")])


def cooccurring_gene_pairs(clusters: DataFrame) -> DataFrame:
    """Pairs of distinct gene labels found in one cluster, over clusters and genomes.

    A cluster's ``genes`` are distinct labels, so its pairs are bounded by the
    size of the label table, not by the cluster's length.
    """
    pairs = clusters.select(
        "genome",
        F.explode(F.flatten(F.transform(
            "genes",
            lambda a: F.transform(F.filter("genes", lambda b: b > a),
                                  lambda b: F.struct(a.alias("gene_a"), b.alias("gene_b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.gene_a").alias("gene_a"), F.col("p.gene_b").alias("gene_b"))
                 .agg(F.count(F.lit(1)).alias("n_clusters"), F.count_distinct("genome").alias("n_genomes")))


def cluster_protein_sequences(kept: DataFrame, proteins: DataFrame) -> DataFrame:
    """Protein sequence of every kept row: ``gene_name, genome, protein, query_name,
    full_score, sequence``."""
    return (kept.select("gene_name", "genome", "protein", "query_name", "full_score")
                .join(proteins.select("genome", "protein", "sequence"), ["genome", "protein"], "inner")
                .select("gene_name", "genome", "protein", "query_name", "full_score", "sequence"))


def legacy_summary(with_distances: DataFrame, t: int = 2) -> DataFrame:
    """The unfiltered table older runs wrote at a real threshold.

    Their filter only fired at -1, so nothing is removed; their blanket fill
    gave missing distances *and* missing colours the value ``t + 1``, and
    distances were written as floating-point numbers.
    """
    fill = float(t + 1)
    return with_distances.withColumns({
        "color": F.coalesce(F.col("color"), F.lit(str(t + 1))),
        "upstream_dist": F.coalesce(F.col("upstream_dist").cast("double"), F.lit(fill)),
        "downstream_dist": F.coalesce(F.col("downstream_dist").cast("double"), F.lit(fill)),
    })


def gene_presence_matrix(kept: DataFrame, genomes: DataFrame, genes: Sequence[str]) -> DataFrame:
    """Per genome of ``genomes`` one boolean column for each of ``genes``: whether a kept row has it.

    ``other_genes`` lists the kept gene names without a column, sorted.
    """
    held = F.coalesce("_held", F.array().cast("array<string>"))
    named = F.array(*[F.lit(g) for g in genes]).cast("array<string>")
    return (genomes.select("genome").distinct()
                   .join(kept.groupBy("genome").agg(F.collect_set("gene_name").alias("_held")), "genome", "left")
                   .select("genome", *[F.array_contains(held, g).alias(g) for g in genes],
                           F.array_sort(F.array_except(held, named)).alias("other_genes")))


def cluster_completeness(clusters: DataFrame, kept: DataFrame, labels: DataFrame) -> DataFrame:
    """Per genome its cluster with the most labelled genes, where it lies and which genes it lacks.

    Ties go to the smaller scaffold name, then to the cluster that comes first on it.
    """
    expected = labels.agg(F.array_sort(F.collect_set("gene_name"))).scalar()
    fullest = (clusters.groupBy("genome")
                       .agg(F.min(F.struct((-F.size("genes")).alias("rank"), "scaffold", "first_protein_id",
                                           "last_protein_id", "genes")).alias("_c"))
                       .select("genome", "_c.*"))
    ends = (kept.select("genome", "scaffold", "protein_id", "start_bp", "end_bp")
                .join(fullest, ["genome", "scaffold"])
                .filter(F.col("protein_id").between(F.col("first_protein_id"), F.col("last_protein_id")))
                .groupBy("genome", "scaffold", "first_protein_id", "last_protein_id", "genes")
                .agg(F.min("start_bp").alias("start_bp"), F.max("end_bp").alias("end_bp"))
                .withColumn("_expected", expected))
    n_genes = F.size("genes").cast("long")
    return ends.select("genome", "scaffold", "first_protein_id", "last_protein_id", "start_bp", "end_bp",
                       n_genes.alias("n_genes"), (n_genes / F.size("_expected")).alias("completeness"),
                       F.array_except("_expected", "genes").alias("missing_genes"))


def candidate_cluster_genes(projected: DataFrame, orfs: DataFrame, annotated: DataFrame, kept: DataFrame,
                            labels: DataFrame, searched: DataFrame, t: int = 2) -> DataFrame:
    """Unlabelled models and how much more often than other genes theirs lie beside clusters.

    Only genes without a labelled hit count.  Such a gene is near a cluster if a kept row lies at
    most ``t`` genes away.  ``enrichment`` is the model's share of near genes over that of all
    genes of the ``searched`` genomes; NULL if none is near.
    """
    gene = ["genome", "protein"]
    near = (kept.select("genome", "scaffold", F.explode(F.sequence(F.col("protein_id") - t, F.col("protein_id") + t))
                        .alias("protein_id")).distinct().withColumn("_near", F.lit(True)))
    free = (called_genes(orfs).select(*gene, "scaffold", "protein_id").distinct()
            .join(annotated.select(*gene), gene, "left_anti")
            .join(near, ["genome", "scaffold", "protein_id"], "left"))
    share = free.join(searched, "genome", "left_semi").agg(F.count("_near") / F.count(F.lit(1))).scalar()
    hit = (projected.select("query_name", *gene).distinct()
                    .join(labels.select("query_name"), "query_name", "left_anti"))
    counted = hit.join(free, gene).groupBy("query_name").agg(
        F.count(F.lit(1)).alias("n_genes"), F.count("_near").alias("n_near"),
        F.count_distinct(F.when(F.col("_near"), F.col("genome"))).alias("n_near_genomes"))
    return (counted.withColumn("_share", share)
                   .withColumn("enrichment", F.col("n_near") / F.col("n_genes") / F.nullif("_share", F.lit(0.0)))
                   .drop("_share"))


def cluster_region_genes(regions: DataFrame, hits: DataFrame, proteins: DataFrame) -> DataFrame:
    """Genes in and around clusters with the models that hit them and their protein sequence."""
    gene = ["genome", "protein"]
    models = (hits.select("genome", F.col("target_name").alias("protein"), "query_name")
                  .groupBy(*gene).agg(F.array_sort(F.collect_set("query_name")).alias("models")))
    return (regions.join(models, gene, "left").join(proteins.select(*gene, "sequence"), gene)
                   .select("genome", "scaffold", "first_protein_id", "protein_id", "protein", "start_bp", "end_bp",
                           "strand", (F.col("protein_id").between(F.col("first_protein_id"), F.col("last_protein_id")))
                           .alias("in_cluster"),
                           F.coalesce("models", F.array().cast("array<string>")).alias("models"), "sequence"))


def compare_runs(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Hits that one distance summary has and another lacks, or has with other distances.

    Rows are matched on genome, protein, model and gene name.  ``change`` is ``added``, ``removed``
    or ``changed``; ``n_earlier`` and ``n_current`` count the rows of each summary.
    """
    hit, distances = ["genome", "protein", "query_name", "gene_name"], ["upstream_dist", "downstream_dist"]
    both = (earlier.select(*hit, *distances, F.lit(1).alias("_e"), F.lit(0).alias("_c"))
                   .unionByName(current.select(*hit, *distances, F.lit(0).alias("_e"), F.lit(1).alias("_c"))))
    return (both.groupBy(*hit, *distances).agg(F.sum("_e").alias("_e"), F.sum("_c").alias("_c"))
                .groupBy(*hit).agg(F.sum("_e").alias("n_earlier"), F.sum("_c").alias("n_current"),
                                   F.bool_or(F.col("_e") != F.col("_c")).alias("_differs"))
                .filter("_differs")
                .select(*hit, F.when(F.col("n_earlier") == 0, "added").when(F.col("n_current") == 0, "removed")
                        .otherwise("changed").alias("change"), "n_earlier", "n_current"))
