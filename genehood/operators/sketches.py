"""Approximate aggregates for very large genome collections.

Both use mergeable sketches, so partial results combine on the map side and no
group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative accuracy of the quantile sketch: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000

# log2 of the HLL sketch size: relative standard error about 1.04 / 2**(LG_K / 2)
# (0.8%), and distinct counts in the low hundreds are counted exactly.
HLL_LG_K = 14


def score_quantiles_per_model(hits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per model: hit count and approximate 5th, 50th and 95th score percentiles."""
    q = F.percentile_approx("full_score", [0.05, 0.5, 0.95], accuracy)
    return (hits.groupBy("query_name")
                .agg(F.count(F.lit(1)).alias("n_hits"), q.alias("_q"))
                .select("query_name", "n_hits",
                        F.get("_q", 0).alias("q05"), F.get("_q", 1).alias("q50"), F.get("_q", 2).alias("q95")))


def approx_genomes_per_gene(annotated: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per gene label: estimated number of distinct genomes carrying it."""
    return (annotated.groupBy("gene_name")
                     .agg(F.hll_sketch_estimate(F.hll_sketch_agg("genome", lg_k)).alias("n_genomes_est")))
