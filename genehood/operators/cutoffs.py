"""Score cutoffs judged by the neighbourhood: where to set them, and which weak hits to take back.

A hit beside other genes of the cluster is likely real whatever its score; a hit that
stands alone is likely noise.  Places are joined by gene ordinal, each row laid out at the
few ordinals beside it, so no scaffold is ever compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genehood import schemas
from genehood.operators.neighbors import find_operons
from genehood.session import materialize
from genehood.sources.models import model_cutoffs

PLACE = ["genome", "scaffold", "protein_id"]


def _laid_out(rows: DataFrame, t: int, *columns: str) -> DataFrame:
    """Each row at every ordinal up to ``t`` genes from its own, with that distance as ``dist``."""
    steps = F.array(*[F.lit(step).cast("long") for step in range(-t, t + 1)])
    return (rows.select(*PLACE, *columns).distinct().withColumn("_step", F.explode(steps))
                .select("genome", "scaffold", (F.col("protein_id") + F.col("_step")).alias("protein_id"),
                        F.abs("_step").alias("dist"), *columns))


def calibrate_cutoffs(annotated: DataFrame, catalogue: DataFrame, t: int = 2) -> DataFrame:
    """Per labelled model the score that best separates supported from isolated hits.

    A hit (genome, protein and model, with its highest score) is supported if another gene of
    the label table lies at most ``t`` genes away on its scaffold.  ``cutoff`` is the score with
    the largest ``separation``: the share of supported hits at or above it minus that of isolated
    hits.  Equal separations give the lower score.  Both are NULL for models whose hits are all
    of one kind.  ``tc_seq`` is the cutoff now in the library.
    """
    beside = (_laid_out(annotated, t, "gene_name").where("dist > 0")
              .groupBy(*PLACE).agg(F.collect_set("gene_name").alias("_beside")))
    hits = (annotated.groupBy("query_name", *PLACE, "protein")
                     .agg(F.max("full_score").alias("score"), F.collect_set("gene_name").alias("_own")))
    supported = F.coalesce(F.size(F.array_except("_beside", "_own")) > 0, F.lit(False))
    # Search tools print scores with one decimal, so a model has few distinct ones however many hits.
    scores = (hits.join(beside, PLACE, "left").groupBy("query_name", "score")
                  .agg(F.count_if(supported).alias("_s"), F.count_if(~supported).alias("_i")))
    model = Window.partitionBy("query_name")
    from_top = model.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = scores.withColumns({
        "n_supported": F.sum("_s").over(model), "n_isolated": F.sum("_i").over(model),
        "_s_above": F.sum("_s").over(from_top), "_i_above": F.sum("_i").over(from_top)})
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    loss = whole("_i_above") * whole("n_supported") - whole("_s_above") * whole("n_isolated")
    separation = (F.col("_s_above") / F.nullif("n_supported", F.lit(0))
                  - F.col("_i_above") / F.nullif("n_isolated", F.lit(0)))
    best = counted.groupBy("query_name", "n_supported", "n_isolated").agg(
        F.min(F.struct(loss.alias("loss"), "score", separation.alias("separation"))).alias("_best"))
    return best.join(model_cutoffs(catalogue), "query_name", "left").select(
        "query_name", "n_supported", "n_isolated",
        F.when(F.col("_best.separation").isNotNull(), F.col("_best.score")).alias("cutoff"),
        F.col("_best.separation").alias("separation"), "tc_seq")


def regain_weak_hits(annotated: DataFrame, catalogue: DataFrame, t: int = 2) -> DataFrame:
    """Labelled hits below their model's cutoff that lie 1 to ``t`` genes from a cluster of trusted hits.

    Clusters are built from trusted rows alone, so a regained hit never brings in another.
    ``core_dist`` is the distance to the nearest cluster row; a weak hit on that row's own gene
    adds nothing and is left out.  ``new_gene`` tells whether the genome's clusters lacked the
    gene.  Hits of models without a cutoff can't be judged and take no part.
    """
    judged = annotated.join(model_cutoffs(catalogue).where("tc_seq IS NOT NULL"), "query_name")
    trusted = judged.where("full_score >= tc_seq").select(*schemas.ANNOTATED_COLUMNS)
    core = materialize(find_operons(trusted, t).select(*PLACE, "gene_name").distinct())
    near = _laid_out(core, t).groupBy(*PLACE).agg(F.min("dist").alias("core_dist"))
    held = core.select("genome", "gene_name").distinct().withColumn("_held", F.lit(True))
    return (judged.where("full_score < tc_seq").join(near.where("core_dist > 0"), PLACE)
                  .join(held, ["genome", "gene_name"], "left")
                  .select(*PLACE, "protein", "query_name", "gene_name", "full_score", "tc_seq", "core_dist",
                          F.col("_held").isNull().alias("new_gene")))
