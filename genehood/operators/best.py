"""Best hit per group, as a mergeable aggregate rather than a per-group sort.

The winner of each group is the minimum of a struct that starts with the
negated score and continues with the tie-breakers, then every other column, so
rows identical in all columns are interchangeable and the result is
deterministic.  ``min`` aggregates partially on the map side, so a group that
holds a large share of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood import schemas

MODES = {
    # mode: (group keys, tie-breakers after the score)
    "genome": (["genome", "query_name"], ["scaffold", "protein_id", "gene_name"]),
    "scaffold": (["genome", "scaffold", "query_name"], ["protein_id", "gene_name"]),
    "orf": (["genome", "protein"], ["query_name", "gene_name"]),
}


def best_hits(annotated: DataFrame, mode: str = "genome") -> DataFrame:
    """Highest ``full_score`` row per genome and model (``genome``), per
    genome, scaffold and model (``scaffold``) or per genome and gene (``orf``)."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    keys, ties = MODES[mode]
    cols = schemas.ANNOTATED_COLUMNS
    rest = [c for c in cols if c not in keys and c not in ties]
    rank = F.struct((-F.col("full_score")).alias("_neg"), *[F.col(c) for c in ties + rest])
    best = annotated.groupBy(*keys).agg(F.min(rank).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col("_best")[c].alias(c) for c in cols])
