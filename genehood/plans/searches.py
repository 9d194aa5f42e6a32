"""Several searches over one genome collection, each with its own models and distance threshold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood import schemas
from genehood.operators.neighbors import NO_FILTER, SCAFFOLD, check_threshold, neighbor_distances
from genehood.operators.ordered import number_rows
from genehood.plans.analysis import Analysis
from genehood.session import materialize
from genehood.sources.orf_tables import write_combined_orfs
from genehood.sources.tsv import write_tsv_per_value


def search_summaries(projected: DataFrame, orfs: DataFrame, labels: DataFrame, thresholds: Mapping[str, int]) -> DataFrame:
    """Distance summaries of all searches, in one pass over the hits and genes.

    ``labels`` is a label table with a ``search`` column; a model may serve several searches.
    Distances are measured among a search's own rows.  ``thresholds`` gives each search's
    window; a search without one keeps every row.  Returns ``search`` and the summary's columns.
    """
    limits = [F.lit(x) for search, t in thresholds.items() for x in (search, check_threshold(t))]
    wanted = labels.select("search", "query_name", "gene_name", "color")
    coords = orfs.select("genome", "protein", "start_bp", "end_bp", "strand")
    hits = materialize(projected.join(wanted, "query_name").join(coords, ["genome", "protein"])
                                .select("search", *schemas.ANNOTATED_COLUMNS))
    t = F.coalesce(F.create_map(*limits)[F.col("search")], F.lit(NO_FILTER)) if limits else F.lit(NO_FILTER)
    distances = ("upstream_dist", "downstream_dist")
    near = F.least(*[F.coalesce(F.col(c), F.col("_t") + 1) for c in distances]) <= F.col("_t")
    filtered = F.col("_t") != NO_FILTER
    return (neighbor_distances(hits, within=["search", *SCAFFOLD]).withColumn("_t", t.cast("long")).where(~filtered | near)
            .withColumns({c: F.when(filtered, F.coalesce(F.col(c), F.col("_t") + 1)).otherwise(F.col(c)) for c in distances})
            .select("search", *schemas.SUMMARY_COLUMNS))


def run_searches(a: Analysis, labels: DataFrame, thresholds: Mapping[str, int], out_dir: str) -> DataFrame:
    """Run all searches and write their results below ``out_dir``.

    ``summaries/search=<name>/`` holds each search's distance summary in genomic order, and
    ``orfs`` the genes of all genomes, written once.  Returns the rows of all summaries.
    """
    write_combined_orfs(a.orfs, f"{out_dir}/orfs")
    found = materialize(search_summaries(a.projected, a.orfs, labels, thresholds))
    placed = number_rows(found, ["search", "genome", "scaffold", *schemas.ROW_ORDER], "_position")
    write_tsv_per_value(placed, f"{out_dir}/summaries", "search", schemas.SUMMARY_FILE_NAMES, order="_position")
    return found
