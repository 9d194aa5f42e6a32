"""A hand-worked case: two genomes, three labelled models and one unlabelled one.

All values are made up.  Expected results were worked out by hand from the
definitions of the distances, the proximity filter, best hits, spans and
orientation.
"""

from __future__ import annotations

import pytest

from genehood.operators import best, layout, neighbors
from genehood.plans.analysis import Analysis
from tests.builders import hit_file, protein_file, write_tables

GA = [("c_1_3", 2001, 2900, -1), ("c_1_4", 2950, 3800, -1), ("c_1_6", 5001, 5600, 1),
      ("c_1_30", 29001, 29900, 1), ("c_2_5", 4001, 4600, 1), ("c_2_6", 4701, 5300, 1)]
GB = [("c_3_10", 9001, 9900, 1), ("c_3_40", 39001, 39900, -1)]
HITS_A = [("c_1_3", "M1", 100.0), ("c_1_4", "M2", 80.0), ("c_1_6", "M3", 60.0), ("c_1_30", "M1", 120.0),
          ("c_2_5", "M2", 90.0), ("c_2_6", "MX", 75.0)]
HITS_B = [("c_3_10", "M1", 50.0), ("c_3_10", "M2", 70.0), ("c_3_40", "M1", 50.0)]


@pytest.fixture(scope="module")
def analysis(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("worked"))
    write_tables(
        spark, out,
        faa={"/calls/gA_genomic.faa": protein_file(GA), "/calls/gB_genomic.faa": protein_file(GB)},
        tbl={"/search/gA_genomic_cleaned_lib.hmmtbl": hit_file(HITS_A),
             "/search/gB_genomic_cleaned_lib.hmmtbl": hit_file(HITS_B)},
        labels=[("genA", "red", "M1"), ("genB", "blue", "M2"), ("genC", "green", "M3")],
    )
    return Analysis(spark, out)


def _distances(df):
    return {(r.genome, r.protein, r.query_name): (r.upstream_dist, r.downstream_dist) for r in df.collect()}


def test_distances_without_filter(analysis):
    got = _distances(analysis.summary(-1))
    assert got == {
        ("gA", "c_1_3", "M1"): (None, 1), ("gA", "c_1_4", "M2"): (1, 2), ("gA", "c_1_6", "M3"): (2, 24),
        ("gA", "c_1_30", "M1"): (24, None), ("gA", "c_2_5", "M2"): (None, None),
        ("gB", "c_3_10", "M1"): (None, 0), ("gB", "c_3_10", "M2"): (0, 30), ("gB", "c_3_40", "M1"): (30, None),
    }


@pytest.mark.parametrize("t,n", [(-1, 8), (0, 2), (2, 5), (24, 6)])
def test_row_counts(analysis, t, n):
    assert analysis.summary(t).count() == n


def test_edges_filled_with_t_plus_one(analysis):
    got = _distances(analysis.summary(2))
    assert got[("gA", "c_1_3", "M1")] == (3, 1)
    assert ("gA", "c_1_30", "M1") not in got and ("gA", "c_2_5", "M2") not in got


def test_negative_threshold_below_minus_one_is_rejected(analysis):
    with pytest.raises(ValueError):
        analysis.summary(-2)


def test_best_hits_genome_mode(analysis):
    got = {(r.genome, r.query_name): r.protein for r in best.best_hits(analysis.annotated, "genome").collect()}
    assert got == {("gA", "M1"): "c_1_30", ("gA", "M2"): "c_2_5", ("gA", "M3"): "c_1_6",
                   ("gB", "M1"): "c_3_10", ("gB", "M2"): "c_3_10"}


def test_spans(analysis):
    got = {tuple(r) for r in layout.scaffold_spans(analysis.summary(2)).collect()}
    assert got == {("gA", "c_1", 2001, 5600, 3600), ("gB", "c_3", 9001, 9900, 900)}


@pytest.mark.parametrize("anchor,inverted", [("genA", {"gA"}), ("genC", set()), (None, set())])
def test_orientation(analysis, anchor, inverted):
    got = {r.genome: r.invert for r in layout.anchor_orientation(analysis.summary(2), anchor).collect()}
    assert got == {"gA": "gA" in inverted, "gB": "gB" in inverted}


def test_mirroring(analysis):
    kept = analysis.summary(2)
    orientation = layout.anchor_orientation(kept, "genA")
    spans = layout.scaffold_spans(kept)
    rows = {(r.genome, r.protein_id): r for r in layout.oriented_genes(kept, orientation, spans).collect()}
    first = rows[("gA", 3)]
    assert (first.start_bp, first.end_bp, first.strand) == (4701, 5600, 1)
    assert (rows[("gB", 10)].start_bp, rows[("gB", 10)].strand) == (9001, 1)


def test_mirroring_twice_is_identity(analysis):
    kept = analysis.summary(2)
    orientation = layout.anchor_orientation(kept, "genA")
    spans = layout.scaffold_spans(kept)
    once = layout.oriented_genes(kept, orientation, spans).drop("invert")
    twice = layout.oriented_genes(once, orientation, spans).select(*once.columns)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, kept.select(*once.columns).collect()))


def test_clusters(analysis):
    got = {(r.genome, r.first_protein_id, r.last_protein_id, r.n_rows, tuple(r.genes))
           for r in neighbors.hit_clusters(analysis.annotated, 2).collect()}
    assert got == {("gA", 3, 6, 3, ("genA", "genB", "genC")), ("gB", 10, 10, 2, ("genA", "genB"))}
