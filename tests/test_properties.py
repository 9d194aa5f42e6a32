"""Properties of the neighbourhood operators, checked against brute force on
random scaffolds (made-up ordinals and labels)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from genehood import schemas
from genehood.operators import neighbors

ROW = st.tuples(st.sampled_from(["g1", "g2"]), st.sampled_from(["s1", "s2"]),
                st.integers(1, 40), st.sampled_from(["M1", "M2"]), st.sampled_from(["a", "b"]))


def _annotated(spark, rows):
    data = [(g, s, p, f"{s}_{p}", p * 10, p * 10 + 5, 1, q, n, 1e-5, 10.0, 1e-5, 9.0, None)
            for g, s, p, q, n in rows]
    return spark.createDataFrame(data, schemas.ANNOTATED)


def _brute_kept(rows, t):
    kept = []
    for i, (g, s, p, q, n) in enumerate(rows):
        others = [r for j, r in enumerate(rows) if j != i and r[0] == g and r[1] == s]
        if any(abs(r[2] - p) <= t for r in others):
            kept.append((g, s, p, q, n))
    return sorted(kept)


def _rows(df):
    return sorted((r.genome, r.scaffold, r.protein_id, r.query_name, r.gene_name) for r in df.collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25), st.integers(0, 6))
def test_kept_iff_another_row_within_t(spark, rows, t):
    got = _rows(neighbors.find_operons(_annotated(spark, rows), t, block=4))
    assert got == _brute_kept(rows, t)


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_distances_do_not_depend_on_blocks_or_partitions(spark, rows):
    df = _annotated(spark, rows)

    def dist(d):
        return sorted((r.genome, r.scaffold, r.protein_id, r.query_name, r.gene_name,
                       r.upstream_dist, r.downstream_dist) for r in d.collect())

    reference = dist(neighbors.neighbor_distances(df))
    for block in (1, 3):
        assert dist(neighbors.neighbor_distances(df.repartition(5), block)) == reference


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_survivors_grow_with_t(spark, rows):
    df = _annotated(spark, rows)
    counts = [neighbors.find_operons(df, t).count() for t in (0, 1, 2, 5, 20)]
    assert counts == sorted(counts)


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_cluster_rows_are_the_kept_rows(spark, rows):
    df = _annotated(spark, rows)
    for block in (2, 4096):
        tagged = neighbors.cluster_rows(df, 2, block)
        sizes = tagged.groupBy("genome", "scaffold", "cluster_start").agg(F.count(F.lit(1)).alias("n"))
        in_clusters = tagged.join(sizes.filter("n > 1"), ["genome", "scaffold", "cluster_start"])
        assert _rows(in_clusters) == _brute_kept(rows, 2)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(ROW, st.sampled_from([1, -1])), min_size=1, max_size=25))
def test_codirectional_runs_do_not_depend_on_blocks(spark, rows):
    data = [(g, s, p, f"{s}_{p}", p * 10, p * 10 + 5, strand, q, n, 1e-5, 10.0, 1e-5, 9.0, None)
            for (g, s, p, q, n), strand in rows]
    df = spark.createDataFrame(data, schemas.ANNOTATED)

    def runs(block):
        return sorted(tuple(r[:7]) for r in neighbors.codirectional_clusters(df, 2, block).collect())

    assert runs(1) == runs(3) == runs(4096)


@settings(max_examples=5, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_anchor_neighbourhoods_match_brute_force(spark, rows):
    df = _annotated(spark, rows)
    want = sorted((g, s, p, q, n) for g, s, p, q, n in rows
                  if any(r[4] == "a" and r[0] == g and r[1] == s and abs(r[2] - p) <= 2 for r in rows))
    for block in (1, 3, 4096):
        assert _rows(neighbors.anchor_neighbourhoods(df, "a", 2, block)) == want
