"""Hand-worked values of the reports on clusters.  All names, positions and scores are made up.

Genes 1 to 6 form one cluster.  Gene 2 touches gene 1, gene 3 overlaps gene 2 and holds gene 4,
gene 5 has no labelled hit, and 100 base pairs lie before gene 6.  Genes 40 and 41 are far away.
"""

from __future__ import annotations

import pytest

from genehood.operators import neighbors, reports
from genehood.plans.analysis import Analysis
from tests.builders import hit_file, protein_file, write_tables

GENES = [("s_1", 1, 100, 1), ("s_2", 101, 200, 1), ("s_3", 150, 400, 1), ("s_4", 210, 300, -1), ("s_5", 401, 900, 1),
         ("s_6", 1001, 1100, 1), ("s_40", 9001, 9100, 1), ("s_41", 9201, 9300, 1)]
HITS = [("s_1", "M1", 9.0), ("s_2", "M2", 9.0), ("s_3", "M1", 9.0), ("s_4", "M2", 9.0), ("s_5", "MX", 9.0),
        ("s_6", "M3", 9.0), ("s_40", "MX", 9.0)]


@pytest.fixture(scope="module")
def analysis(spark, tmp_path_factory):
    out = write_tables(
        spark, str(tmp_path_factory.mktemp("clusters")),
        faa={"/calls/gX_genomic.faa": protein_file(GENES), "/calls/gY_genomic.faa": protein_file([])},
        tbl={"/search/gX_genomic_cleaned_locusq.hmmtbl": hit_file(HITS),
             "/search/gY_genomic_cleaned_locusq.hmmtbl": hit_file([])},
        labels=[("genA", "red", "M1"), ("genB", "blue", "M2"), ("genC", None, "M3"), ("genD", None, "M4")])
    return Analysis(spark, out)


def test_gaps_count_all_called_genes(analysis):
    got = neighbors.cluster_intergenic_gaps(analysis.annotated, analysis.orfs)
    assert sorted((r.first_protein_id, r.prev_protein_id, r.protein_id, r.gap_bp) for r in got.collect()) == [
        (1, 1, 2, 0), (1, 2, 3, -51), (1, 3, 4, -191), (1, 4, 5, 0), (1, 5, 6, 100)]


def test_presence_matrix_keeps_genomes_without_clusters(spark, analysis):
    genomes = spark.createDataFrame([("gX",), ("gY",)], "genome string")
    got = reports.gene_presence_matrix(analysis.kept, genomes, ["genA", "genZ"])
    assert sorted(map(tuple, got.collect())) == [("gX", True, False, ["genB", "genC"]), ("gY", False, False, [])]


def test_fullest_cluster_and_what_it_lacks(analysis):
    clusters = neighbors.hit_clusters(analysis.annotated)
    got = reports.cluster_completeness(clusters, analysis.kept, analysis.labels).collect()
    assert list(map(tuple, got)) == [("gX", "s", 1, 6, 1, 1100, 3, 0.75, ["genD"])]


def test_unlabelled_model_beside_a_cluster(spark, analysis):
    genomes = spark.createDataFrame([("gX",)], "genome string")
    got = reports.candidate_cluster_genes(analysis.projected, analysis.orfs, analysis.annotated, analysis.kept,
                                          analysis.labels, genomes).collect()
    # Of the free genes 5, 40 and 41 one is near; of the model's two genes one is.
    assert [tuple(r)[:4] for r in got] == [("MX", 2, 1, 1)]
    assert got[0].enrichment == pytest.approx(1.5)


def test_regions_reach_beyond_clusters(analysis):
    clusters = neighbors.hit_clusters(analysis.annotated)
    regions = neighbors.cluster_regions(clusters, analysis.orfs, flank=34)
    got = reports.cluster_region_genes(regions, analysis.hits, analysis.proteins).collect()
    assert {(r.protein, r.in_cluster, tuple(r.models), r.sequence) for r in got} == {
        *((p, True, (m,), "MKV*") for p, m, _ in HITS[:6]), ("s_40", False, ("MX",), "MKV*")}


def test_comparing_runs(analysis):
    whole, part = analysis.summary(2), analysis.summary(2).filter("protein <> 's_1'")
    moved = part.selectExpr("* except (upstream_dist)", "if(protein = 's_2', 7, upstream_dist) upstream_dist")
    changes = lambda a, b: sorted((r.protein, r.change, r.n_earlier, r.n_current) for r in reports.compare_runs(a, b).collect())
    assert changes(whole, whole) == []
    assert changes(whole, moved) == [("s_1", "removed", 1, 0), ("s_2", "changed", 1, 1)]
    assert changes(moved, whole) == [("s_1", "added", 0, 1), ("s_2", "changed", 1, 1)]
