"""The approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from genehood.plans import jobs
from genehood.plans.analysis import Analysis


@pytest.fixture(params=["small", "odd"])
def tables_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_score_quantiles_rank_error(spark, tables_dir):
    scores = defaultdict(list)
    for r in Analysis(spark, tables_dir).hits.select("query_name", "full_score").collect():
        scores[r.query_name].append(r.full_score)
    for r in jobs.score_quantiles_per_model(spark, tables_dir).collect():
        values = sorted(scores[r.query_name])
        n = len(values)
        assert r.n_hits == n
        for p, q in ((0.05, r.q05), (0.5, r.q50), (0.95, r.q95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            allowed = max(1.0, 0.01 * n)
            assert ranks and min(abs(k - p * n) for k in ranks) <= allowed, (r.query_name, p)


def test_genomes_per_gene_estimate(spark, tables_dir):
    exact = defaultdict(set)
    for r in Analysis(spark, tables_dir).annotated.select("gene_name", "genome").collect():
        exact[r.gene_name].add(r.genome)
    got = {r.gene_name: r.n_genomes_est for r in jobs.approx_genomes_per_gene(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for gene, genomes in exact.items():
        n = len(genomes)
        if n < 100:
            assert got[gene] == n
        else:
            assert abs(got[gene] - n) <= max(1, math.ceil(0.05 * n))
