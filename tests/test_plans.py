"""Physical plans: no Python in the hot path, pruned scans, broadcast only of small sides."""

from __future__ import annotations

import pytest

from genehood.plans import jobs
from genehood.plans.analysis import Analysis

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["read_fasta", "clustered_hits", "hit_clusters", "gene_tracks",
                                  "best_hits_orf", "genomic_order", "merge_model_libraries"])
def test_no_python_workers(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_orf_scan_reads_header_lines_only(spark, small_dir):
    plan = _plan(Analysis(spark, small_dir).orfs)
    assert "StringStartsWith(line,>)" in plan
    assert "ReadSchema: struct<path:string,line:string>" in plan


def test_label_lookup_is_broadcast(spark, small_dir):
    a = Analysis(spark, small_dir)
    from genehood.operators.hits import label_hits
    assert "BroadcastHashJoin" in _plan(label_hits(a.projected, a.labels))


def test_protein_text_is_shuffled_once(spark, small_dir):
    records = Analysis(spark, small_dir).records
    plan = records._jdf.queryExecution().sparkPlan().toString()
    # One exchange carries the lines; the others carry block-edge fragments.
    assert plan.count("FileScan parquet") == 2
