"""Whole runs, restarts, stored-table merges and streams on small made-up inputs."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from genehood import schemas
from genehood.operators.hits import locate_hits
from genehood.plans import run as run_plan
from genehood.plans.analysis import Analysis
from genehood.plans.upsert import merge_genomes, read_genome_table
from genehood.sources.fasta import write_fasta_files
from genehood.sources.gene_tables import BUCKETS, store_gene_table
from genehood.sources.orf_tables import write_orf_tables
from genehood.sources.tables import file_lines
from genehood.streaming.file_changes import CHANGES, read_maintained_summary, start_change_stream
from genehood.streaming.gene_calls import start_gene_call_stream
from genehood.streaming.hit_files import read_hit_stream_summary, start_hit_stream
from tests.builders import hit_file, lines_df, protein_file, write_tables

GENOMES = {
    "gA": ([("c_1_1", 1, 90, 1), ("c_1_2", 100, 190, -1), ("c_1_9", 900, 990, 1)],
           [("c_1_1", "M1", 50.0), ("c_1_2", "M2", 40.0), ("c_1_9", "M1", 30.0)]),
    "gB": ([("k_5_1", 1, 90, -1), ("k_5_3", 200, 290, 1)],
           [("k_5_1", "M1", 20.0), ("k_5_3", "M2", 25.0), ("k_5_3", "MX", 5.0)]),
    "007": ([("x_1", 5, 50, 1), ("x_2", 60, 99, 1)], [("x_1", "M2", 12.0), ("x_2", "M1", 13.0)]),
}
LABELS = [("genA", "red", "M1"), ("genB", None, "M2")]


def _faa(names):
    return {f"/calls/{g}_genomic.faa": protein_file(GENOMES[g][0]) for g in names}


def _tbl(names):
    return {f"/search/{g}_genomic_cleaned_lib.hmmtbl": hit_file(GENOMES[g][1]) for g in names}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), faa=_faa(GENOMES), tbl=_tbl(GENOMES),
                        labels=LABELS)


def _sorted(df, cols=schemas.SUMMARY_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_run_writes_every_output_and_keeps_genome_names(spark, tables, tmp_path):
    out = str(tmp_path / "run")
    summary = run_plan.gene_cluster_run(spark, tables, out)
    assert _sorted(summary) == _sorted(Analysis(spark, tables).summary(-1))
    assert "007" in {r.genome for r in summary.collect()}
    for folder in ("orfs", "proteins", "hits", "hit_summary", "orf_summary", "filtered_summary", "tracks"):
        assert os.path.isdir(os.path.join(out, folder)), folder
    header = next((tmp_path / "run" / "filtered_summary").glob("part-*")).read_text().splitlines()[0]
    assert header.split("\t")[:6] == ["genome", "scaffold", "protein_id", "protein", "start", "end"]


def test_resume_after_a_stop_equals_an_uninterrupted_run(spark, tables, tmp_path):
    out = str(tmp_path / "run")
    first = Analysis(spark, tables)
    first.protein_lines = first.protein_lines.filter(F.col("path").contains("gA_"))
    first.hit_lines = first.hit_lines.filter(F.col("path").contains("gA_") | F.col("path").contains("gB_"))
    run_plan.run_gene_calls(first, run_plan.RunLayout(out))
    run_plan.run_hit_tables(first, run_plan.RunLayout(out))
    for _ in range(2):
        resumed = run_plan.resume_run(spark, tables, out)
        assert _sorted(resumed) == _sorted(Analysis(spark, tables).summary(-1))


def test_empty_inputs_give_empty_tables(spark, tmp_path):
    empty = write_tables(spark, str(tmp_path / "empty"))
    summary = run_plan.gene_cluster_run(spark, empty, str(tmp_path / "run"))
    assert summary.count() == 0 and summary.columns == schemas.SUMMARY_COLUMNS
    quarantine = spark.read.parquet(str(tmp_path / "run" / "quarantine"))
    assert quarantine.columns == ["path", "line_no", "line", "n_fields", "genome"] and quarantine.count() == 0


def test_merges_replace_whole_genomes(spark, tables, tmp_path):
    a = Analysis(spark, tables)
    table = str(tmp_path / "stored")
    genomes = spark.createDataFrame([("gA",), ("gB",), ("007",)], "genome string")
    merge_genomes(a.summary(-1), genomes, table)
    only_b = spark.createDataFrame([("gB",)], "genome string")
    for _ in range(2):
        merge_genomes(a.summary(-1).filter("genome = 'gB' AND protein = 'k_5_1'"), only_b, table)
    stored = read_genome_table(spark, table, schemas.SUMMARY)
    want = a.summary(-1).filter("genome <> 'gB' OR protein = 'k_5_1'")
    assert _sorted(stored) == _sorted(want)
    merge_genomes(a.summary(-1).limit(0), only_b, table)
    assert "gB" not in {r.genome for r in read_genome_table(spark, table, schemas.SUMMARY).collect()}


def test_small_files_of_many_genomes_are_written_by_several_tasks(spark, tmp_path):
    genomes = spark.range(40).selectExpr("concat('g', id) AS genome", "id AS record_no")
    rows = genomes.selectExpr("genome", "'c_1' AS protein", "1L AS start_bp", "9L AS end_bp", "1 AS strand", "record_no")
    merge_genomes(rows, genomes, f"{tmp_path}/merged")
    write_orf_tables(rows, f"{tmp_path}/orfs", order="record_no")
    write_fasta_files(rows.selectExpr("genome", "protein", "'MA' AS sequence", "genome AS path", "record_no"), f"{tmp_path}/proteins")
    for table in ("merged", "orfs", "proteins"):
        files = list((tmp_path / table).glob("*/part-*"))
        assert len(files) == 40 and len({file.name.split("-")[1] for file in files}) > 4, table


def test_gene_call_stream_appends_each_file_once(spark, tables, tmp_path):
    source, sink, ck = (str(tmp_path / n) for n in ("src", "sink", "ck"))
    lines_df(spark, _faa(["gA"])).write.parquet(f"{source}/1")
    start_gene_call_stream(spark, f"{source}/*", sink, ck).awaitTermination()
    lines_df(spark, _faa(["gB", "007"])).write.parquet(f"{source}/2")
    for _ in range(2):
        start_gene_call_stream(spark, f"{source}/*", sink, ck).awaitTermination()
    got = spark.read.schema(schemas.ORFS).parquet(sink)
    assert _sorted(got, schemas.ORFS.fieldNames()) == _sorted(Analysis(spark, tables).orfs, schemas.ORFS.fieldNames())


def test_hit_stream_recomputes_arriving_genomes(spark, tables, tmp_path):
    a = Analysis(spark, tables)
    source, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    lines_df(spark, _tbl(["gA", "gB"])).write.parquet(f"{source}/1")
    start_hit_stream(spark, f"{source}/*", a.orfs, a.labels, out, ck).awaitTermination()
    # gB's search is redone with one more hit; 007 arrives for the first time.
    redone = dict(GENOMES)
    redone["gB"] = (GENOMES["gB"][0], GENOMES["gB"][1] + [("k_5_1", "M2", 9.0)])
    text = {f"/search/{g}_genomic_cleaned_lib.hmmtbl": hit_file(redone[g][1]) for g in ("gB", "007")}
    lines_df(spark, text).write.parquet(f"{source}/2")
    start_hit_stream(spark, f"{source}/*", a.orfs, a.labels, out, ck).awaitTermination()
    final = write_tables(spark, str(tmp_path / "final"), faa=_faa(GENOMES),
                         tbl={**_tbl(["gA"]), **text}, labels=LABELS)
    assert _sorted(read_hit_stream_summary(spark, out)) == _sorted(Analysis(spark, final).summary(2))


def test_run_from_raw_files_equals_run_from_tables(spark, tables, tmp_path):
    raw = tmp_path / "raw"
    for folder, files in (("faa", _faa(GENOMES)), ("tbl", _tbl(GENOMES))):
        (raw / folder).mkdir(parents=True)
        for path, text in files.items():
            (raw / folder / path.rsplit("/", 1)[1]).write_text(text)
    (raw / "labels.tsv").write_text("hmm_name\tgene\tcolor\n" + "".join(f"{m}\t{g}\t{c or ''}\n" for g, c, m in LABELS))
    got = run_plan.run_pipeline(spark, str(raw / "faa"), str(raw / "tbl"), str(raw / "labels.tsv"),
                                str(tmp_path / "out"))
    assert _sorted(got) == _sorted(Analysis(spark, tables).summary(-1))


def test_raw_lines_keep_their_order_over_many_splits(spark, tmp_path):
    (tmp_path / "long.faa").write_text("".join(f"{i}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        lines = file_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 5
        assert [int(r.line) for r in sorted(lines.collect(), key=lambda r: r.line_no)] == list(range(20_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _parts(folder):
    """Part files of each genome below a folder of per-genome outputs."""
    return {path: path.stat().st_mtime_ns for path in folder.glob("*=*/part-*")}


@pytest.mark.parametrize("output", ["orfs", "proteins", "hits"])
def test_restart_redoes_only_the_genome_that_lost_a_part_file(spark, tables, tmp_path, output):
    run_plan.gene_cluster_run(spark, tables, str(tmp_path))
    before = _parts(tmp_path / output)
    lost = next(path for path in before if "gA" in str(path))
    (lost.parent / "part-more.txt").write_bytes(lost.read_bytes())  # made up: a genome's second part, cut since
    lost.unlink()
    resumed = run_plan.gene_cluster_run(spark, tables, str(tmp_path))
    after = _parts(tmp_path / output)
    assert {path for path in after if "gA" not in str(path)} == {path for path in before if "gA" not in str(path)}
    assert not [path for path in after if path == lost or path.name == "part-more.txt"]
    assert _sorted(resumed) == _sorted(Analysis(spark, tables).summary(-1))


def test_restart_scans_only_files_of_pending_genomes(spark, tables, tmp_path):
    run = run_plan.RunLayout(str(tmp_path))
    first = Analysis(spark, tables)
    first.protein_lines = first.protein_lines.filter(~F.col("path").contains("gB_"))
    run_plan.run_gene_calls(first, run)
    todo, lines = run_plan._pending(Analysis(spark, tables), run, run_plan.GENE_CALLS, "proteins")
    assert [r.genome for r in todo.collect()] == ["gB"]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(path), EqualTo(path,/calls/gB_genomic.faa)]" in plan, plan
    assert {r.path for r in lines.collect()} == {"/calls/gB_genomic.faa"}


def test_stored_gene_table_serves_several_analyses(spark, tables, tmp_path):
    folder = str(tmp_path / "genes")
    store_gene_table(Analysis(spark, tables).orfs, folder, BUCKETS)
    want = _sorted(Analysis(spark, tables).summary(2))
    for _ in range(2):
        stored = Analysis(spark, tables, gene_table=folder)
        stored.protein_lines = None  # the protein files must not be opened again
        assert _sorted(stored.summary(2)) == want
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        joined = locate_hits(stored.projected, stored.orfs)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1, plan  # the hits alone are shuffled


def test_shorter_copy_of_a_hit_table_replaces_the_longer_one(spark, tables, tmp_path):
    a = Analysis(spark, tables)
    source, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    path = "/search/gA_genomic_cleaned_lib.hmmtbl"
    genes = GENOMES["gA"][1]
    for copy, hits in enumerate((genes, genes[:2])):
        lines_df(spark, {path: hit_file(hits)}).coalesce(1).write.parquet(f"{source}/{copy}")
        start_hit_stream(spark, f"{source}/*", a.orfs, a.labels, out, ck).awaitTermination()
    assert [r.protein for r in read_hit_stream_summary(spark, out).orderBy("protein").collect()] == ["c_1_1", "c_1_2"]


def _changes(spark, generation, files, withdrawn=()):
    """Rows that announce files of one generation, with their lines."""
    rows = [(path, generation, False, None, None) for path in files] + [(path, generation, True, None, None) for path in withdrawn]
    rows += [(r.path, generation, False, r.line_no, r.line) for r in lines_df(spark, files).collect()]
    return spark.createDataFrame(rows, CHANGES)


def test_changes_in_any_order_give_the_summary_of_the_remaining_files(spark, tables, tmp_path):
    every = {**_faa(GENOMES), **_tbl(GENOMES)}
    table_b = next(path for path in _tbl(["gB"]))
    shorter = {table_b: hit_file(GENOMES["gB"][1][:2]), "/search/gA_genomic_cleaned_lib.hmmtbl": ""}
    changes = [_changes(spark, 1, every), _changes(spark, 2, shorter), _changes(spark, 3, {}, ["/calls/007_genomic.faa"])]
    final = write_tables(spark, str(tmp_path / "final"), faa=_faa(["gA", "gB"]),
                         tbl={**_tbl(["007"]), table_b: shorter[table_b]}, labels=LABELS)
    want = _sorted(Analysis(spark, final).summary(20))
    labels = Analysis(spark, tables).labels
    for turn, order in enumerate(([0, 1, 2], [2, 1, 0, 1])):
        source, out, ck = (str(tmp_path / f"{n}{turn}") for n in ("src", "out", "ck"))
        for arrival, place in enumerate(order):
            changes[place].coalesce(1).write.parquet(f"{source}/{arrival}")
            if arrival % 2 or arrival == len(order) - 1:
                start_change_stream(spark, f"{source}/*", labels, out, ck, threshold=20).awaitTermination()
        assert _sorted(read_maintained_summary(spark, out)) == want
    assert {row[0] for row in want} == {"gB"}  # gA's table came again empty, and 007's genes are withdrawn


def test_check_run_finds_lost_rows_and_outdated_genomes(spark, tables, tmp_path):
    out = str(tmp_path / "run")
    run_plan.gene_cluster_run(spark, tables, out)
    counts = {(r.output, r.genome): tuple(r)[2:] for r in run_plan.check_run(spark, tables, out).collect()}
    assert counts == {("orfs", "gA"): (3, 3, 0, 0, "whole"), ("orfs", "gB"): (2, 2, 0, 0, "whole"),
                      ("orfs", "007"): (2, 2, 0, 0, "whole"), ("hits", "gA"): (3, 3, 0, 0, "whole"),
                      ("hits", "gB"): (3, 3, 0, 0, "whole"), ("hits", "007"): (2, 2, 0, 0, "whole")}
    changed = {**GENOMES, "gB": (GENOMES["gB"][0] + [("k_5_4", 300, 390, 1)], GENOMES["gB"][1])}
    files = {f"/calls/{g}_genomic.faa": protein_file(changed[g][0]) for g in ("gB", "007")} | {"/calls/new.faa": protein_file([("n_1", 1, 9, 1)])}
    newer = write_tables(spark, str(tmp_path / "newer"), faa=files, tbl=_tbl(["gA"]) | {"/search/empty_genomic_cleaned_lib.hmmtbl": "# [ok]\n"},
                         labels=LABELS)
    counts = {(r.output, r.genome): tuple(r)[2:] for r in run_plan.check_run(spark, newer, out).collect()}
    assert counts[("orfs", "gA")] == (0, 3, 0, 3, "unknown") and counts[("orfs", "gB")] == (3, 2, 1, 0, "partial")
    assert counts[("orfs", "new")] == (1, 0, 1, 0, "missing") and counts[("hits", "empty")] == (0, 0, 0, 0, "whole")
