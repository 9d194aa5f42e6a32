"""Tab-separated tables give back what was written.  All values are made up for the tests."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genehood import schemas
from genehood.sources import hit_tables, labels
from genehood.sources.summaries import read_summary, write_summary
from genehood.sources.tables import union_tables
from genehood.sources.tsv import read_named_tsv, write_tsv

ODD = ["", " edge ", "\t", "a\tb", "\\", "\\t", "\\\\N", "\\N", "\\e", "\n", "\r", "\r\n", "x\\\ty", '"quoted', "'", "#", "\0", "é😀",
       "name", "\\\\\\n", None]
TEXTS = T.StructType([T.StructField("name", T.StringType()), T.StructField("other", T.StringType())])


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=8), min_size=60, max_size=60))
def test_any_text_comes_back(spark, tmp_path_factory, drawn):
    values = ODD + drawn
    rows = list(zip(values, reversed(values))) + [("name", "other"), ("name", "other"), (None, None), ("", "")]
    out = str(tmp_path_factory.mktemp("texts"))
    write_tsv(spark.createDataFrame(rows, TEXTS).repartition(5), out)
    found = [(r.name, r.other) for r in read_named_tsv(spark, out, TEXTS).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, rows))


def test_single_column_keeps_empty_texts(spark, tmp_path):
    one = T.StructType(TEXTS.fields[:1])
    write_tsv(spark.createDataFrame([("",), ("",), (None,), ("name",)], one), str(tmp_path))
    assert sorted(repr(r.name) for r in read_named_tsv(spark, str(tmp_path), one).collect()) == ["''", "''", "'name'", "None"]


def test_order_of_rows_and_numbers_survive(spark, tmp_path):
    kind = T.StructType([T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType())])
    rows = [(i, x) for i, x in enumerate([1.2e-300, 0.1, float("inf"), -0.0, None, 5e-324] * 50)]
    write_tsv(spark.createDataFrame(rows, kind).repartition(7).orderBy("n"), str(tmp_path))
    assert sorted((r.n, r.x) for r in read_named_tsv(spark, str(tmp_path), kind).collect()) == rows
    lines = "".join(part.read_text() for part in sorted(tmp_path.glob("part-*"))).splitlines()
    assert [int(line.split("\t")[0]) for line in lines if line != "n\tx"] == list(range(300))


def test_missing_column_is_named(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("name\tother\nx\ty\n")
    (tmp_path / "b.tsv").write_text("name\textra\nx\ty\n")
    assert read_named_tsv(spark, str(tmp_path / "a.tsv"), TEXTS).count() == 1
    with pytest.raises(Exception, match="no column other in .*b.tsv"):
        read_named_tsv(spark, str(tmp_path), TEXTS).collect()


def test_label_files_keep_quotes_and_backslashes(spark, tmp_path):
    (tmp_path / "labels.tsv").write_text('gene\tcolor\thmm_name\n"5 end\tred\tM1\n\\t x \t\tM2\n')
    found = labels.read_metadata_tsv(spark, str(tmp_path / "labels.tsv")).collect()
    assert sorted(map(tuple, found)) == [("M1", '"5 end', "red"), ("M2", "\\t x ", None)]


def hits(spark, *rows):
    """Hit rows with a genome, a target and a description; the other columns are alike."""
    values = [(genome, target, "-", "M1", "-", *[1e-300] * 7, *[1] * 7, text) for genome, target, text in rows]
    return spark.createDataFrame(values, schemas.HITS)


def test_combined_runs_keep_every_row(spark, tmp_path):
    first = hits(spark, ("g1", "c_1", 'left\tright "part'), ("g1", "c_1", 'left\tright "part'), ("007", "c_2", None))
    second = hits(spark, ("g1", "c_1", " edge "))
    names = hit_tables.FILE_NAMES
    write_tsv(first, str(tmp_path / "a"), names)
    write_tsv(second.select(F.lit("x").alias("note"), *reversed(second.columns)), str(tmp_path / "b"), names)
    write_tsv(first.limit(0), str(tmp_path / "none"), names)
    runs = {name: str(tmp_path / name) for name in ("a", "b", "none")}
    want = sorted(repr((run, *row)) for run, rows in (("a", first), ("b", second)) for row in rows.collect())
    for turn, order in enumerate((runs, dict(reversed(runs.items())))):
        found = hit_tables.combine_run_tables(spark, order, str(tmp_path / f"out{turn}"))
        assert found.columns == ["run", *schemas.HITS.fieldNames()]
        assert sorted(repr(tuple(r)) for r in found.collect()) == want
    write_tsv(first.drop("dom_evalue"), str(tmp_path / "b"), names)
    with pytest.raises(Exception, match="no column dom_E-value"):
        hit_tables.combine_run_tables(spark, runs, str(tmp_path / "out"))


def test_union_tables_by_name(spark):
    a, b = spark.sql("SELECT 1 AS x, 'a' AS y"), spark.sql("SELECT 'b' AS y, 0 AS z, 1 AS x")
    assert sorted(map(tuple, union_tables([a, b, b], ["x", "y"]).collect())) == [(1, "a"), (1, "b"), (1, "b")]
    with pytest.raises(ValueError, match="no column z"):
        union_tables([a, b], ["x", "z"])


def test_summary_reloads_unchanged(spark, tmp_path):
    row = ("g", "s", 1, "s_1", 5, 9, -1, "M", ' "\tgene\\n\n ', 1.2e-300, 5.0, 0.0, 4.0, "", 3, None)
    summary = spark.createDataFrame([row, row, (*row[:13], None, None, 3)], schemas.SUMMARY)
    for folder in ("one", "two"):
        write_summary(summary, str(tmp_path / folder))
        summary = read_summary(spark, str(tmp_path / folder))
        assert summary.schema == schemas.SUMMARY
        assert sorted(repr(tuple(r)) for r in summary.collect()) == sorted(repr(r) for r in [row, row, (*row[:13], None, None, 3)])
