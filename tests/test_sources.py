"""Edge cases of the readers, writers and path rules.  All file contents are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from genehood import schemas
from genehood.functions.keys import split_protein_key
from genehood.functions.paths import genome_of_path
from genehood.operators.gene_calls import clean_proteins, orf_rows
from genehood.sources import fasta, hit_tables, labels, models, orf_tables
from genehood.sources.tsv import write_tsv
from tests.builders import hit_line, lines_df


def _records(spark, files, block=1 << 16):
    return sorted((r.path, r.header, r.sequence) for r in fasta.read_fasta(lines_df(spark, files), block).collect())


def test_fasta_dirty_records(spark):
    files = {
        "/p/a.faa": "junk before the first header\n>x_1 # 1 # 9 # 1 \r\nMKV\r\n\r\nLL*\r\n>x_2 header > inside\n>x_3\nAB  \nC\n",
        "/p/empty.faa": "",
    }
    assert _records(spark, files) == [
        ("/p/a.faa", "x_1 # 1 # 9 # 1", "MKVLL*"),
        ("/p/a.faa", "x_2 header > inside", ""),
        ("/p/a.faa", "x_3", "ABC"),
    ]


@pytest.mark.parametrize("block", [1, 2, 3, 5])
def test_fasta_records_do_not_depend_on_blocks(spark, block):
    text = "".join(f">r_{i}\n" + "A" * (i % 4) + "\n" + "C" * (i % 3) + "\n" for i in range(1, 30))
    files = {"/p/a.faa": text, "/p/b.faa": "\n" + text}
    assert _records(spark, files, block) == _records(spark, files)


@pytest.mark.parametrize("n,lines", [(0, 1), (75, 2), (151, 4)])
def test_fasta_wrapping(spark, n, lines):
    prots = spark.createDataFrame([("g", "p_1", "A" * n, "/p", 1)], "genome string, protein string, sequence string, path string, record_no long")
    out = fasta.fasta_lines(prots).orderBy("line_no").collect()
    assert len(out) == lines and out[0].line == ">p_1"
    assert all(len(r.line) == 75 for r in out[1:-1])
    assert "".join(r.line for r in out[1:]) == "A" * n


def test_written_fasta_reads_back(spark, tmp_path):
    files = {"/p/g1_genomic.faa": ">a_1 # 1 # 2 # 1\n" + "M" * 160 + "\n>a_2 # 5 # 9 # -1\n\n>a_3 # 9 # 12 # 1\nKK*\n"}
    records = fasta.fasta_records(lines_df(spark, files))
    proteins = clean_proteins(records, keep_order=True)
    out = str(tmp_path / "fasta")
    fasta.write_fasta_files(proteins, out)
    back = fasta.read_fasta_files(spark, out)
    assert sorted((r.header, r.sequence) for r in back.collect()) == \
        sorted((r.protein, r.sequence) for r in proteins.collect())


def test_part_files_follow_record_order(spark, tmp_path):
    """A genome written by several tasks still has its proteins in file order, part by part."""
    lines = lines_df(spark, {"/p/g1.faa": "".join(f">a_{i}\nMK\n" for i in range(1, 2001)), "/p/g2.faa": ">b_1\nM\n"})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as for data that fills its partitions
    try:
        fasta.write_fasta_files(clean_proteins(fasta.fasta_records(lines, block=100), keep_order=True), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted((tmp_path / "genome=g1").glob("part-*"))
    assert len(parts) > 3
    assert "".join(p.read_text() for p in parts) == "".join(f">a_{i}\nMK\n" for i in range(1, 2001))


def test_raw_fasta_files(spark, tmp_path):
    (tmp_path / "x_genomic.faa").write_text(">p_1 # 1 # 3 # 1\r\nMK\r\nV*\r\n>p_2 # 4 # 6 # -1\r\n\r\nQQ\r\n")
    got = sorted((os.path.basename(r.path), r.header, r.sequence)
                 for r in fasta.read_fasta_files(spark, str(tmp_path)).collect())
    assert got == [("x_genomic.faa", "p_1 # 1 # 3 # 1", "MKV*"), ("x_genomic.faa", "p_2 # 4 # 6 # -1", "QQ")]


@pytest.mark.parametrize("path,kind,genome", [
    ("/a/a_genomic_b_genomic.faa", "proteins", "a"),
    ("/a/plain.faa", "proteins", "plain"),
    ("/a/plain.contigs.faa", "proteins", "plain.contigs"),
    ("/in/batch_1/X_genomic.fna", "input", "X"),
    ("/h/X_genomic_cleaned_lib.hmmtbl", "hits", "X"),
    ("/h/mag_1.contigs_cleaned_lib.hmmtbl", "hits", "mag_1.contigs_cleaned_lib"),
    ("/h/p_3_genomic_v2_genomic_cleaned_lib.hmmtbl", "hits", "p_3"),
])
def test_genome_of_path(spark, path, kind, genome):
    row = spark.createDataFrame([(path,)], "path string").select(genome_of_path(F.col("path"), kind)).first()
    assert row[0] == genome


def test_protein_key_split(spark):
    df = spark.createDataFrame([("NZ_CP1.1_12",), ("NODE_3_length_9_cov_2.5_12",)], "protein string")
    got = [(r.scaffold, r.protein_id) for r in split_protein_key(df).collect()]
    assert got == [("NZ_CP1.1", 12), ("NODE_3_length_9_cov_2.5", 12)]
    with pytest.raises(Exception, match="bad"):
        split_protein_key(spark.createDataFrame([("bad",)], "protein string")).collect()


def test_malformed_header_fails_gene_calls(spark):
    records = fasta.header_records(lines_df(spark, {"/p/g.faa": ">p_1 # 10 # x # 1\n"}))
    with pytest.raises(Exception, match="p_1 # 10 # x # 1"):
        orf_rows(records).collect()


def test_hit_parsing(spark):
    files = {"/h/g_genomic_cleaned_lib.hmmtbl": "\n".join([
        "# comment",
        hit_line("c_1", "M1", 10.0, evalue="1.2e-300", desc="two  words here"),
        hit_line("c_2", "M2", 11.0, evalue="0"),
        "c_3   -   M3   -   1e-5  x  0.1  1e-5 1 0.1 1.0 1 0 0 1 1 1 1 -",
        "c_4 - M4 - 1e-5",
        "   ",
        "# [ok]",
    ])}
    lines = lines_df(spark, files)
    hits = {r.target_name: r for r in hit_tables.parse_hit_lines(lines).collect()}
    assert set(hits) == {"c_1", "c_2"}
    assert hits["c_1"].full_evalue == pytest.approx(1.2e-300) and hits["c_1"].full_evalue > 0
    assert hits["c_1"].description == "two  words here" and hits["c_1"].genome == "g"
    bad = {r.line_no: r.n_fields for r in hit_tables.malformed_hit_lines(lines).collect()}
    assert bad == {4: 19, 5: 5}


def test_comment_only_hit_file_gives_empty_typed_table(spark):
    hits = hit_tables.parse_hit_lines(lines_df(spark, {"/h/g.hmmtbl": "# nothing\n# [ok]\n"}))
    assert hits.count() == 0
    assert [(f.name, f.dataType) for f in hits.schema] == [(f.name, f.dataType) for f in schemas.HITS]


def test_tsv_columns_bound_by_header(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("strand\tend\tstart\tprotein\tgenome\n-1\t90\t10\tp_1\t007\n")
    (tmp_path / "b.tsv").write_text("genome\tprotein\tstart\tend\tstrand\n007\tp_2\t100\t190\t1\n")
    got = sorted(tuple(r) for r in orf_tables.read_orf_table(spark, str(tmp_path)).collect())
    assert got == [("007", "p_1", 10, 90, -1), ("007", "p_2", 100, 190, 1)]


def test_hit_tables_round_trip(spark, tmp_path):
    lines = lines_df(spark, {f"/h/g{i}_genomic_cleaned_lib.hmmtbl":
                             hit_line(f"c_{i}", "M1", 5.0 + i, desc="a b") + "\n" for i in range(3)})
    hits = hit_tables.parse_hit_lines(lines)
    hit_tables.write_hit_tables(hits, str(tmp_path / "hits"))
    back = hit_tables.read_hits_tsv(spark, str(tmp_path / "hits"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, hits.collect()))


def test_labels_by_name_with_hash_colours(spark, tmp_path):
    (tmp_path / "labels.tsv").write_text("color\thmm_name\tgene\textra\n#7570b3\tM1\tgenA\tx\n\tM2\tgenB\ty\n")
    got = sorted(tuple(r) for r in labels.read_metadata_tsv(spark, str(tmp_path / "labels.tsv")).collect())
    assert got == [("M1", "genA", "#7570b3"), ("M2", "genB", None)]


def test_empty_table_still_gets_header(spark, tmp_path):
    empty = spark.createDataFrame([], schemas.SUMMARY)
    out = tmp_path / "summary"
    write_tsv(empty, str(out), schemas.SUMMARY_FILE_NAMES)
    text = "".join(p.read_text() for p in out.glob("part-*"))
    assert text.splitlines()[0].split("\t")[4:6] == ["start", "end"]


def test_model_catalogue(spark):
    lib = ("HMMER3/f [3.4]\nNAME  M1\nACC   X1.1\nLENG  120\nTC    55.00 50.00;\n//\n"
           "HMMER3/f [3.4]\nNAME  M2\nLENG  80\n//\nTC 1 1;\n")
    lines = lines_df(spark, {"/db/core.hmm": lib, "/db/extra.hmm": lib.split("//")[0] + "//\n"})
    got = sorted(tuple(r) for r in models.model_catalogue(lines).collect())
    assert got == [("core", "M1", "X1.1", 120, 55.0, 50.0), ("core", "M2", None, 80, None, None),
                   ("extra", "M1", "X1.1", 120, 55.0, 50.0)]


def test_raw_hit_and_model_files(spark, tmp_path):
    (tmp_path / "hits").mkdir()
    (tmp_path / "hits" / "g7_genomic_cleaned_lib.hmmtbl").write_text(
        "# header\n" + hit_line("c_1", "M1", 10.0, desc="some text") + "\nc_2 - M2 - 1e-5\n# [ok]\n")
    hits = hit_tables.read_hit_table_files(spark, str(tmp_path / "hits")).collect()
    assert [(r.genome, r.target_name, r.description) for r in hits] == [("g7", "c_1", "some text")]
    (tmp_path / "db").mkdir()
    (tmp_path / "db" / "core.hmm").write_text(
        "HMMER3/f [3.4]\nNAME  M1\nACC   X1.1\nLENG  120\nTC    55.00 50.00;\nHMM  A C\n//\n"
        "HMMER3/f [3.4]\nNAME  M2\nLENG  80\n//\n")
    got = sorted(tuple(r) for r in models.read_model_files(spark, str(tmp_path / "db")).collect())
    assert got == [("core", "M1", "X1.1", 120, 55.0, 50.0), ("core", "M2", None, 80, None, None)]
