"""Values of the reports for a few genes worked out by hand.  All genes, scores and files are made up.

Genome A has a cluster of lqsA and lqsB and a lone lqsA; B has a cluster on the reverse strand and
a hit without a gene; C is listed only, D was not searched yet, E lost its protein file, and F has
two copies of lqsB but no lqsA.
"""

from __future__ import annotations

import datetime as dt

import pytest

from genehood import schemas
from genehood.operators.cutoffs import regain_weak_hits
from genehood.operators.gene_calls import malformed_orf_headers
from genehood.plans import jobs, searches
from genehood.plans.analysis import Analysis
from genehood.sources import gff3
from genehood.sources.fasta import header_records
from genehood.sources.orf_tables import read_orf_table
from genehood.sources.summaries import read_summary
from tests.builders import hit_file, lines_df, protein_file, write_tables

GENES = {
    "A": [("s_1", 1, 90, 1), ("s_2", 100, 190, -1), ("s_3", 200, 290, 1), ("s_9", 900, 990, 1), ("t_1", 5, 50, 1)],
    "B": [("s_1", 10, 100, -1), ("s_2", 110, 200, -1), ("s_4", 400, 500, 1)],
    "D": [("d_1", 1, 30, 1)],
    "F": [("f_1", 1, 30, 1), ("f_2", 40, 70, 1)],
}
HITS = {
    "A": [("s_1", "M1", 50.0), ("s_2", "M2", 25.0), ("s_9", "M1", 45.0), ("s_3", "M3", 99.0)],
    "B": [("s_1", "M2", 35.0), ("s_2", "M1", 41.0), ("s_4", "M2", 31.0), ("s_77", "M1", 60.0)],
    "E": [("e_1", "M1", 50.0)],
    "F": [("f_1", "M2", 35.0), ("f_2", "M2", 36.0)],
}
MODELS = "".join(f"HMMER3/f\nNAME  {name}\nLENG  9\n{cutoff}//\n" for name, cutoff in
                 (("M1", "TC    40.00 40.00;\n"), ("M2", "TC    30.00 30.00;\n"), ("M3", "")))
DAY = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    faa = {f"/calls/{g}_genomic.faa": protein_file(genes) for g, genes in GENES.items()}
    faa["/calls/A_genomic.faa"] = faa["/calls/A_genomic.faa"].replace("MKV*", "MKA*", 1)
    tbl = {f"/search/{g}_genomic_cleaned_locusq.hmmtbl": hit_file(hits) for g, hits in HITS.items()}
    tbl["/search/B_genomic_cleaned_locusq.hmmtbl"] = tbl["/search/B_genomic_cleaned_locusq.hmmtbl"].replace("# [ok]\n", "")
    listed = [(f"/in/1/{g}_genomic.fna", 10, DAY) for g in "ABCD"] + [("/in/2/A_genomic.fna", 10, DAY + dt.timedelta(1))]
    return write_tables(spark, str(tmp_path_factory.mktemp("worked")), faa, tbl, {"/db/core.hmm": MODELS},
                        [("lqsA", "red", "M1"), ("lqsB", None, "M2")], listed)


A_TRACK = [(1, "M1", 1, 90, 1, "lqsA", "red"), (2, "M2", 100, 190, -1, "lqsB", None)]
B_TRACK = [(1, "M2", 10, 100, -1, "lqsB", None), (2, "M1", 110, 200, -1, "lqsA", "red"), (4, "M2", 400, 500, 1, "lqsB", None)]
F_TRACK = [(1, "M2", 1, 30, 1, "lqsB", None), (2, "M2", 40, 70, 1, "lqsB", None)]
# B is mirrored within 10 to 500, since its lqsA lies on the reverse strand.
B_MIRRORED = [(1, "M2", 410, 500, 1, "lqsB", None), (2, "M1", 310, 400, 1, "lqsA", "red"), (4, "M2", 10, 110, -1, "lqsB", None)]

EXPECTED = {
    "orphan_hits": ("genome protein has_protein_file", [("B", "s_77", True), ("E", "e_1", False)]),
    "unlisted_model_hits": ("query_name n_hits n_genomes", [("M3", 1, 1)]),
    "ambiguous_protein_names": ("protein n_genomes", [("s_1", 2), ("s_2", 2)]),
    "below_cutoff_hits": ("genome n_below n_hits", [("A", 1, 4)]),
    "model_hit_counts": ("query_name n_hits n_genomes max_full_score labelled",
                         [("M1", 5, 3, 60.0, True), ("M2", 5, 3, 36.0, True), ("M3", 1, 1, 99.0, False)]),
    "genome_hit_summary": ("genome n_orfs n_hits n_annotated n_kept n_kept_scaffolds",
                           [("A", 5, 4, 3, 2, 1), ("B", 3, 4, 3, 3, 1), ("D", 1, 0, 0, 0, 0), ("E", 0, 1, 0, 0, 0), ("F", 2, 2, 2, 2, 1)]),
    "cluster_gene_content": ("genome gene_name n_rows n_proteins",
                             [("A", "lqsA", 1, 1), ("A", "lqsB", 1, 1), ("B", "lqsA", 1, 1), ("B", "lqsB", 2, 2), ("F", "lqsB", 2, 2)]),
    "calibrate_cutoffs": ("query_name n_supported n_isolated cutoff separation tc_seq",  # the lqsB copies of F have no other gene beside them
                          [("M1", 2, 1, 50.0, 0.5, 40.0), ("M2", 3, 2, 25.0, 0.0, 30.0)]),
    "genomes_lacking_anchor": ("genome n_rows", [("F", 2)]),
    "gene_order_patterns": ("pattern n_scaffolds n_genomes", [("lqsA>lqsB", 1, 1), ("lqsB>lqsA>lqsB", 1, 1), ("lqsB>lqsB", 1, 1)]),
    "cooccurring_gene_pairs": ("gene_a gene_b n_clusters n_genomes", [("lqsA", "lqsB", 2, 2)]),
    "threshold_sweep": ("t n_rows n_scaffolds n_genomes",  # the lone lqsA of A lies seven genes from the next hit
                        [(0, 0, 0, 0), (1, 6, 3, 3)] + [(t, 7, 3, 3) for t in range(2, 7)] + [(t, 8, 3, 3) for t in range(7, 21)]),
    "locate_hits": ("genome protein start_bp end_bp strand query_name",
                    [("A", "s_1", 1, 90, 1, "M1"), ("A", "s_2", 100, 190, -1, "M2"), ("A", "s_3", 200, 290, 1, "M3"),
                     ("A", "s_9", 900, 990, 1, "M1"), ("B", "s_1", 10, 100, -1, "M2"), ("B", "s_2", 110, 200, -1, "M1"),
                     ("B", "s_4", 400, 500, 1, "M2"), ("F", "f_1", 1, 30, 1, "M2"), ("F", "f_2", 40, 70, 1, "M2")]),
    "gene_tracks": ("genome scaffold features", [("A", "s", A_TRACK), ("B", "s", B_TRACK), ("F", "f", F_TRACK)]),
    "cluster_figure_data": ("genome panels invert span_start span_length features",
                            [("A", 1, False, 1, 190, A_TRACK), ("B", 1, True, 10, 491, B_MIRRORED), ("F", 1, False, 1, 70, F_TRACK)]),
    "genomic_order": ("position genome protein upstream_dist downstream_dist",
                      [(1, "A", "s_1", 3, 1), (2, "A", "s_2", 1, 7), (3, "B", "s_1", 3, 1), (4, "B", "s_2", 1, 2), (5, "B", "s_4", 2, 3),
                       (6, "F", "f_1", 3, 1), (7, "F", "f_2", 1, 3)]),
    "legacy_summary": ("genome protein color upstream_dist downstream_dist",
                       [("A", "s_1", "red", 3.0, 1.0), ("A", "s_2", "3", 1.0, 7.0), ("A", "s_9", "red", 7.0, 3.0),
                        ("B", "s_1", "3", 3.0, 1.0), ("B", "s_2", "red", 1.0, 2.0), ("B", "s_4", "3", 2.0, 3.0),
                        ("F", "f_1", "3", 3.0, 1.0), ("F", "f_2", "3", 1.0, 3.0)]),
    "trusted_hits": ("genome protein tc_seq", [("A", "s_1", 40.0), ("A", "s_9", 40.0), ("B", "s_1", 30.0), ("B", "s_2", 40.0),
                                               ("B", "s_4", 30.0), ("B", "s_77", 40.0), ("E", "e_1", 40.0), ("F", "f_1", 30.0), ("F", "f_2", 30.0)]),
    "register_inputs": ("genome path n_paths", [(g, f"/in/1/{g}_genomic.fna", 2 if g == "A" else 1) for g in "ABCD"]),
    "duplicate_genome_ids": ("genome n_paths paths", [("A", 2, ["/in/1/A_genomic.fna", "/in/2/A_genomic.fna"])]),
    "pending_gene_calls": ("genome path", [("C", "/in/1/C_genomic.fna")]),
    "pending_searches": ("genome protein_path", [("D", "/calls/D_genomic.faa")]),
    "incomplete_hit_files": ("genome n_lines last_line", [("B", 6, "#")]),
    "malformed_orf_headers": ("path header", []),
    "scaffold_edge_clusters": ("genome first_protein_id last_protein_id at_start at_end",
                               [("A", 1, 2, True, False), ("B", 1, 4, True, True), ("F", 1, 2, True, True)]),
    "genome_scaffold_counts": ("genome n_scaffolds", [("A", 1), ("B", 1), ("F", 1)]),
    "cluster_protein_sequences": ("gene_name genome protein sequence",
                                  [("lqsA", "A", "s_1", "MKA*"), ("lqsA", "B", "s_2", "MKV*"), ("lqsB", "A", "s_2", "MKV*"),
                                   ("lqsB", "B", "s_1", "MKV*"), ("lqsB", "B", "s_4", "MKV*"), ("lqsB", "F", "f_1", "MKV*"), ("lqsB", "F", "f_2", "MKV*")]),
}


def plain(value):
    """Rows within rows as tuples."""
    if isinstance(value, tuple):
        return tuple(map(plain, value))
    return [plain(x) for x in value] if isinstance(value, list) else value


@pytest.mark.parametrize("job", EXPECTED)
def test_report_of_the_worked_genomes(spark, tables, job):
    columns, rows = EXPECTED[job]
    found = getattr(jobs, job)(spark, tables).select(*columns.split())
    assert sorted(plain(tuple(r)) for r in found.collect()) == sorted(rows)


def test_one_annotation_file_for_each_genome(spark, tables, tmp_path):
    jobs.export_gff3(spark, tables, str(tmp_path / "out"))
    files = {path.parent.name: path.read_text().splitlines() for path in (tmp_path / "out").glob("*/*.txt")}
    assert sorted(files) == ["genome=A", "genome=B", "genome=F"]
    assert files["genome=A"] == ["##gff-version 3", "s\t.\tgene_group\t1\t190\t.\t.\t.\tID=s:1",
                                 "s\t.\tgene\t1\t90\t.\t+\t.\tID=s_1;Parent=s:1;Name=lqsA",
                                 "s\t.\tgene\t100\t190\t.\t-\t.\tID=s_2;Parent=s:1;Name=lqsB"]


def test_names_in_annotation_files_are_coded(spark):
    row = spark.createDataFrame([("a b+c%3A;=\t,é~/.:^*$@!_?|-Z9",)], "name string")
    assert row.select(gff3.escape(row.name)).first()[0] == "a%20b+c%253A%3B%3D%09%2C%C3%A9%7E%2F.:^*$@!_?|-Z9"


def test_weak_hits_beside_clusters_are_regained(spark):
    cutoffs = spark.createDataFrame([("M1", 40.0), ("M2", 30.0), ("M3", 10.0), ("M4", None)], "query_name string, tc_seq double")
    hits = [(5, "M1", "lqsA", 50.0), (6, "M2", "lqsB", 30.0),  # the cluster
            (4, "M1", "lqsA", 39.0), (8, "M3", "lqsC", 9.0), (8, "M3", "lqsC", 9.0),
            (10, "M1", "lqsA", 9.0),  # only beside a regained hit
            (6, "M3", "lqsC", 9.0),  # on a gene of the cluster
            (7, "M4", "lqsD", 9.0), (30, "M2", "lqsB", 99.0), (31, "M1", "lqsA", 1.0)]
    rows = spark.createDataFrame([("g", "s", n, f"s_{n}", 1, 9, 1, model, gene, 0.0, score, 0.0, score, None)
                                  for n, model, gene, score in hits], schemas.ANNOTATED)
    found = regain_weak_hits(rows, cutoffs).select("protein_id", "core_dist", "new_gene").collect()
    assert sorted(map(tuple, found)) == [(4, 1, False), (8, 2, True), (8, 2, True)]


def test_searches_run_together_find_what_each_finds_alone(spark, tables, tmp_path):
    labels = spark.createDataFrame([("both", "M1", "lqsA", "red"), ("both", "M2", "lqsB", None), ("one", "M1", "x", None),
                                    ("none", "M9", "y", None)], "search string, query_name string, gene_name string, color string")
    a = Analysis(spark, tables)
    found = searches.run_searches(a, labels, {"both": 2}, str(tmp_path / "out"))
    rows = lambda df: sorted(map(repr, (tuple(r) for r in df.collect())))
    assert rows(found.where("search = 'both'").drop("search")) == rows(a.summary(2))
    alone = [(r.genome, r.protein, r.upstream_dist, r.downstream_dist) for r in found.where("search = 'one'").collect()]
    assert sorted(alone, key=str) == [("A", "s_1", None, 8), ("A", "s_9", 8, None), ("B", "s_2", None, None)]
    assert rows(read_summary(spark, str(tmp_path / "out/summaries/search=both"))) == rows(a.summary(2))
    assert read_orf_table(spark, str(tmp_path / "out/orfs")).count() == 11


def test_malformed_headers_are_reported(spark):
    good, bad = "c_1 # 1 # 9 # -1 # x", ["c_2 # 1 # 9", "c_3 # a # 9 # 1", "c_4 # 1 # 9 # 2", "c # 1 # 9 # 1", "c_5 # 1.5 # 9 # 1"]
    lines = lines_df(spark, {"/p/g.faa": "".join(f">{header}\nMK\n" for header in [good, *bad])})
    assert sorted(r.header for r in malformed_orf_headers(header_records(lines)).collect()) == sorted(bad)
