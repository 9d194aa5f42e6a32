"""Column names and schemas of the tables the library reads and produces."""

from __future__ import annotations

from pyspark.sql import types as T

# Line tables: one row per line of a text file.
LINES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# The 19 columns of a profile-search hit table, in file order, as the cleaned
# tab-separated hit files name them.
HIT_FILE_COLUMNS = [
    "target_name", "target_accession", "query_name", "query_accession",
    "full_E-value", "full_score", "full_bias",
    "dom_E-value", "dom_score", "dom_bias",
    "exp", "reg", "clu", "ov", "env", "dom", "rep", "inc",
    "description",
]

# The same columns as the library names them (no hyphens, no reserved words).
HIT_COLUMNS = [
    "target_name", "target_accession", "query_name", "query_accession",
    "full_evalue", "full_score", "full_bias",
    "dom_evalue", "dom_score", "dom_bias",
    "exp", "reg", "clu", "ov", "env", "dom", "rep", "inc",
    "description",
]

HIT_TYPES = (
    [T.StringType()] * 4
    + [T.DoubleType()] * 7
    + [T.IntegerType()] * 7
    + [T.StringType()]
)

HITS = T.StructType(
    [T.StructField("genome", T.StringType())]
    + [T.StructField(n, t) for n, t in zip(HIT_COLUMNS, HIT_TYPES)]
)

ORFS = T.StructType([
    T.StructField("genome", T.StringType()),
    T.StructField("protein", T.StringType()),
    T.StructField("start_bp", T.LongType()),
    T.StructField("end_bp", T.LongType()),
    T.StructField("strand", T.IntegerType()),
])

# ORF tables on disk use the gene caller's header names.
ORF_FILE_COLUMNS = ["genome", "protein", "start", "end", "strand"]

PROTEINS = T.StructType([
    T.StructField("genome", T.StringType()),
    T.StructField("protein", T.StringType()),
    T.StructField("sequence", T.StringType()),
])

LABELS = T.StructType([
    T.StructField("query_name", T.StringType()),
    T.StructField("gene_name", T.StringType()),
    T.StructField("color", T.StringType()),
])

MODELS = T.StructType([
    T.StructField("library", T.StringType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("accession", T.StringType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("tc_seq", T.DoubleType()),
    T.StructField("tc_dom", T.DoubleType()),
])

# Hits with their gene's coordinates and their model's label, in export order.
ANNOTATED_COLUMNS = [
    "genome", "scaffold", "protein_id", "protein", "start_bp", "end_bp", "strand",
    "query_name", "gene_name", "full_evalue", "full_score", "dom_evalue", "dom_score",
    "color",
]

ANNOTATED = T.StructType([
    T.StructField("genome", T.StringType()),
    T.StructField("scaffold", T.StringType()),
    T.StructField("protein_id", T.LongType()),
    T.StructField("protein", T.StringType()),
    T.StructField("start_bp", T.LongType()),
    T.StructField("end_bp", T.LongType()),
    T.StructField("strand", T.IntegerType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("gene_name", T.StringType()),
    T.StructField("full_evalue", T.DoubleType()),
    T.StructField("full_score", T.DoubleType()),
    T.StructField("dom_evalue", T.DoubleType()),
    T.StructField("dom_score", T.DoubleType()),
    T.StructField("color", T.StringType()),
])

SUMMARY_COLUMNS = ANNOTATED_COLUMNS + ["upstream_dist", "downstream_dist"]

SUMMARY = T.StructType(
    ANNOTATED.fields
    + [T.StructField("upstream_dist", T.LongType()),
       T.StructField("downstream_dist", T.LongType())]
)

# Column names of the exported distance summary, as earlier runs wrote them.
SUMMARY_FILE_NAMES = {
    "start_bp": "start",
    "end_bp": "end",
    "full_evalue": "full_E-value",
    "dom_evalue": "dom_E-value",
}

# The fields of one drawn gene in a scaffold's track.
FEATURE = T.StructType([
    T.StructField("protein_id", T.LongType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("start_bp", T.LongType()),
    T.StructField("end_bp", T.LongType()),
    T.StructField("strand", T.IntegerType()),
    T.StructField("gene_name", T.StringType()),
    T.StructField("color", T.StringType()),
])
FEATURE_FIELDS = [f.name for f in FEATURE.fields]

# Rows of a scaffold are ordered by gene ordinal, then model, then gene label.
ROW_ORDER = ["protein_id", "query_name", "gene_name"]
