"""Profile-HMM libraries: one catalogue row per model with its length and cutoffs.

A model record runs from a line starting ``HMMER3`` to the line ``//``; its
header has tagged lines (``NAME``, ``ACC``, ``LENG``, ``TC`` ...).  ``TC`` holds
the trusted cutoffs: the sequence score and the domain score, then ';'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.functions.paths import file_name
from genehood.functions.text import strip_ws
from genehood.operators.ordered import carry_forward_max
from genehood.sources.tsv import file_path_column


def model_catalogue(hmm_lines: DataFrame) -> DataFrame:
    """``library, query_name, accession, length, tc_seq, tc_dom`` per model record.

    A missing tag gives NULL; a model shipped in two libraries gives two rows.
    Lines after a record's ``//`` and before the next ``HMMER3`` are ignored.
    """
    text = hmm_lines.select("path", "line_no", strip_ws(F.col("line")).alias("text"))
    starts = F.when(F.col("text").startswith("HMMER3"), F.col("line_no"))
    tagged = carry_forward_max(text, ["path"], "line_no", starts, "record_no")
    tagged = tagged.filter(F.col("record_no").isNotNull()).withColumns({
        "tag": F.regexp_extract("text", r"^(\S+)", 1),
        "value": strip_ws(F.regexp_replace("text", r"^\S+", "")),
    })

    per_record = tagged.groupBy("path", "record_no").agg(
        F.min(F.when(F.col("text") == "//", F.col("line_no"))).alias("_end"),
        *[F.min(F.when(F.col("tag") == tag, F.struct("line_no", "value"))).alias(tag)
          for tag in ("NAME", "ACC", "LENG", "TC")],
    )

    def before_end(tag: str):
        c = F.col(tag)
        return F.when(F.col("_end").isNull() | (c["line_no"] < F.col("_end")), c["value"])

    tc = F.split(F.regexp_replace(before_end("TC"), ";\\s*$", ""), r"\s+")
    return per_record.select(
        F.regexp_replace(file_name(F.col("path")), r"\.hmm$", "").alias("library"),
        before_end("NAME").alias("query_name"),
        before_end("ACC").alias("accession"),
        before_end("LENG").try_cast("int").alias("length"),
        F.get(tc, 0).try_cast("double").alias("tc_seq"),
        F.get(tc, 1).try_cast("double").alias("tc_dom"),
    )


def model_cutoffs(catalogue: DataFrame) -> DataFrame:
    """One trusted sequence cutoff per model name (``query_name, tc_seq``).

    A model shipped in several libraries has identical lines in each, so any
    of its rows gives the cutoff; the largest is taken for determinism.
    """
    return catalogue.groupBy("query_name").agg(F.max("tc_seq").alias("tc_seq"))


def read_model_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Catalogue rows of raw profile-library files, one per model record.

    Files are split at ``\n//`` so each row is one model and a large library
    is read by many tasks.  Returns the columns of :func:`model_catalogue`.
    """
    raw = spark.read.option("lineSep", "\n//").text(paths).select(file_path_column().alias("path"), "value")
    model = F.regexp_extract("value", r"(?s)(HMMER3.*)$", 1)

    def tag(name: str):
        value = F.regexp_extract(model, rf"(?m)^{name}[ \t]+([^\r\n]*?)\s*$", 1)
        return F.when(value != "", value)

    tc = F.split(F.regexp_replace(tag("TC"), ";\\s*$", ""), r"\s+")
    return (raw.filter(model != "")
               .select(F.regexp_replace(file_name(F.regexp_replace("path", "^file:", "")), r"\.hmm$", "")
                       .alias("library"),
                       tag("NAME").alias("query_name"), tag("ACC").alias("accession"),
                       tag("LENG").try_cast("int").alias("length"),
                       F.get(tc, 0).try_cast("double").alias("tc_seq"),
                       F.get(tc, 1).try_cast("double").alias("tc_dom")))
