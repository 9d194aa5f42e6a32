"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, the last
one the pieces of the sequences.  ``tables_dir`` also holds ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.llm.boilerplate import drop_boilerplate_lines
from genehood.llm.decontamination import drop_contaminated
from genehood.llm.files import remove_folder
from genehood.llm.labelled import labelled_sample
from genehood.llm.packing import pack_pieces, tokenize_documents
from genehood.llm.quality import fit_discriminant, score_quality
from genehood.llm.queries import table, tokenizer_path
from genehood.llm.similarity import drop_near_duplicates
from genehood.session import fresh_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_discriminant(labelled_sample(docs, table(spark, tables_dir, "labels"), "quality"), "quality")
    return score_quality(docs, model, score_col="quality_score").where("quality_score >= 0.3").drop("quality_score")


def drop_site_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that a source's documents share."""
    return drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences; the pieces hold their token ids."""
    return pack_pieces(tokenize_documents(docs, tokenizer_path()))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_site_lines),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs, before = table(spark, tables_dir, "documents"), None
    for _, stage in STAGES:
        folder = fresh_dir(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            remove_folder(before)
        before = folder
    return docs
