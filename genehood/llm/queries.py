"""Corpus jobs: each reads whole tables of a folder and applies one operator to them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.llm import captures
from genehood.llm.boilerplate import drop_boilerplate_lines
from genehood.llm.clustering import cluster_vectors
from genehood.llm.decontamination import benchmark_overlaps
from genehood.llm.files import remove_folder
from genehood.llm.labelled import labelled_sample
from genehood.llm.licenses import license_report
from genehood.llm.neighbours import build_index, search
from genehood.llm.packing import pack_pieces, tokenize_documents, with_checksums
from genehood.llm.quality import fit_discriminant, score_quality
from genehood.llm.resampling import resample
from genehood.llm.secrets import FORMS, find_secrets
from genehood.llm.sharding import shuffle_into_shards
from genehood.llm.similarity import similar_documents
from genehood.llm.toxicity import fit_toxicity, score_toxicity
from genehood.session import fresh_dir, materialize


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out(folds: int, fold: int) -> Column:
    """Documents kept from learning, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices, tags and expressions of every document."""
    return license_report(table(spark, tables_dir, "documents"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents linked by 85 % of their four-word shingles."""
    return similar_documents(table(spark, tables_dir, "documents"), percent=85, words=4)


def rate_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", _held_out(3, 1))
    labels = table(spark, tables_dir, "labels")
    model = fit_toxicity(labelled_sample(docs.where("not held_out"), labels, "toxic"), "toxic")
    return _predicted(score_toxicity(docs, model), 0.7)


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", _held_out(5, 0))
    labels = table(spark, tables_dir, "labels")
    model = fit_discriminant(labelled_sample(docs.where("not held_out"), labels, "quality"), "quality")
    return _predicted(score_quality(docs, model), 0.3)


def _predicted(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, index them, and read every page back through the index."""
    pages = table(spark, tables_dir, "pages")
    folder = fresh_dir(spark, "captures")
    places = captures.write_archives(pages, f"{folder}/archives")
    index = captures.build_index(places, f"{folder}/index")
    found = captures.find_captures(captures.url_keys(pages), index)
    records = materialize(captures.read_captures(found).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))
    remove_folder(folder)
    return records


def clean_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that their site repeats, and how many each lost."""
    return drop_boilerplate_lines(table(spark, tables_dir, "documents"), dropped_col="dropped_lines").select(
        "doc_id", "source", "text", "dropped_lines")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, over all embeddings."""
    vectors = table(spark, tables_dir, "embeddings")
    return search(build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 4,096, with a checksum of each placed piece."""
    return with_checksums(pack_pieces(tokenize_documents(table(spark, tables_dir, "documents"), tokenizer_path())))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards of equal row counts, and size and digest what each slot holds."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(table(spark, tables_dir, "documents"), 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the benchmark's texts likelier than others."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=25)


def locate_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: how many of each known form, and where all of them lie."""
    found = find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of = lambda *kinds: F.filter("secrets", lambda x: x["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in FORMS],
        F.sha2(listed(of(*FORMS)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in 40 clusters."""
    return cluster_vectors(table(spark, tables_dir, "embeddings"))
