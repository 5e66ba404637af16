"""Runnable jobs over a folder of corpus tables (``documents.parquet`` and others)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import copied_passages, decontamination, licences, minhash_dedup, mixing, repeated_spans, token_files, toxicity, url_filter, vector_dedup
from seatwise.session import new_run_dir

#: Sites and sections that are known to be wanted or not.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]

#: How often a document of the smallest source may be repeated for one of the largest.
MAX_REPEATS = 2.0


def tokenizer_path(tokenizer: str | None = None) -> str:
    """``tokenizer``, or the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in ten-word runs of a benchmark item, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of a group to keep."""
    return minhash_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, with a fifth of the ids held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    weights = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    found = toxicity.score(docs, weights).select("doc.doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order and number of times in which documents go into a mix with raised shares of small sources."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    texts = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, mixing.plan(texts, max_repeats=MAX_REPEATS)).select("doc.doc_id", "doc.source", "epoch", "position", "weight")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns each document's place and checksum, read from them."""
    folder = new_run_dir(spark, "document_tokens")
    token_files.write_tokens(_table(spark, data_dir, "documents"), folder, tokenizer_path(tokenizer))
    return token_files.read_index(spark, folder)


def licence_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and expressions in every document, and how much they restrict its use."""
    return licences.find_licences(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc.doc_id", *licences.FOUND.names)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding and its number of links."""
    return vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow or block by their URLs."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What of every document is left without the passages of 200 bytes or more that stand elsewhere too."""
    found = repeated_spans.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))


def without_copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What of every document is left without the passages of 50 words or more that a document with a smaller id has too."""
    found = copied_passages.remove_copies(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("rest").cast("binary"), 256).alias("kept_sha256"))
