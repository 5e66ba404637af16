"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that the one before has kept and returns a table
with the same columns; the last returns the index of the token files. Run all
of them with ``run(spark, data_dir)``, where ``data_dir`` holds the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm import mixing, token_files, toxicity
from seatwise.llm.decontamination import decontaminate
from seatwise.llm.jobs import MAX_REPEATS, tokenizer_path
from seatwise.llm.minhash_dedup import near_duplicates
from seatwise.llm.tables import stored, without, without_repeats
from seatwise.llm.words import column_place
from seatwise.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, by a model learned from the labelled ones.

    Where the model knows nothing, as without any label, the chance is exactly a half and the document stays.
    """
    weights = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, weights).where("score <= 0.5").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    An id may stand on several rows: of equal texts one stays, and different texts are judged each on its own.
    """
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # the columns' own names may be those of the steps below
    doc_id, text = (plain.columns[column_place(docs.columns, name)] for name in ("doc_id", "text"))
    rows = without_repeats(plain, [doc_id, text]).withColumn("row", F.xxhash64(doc_id, text))
    groups = near_duplicates(rows, "row", text).select("row", "component_id")
    members = stored(groups.join(rows.select("row", F.col(doc_id).alias("doc_id")), "row"), "near_duplicates")
    kept = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    dropped = stored(members.join(kept, "row", "left_anti").select("row"), "dropped_documents")
    return without(rows, dropped, "row").drop("row").toDF(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that share ten words in a row with a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), whole_documents=True)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small sources, so that large ones don't drown them; every document stays."""
    return mixing.mix(docs, mixing.plan(docs, max_repeats=MAX_REPEATS)).select("doc.*")


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token files, in an order that mixes the sources, and returns their index."""
    folder = new_run_dir(spark, "corpus_tokens")
    token_files.write_tokens(docs, folder, tokenizer_path(), shuffled=True)
    return token_files.read_index(spark, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{stage.__name__}")
    return docs
