"""Token ids of a corpus as flat binary files that a training loader maps into memory.

A folder holds shards. Of each shard there are three flat little-endian files:

* ``<shard>.ids``: the token ids of its documents one after another, each
  document closed by the end id, as unsigned integers of 16 or 32 bits;
* ``<shard>.offsets``: for each document, where it begins in the shard, and one
  more entry for the end, as 64-bit integers;
* ``<shard>.docs``: the documents' ids, as 64-bit integers (the smallest one
  stands for null).

The table ``shards`` lists them in the order of the documents, each with the
number of tokens in all shards before it. Files that a failed task left behind
aren't in the table.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.pretokens import Encoder
from seatwise.llm.words import chunks

NULL_ID = np.iinfo(np.int64).min
#: Tokens that a reader handles at once.
READ_TOKENS = 4_000_000


def _write(batches: Iterable[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    encoder = Encoder(tokenizer)
    store, root = fs.FileSystem.from_uri(folder)
    name = uuid.uuid4().hex
    sizes, docs = [np.zeros(1, np.int64)], []
    with store.open_output_stream(f"{root}/{name}.ids") as out:
        for batch in chunks(batches, "text"):
            pieces = encoder.encode(batch.column("text"))
            offsets = pieces.token_offsets()
            out.write(np.insert(pieces.ids, offsets[1:], end_id).astype(encoder.dtype).tobytes())
            sizes.append(np.diff(offsets) + 1)
            docs.append(pc.fill_null(batch.column("id"), int(NULL_ID)).to_numpy())
    if not docs:
        store.delete_file(f"{root}/{name}.ids")
        return
    offsets = np.cumsum(np.concatenate(sizes))
    for kind, values in (("offsets", offsets), ("docs", np.concatenate(docs))):
        with store.open_output_stream(f"{root}/{name}.{kind}") as out:
            out.write(values.astype("<i8").tobytes())
    row = {"place": TaskContext.get().partitionId(), "shard": name, "bytes_per_id": encoder.dtype.itemsize, "n_docs": len(offsets) - 1, "n_tokens": int(offsets[-1])}
    yield pa.RecordBatch.from_pylist([row], pa.schema([("place", pa.int32()), ("shard", pa.string()), ("bytes_per_id", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_column: str = "doc_id", shuffled: bool = False) -> DataFrame:
    """Encodes all texts into ``folder``, a new folder that all tasks can write to; returns the table of shards.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library,
    on every machine. Documents go in ascending order of their ids (null first,
    rows that repeat an id by their texts); a null or empty text has the end id only.
    With ``shuffled`` they go in a random order instead, so that every stretch holds all
    sources by their shares and the copies of a document are far apart.
    """
    spark = docs.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    order = ["id", "text"]
    if shuffled:
        texts, order = texts.withColumn("turn", F.xxhash64("id", F.monotonically_increasing_id())), ["turn"]
    ordered = texts.repartitionByRange(order[0]).sortWithinPartitions(*order).select("id", "text")
    ordered.mapInArrow(lambda x: _write(x, folder, tokenizer, end_id), "place int, shard string, bytes_per_id int, n_docs long, n_tokens long").write.parquet(f"{folder}/written")
    before = F.expr("coalesce(sum(n_tokens) over (order by place rows between unbounded preceding and 1 preceding), 0)")
    spark.read.parquet(f"{folder}/written").withColumn("first_token", before).write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


class TokenShard:
    """Documents of one shard; on a local or mounted folder the files are mapped, not read."""

    def __init__(self, folder: str, shard: str, bytes_per_id: int):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.ids, offsets, docs = (self._open(f"{self.root}/{shard}.{kind}") for kind in ("ids", "offsets", "docs"))
        self.offsets, self.docs = (np.frombuffer(f.read_buffer(), "<i8") for f in (offsets, docs))
        self.dtype = np.dtype(f"<u{bytes_per_id}")

    def _open(self, path: str) -> pa.NativeFile:
        return pa.memory_map(path) if isinstance(self.store, fs.LocalFileSystem) else self.store.open_input_file(path)

    def __len__(self) -> int:
        return len(self.docs)

    def tokens(self, first: int, last: int) -> np.ndarray:
        """The ids of documents ``first`` up to, but without, ``last``."""
        a, b = (int(self.offsets[k]) * self.dtype.itemsize for k in (first, last))
        self.ids.seek(a)
        return np.frombuffer(self.ids.read_buffer(b - a), self.dtype)


def _summaries(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for row in (r for b in batches for r in b.to_pylist()):
        shard = TokenShard(folder, row["shard"], row["bytes_per_id"])
        part = (shard.offsets[:-1] - shard.offsets[0]) // READ_TOKENS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(shard)]
        for a, b in zip(cuts, cuts[1:]):
            ids, offsets = shard.tokens(a, b).astype("<u4"), shard.offsets[a : b + 1] - shard.offsets[a]
            sums = [zlib.crc32(ids[x:y]) for x, y in zip(offsets, offsets[1:])]
            docs = shard.docs[a:b]
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, mask=docs == NULL_ID), pa.array(row["first_token"] + shard.offsets[a:b]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                ["id", "start", "n_tokens", "ids_crc32"],
            )


def read_index(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """One row for each document in the files: id, start (tokens before it), n_tokens (with the end id) and ids_crc32.

    The checksum is of the document's ids as little-endian 32-bit integers.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    dealt = shards.repartition(max(1, shards.count()), "shard")
    return dealt.mapInArrow(lambda x: _summaries(x, folder), "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)
