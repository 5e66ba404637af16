"""Finds passages of benchmark items in training documents and takes them out.

The benchmark's word windows become a set of hashes that every task holds. A
task hashes the windows of its documents in the same way, looks them up, and
compares the words of each hit, so a chance collision never counts. Documents
aren't shuffled.

A benchmark is small beside a corpus, but nothing says how small: one pass takes
at most ``WINDOWS_PER_PASS`` windows to the tasks, and a larger benchmark takes
several passes over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.llm.tables import stored
from seatwise.llm.words import chunks, column_place, find_words, with_texts

#: Windows that are broadcast at once (about 100 bytes each).
WINDOWS_PER_PASS = 500_000
FOUND = "n_words long, n_hit long, runs array<long>, items array<string>, rest string"


@dataclass
class WindowSet:
    """Windows by their number of words."""

    hashes: dict[int, np.ndarray]  # sorted
    marks: dict[int, np.ndarray]  # by the first bits of a hash: does any window have them?
    items: dict[tuple[int, bytes], list[str | None]]  # by size and words


def _windows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        words = find_words(batch.column("text"))
        ids = batch.column("item").to_pylist()
        out = []
        for i, item in enumerate(ids):
            a, b = int(words.first[i]), int(words.first[i + 1])
            n = min(size, b - a)
            out += [(item, n, words.joined(k, n)) for k in range(a, b - n + 1) if n]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.string()), pa.array([r[1] for r in out], pa.int32()), pa.array([r[2] for r in out], pa.binary())], ["item", "size", "words"])


def _window_set(rows: list) -> WindowSet:
    items: dict[tuple[int, bytes], list[str | None]] = defaultdict(list)
    for r in rows:
        items[r["size"], bytes(r["words"])].append(r["item"])
    hashes, marks = {}, {}
    for size in {n for n, _ in items}:
        words = find_words(pa.array([w for n, w in items if n == size], pa.binary()))
        hashes[size] = np.unique(words.windows(size)[1])
        marks[size] = np.zeros(1 << 20, bool)
        marks[size][(hashes[size] >> np.uint64(44)).astype(np.int64)] = True
    return WindowSet(hashes, marks, dict(items))


def _scan(batches: Iterable[pa.RecordBatch], broadcast, place_of_text: int) -> Iterator[pa.RecordBatch]:
    """Adds the passages of one window set to those that earlier passes have found."""
    known: WindowSet = broadcast.value
    for batch in chunks(with_texts(batches, place_of_text), "text"):
        texts = batch.column("text")
        words = find_words(texts)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        items: dict[int, set] = defaultdict(set)
        for i, (runs, names) in enumerate(zip(batch.column("runs").to_pylist(), batch.column("items").to_pylist())):
            if runs:
                np.add.at(change, words.first[i] + np.array(runs), [1, -1] * (len(runs) // 2))
                items[i].update(names)
        for size, hashes in known.hashes.items():
            at, found = words.windows(size)
            likely = np.flatnonzero(known.marks[size][(found >> np.uint64(44)).astype(np.int64)])
            place = np.minimum(np.searchsorted(hashes, found[likely]), len(hashes) - 1)
            for k in at[likely[hashes[place] == found[likely]]].tolist():
                if owners := known.items.get((size, words.joined(k, size))):
                    change[k] += 1
                    change[k + size] -= 1
                    items[int(words.text[k])].update(x for x in owners if x is not None)
        hit = np.cumsum(change)[:-1] > 0
        begins, ends = hit.copy(), hit.copy()
        if len(hit):
            same = words.text[1:] == words.text[:-1]  # a run ends with its text
            begins[1:] &= ~(hit[:-1] & same)
            ends[:-1] &= ~(hit[1:] & same)
        runs = np.stack([np.flatnonzero(begins), np.flatnonzero(ends) + 1], axis=1)
        owner = words.text[runs[:, 0]]
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        rest: list[bytes | None] = [None] * batch.num_rows
        for i in np.unique(owner).tolist():
            text = texts[i].as_py().encode()
            edges = [0]
            for a, b in runs[cuts[i] : cuts[i + 1]]:
                edges += [words.starts[a] - words.offsets[i], words.ends[b - 1] - words.offsets[i]]
            edges.append(len(text))
            rest[i] = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        places = (runs - words.first[owner][:, None]).reshape(-1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc"),
                pa.array(np.diff(words.first), pa.int64()),
                pa.array(np.bincount(words.text[hit], minlength=batch.num_rows), pa.int64()),
                pa.ListArray.from_arrays(pa.array(2 * cuts, pa.int32()), pa.array(places, pa.int64())),
                pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string())),
                pa.array([x if x is None else x.decode() for x in rest], pa.string()),
            ],
            ["doc", "n_words", "n_hit", "runs", "items", "rest"],
        )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, text_column: str = "text", item_column: str = "item_id", windows_per_pass: int = WINDOWS_PER_PASS
) -> DataFrame:
    """Finds all runs of ``size`` words that a document shares with an item of ``benchmark``.

    Words are runs of letters, digits and characters outside ASCII, A-Z as a-z;
    an item of fewer words, but not none, is looked for as a whole. A null or
    empty text has no words, and a null item id is found but not named.

    Returns a row for each document: doc (its columns as they were), n_words,
    n_hit (words in shared runs), runs (first word and one past the last, in
    turn), items (distinct ids as strings, sorted) and rest (the text without
    the shared runs; null where there are none).
    """
    spark = docs.sparkSession
    passages = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    windows = stored(passages.mapInArrow(lambda x: _windows(x, size), "item string, size int, words binary"), "benchmark_windows")
    passes = max(1, -(-windows.count() // windows_per_pass))
    found = docs.select(F.struct("*").alias("doc"))
    found = found.withColumns({"runs": F.expr("cast(array() as array<bigint>)"), "items": F.expr("cast(array() as array<string>)")})
    schema = T.StructType([*found.select("doc").schema.fields, *T.StructType.fromDDL(FOUND).fields])
    at = column_place(docs.columns, text_column)
    for k in range(passes):
        if k:
            found = stored(found, "found_passages")
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == k).collect()
        known = spark.sparkContext.broadcast(_window_set(part))
        found = found.mapInArrow(lambda x, known=known: _scan(x, known, at), schema)
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, size: int = 10) -> DataFrame:
    """The documents without benchmark passages, with the columns of ``docs``.

    Cuts the passages out of the texts, or with ``whole_documents`` drops every
    document that has one. Documents without a passage stay as they are.
    """
    found = find_passages(docs, benchmark, size)
    if whole_documents:
        return found.where("n_hit = 0").select("doc.*")
    return found.select("doc.*", F.col("rest").alias("_rest")).withColumn("text", F.coalesce("_rest", "text")).drop("_rest")
