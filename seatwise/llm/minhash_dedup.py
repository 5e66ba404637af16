"""Near-duplicate documents by the overlap of their word shingles.

1. *Sketch.* Each text becomes its set of hashed shingles, and the set a sketch
   of ``COORDINATES`` minima by fast similarity sketching (Dahlgaard, Knudsen and
   Thorup, "Fast Similarity Sketching", FOCS 2017): in round i every shingle
   falls into one coordinate with value i + fraction, and after as many rounds
   as there are coordinates, round i fills coordinate i by force. Long texts
   fill all coordinates in one or two rounds instead of one pass for each.
2. *Classes.* Documents with the same set form one class; only its smallest id
   goes on, so thousands of copies cost as much as one.
3. *Banding.* Classes that agree on a whole band of the sketch fall into one
   cluster. Links are stars around a bucket's smallest id, never all pairs.
4. *Verification.* Inside a cluster the full sets are compared, block against
   block, so a huge cluster is shared out over many tasks of bounded size. The
   blocks return one link for each document that they join to a smaller one.

With 40 bands of 5 coordinates, two sets of similarity 0.75 meet with
probability 0.99998.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.links import star
from seatwise.llm.tables import key_groups, likely, numbers, stored
from seatwise.llm.words import NOT_SPACE, chunks, find_words, mix, run_hashes
from seatwise.operators.graph import connected_components

BANDS = 40
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
#: Members of a cluster that are compared with each other at once.
BLOCK = 1000
#: Shingles that are counted at once within a block.
COLUMNS = 4096

_FRACTION = np.uint64(40)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin (one more entry for the end).

    A text of fewer than ``size`` words, but not none, has one shingle: all its words.
    """
    words = find_words(texts, NOT_SPACE)
    at, hashes = words.windows(size)
    cuts = np.searchsorted(at, words.first)
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < size))
    single = {}
    for n in np.unique(np.diff(words.first)[short]):
        first, whole = run_hashes(words.hashes, words.text, int(n))
        for i in short[np.diff(words.first)[short] == n]:
            single[i] = whole[np.searchsorted(first, words.first[i])][None]
    sets = []
    for i in range(len(texts)):
        s = np.sort(single.get(i, hashes[cuts[i] : cuts[i + 1]]))
        if len(s) > 1:
            s = s[np.concatenate(([True], s[1:] != s[:-1]))]
        sets.append(s)
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), offsets


def sketches(items: np.ndarray, offsets: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` values for each set; two sets agree on a coordinate as often as they are similar."""
    n = len(offsets) - 1
    out = np.full((n, size), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    empty = np.iinfo(np.uint64).max
    for i in range(2 * size):
        if not len(items):
            break
        h = mix(items + np.uint64((i + 1) * 0xD1342543DE82EF95 & 0xFFFFFFFFFFFFFFFF))
        place = (h >> _FRACTION) % np.uint64(size) if i < size else np.full(len(h), i - size, np.uint64)
        value = (np.uint64(i) << _FRACTION) | (h & np.uint64((1 << 40) - 1))
        np.minimum.at(out.reshape(-1), owner * size + place.astype(np.int64), value)
        open_ = (out == empty).any(axis=1)[owner]
        items, owner = items[open_], owner[open_]
    return out


def _sketched(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        items, offsets = shingle_sets(batch.column("text"), size)
        count = np.diff(offsets)
        sketch = sketches(items, offsets)
        bands = np.zeros((len(count), BANDS), np.uint64)
        for k in range(BAND_ROWS):
            bands = mix(bands * np.uint64(31) + sketch[:, k::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
        total = [np.concatenate(([0], np.cumsum(mix(items ^ np.uint64(seed)), dtype=np.uint64))).astype(np.uint64) for seed in (0x1234567, 0x89ABCDEF01)]
        keys = [t[offsets[1:]] - t[offsets[:-1]] for t in total]
        lists = pa.ListArray.from_arrays(np.arange(0, len(count) * BANDS + 1, BANDS, dtype=np.int32), bands.reshape(-1).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(count), *(pa.array(k.view(np.int64)) for k in keys), lists], ["id", "n_shingles", "key_a", "key_b", "bands"]
        )


def _sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        items, offsets = shingle_sets(batch.column("text"), size)
        data = [items[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), batch.column("blocks"), pa.array(data, pa.binary())], ["id", "cluster", "blocks", "items"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many items each two of the sets share."""
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    new = np.concatenate(([True], every[1:] != every[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # an item of one set alone adds nothing
    owner, column = owner[shared], column[shared]
    out = np.zeros((len(sets), len(sets)), np.float32)
    if len(column):
        column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1])))
        for a in range(0, int(column[-1]) + 1, COLUMNS):
            lo, hi = np.searchsorted(column, (a, a + COLUMNS))
            table = np.zeros((len(sets), COLUMNS), np.float32)
            table[owner[lo:hi], column[lo:hi] - a] = 1
            out += table @ table.T
    return out.astype(np.int64)


def _verified(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for group in key_groups(batches, ("cluster", "i", "j")):
        ids = numbers(group.column("id"))
        if len(ids) < 2:
            continue
        sets = [np.frombuffer(x, np.uint64) for x in group.column("items").to_pylist()]
        size = np.array([len(s) for s in sets])
        both = overlaps(sets)
        a, b = np.nonzero(np.triu(100 * both >= percent * (size[:, None] + size[None, :] - both), 1))
        a, b = star(len(ids), a, b)
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["src", "dst"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 75) -> DataFrame:
    """Groups documents whose shingle sets have at least ``percent`` hundredths of their union in common.

    Words are what stands between white space, A-Z as a-z. Ids are integers and
    should be unique. Null and empty texts have no shingle and link with
    nothing; of rows that repeat an id, all get the group of their own text.
    Columns: the id, n_shingles, component_id (smallest id reachable over
    links, itself included) and kept (the row is its group's smallest id).
    Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketched = stored(texts.mapInArrow(lambda x: _sketched(x, shingle), "id long, n_shingles long, key_a long, key_b long, bands array<long>"), "sketches")
    filled = sketched.where("n_shingles > 0")
    classes = filled.groupBy("key_a", "key_b").agg(F.min("id").alias("class_id"), F.min_by("bands", "id").alias("bands"))
    classes = stored(classes, "shingle_classes")

    buckets = classes.select("class_id", F.explode("bands").alias("bucket"))
    lowest = buckets.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high").drop("high")
    stars = buckets.join(lowest, "bucket").where("class_id > low").select(F.col("class_id").alias("src"), F.col("low").alias("dst"))
    clusters = stored(connected_components(spark, stars).select(F.col("node").alias("id"), F.col("component").alias("cluster")), "shingle_clusters")

    size = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(size, "cluster")
    sets = likely(texts, clusters, "id").join(members, "id").mapInArrow(lambda x: _sets(x, shingle), "id long, cluster long, blocks int, items binary")
    dealt = sets.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "items")
    links = dealt.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j").mapInArrow(lambda x: _verified(x, percent), "src long, dst long")
    groups = connected_components(spark, links).select(F.col("node").alias("class_id"), "component")

    named = classes.drop("bands").join(groups, "class_id", "left").select("key_a", "key_b", F.coalesce("component", "class_id").alias("component_id"))
    found = sketched.drop("bands").join(named, ["key_a", "key_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
