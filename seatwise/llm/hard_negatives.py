"""Hard negatives for contrastive training: vectors that score close to an anchor's positives but have another label.

The search prunes by lengths and coordinates (Teflioudi, Gemulla and Mykytiuk,
"LEMP: Fast Retrieval of Large Entries in a Matrix Product", SIGMOD 2015):

1. Vectors are sorted by length and cut into buckets. A bucket whose longest vector
   can't reach the wanted score with an anchor is left out.
2. A bucket holds every coordinate's values in order. From the wanted score follows
   which values a vector may have in the anchor's largest coordinates; the vectors
   that lie in all these ranges are the candidates.
3. Candidates are scored exactly. The best scores so far raise the wanted score for
   the buckets that follow.

Anchors go to all tasks in blocks of ``ANCHOR_BYTES``; the other vectors stay where they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.tables import numbers, stored

#: Steps per unit to which components are rounded down, so that scores are integers and the same everywhere.
SCALE = 256
#: Vectors in a bucket.
BUCKET = 2048
#: Coordinates of an anchor that candidates are chosen by.
FOCUS = 3
#: Bytes of anchors that are sent to all tasks at once.
ANCHOR_BYTES = 32_000_000
#: Rounded components are cut off here, so that no score overflows.
LARGEST = 2.0**24

FOUND = "anchor long, high long, id long, score long"


def _rounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as rounded components in bytes; those with null or non-finite components are left out."""
    for batch in batches:
        kept, sizes, lengths, data = [], [], [], []
        for i, x in enumerate(batch.column("vector")):
            v = np.array(x.values.to_numpy(zero_copy_only=False), np.float64)
            if np.isfinite(v).all():
                v = np.clip(np.floor(v * SCALE), -LARGEST, LARGEST)
                kept.append(i)
                sizes.append(len(v))
                lengths.append(float(np.sqrt(v @ v)))
                data.append(v.tobytes())
        rows = batch.select(["id", "label", "anchor"]).take(pa.array(kept, pa.int64()))
        columns = [*rows.columns, pa.array(sizes, pa.int32()), pa.array(lengths, pa.float64()), pa.array(data, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "label", "anchor", "size", "length", "vector"])


@dataclass
class Wanted:
    """Searches: for each the anchor, the scores that count and whether the label must be the anchor's."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    count: int


class Bucket:
    """Vectors of one size and similar length, with every coordinate's values in order."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids = numbers(rows.column("id"))
        self.labels = numbers(rows.column("label"))
        self.vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float64).reshape(rows.num_rows, -1)
        lengths = numbers(rows.column("length"))
        self.longest = lengths.max()
        self.units = self.vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.values = np.take_along_axis(self.units, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, length: float, score: float) -> np.ndarray:
        """Rows that may reach ``score`` (at least) with the anchor."""
        if score <= 0:
            return np.arange(len(self.ids))
        most = length * self.longest
        if score > most * (1 + 1e-9):
            return np.zeros(0, np.int64)
        unit = anchor / length
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        own, reach = np.arccos(np.clip(unit[focus], -1, 1)), math.acos(min(1.0, score / most))
        low = np.cos(np.minimum(own + reach, np.pi)) - 1e-7
        high = np.cos(np.maximum(own - reach, 0)) + 1e-7
        ranges = [np.searchsorted(self.values[:, f], (a, b)) for f, a, b in zip(focus, low, high)]
        best = min(range(len(focus)), key=lambda k: ranges[k][1] - ranges[k][0])
        found = self.order[slice(*ranges[best]), focus[best]]
        for k, f in enumerate(focus):
            if k != best:
                x = self.units[found, f]
                found = found[(x >= low[k]) & (x <= high[k])]
        return found


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Bucket]:
    for batch in batches:
        size = numbers(batch.column("size"))
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1), len(size)]
        for a, b in zip(cuts, cuts[1:]):
            for at in range(a, b, BUCKET):
                yield Bucket(batch.slice(at, min(BUCKET, b - at)))


def _best(batches: Iterable[pa.RecordBatch], sent: Broadcast) -> Iterator[pa.RecordBatch]:
    """The best rows of one task for each search."""
    wanted: Wanted = sent.value
    lengths = [math.sqrt(v @ v) for v in wanted.vectors]
    ids = [np.zeros(0, np.int64)] * len(lengths)
    scores = [np.zeros(0, np.int64)] * len(lengths)
    for bucket in _buckets(batches):
        for k, anchor in enumerate(wanted.vectors):
            if len(anchor) != bucket.vectors.shape[1]:
                continue
            low = wanted.low[k] if len(ids[k]) < wanted.count else max(wanted.low[k], scores[k][-1])
            found = bucket.candidates(anchor, lengths[k], float(low))
            found = found[((bucket.labels[found] == wanted.labels[k]) == wanted.same_label) & (bucket.ids[found] != wanted.ids[k])]
            score = (bucket.vectors[found] @ anchor).astype(np.int64)
            fits = (score >= low) & (score <= wanted.high[k])
            if fits.any():
                every, score = np.concatenate((ids[k], bucket.ids[found[fits]])), np.concatenate((scores[k], score[fits]))
                order = np.lexsort((every, -score))[: wanted.count]
                ids[k], scores[k] = every[order], score[order]
    owner = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
    if len(owner):
        columns = [wanted.ids[owner], wanted.high[owner], np.concatenate(ids), np.concatenate(scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "high", "id", "score"])


def _search(vectors: DataFrame, wanted: Wanted) -> DataFrame:
    """The best rows for each search, with their rank from 1."""
    sent = vectors.sparkSession.sparkContext.broadcast(wanted)
    found = vectors.select("id", "label", "size", "length", "vector").mapInArrow(lambda x: _best(x, sent), FOUND)
    order = Window.partitionBy("anchor", "high").orderBy(F.desc("score"), "id")
    found = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.count), "best_scores")
    sent.unpersist()
    return found


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For the rows where ``anchor`` holds, the best positives, and for each the best rows of another label near its score.

    A score is the inner product of two vectors in steps of 1/256, rounded down.
    Positives are the best other rows of the anchor's label. Negatives have another
    label and between ``percent`` hundredths of the positive's score and all of it.
    Equal scores are ordered by the smaller id. Columns: anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.

    Ids and labels are integers. Rows with a null id or label, or whose vector is
    null or has null or non-finite components, take no part. Of rows that repeat an
    id, one counts (an anchor first, then the smallest label and vector). Vectors of
    different sizes aren't compared. Components beyond 65,536 count as that much.
    Other columns are ignored.
    """
    given = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector_column).cast("array<double>").alias("vector"),
    )
    valid = given.dropna().mapInArrow(_rounded, "id long, label long, anchor boolean, size int, length double, vector binary")
    one = valid.groupBy("id").agg(F.min(F.struct(~F.col("anchor"), "label", "vector", "size", "length")).alias("row"))
    one = one.select("id", "row.label", (~F.col("row.col1")).alias("anchor"), "row.size", "row.length", "row.vector")
    order = ["size", F.desc("length"), "id"]
    sorted_ = stored(one.repartitionByRange(*order).sortWithinPartitions(*order), "vectors_by_length")

    anchors = sorted_.where("anchor").select("id", "label", "vector")
    blocks = math.ceil((anchors.agg(F.sum(F.length("vector") + 16)).first()[0] or 0) / ANCHOR_BYTES)
    found = []
    for block in range(max(1, blocks)):
        part = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == block).orderBy("id").toArrow()
        ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
        data = [np.frombuffer(x, np.float64) for x in part.column("vector").to_pylist()]
        limit = np.full(len(ids), 1 << 62)
        close = _search(sorted_, Wanted(ids, labels, data, -limit, limit, True, positives)).select("anchor", "id", "score")

        levels = close.select("anchor", "score").distinct().toArrow()  # at most ``positives`` for each anchor of the block
        of, high = np.searchsorted(ids, levels.column("anchor").to_numpy()), levels.column("score").to_numpy()
        wanted = Wanted(ids[of], labels[of], [data[i] for i in of], -(-percent * high // 100), high, False, negatives)
        near = _search(sorted_, wanted).select("anchor", F.col("high").alias("score"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        found.append(close.join(near, ["anchor", "score"]))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score")
