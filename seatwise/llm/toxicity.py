"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip-grams.

A text's features are its distinct words, pairs of neighbours and pairs with one
word between them, hashed into 2^20 places. Logistic regression learns their
weights by FTRL-proximal steps (McMahan et al., "Ad Click Prediction: a View from
the Trenches", KDD 2013): every weight has its own learning rate, and the L1 term
leaves most of them at zero, so the model that goes to the tasks is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.tables import likely, numbers, stored
from seatwise.llm.words import chunks, column_place, find_words, mix, with_texts

PLACES = 1 << 20
_SHIFT = np.uint64(64 - 20)

#: Labelled rows that the model learns from at most; more are thinned out by a hash of the id.
TRAINING_ROWS = 20_000

ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 0.1
EPOCHS = 6


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text as (text, place) arrays, sorted; only places that ``wanted`` marks, if given."""
    words = find_words(texts)
    h, text = words.hashes, words.text
    kinds = [(h, text)]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        kinds.append((mix(h[:-gap] * np.uint64(2 * gap + 1) + (h[gap:] >> np.uint64(1)))[same], text[gap:][same]))
    found = []
    for hashes, owner in kinds:
        place = (hashes >> _SHIFT).astype(np.int64)
        if wanted is not None:
            keep = wanted[place]
            place, owner = place[keep], owner[keep]
        found.append(owner * PLACES + place)
    both = np.unique(np.concatenate(found))
    return both // PLACES, both % PLACES


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        owner, place = features(batch.column("text"))
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        places = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(place, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("label"), places], ["order", "label", "places"])


def fit(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights after some passes over the rows; the last one is the intercept, which is in every row."""
    z, n = np.zeros(PLACES + 1), np.zeros(PLACES + 1)

    def weights(i: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[i]) * L1 - z[i]
        return np.where(np.abs(z[i]) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for row, label in zip(rows, labels):
            i = np.append(row, PLACES)
            w = weights(i)
            gradient = _chance(w.sum()) - label
            step = (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / ALPHA
            z[i] += gradient - step * w
            n[i] += gradient**2
    return weights(slice(None))


def _chance(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, labels = [], []
    for batch in batches:
        offsets, values = batch.column("places").offsets.to_numpy(), batch.column("places").values.to_numpy()
        rows += [values[a:b].copy() for a, b in zip(offsets, offsets[1:])]
        labels.append(numbers(batch.column("label")))
    if rows:
        w = fit(rows, np.concatenate(labels))
        place = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(w[place])], ["place", "weight"])


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "toxic", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Learns from labelled documents; returns the weights that aren't zero (place, weight).

    ``labels`` has the id and a label of 0 or 1; rows with a null in either
    aren't used. Of more than ``max_rows`` labels about so many are used, chosen
    by a hash of the id. Without any label there are no weights.
    """
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.withColumn("order", F.xxhash64("id", F.lit("training rows"))).where(F.pmod("order", F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    rows = likely(texts, known, "id").join(known, "id").select("order", "label", "text").mapInArrow(_features, "order long, label int, places array<int>")
    return stored(rows.repartition(1).sortWithinPartitions("order").mapInArrow(_fitted, "place long, weight double"), "toxicity_weights")


def _scored(batches: Iterable[pa.RecordBatch], broadcast, place_of_text: int) -> Iterator[pa.RecordBatch]:
    place, weight = broadcast.value
    table = np.zeros(PLACES + 1)
    table[place] = weight
    wanted = table[:PLACES] != 0
    for batch in chunks(with_texts(batches, place_of_text), "text"):
        owner, found = features(batch.column("text"), wanted)
        total = np.bincount(owner, table[found], batch.num_rows) + table[PLACES]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(_chance(total))], ["doc", "score"])


def score(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The chance that each text is toxic: doc (the row as it was) and score, 0 to 1.

    A null or empty text gets the score of a text without known features.
    """
    rows = weights.toPandas()  # 2^20 + 1 at most
    model = docs.sparkSession.sparkContext.broadcast((rows["place"].to_numpy(), rows["weight"].to_numpy()))
    given = docs.select(F.struct("*").alias("doc"))
    at = column_place(docs.columns, "text")
    return given.mapInArrow(lambda x: _scored(x, model, at), given.select("doc").schema.add("score", "double"))
