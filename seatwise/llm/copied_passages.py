"""Removes passages that a document shares with an earlier one, to the word.

A word goes if a window of ``size`` words that covers it also stands in a document
with a smaller id. Suffix automata find such windows: one is built over a shard of
reference passages, and documents run through it word by word, which gives for each
word the longest match that ends there. So that no document has to run through all
shards, the references are chosen first:

1. Each window has an anchor: of the short word runs in it, the one with the smallest
   hash. Equal windows have equal anchors, and neighbouring windows mostly share theirs,
   so that a text becomes runs of windows with one anchor. Runs whose anchor stands in
   one document only are done.
2. Of runs that are equal as a whole, the one in the first document is the reference of
   all others. Where these references differ, their windows are compared by their hashes,
   and again the first document is the reference. This takes time in proportion to the
   text, however many documents share a passage.
3. The reference passages are cut into shards, and the passages that may be copies of
   them follow. Shards with many copies are sent to several tasks, each with a part of
   the copies. Only what the automaton finds there, word by word, is removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.tables import key_groups, left_join, likely, numbers, stored
from seatwise.llm.words import NOT_SPACE, Words, chunks, find_words, mix, run_hashes

#: Words of reference passages in one automaton, about.
SHARD_WORDS = 100_000
#: Windows that run through one copy of an automaton, about.
TASK_WORDS = 1_000_000

_SEED = np.uint64(0x89ABCDEF01234567)


def _words(batch: pa.RecordBatch) -> Words:
    return find_words(batch.column("text"), NOT_SPACE, lower=False)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` neighbours, the place of the smallest (by the upper half of its bits; the first of equal ones)."""
    low = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _runs(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: id, first window, number of windows, hashes of the anchor and of all words."""
    gram = max(1, size // 3)
    for batch in chunks(batches, "text"):
        words = _words(batch)
        at, window = words.windows(size)
        if not len(at):
            continue
        # Grams may cross texts; windows don't, so none of these is ever an anchor.
        grams = run_hashes(words.hashes, np.zeros(len(words.hashes), np.int8), gram)[1]
        place = smallest(grams, size - gram + 1)[at]
        text = words.text[at]
        first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]))))
        count = np.diff(np.append(first, len(at)))
        whole = mix(window[first] + mix(window[first + count - 1] + count.astype(np.uint64)))
        ids = batch.column("id").take(pa.array(text[first]))
        start = at[first] - words.first[text[first]]
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(start, pa.int64()), pa.array(count, pa.int32()), pa.array(grams[place[first]].view(np.int64)), pa.array(whole.view(np.int64))],
            ["id", "start", "count", "anchor", "whole"],
        )


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``start`` on, one range after another."""
    return np.arange(int(count.sum())) + np.repeat(start - (np.cumsum(count) - count), count)


def _windows(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Two hashes of each window in the given runs."""
    for batch in chunks(batches, "text"):
        words = _words(batch)
        hashes = [np.zeros(len(words.hashes), np.uint64) for _ in range(2)]
        for full, single in zip(hashes, (words.hashes, mix(words.hashes ^ _SEED))):
            at, window = run_hashes(single, words.text, size)
            full[at] = window
        runs = pc.list_flatten(batch.column("runs"))
        owner = pc.list_parent_indices(batch.column("runs")).to_numpy()
        start, count = (numbers(runs.field(c)).astype(np.int64) for c in ("start", "count"))
        at, owner = _spread(start, count), np.repeat(owner, count)
        place = at + words.first[owner]
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), pa.array(at), *(pa.array(h[place].view(np.int64)) for h in hashes)], ["id", "start", "a", "b"])


def _merged(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges' union, in order."""
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.concatenate(([True], start[1:] > stop[:-1])))
    return start[new], np.append(stop[new[1:] - 1], stop[-1])


def _passages(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The words of the wanted passages; overlapping ones that go to one shard are joined."""
    for batch in chunks(batches, "text"):
        words = _words(batch)
        rows = []
        for i, wanted in enumerate(batch.column("wanted")):
            shard, copied, start, stop = (numbers(wanted.values.field(c)).astype(np.int64) for c in ("shard", "copied", "start", "stop"))
            kind = 2 * shard + copied
            for k in np.unique(kind):
                for a, b in zip(*_merged(start[kind == k], stop[kind == k] + size - 1)):
                    rows.append((i, int(k) // 2, bool(k % 2), int(a), words.joined(int(words.first[i] + a), int(b - a))))
        owner, *columns = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(owner)), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.bool_(), pa.int64(), pa.binary())))], ["id", "shard", "copied", "start", "words"]
        )


class SuffixAutomaton:
    """All word runs of some passages, each with the smallest id of a document that it stands in."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.lowest = [-1], [0], [0]

    def _state(self, length: int, link: int, following: dict[int, int], lowest: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.lowest.append(lowest)
        return len(self.next) - 1

    def _with_length(self, state: int, word: int, length: int) -> int:
        """The state that ``word`` leads to from ``state``, split off if it also holds longer runs."""
        target = self.next[state][word]
        if self.length[target] == length:
            return target
        split = self._state(length, self.link[target], dict(self.next[target]), self.lowest[target])
        self.link[target] = split
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def add(self, passage: list[int], doc: int) -> None:
        last = 0
        for n, word in enumerate(passage, 1):
            if word in self.next[last]:
                last = self._with_length(last, word, n)
                self.lowest[last] = min(self.lowest[last], doc)
                continue
            new, at = self._state(n, 0, {}, doc), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._with_length(at, word, self.length[at] + 1)
            last = new

    def finish(self) -> None:
        """Shorter runs stand wherever the longer ones that end with them do."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            if up:
                self.lowest[up] = min(self.lowest[up], self.lowest[state])

    def matches(self, passage: list[int], size: int, doc: int) -> list[int]:
        """Ends (exclusive) of all windows of ``size`` words that also stand in a document before ``doc``."""
        following, link, length, lowest = self.next, self.link, self.length, self.lowest
        state = matched = 0
        found = []
        for end, word in enumerate(passage, 1):
            target = following[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = following[state].get(word)
            if target is None:
                continue
            state, matched = target, matched + 1
            if matched >= size:
                while length[link[state]] >= size:
                    state = link[state]
                    matched = length[state]
                if lowest[state] < doc:
                    found.append(end)
        return found


def _copied(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Spans of words that stand in an earlier document, for each shard with its references and copies."""
    for group in key_groups(batches, ("shard", "part")):
        split = pc.split_pattern(group.column("words").cast(pa.string()), " ")
        codes = pc.list_flatten(split).dictionary_encode().indices.to_numpy()
        cuts = np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))
        ids, copied = numbers(group.column("id")).tolist(), group.column("copied").to_pylist()
        automaton = SuffixAutomaton()
        for i in range(group.num_rows):
            if not copied[i]:
                automaton.add(codes[cuts[i] : cuts[i + 1]].tolist(), ids[i])
        automaton.finish()
        found = []
        for i in range(group.num_rows):
            if copied[i] and (ends := automaton.matches(codes[cuts[i] : cuts[i + 1]].tolist(), size, ids[i])):
                stop = np.array(ends) + group.column("start")[i].as_py()
                found += [(ids[i], int(a), int(b)) for a, b in zip(*_merged(stop - size, stop))]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["id", "start", "stop"])


def possible_copies(texts: DataFrame, size: int) -> DataFrame:
    """Runs of windows (id, start, count) with the document before it (source, place) where their like stands, by their hashes."""
    runs = stored(texts.mapInArrow(lambda x: _runs(x, size), "id long, start long, count int, anchor long, whole long"), "window_runs")
    again = runs.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor")
    again = stored(again, "shared_anchors")
    runs = stored(likely(runs, again, "anchor").join(again, "anchor"), "shared_runs")
    kinds = stored(runs.groupBy("anchor", "whole").agg(F.min(F.struct("id", "start")).alias("first")), "run_kinds")
    placed = runs.join(kinds, ["anchor", "whole"])
    copies = placed.where("id > first.id").select("id", "start", "count", F.col("first.id").alias("source"), F.col("first.start").alias("place"))

    several = kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    unlike = placed.where("id = first.id").join(several, "anchor").groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    unlike = stored(unlike, "unlike_runs")
    windows = likely(texts, unlike, "id").join(unlike, "id").mapInArrow(lambda x: _windows(x, size), "id long, start long, a long, b long")
    windows = stored(windows, "unlike_windows")
    firsts = windows.groupBy("a", "b").agg(F.min(F.struct("id", "start")).alias("first"), F.max("id").alias("high")).where("first.id < high").drop("high")
    single = windows.join(firsts, ["a", "b"]).where("id > first.id").select("id", "start", F.lit(1).alias("count"), F.col("first.id").alias("source"), F.col("first.start").alias("place"))
    return stored(copies.unionByName(single), "possible_copies")


def copied_spans(texts: DataFrame, size: int) -> DataFrame:
    """Spans (id, start, stop) of words to remove; they may overlap. ``texts`` has the columns id and text."""
    copies = possible_copies(texts, size)
    sources = stored(copies.select("source", "place", "count").distinct(), "reference_runs")
    shards = max(1, math.ceil((sources.agg(F.sum("count")).first()[0] or 0) / SHARD_WORDS))
    shard = F.pmod(F.xxhash64("source"), F.lit(shards)).alias("shard")
    references = sources.select(F.col("source").alias("id"), shard, F.lit(0).alias("copied"), F.col("place").alias("start"), (F.col("place") + F.col("count")).alias("stop"))
    wanted = references.unionByName(copies.select("id", shard, F.lit(1).alias("copied"), "start", (F.col("start") + F.col("count")).alias("stop")))
    wanted = stored(wanted.groupBy("id").agg(F.collect_list(F.struct("shard", "copied", "start", "stop")).alias("wanted")), "wanted_passages")
    passages = likely(texts, wanted, "id").join(wanted, "id").mapInArrow(lambda x: _passages(x, size), "id long, shard long, copied boolean, start long, words binary")

    parts = copies.groupBy(shard).agg(F.ceil(F.sum("count") / TASK_WORDS).cast("int").alias("parts"))
    part = F.when(F.col("copied"), F.array(F.pmod(F.xxhash64("id"), "parts").cast("int"))).otherwise(F.expr("sequence(0, parts - 1)"))
    dealt = passages.join(parts, "shard").withColumn("part", F.explode(part)).drop("parts")
    return dealt.repartition("shard", "part").sortWithinPartitions("shard", "part").mapInArrow(lambda x: _copied(x, size), "id long, start long, stop long")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        words = _words(batch)
        spans, rest = [], []
        for i, found in enumerate(batch.column("found")):
            a, n = int(words.first[i]), int(words.first[i + 1] - words.first[i])
            start, stop = _merged(*(numbers(found.values.field(c)) for c in ("start", "stop"))) if found.is_valid else ([], [])
            spans.append([{"start": int(x), "stop": int(y)} for x, y in zip(start, stop)])
            edges = [0, *(int(e) for span in zip(start, stop) for e in span), n]
            rest.append(b" ".join(words.joined(a + x, y - x) for x, y in zip(edges[::2], edges[1::2]) if x < y))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(words.first), pa.int64()), pa.array(spans, kind), pa.array(rest, pa.binary()).cast(pa.string())], ["id", "n_words", "spans", "rest"]
        )


def remove_copies(docs: DataFrame, size: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Removes each word in a window of ``size`` words that also stands in a document with a smaller id.

    Words are what stands between ASCII white space, unchanged. Windows don't cross
    documents, and all are judged on the texts as given. Null and empty texts have no
    words. Ids are integers; rows that repeat an id are one document here: they take
    nothing from each other, and each loses what any of them loses by its place.
    Columns: the id, n_words, spans (start and stop of each removed run of words) and
    rest (the remaining words, with single spaces). Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = stored(copied_spans(texts, size).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("found")), "copied_spans")
    schema = "id long, n_words long, spans array<struct<start: long, stop: long>>, rest string"
    return left_join(texts, found, "id").mapInArrow(_cut, schema).withColumnRenamed("id", id_column)
