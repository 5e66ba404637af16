"""Removes passages that stand in the corpus more than once, to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else. Suffix arrays find such strings, but they need all places that may be equal
in one shard. So the corpus is cut down and dealt out first:

1. Every string of ``length`` bytes has an anchor: of the short strings in it, the
   first with the smallest hash. Equal strings have equal anchors, and neighbouring
   strings mostly share theirs, so a text becomes runs of strings with one anchor.
2. Runs whose anchor occurs once are done: nothing in them is repeated. Runs that
   are equal as a whole are repeated as a whole, and one of them stands for all.
3. The text of what remains, mostly where copies begin and end, goes to shards by
   anchor. Each shard builds its suffix array by Larsson-Sadakane refinement. The
   last step compares exactly ``length`` bytes, so suffixes of one rank are the
   repeated strings.
4. An anchor with too many runs for one shard, as in a notice that many texts have, is
   cut down first. Neighbouring strings share a core, a few bytes shorter than they are;
   where it occurs once, so do they. The hashes of the other strings tell which of them
   occur again, and the runs shrink to these parts. Most of them are then equal as a whole. If still too many
   differ, the hashes also tell in which part each string stands first. That part and
   those with strings of it form a shard, in which one side's strings are looked up
   among the other's sorted ones. So the work grows with the number of runs, not with
   that of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.tables import FILTER_WORDS, key_groups, left_join, likely, numbers, stored
from seatwise.llm.words import chunks, mix, utf8

#: Bytes of the short strings among which an anchor is chosen.
GRAM = 64
#: Runs that go to one shard.
SHARD_RUNS = 500
#: Bytes that a suffix array is built over at once.
SHARD_BYTES = 500_000
#: Neighbouring strings that share a core.
CORE_STRINGS = 16
TEXT_BYTES = 1_000_000

_ODD = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers


def anchored_runs(buf: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text, first string, number of strings, anchor and hash of the run's bytes."""
    size = np.maximum(np.diff(offsets) - length + 1, 0)
    at = np.arange(int(size.sum())) + np.repeat(offsets[:-1] - (np.cumsum(size) - size), size)
    text = np.repeat(np.arange(len(size)), size)
    if not len(at):
        return at, at, at, at, at
    power, inverse = _power_tables(len(buf) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * power[: len(buf)])))
    gram = mix((total[GRAM:] - total[:-GRAM]) * inverse[: len(buf) - GRAM + 1])
    # The smallest of half the hash wins, the leftmost of equal ones; its place stands in the low bits.
    low = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    width, reach = length - GRAM + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[: len(low) - (width - reach)], low[width - reach :])
    place = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]))))
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    whole = mix((total[start + count + length - 1] - total[start]) * inverse[start] + count.astype(np.uint64))
    return text[first], start - offsets[text[first]], count, gram[place[first]].view(np.int64), whole.view(np.int64)


def _runs(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text", TEXT_BYTES):
        text, start, count, anchor, whole = anchored_runs(*utf8(batch.column("text")), length)
        columns = [pa.array(start, pa.int64()), pa.array(count, pa.int32()), pa.array(anchor, pa.int64()), pa.array(whole, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(text, pa.int64())), *columns], ["id", "start", "count", "anchor", "whole"])


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``length`` bytes; suffixes that agree in them have one rank.

    Starts from eight bytes a suffix and doubles the compared length with each
    step, in which only suffixes that still share their rank are sorted again.
    """
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : n + k]
    order = np.argsort(key)
    rank = np.empty(n, np.int64)
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    done = 8
    while done < length:
        step = min(done, length - done)
        head = rank[order]
        tied = np.zeros(n, bool)
        tied[1:] = head[1:] == head[:-1]
        tied[:-1] |= tied[1:]
        place = np.flatnonzero(tied)
        if not len(place):
            break
        rest = order[place]
        beyond = np.where(rest + step < n, rank[np.minimum(rest + step, n - 1)] + 1, 0)
        both = rank[rest] * (n + 1) + beyond
        sort = np.argsort(both)
        order[place] = rest[sort]
        new = np.concatenate(([True], both[sort][1:] != both[sort][:-1]))
        rank[rest[sort]] = np.maximum.accumulate(np.where(new, place, 0))
        done += step
    return rank


def _sizes(pieces: list[bytes]) -> np.ndarray:
    return np.array([len(p) for p in pieces])


def _strings(size: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the whole strings of ``length`` bytes begin in joined pieces of these sizes, and whose they are."""
    count = size - length + 1
    heads = np.cumsum(size) - size
    return np.arange(int(count.sum())) + np.repeat(heads - (np.cumsum(count) - count), count), np.repeat(np.arange(len(size)), count)


def repeated(pieces: list[bytes], length: int) -> np.ndarray:
    """Marks which strings of ``length`` bytes in the pieces, one after another, occur again among them."""
    at, _ = _strings(_sizes(pieces), length)
    rank = suffix_ranks(np.frombuffer(b"".join(pieces), np.uint8), length)[at]
    return np.bincount(rank)[rank] > 1


def shared(left: list[bytes], right: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks which strings of either side occur on the other."""
    sides = []
    for pieces in (left, right):
        at, _ = _strings(_sizes(pieces), length)
        text = np.frombuffer(b"".join(pieces), np.uint8)
        rank = suffix_ranks(text, length)[at]
        _, sample, which = np.unique(rank, return_index=True, return_inverse=True)
        strings = np.lib.stride_tricks.sliding_window_view(text, length)[at[sample]]
        sides.append((np.ascontiguousarray(strings).view(f"S{length}").reshape(-1), which))
    (a, of_a), (b, of_b) = sides
    place = np.minimum(np.searchsorted(a, b), len(a) - 1)
    hit = a[place] == b
    in_a = np.zeros(len(a), bool)
    in_a[place[hit]] = True
    return in_a[of_a], hit[of_b]


def _spans(group: pa.RecordBatch, mark: np.ndarray, owner: np.ndarray, length: int) -> pa.RecordBatch:
    """Byte spans that the marked strings of a group's pieces cover."""
    new = np.concatenate(([True], owner[1:] != owner[:-1]))
    inner = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
    begins = mark & (new | ~np.roll(mark, 1))
    ends = mark & (np.roll(new, -1) | ~np.roll(mark, -1))
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    start = numbers(group.column("start"))[owner[first]]
    ids = group.column("id").take(pa.array(owner[first]))
    return pa.RecordBatch.from_arrays([ids, pa.array(start + inner[first], pa.int64()), pa.array(start + inner[last] + length, pa.int64())], ["id", "start", "stop"])


def _inside(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Packs shards of few bytes together: strings of different anchors are never equal."""

    def packed(groups: list[pa.RecordBatch]) -> pa.RecordBatch:
        group = pa.Table.from_batches(groups).combine_chunks().to_batches()[0]
        pieces = group.column("piece").to_pylist()
        return _spans(group, repeated(pieces, length), _strings(_sizes(pieces), length)[1], length)

    held, size = [], 0
    for group in key_groups(batches, ("anchor",)):
        if group.num_rows > 1:
            held.append(group)
            size += group.nbytes
        if size > SHARD_BYTES:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def _hashed(pieces: pa.Array, length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Two hashes of each string of ``length`` bytes in the pieces, after the number of its piece."""
    buf, offsets = utf8(pieces)
    at, owner = _strings(np.diff(offsets), length)
    power, inverse = _power_tables(len(buf) + 1)
    hashes = []
    for values in (buf.astype(np.uint64) + np.uint64(1), mix(buf.astype(np.uint64) + np.uint64(_ODD))):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * power[: len(buf)])))
        hashes.append(mix((total[at + length] - total[at]) * inverse[at]))
    return owner, hashes


def _string_hashes(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "piece"):
        owner, hashes = _hashed(batch.column("piece"), length)
        names = ["id", "start"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(owner)) for c in names), *(pa.array(h.view(np.int64)) for h in hashes)], [*names, "a", "b"])


def core_hashes(pieces: pa.Array, anchors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the core of each string of ``length`` bytes in the pieces begins, and its hash.

    Cores begin at fixed distances from the anchor, so equal strings have equal cores.
    """
    buf, offsets = utf8(pieces)
    at, owner = _strings(np.diff(offsets), length)
    power, inverse = _power_tables(len(buf) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * power[: len(buf)])))
    gram = mix((total[GRAM:] - total[:-GRAM]) * inverse[: len(buf) - GRAM + 1]).view(np.int64)
    places = np.flatnonzero(gram == np.repeat(anchors, np.diff(offsets))[: len(gram)])
    anchor = places[np.searchsorted(places, offsets[:-1])]
    core = at + (anchor[owner] - at) % CORE_STRINGS
    return core, mix((total[core + length - CORE_STRINGS + 1] - total[core]) * inverse[core])


def _core_counts(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """How often cores occur in a batch, by their hashes."""
    for batch in chunks(batches, "piece"):
        core, hashes = core_hashes(batch.column("piece"), numbers(batch.column("anchor")), length)
        found, n = np.unique(hashes[np.flatnonzero(np.diff(core, prepend=-1))], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["a", "n"])


def _repeated_hashes(counts: DataFrame):
    """Sends all tasks a filter of ``FILTER_WORDS`` words that marks the hashes ``a`` with a total ``n`` above one."""
    again = counts.groupBy(*(c for c in counts.columns if c != "n")).agg(F.sum("n").alias("n")).where("n > 1")
    place, bit = F.expr(f"pmod(shiftright(a, 6), {FILTER_WORDS})"), "shiftleft(1L, cast(a & 63 as int))"
    marks = again.groupBy(place.alias("place")).agg(F.expr(f"bit_or({bit})").alias("bits")).toArrow()
    table = np.zeros(FILTER_WORDS, np.uint64)
    table[marks.column("place").to_numpy()] = marks.column("bits").to_numpy().view(np.uint64)
    return counts.sparkSession.sparkContext.broadcast(table)


def _in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word = table[np.mod(hashes.view(np.int64) >> 6, FILTER_WORDS)]
    return (word >> (hashes & np.uint64(63))) & np.uint64(1) == 1


def _string_counts(batches: Iterable[pa.RecordBatch], length: int, cores) -> Iterator[pa.RecordBatch]:
    """How often strings with a repeated core occur in a batch, by their hashes."""
    for batch in chunks(batches, "piece"):
        _, (a, b) = _hashed(batch.column("piece"), length)
        _, core = core_hashes(batch.column("piece"), numbers(batch.column("anchor")), length)
        likely_again = _in_filter(cores.value, core)
        a, b = a[likely_again], b[likely_again]
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        new = np.flatnonzero(np.concatenate((np.ones(min(len(a), 1), bool), (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
        columns = (a[new].view(np.int64), b[new].view(np.int64), np.diff(np.append(new, len(a))))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])


def _repeated_parts(batches: Iterable[pa.RecordBatch], length: int, broadcast) -> Iterator[pa.RecordBatch]:
    """What is left of each piece if only strings stay whose hash is marked as repeated, with two hashes of all of it."""
    for batch in chunks(batches, "piece"):
        owner, hashes = _hashed(batch.column("piece"), length)
        mark = _in_filter(broadcast.value, hashes[0])
        beside = mark[1:] & mark[:-1] & (owner[1:] == owner[:-1])
        first, last = np.flatnonzero(mark & ~np.append(False, beside)), np.flatnonzero(mark & ~np.append(beside, False))
        inner = first - np.searchsorted(owner, owner[first])
        # Two strings reach over the whole part, as no run has more strings than a string has bytes.
        whole = [mix(h[first] + mix(h[last] + (last - first).astype(np.uint64))).view(np.int64) for h in hashes]
        pieces = batch.column("piece").to_pylist()
        parts = [pieces[i][a : a + n] for i, a, n in zip(owner[first].tolist(), inner.tolist(), (last - first + length).tolist())]
        names = ["id", "anchor"]
        start = numbers(batch.column("start"))[owner[first]] + inner
        columns = [*(batch.column(c).take(pa.array(owner[first])) for c in names), pa.array(start, pa.int64()), pa.array(parts, pa.binary()), *map(pa.array, whole)]
        yield pa.RecordBatch.from_arrays(columns, [*names, "start", "piece", "a", "b"])


def _across(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans that a run shares with others, for each run where strings stand first."""
    for group in key_groups(batches, ("source", "place", "part")):
        first = group.column("first")
        sides = [group.filter(first), group.filter(pc.invert(first))]
        if all(s.num_rows for s in sides):
            pieces = [s.column("piece").to_pylist() for s in sides]
            for side, part, mark in zip(sides, pieces, shared(*pieces, length)):
                yield _spans(side, mark, _strings(_sizes(part), length)[1], length)


def _pieces(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        rows = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            data = text.encode()
            rows += [(r["anchor"], r["start"], data[r["start"] : r["start"] + r["count"] + length - 1]) for r in runs]
        ids = batch.column("id").take(pa.array(np.repeat(np.arange(batch.num_rows), [len(r) for r in batch.column("runs").to_pylist()])))
        anchor, start, piece = zip(*rows)
        yield pa.RecordBatch.from_arrays([ids, pa.array(anchor, pa.int64()), pa.array(start, pa.int64()), pa.array(piece, pa.binary())], ["id", "anchor", "start", "piece"])


def repeated_bytes(texts: DataFrame, length: int) -> DataFrame:
    """Spans (id, start, stop) of bytes to remove; they may overlap. ``texts`` has the columns id and text."""
    runs = stored(texts.mapInArrow(lambda x: _runs(x, length), "id long, start long, count int, anchor long, whole long"), "anchored_runs")
    again = stored(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated_anchors")
    runs = stored(likely(runs, again, "anchor").join(again, "anchor"), "repeated_runs")
    kinds = runs.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "count")).alias("at"))
    kinds = stored(kinds, "run_kinds")
    whole = runs.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"]).select("id", "start", (F.col("start") + F.col("count") + length - 1).alias("stop"))

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").withColumn("many", F.col("kinds") > SHARD_RUNS)
    wanted = kinds.join(mixed.select("anchor"), "anchor").groupBy("at.id").agg(F.collect_list(F.struct("anchor", "at.start", "at.count")).alias("runs"))
    wanted = stored(wanted, "unlike_runs")
    pieces = likely(texts, wanted, "id").join(wanted, "id").mapInArrow(lambda x: _pieces(x, length), "id long, anchor long, start long, piece binary")
    pieces = stored(pieces.join(mixed.drop("kinds"), "anchor"), "unlike_pieces")
    spans = "id long, start long, stop long"
    columns = ["id", "anchor", "start", "piece"]
    few, many = pieces.where("not many").select(*columns), pieces.where("many").select(*columns)
    cores = _repeated_hashes(many.mapInArrow(lambda x: _core_counts(x, length), "a long, n long"))
    sent = _repeated_hashes(many.mapInArrow(lambda x: _string_counts(x, length, cores), "a long, b long, n long"))
    parts = stored(many.mapInArrow(lambda x: _repeated_parts(x, length, sent), "id long, anchor long, start long, piece binary, a long, b long"), "repeated_parts")
    alike = stored(parts.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.struct(*columns)).alias("at")), "part_kinds")
    same = parts.join(alike.where("n > 1").select("a", "b"), ["a", "b"]).select("id", "start", (F.col("start") + F.length("piece")).alias("stop"))

    left = alike.select("at.*")
    crowded = left.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > SHARD_RUNS).select("anchor")
    few = few.unionByName(left.join(crowded, "anchor", "left_anti").select(*columns))
    inside = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda x: _inside(x, length), spans)
    many = stored(left.join(crowded, "anchor", "left_semi").select("id", "start", "piece"), "crowded_parts")
    strings = stored(many.mapInArrow(lambda x: _string_hashes(x, length), "id long, start long, a long, b long"), "string_hashes")
    again = strings.groupBy("a", "b").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = strings.join(again, ["a", "b"]).where("struct(id, start) != first").select("id", "start", F.col("first.id").alias("source"), F.col("first.start").alias("place")).distinct()
    copies = stored(copies, "string_copies")
    parts = copies.groupBy("source", "place").agg(F.ceil(F.count("*") / SHARD_RUNS).cast("int").alias("parts"))
    dealt = copies.join(parts, ["source", "place"]).select("id", "start", "source", "place", F.pmod(F.xxhash64("id", "start"), "parts").cast("int").alias("part"), F.lit(False).alias("first"))
    firsts = parts.select(F.col("source").alias("id"), F.col("place").alias("start"), "source", "place", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(True).alias("first"))
    shards = dealt.unionByName(firsts).join(many, ["id", "start"])
    key = ["source", "place", "part"]
    across = shards.repartition(*key).sortWithinPartitions(*key).mapInArrow(lambda x: _across(x, length), spans)
    return whole.unionByName(inside).unionByName(same).unionByName(across)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        size, spans, rest = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            data = (text or "").encode()
            merged: list[list[int]] = []
            for start, stop in sorted((min(x["start"], len(data)), min(x["stop"], len(data))) for x in found or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(stop, merged[-1][1])
                elif start < stop:
                    merged.append([start, stop])
            edges = [0, *(e for span in merged for e in span), len(data)]
            size.append(len(data))
            spans.append([{"start": a, "stop": b} for a, b in merged])
            rest.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size, pa.int64()), pa.array(spans, kind), pa.array(rest, pa.binary())], ["id", "n_bytes", "spans", "rest"])


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Removes each byte that lies in a string of ``length`` UTF-8 bytes which also starts anywhere else.

    Strings don't cross documents, and all are judged on the texts as given.
    Null counts as empty. Ids are unique integers; rows that repeat one lose
    each other's spans too. Columns: the id, n_bytes, spans (start and stop of
    each removed run of bytes) and rest (the remaining bytes, which may cut a
    character in two). Other columns are ignored.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = stored(repeated_bytes(texts, length).groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("found")), "repeated_bytes")
    schema = "id long, n_bytes long, spans array<struct<start: long, stop: long>>, rest binary"
    return left_join(texts, found, "id").mapInArrow(_cut, schema).withColumnRenamed("id", id_column)
