"""Shared beginnings of conversations, as a tree: what a cache of common prefixes would hold and save.

1. *Codes.* Each distinct turn (role and text) gets a number, and a conversation
   becomes a row of numbers.
2. *Shards.* Conversations are sorted by these rows and cut into shards, so that
   those with a common beginning stand together.
3. *Trees.* Each shard puts its distinct rows into a ternary search tree, middle ones
   first, which keeps it balanced. Going back over the nodes, each adds its counts to
   its parent.
4. *Borders.* Only nodes on the path of a shard's first or last row can continue in
   the neighbouring shard. Each shard knows its neighbours' rows at the border, so
   that it counts nothing twice, and the parts of such nodes are added up at the end.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.tables import key_groups, stored
from seatwise.llm.words import mix

#: Turns in a shard, about.
SHARD_TURNS = 100_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = (1 << 63) - 1

NODE = "a long, b long, depth int, up_a long, up_b long, conv_id long, up_conv_id long, ender long, n_convs long, n_children long, n_leaves long, saved_tokens long, shared boolean, up_shared boolean"


class Tree:
    """A ternary search tree over rows of codes; node 0 is the root, and parents have smaller numbers than their children."""

    def __init__(self) -> None:
        self.code, self.low, self.high, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.place = [0], [0], [-1]

    def path(self, codes: list[int], place: int) -> list[int]:
        """Adds a row whose first code stands at ``place`` of all codes; returns its nodes from the root on."""
        node, path = 0, [0]
        for k, code in enumerate(codes):
            at, last, side = self.below[node], node, self.below
            while at and self.code[at] != code:
                side = self.low if code < self.code[at] else self.high
                last, at = at, side[at]
            if not at:
                at = side[last] = len(self.code)
                for column, value in zip((self.code, self.low, self.high, self.below, self.parent, self.depth, self.place), (code, 0, 0, 0, node, k + 1, place + k)):
                    column.append(value)
            node = at
            path.append(node)
        return path


def middles_first(n: int) -> Iterator[int]:
    """0 to n - 1: the middle one, then the middles of both halves, and so on."""
    ranges = [(0, n)]
    for a, b in ranges:
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(a, middle), (middle + 1, b)]


def common(a: np.ndarray | None, b: np.ndarray | None) -> int:
    """How many first codes two rows share; -1 if there is no such row."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b))
    return int(np.argmin(np.append(a[:n] == b[:n], False)))


def _nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in key_groups(batches, ("shard",)):
        place = group.column("place").to_numpy()
        rows = group.column("codes")
        lists = {name: rows[int(i)].values.to_numpy() for name, at in (("before", -1), ("after", _LAST)) for i in np.flatnonzero(place == at)}
        yield _tree_nodes(group.filter(pa.array((place >= 0) & (place < _LAST))), lists.get("before"), lists.get("after"))


def _tree_nodes(rows: pa.RecordBatch, before: np.ndarray | None, after: np.ndarray | None) -> pa.RecordBatch:
    """All nodes of one shard; ``before`` and ``after`` are its neighbours' rows at the borders."""
    conv_id = rows.column("conv_id").to_numpy()
    size = pc.list_value_length(rows.column("codes")).to_numpy()
    starts = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
    codes, chars = (pc.list_flatten(rows.column(c)).to_numpy() for c in ("codes", "chars"))
    # Two hashes of each beginning tell the parts of one node in different shards.
    depth = np.arange(len(codes)) - np.repeat(starts[:-1], size)
    power = np.cumprod(np.full(int(size.max()) + 1, _ODD, np.uint64))
    hashes = []
    for seed in (0x1234567, 0x89ABCDEF01):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes.view(np.uint64) + np.uint64(seed)) * power[depth])))
        hashes.append(np.append(total[1:] - np.repeat(total[starts[:-1]], size), np.uint64(0)).view(np.int64))

    row = [codes[a:b] for a, b in zip(starts, starts[1:])]
    first = [0, *(i for i in range(1, len(row)) if size[i] != size[i - 1] or (row[i] != row[i - 1]).any())]
    copies = np.diff([*first, len(row)])
    tree, paths = Tree(), {}
    ends, counts = [], []
    for k in middles_first(len(first)):
        path = tree.path(row[first[k]].tolist(), int(starts[first[k]]))
        ends.append((path[-1], int(conv_id[first[k]])))
        counts.append(int(copies[k]))
        if k in (0, len(first) - 1):
            paths[k] = path

    n = len(tree.code)
    continued, shared = [False] * n, [False] * n
    for node in paths[0][: common(before, row[0]) + 1]:
        continued[node] = shared[node] = True
    more = common(row[-1], after)
    for node in paths[len(first) - 1][: more + 1]:
        shared[node] = True

    length = np.append(chars, 0)[tree.place].tolist()
    members, children, leaves, saved = [0] * n, [0] * n, [0] * n, [0] * n
    smallest, ender = [_LAST] * n, [None] * n
    for (node, conv), count in zip(ends, counts):
        members[node], ender[node], smallest[node] = count, conv, conv
    last = paths[len(first) - 1][-1]
    for node in range(n - 1, -1, -1):
        if not tree.below[node]:
            leaves[node] = int(not (node == last and more == size[-1]))
        saved[node] += (members[node] - (not continued[node])) * length[node]
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            children[up] += not continued[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            smallest[up] = min(smallest[up], smallest[node])

    parent, at = np.array(tree.parent), np.array(tree.place)
    a, b = hashes[0][at], hashes[1][at]
    columns = [a, b, tree.depth, a[parent], b[parent], smallest, np.array(smallest)[parent], ender, members, children, leaves, saved, shared, np.array(shared)[parent]]
    schema = pa.schema([(f.split()[0], {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}[f.split()[1]]) for f in NODE.split(", ")])
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


def _end_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id and the hash of all ids for each run of equal codes; ids are hashed as they come, whatever their number."""
    codes, ender, digest = None, None, None
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        rows = [x.values.to_numpy().tobytes() for x in batch.column("codes")]
        cuts = [0, *(i for i in range(1, len(rows)) if rows[i] != rows[i - 1]), len(rows)]
        found = []
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            text = ",".join(map(str, ids[a:b])).encode()
            if rows[a] == codes:
                digest.update(b"," + text)
            else:
                if digest:
                    found.append((ender, digest.hexdigest()))
                codes, ender, digest = rows[a], ids[a], hashlib.sha256(text)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["ender", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([ender]), pa.array([digest.hexdigest()])], ["ender", "ends_sha256"])


def coded_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation with its turns' codes and numbers of characters."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    keyed = stored(turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", key.alias("key"), F.length(text).alias("chars")), "keyed_turns")
    codes = stored(keyed.groupBy("key").agg(F.count("*").alias("n")).select("key", F.monotonically_increasing_id().alias("code")), "turn_codes")
    rows = keyed.join(codes, "key").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("given"), "turn", "key", "code", "chars"))).alias("t"))
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    return every.join(rows, "conv_id", "left").select("conv_id", *(F.coalesce(F.col(f"t.{c}"), F.array().cast(f"array<{t}>")).alias(a) for c, t, a in (("code", "long", "codes"), ("chars", "int", "chars"))))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one (depth 0) on.

    ``turns`` has conv_id, turn, role and text, and is ordered by turn, null first;
    rows with equal turns follow each other in an order that depends on their role and
    text alone, and each counts. Null roles and texts are empty; other columns are
    ignored. Rows without a conv_id are left out. ``conversations`` (conv_id) names all
    conversations, also those without turns; without it, those in ``turns`` count.

    A conversation that starts with a node's turns is its member. Columns: conv_id (the
    smallest member, which together with depth names the node), depth, parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (childless nodes in its
    subtree, itself included), saved_tokens (characters that needn't be processed again
    if each node of the subtree is processed once for all its members) and ends_sha256
    (of the ids of the members that end here, in order, joined by commas).

    A conversation's codes (8 bytes a turn) are handled in one piece, its texts are not.
    Without conversations there are no nodes.
    """
    rows = stored(coded_conversations(turns, turns if conversations is None else conversations), "coded_conversations")
    total = rows.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    order = ["codes", "conv_id"]
    dealt = rows.repartitionByRange(max(1, math.ceil(total / SHARD_TURNS)), *order).sortWithinPartitions(*order)
    dealt = stored(dealt.withColumn("place", F.monotonically_increasing_id()).withColumn("shard", F.shiftright("place", 33)), "sorted_conversations")

    by_shard = Window.orderBy("shard")  # one row for each shard
    borders = dealt.groupBy("shard").agg(F.max_by("codes", "place").alias("last"), F.min_by("codes", "place").alias("first"))
    borders = borders.select("shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))
    borders = borders.select("shard", F.explode(F.array(F.struct(F.lit(-1).cast("long").alias("place"), F.col("before").alias("codes")), F.struct(F.lit(_LAST).alias("place"), F.col("after").alias("codes")))).alias("row"))
    with_borders = dealt.unionByName(borders.where("row.codes is not null").select("shard", "row.*"), allowMissingColumns=True)
    nodes = stored(with_borders.repartition("shard").sortWithinPartitions("shard", "place").mapInArrow(_nodes, NODE), "prefix_nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = nodes.where("shared").groupBy("depth", "a", "b", "up_a", "up_b").agg(F.min("conv_id").alias("conv_id"), F.min("ender").alias("ender"), *sums)
    joined = stored(parts.withColumn("up_shared", F.lit(True)), "border_nodes")
    single = nodes.where("not shared").drop("shared")
    above = joined.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))
    under_border = single.where("up_shared").drop("up_conv_id").unionByName(joined).join(above, ["depth", "up_a", "up_b"], "left")
    found = single.where("not up_shared").withColumn("parent", F.col("up_conv_id")).unionByName(under_border, allowMissingColumns=True)

    ends = rows.select("conv_id", "codes").repartition("codes").sortWithinPartitions(*order).mapInArrow(_end_hashes, "ender long, ends_sha256 string")
    # Nodes where nothing ends are most of all; a null key would send them to one task.
    keyed = found.withColumn("inner", F.when(F.col("ender").isNull(), F.xxhash64("conv_id", "depth")).otherwise(0)).withColumn("ender", F.coalesce("ender", F.lit(0)))
    return keyed.join(ends.withColumn("inner", F.lit(0).cast("long")), ["ender", "inner"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
