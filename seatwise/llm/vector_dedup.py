"""Near-duplicate vectors by sorted random projections.

In each pass a vector's key is a row of bits, each the side of a random plane on
which it lies. Sorted by their keys, close vectors tend to stand close together,
because they share the first bits. The sorted vectors are cut into blocks that
overlap by ``WINDOW``, and inside a block all are compared. A pair that one pass
misses gets another chance in the next, with other planes.

The more vectors there are, and the denser they lie, the more pairs a pass misses.
So the passes go on, ``PASSES`` at a time and always with fresh planes, until so many
in a row join nothing that wasn't joined before. Inside a component
every pair is compared once more, block against block, so that also in a group of
thousands each vector's links are counted whole.

Vectors of the same direction form one class first, of which only the smallest id is
compared; it stands for its number of copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.links import star
from seatwise.llm.tables import key_groups, numbers, stored
from seatwise.operators.graph import connected_components

#: Passes that are made at once; the search ends when all of them join nothing new.
PASSES = 12
BITS = 62
#: Sorted vectors that are compared at once, and by how many neighbouring blocks overlap.
BLOCK, WINDOW = 2048, 512


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors of length 1 in double precision; None for null, zero, and with null or non-finite components."""
    out: list[np.ndarray | None] = []
    for x in column:
        v = None if x.as_py() is None else np.array(x.values.to_numpy(zero_copy_only=False), np.float64)
        if v is not None and len(v) and np.isfinite(v).all() and (top := np.abs(v).max()) > 0:
            v = v / top
            out.append(v / np.sqrt(v @ v))
        else:
            out.append(None)
    return out


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = unit_vectors(batch.column("vector"))
        kept = [i for i, v in enumerate(units) if v is not None]
        size, data = pa.array([len(units[i]) for i in kept], pa.int32()), pa.array([units[i].tobytes() for i in kept], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(kept, pa.int64())), size, data], ["id", "size", "unit"])


def _keys(batches: Iterable[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        size = numbers(batch.column("size"))
        keys = np.zeros((len(size), PASSES), np.int64)
        for n in np.unique(size).tolist():
            if n not in planes:
                planes[n] = np.random.default_rng([n, turn]).standard_normal((n, PASSES * BITS))
            same = size == n
            sides = (_matrix(batch.filter(pa.array(same))) @ planes[n] > 0).reshape(-1, PASSES, BITS)
            keys[same] = sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
        lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, PASSES, dtype=np.int32), keys.reshape(-1))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("size"), lists], ["id", "size", "keys"])


def _matrix(group: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("unit").to_pylist()), np.float64).reshape(group.num_rows, -1)


def _linked(batches: Iterable[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for group in key_groups(batches, ("block", "pass", "size")):
        units = _matrix(group)
        components, own = np.unique(numbers(group.column("component")), return_inverse=True)
        if len(components) > 1:
            a, b = np.nonzero(np.triu(units @ units.T >= cosine, 1))
            a, b = star(len(components), own[a], own[b])
            yield pa.RecordBatch.from_arrays([pa.array(components[a]), pa.array(components[b])], ["src", "dst"])


def _counted(batches: Iterable[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for group in key_groups(batches, ("component", "i", "j")):
        units, own, copies = _matrix(group), numbers(group.column("own")), numbers(group.column("copies"))
        close = units @ units.T >= cosine
        np.fill_diagonal(close, False)
        if group.column("i")[0].as_py() != group.column("j")[0].as_py():
            close &= own[:, None] != own[None, :]  # pairs inside a block have a group of their own
        yield pa.RecordBatch.from_arrays([group.column("id"), pa.array(close @ copies, pa.int64())], ["id", "links"])


def _new_links(units: DataFrame, groups: DataFrame, cosine: float, turn: int) -> DataFrame:
    """Links (src, dst) between different components of ``groups`` that some passes find; every turn has planes of its own."""
    order = ["pass", "size", "key", "id"]
    keyed = stored(units.mapInArrow(lambda x: _keys(x, turn), "id long, size int, keys array<long>"), "vector_keys")
    dealt = keyed.select("id", "size", F.posexplode("keys").alias("pass", "key")).repartitionByRange(*order).sortWithinPartitions(*order)
    ranked = stored(dealt.withColumn("place", F.monotonically_increasing_id()).drop("key"), "sorted_vectors")
    # A place is the partition's number and the row's number in it.
    parts = ranked.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count("*").alias("rows")).withColumn("before", F.expr("sum(rows) over (order by part) - rows"))
    ranked = ranked.withColumn("part", F.shiftright("place", 33)).join(parts, "part").withColumn("rank", F.expr(f"before + (place & {(1 << 33) - 1}L)"))
    block = F.expr(f"explode(if(rank % {BLOCK} < {WINDOW}, array(rank div {BLOCK}, rank div {BLOCK} - 1), array(rank div {BLOCK})))")
    blocks = ranked.select("id", "pass", "size", block.alias("block")).join(units.select("id", "unit").join(groups, "id"), "id")
    return blocks.repartition("block").sortWithinPartitions("block", "pass", "size").mapInArrow(lambda x: _linked(x, cosine), "src long, dst long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Groups vectors that are linked by a cosine of at least ``cosine``.

    Ids are integers, each with one vector; rows that repeat an id and its vector
    count as one vector and all get its result. Vectors that are null, zero or hold
    null or non-finite components link with nothing, and neither do vectors of
    different sizes. Columns: the id, n_links (other vectors linked directly),
    component_id (smallest id reachable over links, itself included) and kept
    (the vector is its component's smallest id). Other columns are ignored.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    every = stored(given.mapInArrow(_units, "id long, size int, unit binary").withColumn("key", F.sha2("unit", 256)), "unit_vectors")
    ids = stored(every.select("id", "key").distinct(), "vector_ids")
    classes = stored(ids.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector_classes")
    units = stored(every.join(classes, ["id", "key"]).dropDuplicates(["id", "key"]).drop("key"), "different_vectors")
    groups, turn = units.select("id", F.col("id").alias("component")), 0
    while not (links := stored(_new_links(units, groups, cosine, turn), "vector_links")).isEmpty():
        joined = connected_components(spark, links).select(F.col("node").alias("component"), F.col("component").alias("joined"))
        groups = stored(groups.join(joined, "component", "left").select("id", F.coalesce("joined", "component").alias("component")), "vector_groups")
        turn += 1

    sizes = groups.groupBy("component").agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("n > 1").drop("n")
    members = groups.join(sizes, "component").join(units.select("id", "unit", "copies"), "id").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "unit", "copies")
    counts = members.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(lambda x: _counted(x, cosine), "id long, links long")
    totals = counts.groupBy("id").agg(F.sum("links").alias("n_links"))

    links_of_class = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    named = classes.join(groups, "id").join(totals, "id", "left").select("key", "component", links_of_class)
    found = given.select("id").join(ids.join(named, "key").drop("key"), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
