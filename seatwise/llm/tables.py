"""Intermediate tables in the shared folder, and rows of one key at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to the cluster's shared folder and reads it back.

    What follows starts from these files, so a lost executor never makes the
    steps before run again, and columns that aren't needed aren't read.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: 64-bit words of the filter in ``likely``, which bounds what it broadcasts.
FILTER_WORDS = 1 << 18


def _marked(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Adds ``_likely``: a Bloom filter with one hash function over ``keys``, in at most ``FILTER_WORDS`` words."""
    place = f"pmod(shiftright(xxhash64({column}), 6), {FILTER_WORDS})"
    bit = f"shiftleft(1L, cast(xxhash64({column}) & 63 as int))"
    words = keys.groupBy(F.expr(place).alias("_place")).agg(F.expr(f"bit_or({bit})").alias("_bits"))
    found = df.withColumn("_place", F.expr(place)).join(F.broadcast(words), "_place", "left")
    return found.withColumn("_likely", F.expr(f"coalesce(_bits & {bit} != 0, false)")).drop("_place", "_bits")


def likely(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be among ``keys``; put it before a join with few keys.

    Of the other rows a share of about (keys / 16 million) remains, so that large
    columns beside them needn't be shuffled. With far more keys it keeps everything.
    """
    return _marked(df, keys, column).where("_likely").drop("_likely")


def without(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` isn't among ``keys``; only the doubtful ones are shuffled."""
    marked = _marked(df, keys, column)
    doubtful = marked.where("_likely").join(keys.select(column), column, "left_anti")
    return marked.where("not _likely").unionByName(doubtful).select(df.columns)


def without_repeats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One of all rows that agree in ``columns``; only rows that may have another like them are shuffled."""
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    repeated = stored(hashed.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash"), "repeated_rows")
    marked = _marked(hashed, repeated, "_hash")
    return marked.where("not _likely").unionByName(marked.where("_likely").dropDuplicates(list(columns))).select(df.columns)


def left_join(df: DataFrame, few: DataFrame, column: str) -> DataFrame:
    """``df`` with the columns of ``few``, null where there are none; only rows that may have some are shuffled."""
    marked = _marked(df, few, column)
    joined = marked.where("_likely").join(few, column, "left")
    return marked.where("not _likely").unionByName(joined, allowMissingColumns=True).drop("_likely")


def key_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """One batch for each run of equal ``keys`` (integers, never null) in a partition sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            new |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(new) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            key = tuple(int(c[a]) for c in columns)
            if held and key != last:
                yield _joined(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def numbers(column: pa.Array) -> np.ndarray:
    """An integer or float column as numpy, null as 0."""
    return pc.fill_null(column, 0).to_numpy(zero_copy_only=False)
