"""Mixes sources to target weights.

Large sources drown small ones. Temperature mixing raises each source's share p
of all tokens to an exponent between 0 (all sources alike) and 1 (as they come)
and normalises the powers to weights. The exponent is searched so that the
weights have a wanted entropy, or so that no source repeats too often.

A weight becomes an amount of text: every source gives whole passes over its
documents and, for what is left of its token budget, the first part of one more
pass. Each pass goes through the documents in an order of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.pretokens import Encoder
from seatwise.llm.tables import stored
from seatwise.llm.words import chunks

#: Exponents that are tried in one go, and how often the interval between two of them is cut up again.
TRIED, ROUNDS = 32, 5

_SPAN = 1 << 40


def token_estimate(text: str = "text") -> Column:
    """About how many tokens a text has, with one for its end: a byte-level vocabulary takes some four bytes a token."""
    return F.floor(F.coalesce(F.octet_length(F.col(text)), F.lit(0)) / 4) + 1


def _tokens(batches: Iterable[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer)
    for batch in chunks(batches, "text"):
        tokens = np.diff(encoder.encode(batch.column("text")).token_offsets()) + 1
        yield pa.RecordBatch.from_arrays([batch.column("source"), batch.column("id"), pa.array(tokens, pa.int64())], ["source", "id", "tokens"])


def _place(id_column: str, turn: Column) -> Column:
    """Where a document stands in pass number ``turn``, from 0 to 1."""
    return F.pmod(F.xxhash64(F.col(id_column), turn.cast("int")), F.lit(_SPAN)) / _SPAN


def exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent for the shares in column ``share``.

    With ``entropy``: the largest that gives the weights at least this part of the
    entropy of equal weights. With ``max_repeats``: the smallest with which no
    source is repeated more than so many times as often as another.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        grid = [low + (high - low) * k / TRIED for k in range(TRIED + 1)]
        sums = [F.count("*").alias("n")]
        for k, a in enumerate(grid):
            power = F.pow("share", F.lit(a))
            repeats = F.pow("share", F.lit(a - 1))
            sums += [F.sum(power).alias(f"z{k}"), F.sum(power * F.log("share")).alias(f"s{k}"), (F.max(repeats) / F.min(repeats)).alias(f"r{k}")]
        found = shares.agg(*sums).first()
        if found["n"] < 2:
            return 1.0
        if entropy is not None:
            fits = [math.log(found[f"z{k}"]) - a * found[f"s{k}"] / found[f"z{k}"] >= entropy * math.log(found["n"]) - 1e-12 for k, a in enumerate(grid)]
            at = max([k for k, ok in enumerate(fits) if ok], default=0)
            low, high = grid[at], grid[min(at + 1, TRIED)]
        else:
            at = next((k for k in range(TRIED + 1) if found[f"r{k}"] <= max_repeats + 1e-12), TRIED)
            low, high = grid[max(at - 1, 0)], grid[at]
    return low if entropy is not None else high


def plan(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = None, budget: int | None = None, id_column: str = "doc_id", source_column: str = "source", tokenizer: str | None = None) -> DataFrame:
    """What each source gives to the mix.

    Sources are weighed by their tokens under ``tokenizer``, the path of a byte-level BPE
    file. Without one they are estimated from the texts' bytes, which is much faster.

    Columns: source (null counts as the empty name), n_docs, n_tokens, weight,
    repeats (passes over the source, with a fraction) and cutoff (how far the
    last, partial pass goes, from 0 to 1). ``budget`` is the mix's size in
    tokens; by default it is the smallest that has every document at least once.
    """
    given = docs.select(F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"), F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    if tokenizer is None:
        counted = given.select("source", "id", token_estimate().alias("tokens"))
    else:
        counted = given.mapInArrow(lambda x: _tokens(x, tokenizer), given.select("source", "id").schema.add("tokens", "long"))
    counted = stored(counted, "token_counts")
    sources = counted.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
    total = sources.agg(F.sum("n_tokens")).first()[0] or 1
    shares = stored(sources.withColumn("share", F.col("n_tokens") / F.lit(total)), "source_shares")
    a = exponent(shares, entropy, max_repeats)
    scale = shares.agg(F.sum(F.pow("share", F.lit(a))), F.min(F.pow("share", F.lit(a - 1)))).first()
    power = F.pow("share", F.lit(a - 1))
    # Divided, not multiplied by a reciprocal: the smallest power must give exactly one whole pass.
    repeats = power / F.lit(scale[1]) if budget is None else power * F.lit(budget / total / (scale[0] or 1))
    weighted = shares.select("source", "n_docs", "n_tokens", (F.pow("share", F.lit(a)) / F.lit(scale[0])).alias("weight"), repeats.alias("repeats"))

    # The last pass ends where its running sum of tokens reaches the rest of the budget: first
    # over blocks of the pass, then inside one block. Both have about sqrt(n_docs) rows.
    last = counted.join(weighted, "source").withColumn("rest", (F.col("repeats") - F.floor("repeats")) * F.col("n_tokens"))
    last = last.withColumn("place", _place("id", F.floor("repeats"))).withColumn("block", F.floor(F.col("place") * F.ceil(F.sqrt("n_docs"))))
    blocks = last.groupBy("source", "block").agg(F.sum("tokens").alias("size"), F.first("rest").alias("rest"))
    blocks = blocks.withColumn("before", F.expr("sum(size) over (partition by source order by block) - size"))
    edge = blocks.where("before <= rest and rest < before + size").select("source", "block", "before")
    inside = last.join(edge, ["source", "block"]).withColumn("upto", F.expr("before + sum(tokens) over (partition by source, block order by place, id rows unbounded preceding)"))
    cutoff = inside.where("upto > rest").groupBy("source").agg(F.min("place").alias("cutoff"))
    return stored(weighted.join(cutoff, "source", "left").fillna(0.0, ["cutoff"]), "mixing_plan")


def mix(docs: DataFrame, sources: DataFrame, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """The documents as often as their source's weight asks for; ``sources`` comes from ``plan``.

    Columns: doc (the row as it was), epoch (number of the pass over its source,
    from 1), position (0 to about 1: in this order, every stretch of the mix
    holds the sources by their weights) and weight (of the source). Rows that
    repeat an id share their places.
    """
    sources = sources.select(F.col("source").alias("_source"), "repeats", "cutoff", "weight")
    given = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("_source"))
    whole = F.floor("repeats")
    times = whole + (_place("id", whole) < F.col("cutoff")).cast("int")
    dealt = given.join(sources, "_source").withColumn("times", times).where("times > 0").withColumn("epoch", F.explode(F.expr("sequence(1, cast(times as int))")))
    position = (F.col("epoch") - 1 + _place("id", F.col("epoch") - 1)) / F.col("repeats")
    return dealt.select("doc", "epoch", position.alias("position"), "weight")
