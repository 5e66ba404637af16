"""Connected components of an undirected graph held as a DataFrame of edges.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) contract every component to a
star around its smallest node in O(log^2 n) rounds, whatever the length of its
chains. Each round is two aggregations and two joins on node keys; partial
aggregation and adaptive skew-join splitting keep a node of very high degree
from landing in one task. Lineage is cut every round with a reliable
checkpoint in the session's checkpoint folder, and the loop's only driver-side
work is one count that tests convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.session import checkpoint_dir


def _oriented(edges: DataFrame) -> DataFrame:
    """Edges as (a, b) with a > b, self-loops and repeats removed."""
    return (
        edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node of its neighbourhood."""
    adj = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        adj.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    low = e.groupBy("a").agg(F.min("b").alias("m"))
    spokes = e.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b"))
    return spokes.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node points at one other only, and none of those points further."""
    inner = e.groupBy("a").agg(F.count("*").alias("n"))
    forks = inner.where(F.col("n") > 1).select("a")
    chained = e.join(inner.select(F.col("a").alias("b")), "b", "left_semi").select("a")
    return forks.unionAll(chained).isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Labels each node with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one sortable type. Returns ``node`` and
    ``component`` for every node that appears in an edge.
    """
    checkpoint_dir(spark)
    e = _oriented(edges).checkpoint(eager=True)
    while True:
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        if _is_star_forest(e):
            break
    roots = e.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    leaves = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(roots).distinct()
