"""Report orderings. Every ordered report also returns its sort key as a
column, so the order survives any later redistribution of the rows.

The totals behind an ordering are windows over already aggregated results,
partitioned by the ranked member (hall, course or slot); each partition holds
that member's few result rows, never raw bookings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_member_total(df: DataFrame, member: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Adds the sum of ``measure`` over all rows of the same member (nulls skipped)."""
    return df.withColumn(alias, F.sum(F.col(measure)).over(Window.partitionBy(*member)))


def order_by_total(
    df: DataFrame,
    member: Sequence[str],
    measure: str,
    alias: str,
    descending: bool,
    then: Sequence[str],
) -> DataFrame:
    """Orders members by their summed measure; ties broken by ``then``."""
    total = F.col(alias).desc_nulls_last() if descending else F.col(alias).asc_nulls_last()
    return with_member_total(df, member, measure, alias).orderBy(total, *[F.col(c).asc() for c in then])


def term_order(df: DataFrame, calendar: DataFrame, semester: str = "semester") -> DataFrame:
    """Adds the calendar position of each semester text (exact match), null when absent.

    The calendar has one row per term, so the join leaves the row count unchanged;
    the planner broadcasts it by its measured size and falls back to a shuffle join.
    """
    cal = calendar.select(F.col("semester").alias("_cal_semester"), F.col("term_order"))
    return df.join(cal, F.col(semester) == F.col("_cal_semester"), "left").drop("_cal_semester")


def order_by_list(column: str, members: Sequence[str]) -> Column:
    """Explicit order key: position in ``members``, unlisted members last."""
    pos = F.array_position(F.array(*[F.lit(m) for m in members]), F.col(column))
    return F.when(pos == 0, F.lit(len(members) + 1)).otherwise(pos)


def with_list_order(df: DataFrame, column: str, listed: DataFrame, alias: str = "list_order") -> DataFrame:
    """Adds the place of each member of ``column`` in a list, null for unlisted ones.

    ``listed`` has the columns value and position; of a member listed twice, the first counts.
    """
    first = listed.groupBy(F.col("value").alias(column)).agg(F.min("position").alias(alias))
    return df.join(first, column, "left")


def order_by_name(column: str, descending: bool = False) -> Column:
    return F.col(column).desc() if descending else F.col(column).asc()


def order_by_key(df: DataFrame, keys: Sequence[str], sep: str = " ") -> DataFrame:
    """Orders rows by the bytes of their joined key text, as keyed-text outputs are ordered.

    Numbers compare as text here, so '10:00AM' sorts before '8:00AM'.
    """
    key = F.concat_ws(sep, *[F.coalesce(F.col(k).cast("string"), F.lit("\\N")) for k in keys]).cast("binary")
    return df.orderBy(key)
