"""Grouped aggregations shared by the analyses.

All are plain ``groupBy().agg()`` plans, so Spark runs a partial (map-side)
aggregate before every exchange: a hall that holds a third of all rows sends
one partial row per map task, not its rows. Distinct steps shuffle on the whole
distinct key, which is fine-grained, and only the much smaller distinct result
is re-shuffled on the coarse key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct keys ("grains") the analyses collapse repeated rows to.
# An offering omits room and time, so sections with equal numbers count once.
OFFERING = ("season", "year", "hall", "course_id", "course_name", "enrollment_raw", "capacity_raw")
TIMED_OFFERING = OFFERING + ("days", "time_slot")
DAY_COURSE = ("season", "year", "hall", "days", "course_id", "course_name")
SLOT_COURSE = DAY_COURSE + ("time_slot", "slot_start")
TERM_COURSE = ("semester", "course_name", "course_id")


def sum_by(df: DataFrame, keys: Sequence[str], measure: str, alias: str | None = None) -> DataFrame:
    """Grouped exact sum as a 64-bit integer."""
    return df.groupBy(*keys).agg(F.sum(F.col(measure).cast("long")).alias(alias or measure))


def distinct_on(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """One row per distinct key; nulls compare equal."""
    return df.select(*grain).distinct()


def dealt(df: DataFrame) -> DataFrame:
    """The same rows, equal ones in one task.

    For grouping a table in which few rows are equal: combining them before the exchange
    would keep almost every row of an input split in memory and remove hardly any.
    """
    return df.repartition(*df.columns)


def count_distinct_by(df: DataFrame, grain: Sequence[str], keys: Sequence[str], alias: str) -> DataFrame:
    """Counts distinct ``grain`` rows per coarser ``keys``; null parts count as values."""
    return distinct_on(df, list(dict.fromkeys([*keys, *grain]))).groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def peak(measure: str) -> Column:
    """Largest value, or 0 when that is negative."""
    return F.greatest(F.max(F.col(measure)), F.lit(0))


def peak_by(df: DataFrame, keys: Sequence[str], measure: str, alias: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(peak(measure).alias(alias or measure))


def sum_of_peaks(
    df: DataFrame, grain: Sequence[str], keys: Sequence[str], measure: str, alias: str | None = None
) -> DataFrame:
    """Peak per ``grain``, summed per coarser ``keys``."""
    peaks = peak_by(df, grain, measure, "_peak")
    return peaks.groupBy(*keys).agg(F.sum(F.col("_peak").cast("long")).alias(alias or measure))


def int_mean(measure: str) -> Column:
    """Mean truncated toward zero (integer division of the exact sum)."""
    return F.expr(f"CAST(sum(CAST({measure} AS BIGINT)) div count({measure}) AS INT)")


def int_mean_by(df: DataFrame, keys: Sequence[str], measure: str, alias: str | None = None) -> DataFrame:
    return df.groupBy(*keys).agg(int_mean(measure).alias(alias or measure))


def utilization_pct(enrollment: Column | str = "enrollment", capacity: Column | str = "capacity") -> Column:
    """100 x sum(enrollment) / sum(capacity): a ratio of exact sums, null for 0 seats."""
    e = F.col(enrollment) if isinstance(enrollment, str) else enrollment
    c = F.col(capacity) if isinstance(capacity, str) else capacity
    num = (F.sum(e.cast("long")) * F.lit(100)).cast("double")
    den = F.sum(c.cast("long")).cast("double")
    return F.try_divide(num, den)


def utilization(df: DataFrame, grain: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Utilization per ``keys`` over distinct ``grain`` rows."""
    # The parsed measures are functions of the raw text in the grain, so
    # adding them to the distinct key does not change the distinct rows.
    offerings = df.select(*list(dict.fromkeys([*grain, *keys])), "enrollment", "capacity").distinct()
    return offerings.groupBy(*keys).agg(utilization_pct().alias("utilization_pct"))


def summarize(df: DataFrame, dims: Sequence[str], measure: str, alias: str | None = None) -> DataFrame:
    """Sums a result again over the dimensions a report shows."""
    return df.groupBy(*dims).agg(F.sum(F.col(measure)).alias(alias or measure))


def crosstab(df: DataFrame, rows: Sequence[str], col: str, values: Sequence, measure: str) -> DataFrame:
    """One dimension down, another across; ``values`` are the members across, in their order."""
    return df.groupBy(*rows).pivot(col, list(values)).agg(F.sum(F.col(measure)))


def subtotals(df: DataFrame, rows: Sequence[str], col: str, values: Sequence, measure: str, total: str = "total") -> DataFrame:
    """As ``crosstab``, with rows for all subtotals: a member of ``rows`` is null where the row sums over all of them.

    ``total`` also counts members of ``col`` that aren't in ``values``.
    """
    across = [F.sum(F.when(F.col(col) == v, F.col(measure))).alias(v) for v in values]
    return df.cube(*rows).agg(*across, F.sum(measure).alias(total))


def without_conflict(df: DataFrame, keys: Sequence[str], conflict: Column, *aggs: Column) -> DataFrame:
    """Groups of ``keys`` with no row meeting ``conflict`` (a NOT EXISTS), with extra aggregates.

    The existence test is a ``bool_or`` inside the same aggregation as
    ``aggs``, so it costs no join and no second scan.
    """
    grouped = df.groupBy(*keys).agg(*aggs, F.bool_or(conflict).alias("_conflict"))
    return grouped.where(~F.coalesce(F.col("_conflict"), F.lit(False))).drop("_conflict")


def free_day_mask(df: DataFrame, keys: Sequence[str], days: str, busy, *aggs: Column) -> DataFrame:
    """Per group, one character per day of ``days``: the letter if no row makes it busy, else 'X'.

    ``busy(day)`` returns the row-level condition that occupies ``day``.
    Adds ``free_days`` next to ``aggs``; groups busy on every day are dropped.
    """
    flags = [F.bool_or(busy(d)).alias(f"_busy_{i}") for i, d in enumerate(days)]
    grouped = df.groupBy(*keys).agg(*aggs, *flags)
    mask = F.concat(
        *[F.when(F.coalesce(F.col(f"_busy_{i}"), F.lit(False)), F.lit("X")).otherwise(F.lit(d)) for i, d in enumerate(days)]
    )
    out = grouped.withColumn("free_days", mask).drop(*[f"_busy_{i}" for i in range(len(days))])
    return out.where(F.col("free_days") != "X" * len(days))
