"""Year-over-year differences of per-entity yearly totals.

The totals are aggregated first (one row per entity and year), so the window
partition of an entity holds at most one row per year: a hall with a third of
all bookings still has only a couple of dozen rows here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def year_over_year(totals: DataFrame, entity: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Later-minus-earlier difference between totals of consecutive years.

    ``totals`` has one row per (entity, year). A pair is reported only when
    both years exist: gaps are neither bridged nor zero-filled. Entity columns
    may be null; a null is its own entity.
    """
    w = Window.partitionBy(*entity).orderBy("year")
    prev = totals.select(
        *entity,
        F.col("year"),
        F.col(measure),
        F.lag("year").over(w).alias("_prev_year"),
        F.lag(measure).over(w).alias("_prev_value"),
    )
    return prev.where(F.col("_prev_year") == F.col("year") - 1).select(
        (F.col("year") - 1).alias("year_from"),
        F.col("year").alias("year_to"),
        *entity,
        (F.col(measure) - F.col("_prev_value")).alias(alias),
    )
