"""Row filters over the cleaned schedule, as Spark ``Column`` predicates.

Text comparisons ignore case while grouping stays case-sensitive, so every
predicate lower- or upper-cases only inside the comparison. A predicate over a
null field is null, and ``where`` drops the row, as in SQL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.days import meets

# Hall placeholders of bookings without a real room.
HALL_PLACEHOLDERS = ("unknown", "arr")
# Day-pattern exclusion sets used by the analyses.
NO_UNKNOWN_DAYS = ("UNKWN",)
NO_PLACEHOLDER_DAYS = ("UNKWN", "ARR")
NO_UNKNOWN_OR_TR_DAYS = ("UNKWN", "TR", "R")


def known_hall() -> Column:
    """Hall is neither 'unknown' nor 'arr' (any case)."""
    return ~F.lower(F.col("hall")).isin(*HALL_PLACEHOLDERS)


def known_location() -> Column:
    """Whole location is not 'unknown' and does not start with 'arr ' (any case).

    A bare 'Arr' passes; 'ARR Arr' does not.
    """
    loc = F.lower(F.col("location"))
    return (loc != "unknown") & ~loc.startswith("arr ")


def exclude_days(patterns: Iterable[str]) -> Column:
    """Drops whole day patterns (any case)."""
    return ~F.upper(F.col("days")).isin(*[p.upper() for p in patterns])


def known_slot() -> Column:
    """Time slot is not 'unknown' (any case)."""
    return F.lower(F.col("time_slot")) != "unknown"


def in_years(years: tuple[int, int] | None) -> Column:
    """Year inside an inclusive range; a null year never passes.

    A short range is written as a set test, so the derived year is evaluated
    once per row instead of once per bound.
    """
    if years is None:
        return F.col("year").isNotNull()
    lo, hi = years
    if 0 <= hi - lo < 64:
        return F.col("year").isin(list(range(lo, hi + 1)))
    return F.col("year").between(lo, hi)


def in_semester(name: str) -> Column:
    return F.lower(F.col("semester")) == name.lower()


def in_halls(names: Iterable[str]) -> Column:
    return F.lower(F.col("hall")).isin(*[n.lower() for n in names])


def is_course(name: str) -> Column:
    return F.lower(F.col("course_name")) == name.lower()


def parsed(*measures: str) -> Column:
    """Every listed measure parsed as an integer."""
    cond = F.lit(True)
    for m in measures:
        cond = cond & F.col(m).isNotNull()
    return cond


def not_overbooked() -> Column:
    """Enrollment does not exceed capacity; 0 of 0 passes."""
    return F.col("enrollment") <= F.col("capacity")


def min_capacity(n: int) -> Column:
    return F.col("capacity") >= n


def occupies(day: str, slot: str) -> Column:
    """Booking meets ``day`` (meeting-day rule) in exactly ``slot``."""
    return meets(day) & (F.col("time_slot") == slot)


def all_of(*conds: Column) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out
