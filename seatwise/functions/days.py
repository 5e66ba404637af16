"""Day-pattern expressions: which weekdays a booking meets.

Patterns look like ``MWF``, ``TR``, ``M-F`` or ``MWTH``; ``R`` is Thursday,
``S`` Saturday and ``U`` Sunday. The expansion is a pure column expression
(``array_intersect`` against the ordered week), so it stays in the JVM and
yields each weekday once, in calendar order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.text import col_of

# Weekday letters in calendar order: Monday to Sunday, Thursday written R.
WEEK = ("M", "T", "W", "R", "F", "S", "U")
# The working week used by free-slot searches.
WORK_WEEK = ("M", "T", "W", "R", "F")
# Range patterns and the days they stand for.
WEEKDAY_RANGES = {"M-F": ("M", "T", "W", "R", "F"), "M-S": ("M", "T", "W", "R", "F", "S")}
# Day placeholders that mean "no fixed meeting day".
DAY_PLACEHOLDERS = ("ARR", "UNKWN")


def _letters(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _sql_letters(values) -> str:
    return "array(" + ", ".join(f"'{v}'" for v in values) + ")"


def meeting_days_sql(expr: str) -> str:
    """``meeting_days`` as a Spark SQL expression over ``expr``."""
    u = f"upper(btrim({expr}))"
    placeholders = ", ".join(f"'{p}'" for p in DAY_PLACEHOLDERS)
    ranges = " ".join(f"WHEN {u} = '{p}' THEN {_sql_letters(span)}" for p, span in WEEKDAY_RANGES.items())
    return (
        f"(CASE WHEN {u} IS NULL OR {u} IN ({placeholders}, '') THEN CAST(array() AS ARRAY<STRING>) {ranges} "
        f"ELSE array_intersect({_sql_letters(WEEK)}, split(replace({u}, 'TH', 'R'), '')) END)"
    )


def meeting_days(days: Column | str = "days") -> Column:
    """Distinct weekdays a day pattern meets, in calendar order.

    'M-F' and 'M-S' are ranges; 'ARR', 'UNKWN', empty and null meet no day;
    otherwise 'TH' reads as R and each letter of M, T, W, R, F, S, U is a day.
    """
    if isinstance(days, str):
        return F.expr(meeting_days_sql(f"`{days}`"))
    u = F.upper(F.btrim(col_of(days)))
    empty = F.array().cast("array<string>")
    letters = F.array_intersect(_letters(WEEK), F.split(F.regexp_replace(u, "TH", "R"), ""))
    expr = F.when(u.isNull() | u.isin(*DAY_PLACEHOLDERS) | (u == ""), empty)
    for pattern, span in WEEKDAY_RANGES.items():
        expr = expr.when(u == pattern, _letters(span))
    return expr.otherwise(letters)


def weekday_bits(days: Column | str = "days") -> Column:
    """The weekdays a day pattern meets as the bits of a number, Monday the lowest.

    The rule is that of ``meeting_days``, read from the text without an array.
    """
    u = F.upper(F.btrim(col_of(days)))
    letters = F.replace(u, F.lit("TH"), F.lit("R"))
    found = F.lit(0)
    for i, d in enumerate(WEEK):
        found = found + F.when(F.contains(letters, F.lit(d)), 1 << i).otherwise(0)
    bits = F.when(u.isNull() | u.isin(*DAY_PLACEHOLDERS), 0)
    for pattern, span in WEEKDAY_RANGES.items():
        bits = bits.when(u == pattern, sum(1 << WEEK.index(d) for d in span))
    return bits.otherwise(found)


def weekday_letters(bits: Column) -> Column:
    """The letters of the weekdays in such a number, in calendar order."""
    texts = ["".join(d for i, d in enumerate(WEEK) if n >> i & 1) for n in range(1 << len(WEEK))]
    return F.get(F.array(*[F.lit(t) for t in texts]), bits)


def literal_days(days: Column | str = "days") -> Column:
    """Character-by-character expansion, kept as written.

    Exactly 'ARR' (any case) gives none and exactly 'M-F' gives the five
    working days; anything else gives one entry per character, repeats
    included, so 'MWTH' yields M, W, T, H and 'M-S' yields M, -, S.
    """
    d = col_of(days)
    empty = F.array().cast("array<string>")
    return (
        F.when(d.isNull() | (F.upper(d) == "ARR") | (d == ""), empty)
        .when(d == "M-F", _letters(WEEKDAY_RANGES["M-F"]))
        .otherwise(F.split(d, ""))
    )


def meets(day: str, days: Column | str = "days") -> Column:
    """True when the pattern meets ``day`` under the meeting-day rule."""
    return F.array_contains(meeting_days(days), F.lit(day))


def explode_days(df, days: str = "days", compat: bool = False, alias: str = "weekday"):
    """One row per meeting weekday of each row (rows meeting no day are dropped).

    ``compat`` uses the literal character-by-character expansion.
    """
    expand = literal_days(days) if compat else meeting_days(days)
    return df.withColumn(alias, F.explode(expand))
