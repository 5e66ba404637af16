"""Scalar text helpers, all built from JVM-side Spark SQL expressions.

Every helper returns a ``Column`` so it fuses into whole-stage code generation
next to the scan; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by field trimming: every code point from U+0000 to U+0020
# (space, tab, CR, LF and the other control characters).
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

# Marker written for a null value in keyed text lines.
NULL_MARKER = "\\N"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020; null stays null.

    Most values carry no padding, so the full trim runs only when the first
    or last character is at most U+0020 (a text sorts below '!' exactly when
    it is empty or starts with such a character).
    """
    if isinstance(c, str):
        return F.expr(clean_text_sql(f"`{c}`"))
    padded = (c < F.lit("!")) | (F.substring(c, -1, 1) < F.lit("!"))
    return F.when(padded, F.btrim(c, F.lit(TRIM_CHARS))).otherwise(c)


def clean_text_sql(expr: str) -> str:
    """``clean_text`` as a Spark SQL expression over ``expr``."""
    chars = "".join("\\u%04x" % ord(ch) for ch in TRIM_CHARS)
    return (
        f"(CASE WHEN ({expr} < '!') OR (substring({expr}, -1, 1) < '!') "
        f"THEN btrim({expr}, '{chars}') ELSE {expr} END)"
    )


def to_int(c: Column | str) -> Column:
    """Signed 32-bit parse: null for '', 'N/A', '12.0' and overflow; '+5' and '-1' parse."""
    return col_of(c).try_cast("int")


def token(c: Column | str, sep: str, index: int) -> Column:
    """Piece ``index`` (from 0) of the text split on the literal ``sep``; '' when there is none.

    Uses a literal (non-regex) split.
    """
    return F.split_part(col_of(c), F.lit(sep), F.lit(index + 1))


def before_first(c: Column | str, sep: str = " ") -> Column:
    """Text up to the first ``sep``, or the whole text when it has none."""
    return F.substring_index(col_of(c), sep, 1)


def iequals(c: Column | str, value: str) -> Column:
    """Equality that ignores letter case."""
    return F.lower(col_of(c)) == F.lit(value.lower())


def label(sep: str, *cols: Column | str) -> Column:
    """Join fields into one key text; a null field is written as the null marker."""
    return F.concat_ws(sep, *[F.coalesce(col_of(c).cast("string"), F.lit(NULL_MARKER)) for c in cols])


def year_range(year_from: Column | str, year_to: Column | str) -> Column:
    """Label such as '2014-2015'."""
    return F.concat_ws("-", col_of(year_from).cast("string"), col_of(year_to).cast("string"))


def bin_start(c: Column | str, size: float, origin: float = 0.0) -> Column:
    """Start of the fixed-width bin holding the value."""
    return F.lit(origin) + F.floor((col_of(c) - F.lit(origin)) / F.lit(size)) * F.lit(size)
