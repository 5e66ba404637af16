"""Sinks and readers for published results.

* Keyed text: ``key<TAB>value`` lines, the key being several columns joined by
  separators (for example ``year hall`` or ``range_id_name``). Null values are
  written as ``\\N`` and read back as null; a null percentage is written ``NaN``.
* Delimited exports: one line per row and one field per column, for reporting tools
  and for reports that are built from them. Reading one back changes no value.
* Snapshots: Parquet, optionally partitioned, for repeated queries.

Readers take explicit layouts and schemas, so course IDs keep their leading
zeros and nothing is inferred.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions.text import NULL_MARKER

# Patterns a key field may match inside a keyed-text line.
ANY = ".*"  # free text, may contain separators; at most one per layout
NO_SPACE = "[^ ]*"
NO_UNDERSCORE = "[^_]*"
INTEGER = "-?[0-9]+|\\\\N"


@dataclass(frozen=True)
class KeyField:
    name: str
    dtype: T.DataType
    pattern: str


@dataclass(frozen=True)
class KeyLayout:
    """How one result is laid out as ``key<TAB>value`` text.

    ``fields`` and ``seps`` alternate: field, sep, field, ... A ``range`` field
    pair (``year_from``, ``year_to``) is written ``from-to``.
    """

    fields: tuple[KeyField, ...]
    seps: tuple[str, ...]
    value: KeyField

    def key_columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def schema(self) -> T.StructType:
        """The columns of the result with their types."""
        return T.StructType([T.StructField(f.name, f.dtype) for f in (*self.fields, self.value)])

    def line(self) -> Column:
        parts: list[Column] = []
        for i, f in enumerate(self.fields):
            if i:
                parts.append(F.lit(self.seps[i - 1]))
            parts.append(_format(F.col(f.name), f))
        parts.append(F.lit("\t"))
        parts.append(_format_value(F.col(self.value.name), self.value.dtype))
        return F.concat(*parts)

    def regex(self) -> str:
        out = "(?s)^"
        for i, f in enumerate(self.fields):
            if i:
                out += re.escape(self.seps[i - 1])
            out += f"({f.pattern})"
        return out + "\t(.*)$"


# Written as a backslash and a letter: what would end a line, a key or, in fields that
# must not hold it, a field. The backslash comes first.
ESCAPES = {"\\": "b", "\n": "n", "\r": "r", "\t": "t"}
SEPARATOR_ESCAPES = {NO_SPACE: {" ": "s"}, NO_UNDERSCORE: {"_": "u"}}


def _escapes(f: KeyField | None) -> dict[str, str]:
    return ESCAPES | SEPARATOR_ESCAPES.get(f.pattern, {}) if f is not None and isinstance(f.dtype, T.StringType) else {}


def _escaped(text: Column, escapes: dict[str, str]) -> Column:
    for character, letter in escapes.items():
        text = F.replace(text, F.lit(character), F.lit("\\" + letter))
    return text


def _plain(text: Column, escapes: dict[str, str]) -> Column:
    for character, letter in reversed(escapes.items()):
        text = F.replace(text, F.lit("\\" + letter), F.lit(character))
    return text


def _format(c: Column, f: KeyField | None = None) -> Column:
    return F.coalesce(_escaped(c.cast("string"), _escapes(f)), F.lit(NULL_MARKER))


def _format_value(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(c.cast("string"), F.lit("NaN"))
    return _format(c)


def _parse(text: Column, f: KeyField) -> Column:
    dtype = f.dtype
    if isinstance(dtype, T.StringType):
        return F.when(text == NULL_MARKER, F.lit(None).cast("string")).otherwise(_plain(text, _escapes(f)))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(text.isin("NaN", NULL_MARKER), F.lit(None).cast(dtype)).otherwise(text.try_cast(dtype))
    return F.when(text == NULL_MARKER, F.lit(None).cast(dtype)).otherwise(text.try_cast(dtype))


def write_keyed_text(df: DataFrame, layout: KeyLayout, path: str, sort: bool = True, mode: str = "errorifexists") -> None:
    """Writes ``key<TAB>value`` lines; with ``sort`` the lines are in byte order of the text.

    ``mode`` is Spark's save mode: by default an existing ``path`` is an error,
    and only ``"overwrite"`` replaces it.

    The sort is a range-partitioned global sort of the (already aggregated)
    result, so the files read in key order without collapsing to one task.
    """
    lines = df.select(layout.line().alias("value"))
    if sort:
        lines = lines.orderBy(F.col("value").cast("binary"))
    lines.write.mode(mode).text(path)


def read_keyed_text(spark: SparkSession, path: str, layout: KeyLayout) -> DataFrame:
    """Loads keyed text lines back as typed columns; a line that doesn't fit the layout is an error."""
    regex = layout.regex()
    text = spark.read.text(path)
    fits = F.when(F.col("value").rlike(regex), F.col("value"))
    text = text.select(F.coalesce(fits, F.raise_error(F.concat(F.lit("not a line of this result: "), "value"))).alias("value"))
    cols = []
    for i, f in enumerate([*layout.fields, layout.value], start=1):
        cols.append(_parse(F.regexp_extract("value", regex, i), f).alias(f.name))
    return text.select(*cols)


def _table_escapes(sep: str) -> dict[str, str]:
    return ESCAPES if sep in ESCAPES else ESCAPES | {sep: "s"}


def write_table(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Exports a result as lines with one field per column, in the order of the columns.

    Null is written ``\\N``; inside a text, a backslash, a line break or the separator
    is written as a backslash and a letter. So a row is always one line, and large
    exports are read by many tasks.
    """
    fields = []
    for f in df.schema.fields:
        text = F.col(f"`{f.name}`").cast("string")
        fields.append(F.coalesce(_escaped(text, _table_escapes(sep)) if isinstance(f.dataType, T.StringType) else text, F.lit(NULL_MARKER)))
    df.select(F.concat_ws(sep, *fields).alias("value")).write.mode(mode).text(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Loads an exported result with declared columns; a line with other fields is an error."""
    fields = F.split("value", re.escape(sep), -1)
    fits = F.when(F.size(fields) == len(schema), fields)
    lines = spark.read.text(path).select(F.coalesce(fits, F.raise_error(F.concat(F.lit("not a line of this export: "), "value"))).alias("fields"))
    columns = []
    for i, f in enumerate(schema.fields):
        text = F.get("fields", F.lit(i))
        value = _plain(text, _table_escapes(sep)) if isinstance(f.dataType, T.StringType) else text.cast(f.dataType)
        columns.append(F.when(text != NULL_MARKER, value).alias(f.name))
    return lines.select(*columns)


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Snapshots a table as Parquet, partitioned for pruning when asked.

    A partitioned write is rebalanced on the partition columns first: rows of
    one partition value are gathered into few tasks, so each task writes few
    files instead of one per value, and adaptive execution splits a large
    value (a busy year) over several tasks and merges small ones, keeping
    files near the advisory partition size.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def field(name: str, dtype: T.DataType, pattern: str) -> KeyField:
    return KeyField(name, dtype, pattern)


def layout(spec: Sequence, value: KeyField) -> KeyLayout:
    """Builds a layout from ``[field, sep, field, sep, ...]``."""
    fields = tuple(s for s in spec if isinstance(s, KeyField))
    seps = tuple(s for s in spec if isinstance(s, str))
    return KeyLayout(fields, seps, value)
