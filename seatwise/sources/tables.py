"""Readers for the registrar tables and raw extract files.

All readers pass an explicit schema, so nothing is inferred and the scan reads
only the columns a plan asks for (Parquet column pruning).
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine positional fields of a booking record, in extract order.
BOOKING_FIELDS = (
    "row_ref",
    "semester",
    "location",
    "days",
    "time_slot",
    "course_id",
    "course_name",
    "enrollment",
    "capacity",
)

BOOKINGS_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in BOOKING_FIELDS])

SCHEDULE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)

TERM_CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("semester", T.StringType(), True),
        T.StructField("season", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("term_order", T.LongType(), True),
        T.StructField("starts_on", T.DateType(), True),
        T.StructField("ends_on", T.DateType(), True),
    ]
)

REPORT_FILTERS_SCHEMA = T.StructType(
    [
        T.StructField("filter_id", T.LongType(), True),
        T.StructField("sheet", T.StringType(), True),
        T.StructField("field", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("value2", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
    ]
)

ROOMS_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType(), True),
        T.StructField("hall", T.StringType(), True),
        T.StructField("seats", T.IntegerType(), True),
    ]
)

SECTION_INSTRUCTORS_SCHEMA = T.StructType(
    [
        T.StructField("row_ref", T.StringType(), True),
        T.StructField("instructor_id", T.LongType(), True),
    ]
)

TABLE_SCHEMAS = {
    "bookings": BOOKINGS_SCHEMA,
    "schedule_lines": SCHEDULE_LINES_SCHEMA,
    "term_calendar": TERM_CALENDAR_SCHEMA,
    "report_filters": REPORT_FILTERS_SCHEMA,
    "rooms": ROOMS_SCHEMA,
    "section_instructors": SECTION_INSTRUCTORS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the registrar tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bookings")


def read_schedule_csv(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Headerless, unquoted booking extracts from one or more paths.

    Fields are read positionally as text: extra trailing fields are ignored
    and a short record gets nulls, so a comma inside a title shifts the later
    fields exactly as the extract delivered them.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (
        spark.read.schema(BOOKINGS_SCHEMA)
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(paths)
    )
