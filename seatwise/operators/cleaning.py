"""Turn raw nine-field booking records into the cleaned schedule.

``normalize`` is one narrow projection: it fuses with the scan in a single
whole-stage-codegen span and never shuffles, so it costs the same per row at
any scale. Analyses take its output; ``sources.results.materialize`` stores it
partitioned by year so year-range analyses prune whole directories.

The projection is written as one Spark SQL expression per output column and
handed to ``selectExpr``: the JVM parses each once, which keeps building a
query cheap on the driver (a column-by-column build costs several times more
Python-to-JVM calls for the same plan).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seatwise.functions.text import clean_text_sql

SCHEDULE_COLUMNS = (
    "row_ref",
    "semester",
    "season",
    "year",
    "location",
    "hall",
    "room",
    "days",
    "time_slot",
    "slot_start",
    "course_id",
    "course_name",
    "enrollment_raw",
    "capacity_raw",
    "enrollment",
    "capacity",
)

SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name in ("year", "enrollment", "capacity") else T.StringType(), True)
        for name in SCHEDULE_COLUMNS
    ]
)

RAW_FIELDS = ("row_ref", "semester", "location", "days", "time_slot", "course_id", "course_name", "enrollment", "capacity")


def clean_exprs(fields: Mapping[str, str]) -> list[str]:
    """Spark SQL expressions of the cleaned schedule columns.

    ``fields`` maps each of the nine raw field names to the SQL expression
    that reads it (a column name, or an element of a split line).
    """
    t = {name: clean_text_sql(fields[name]) for name in RAW_FIELDS}
    sem, loc, slot = t["semester"], t["location"], t["time_slot"]
    return [
        f"{t['row_ref']} AS row_ref",
        f"{sem} AS semester",
        f"substring_index({sem}, ' ', 1) AS season",
        f"try_cast(split_part({sem}, ' ', 2) AS INT) AS year",
        f"{loc} AS location",
        f"substring_index({loc}, ' ', 1) AS hall",
        f"CASE WHEN instr({loc}, ' ') > 0 THEN substr({loc}, instr({loc}, ' ') + 1) END AS room",
        f"{t['days']} AS days",
        f"{slot} AS time_slot",
        f"substring_index({slot}, ' ', 1) AS slot_start",
        f"{t['course_id']} AS course_id",
        f"{t['course_name']} AS course_name",
        f"{t['enrollment']} AS enrollment_raw",
        f"{t['capacity']} AS capacity_raw",
        f"try_cast({t['enrollment']} AS INT) AS enrollment",
        f"try_cast({t['capacity']} AS INT) AS capacity",
    ]


def normalize(raw: DataFrame) -> DataFrame:
    """Trim every field and derive term, hall, room, slot and parsed measures.

    One output row per input row; repeated rows stay, case is kept, null stays
    null. Every field is trimmed of characters up to U+0020. ``year`` is the
    second single-space token of the semester as an integer (so 'Fall' and
    'Fall  2015' give null); ``hall`` is the location up to its first space
    and ``room`` the rest; ``enrollment`` and ``capacity`` are signed 32-bit
    parses of the trimmed text, null when they do not parse ('', 'N/A',
    '12.0', overflow).
    """
    return raw.selectExpr(*clean_exprs({name: f"`{name}`" for name in RAW_FIELDS}))


# -- reference SQL ----------------------------------------------------------------
# The same cleaning in portable SQL (DuckDB dialect), used by the tests to check
# every analysis against an independent implementation. ``{source}`` is a
# relation with the nine raw fields.


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS INTEGER) END"


CLEAN_FIELDS_SQL = f"""
SELECT
  {_trim_sql('row_ref')} AS row_ref,
  {_trim_sql('semester')} AS semester,
  split_part({_trim_sql('semester')}, ' ', 1) AS season,
  {_int_sql(f"split_part({_trim_sql('semester')}, ' ', 2)")} AS year,
  {_trim_sql('location')} AS location,
  split_part({_trim_sql('location')}, ' ', 1) AS hall,
  CASE WHEN strpos({_trim_sql('location')}, ' ') > 0
       THEN substr({_trim_sql('location')}, strpos({_trim_sql('location')}, ' ') + 1) END AS room,
  {_trim_sql('days')} AS days,
  {_trim_sql('time_slot')} AS time_slot,
  split_part({_trim_sql('time_slot')}, ' ', 1) AS slot_start,
  {_trim_sql('course_id')} AS course_id,
  {_trim_sql('course_name')} AS course_name,
  {_trim_sql('enrollment')} AS enrollment_raw,
  {_trim_sql('capacity')} AS capacity_raw,
  {_int_sql(_trim_sql('enrollment'))} AS enrollment,
  {_int_sql(_trim_sql('capacity'))} AS capacity
FROM {{source}}
"""

# The cleaned schedule of the raw ``bookings`` table.
CLEAN_BOOKINGS_SQL = CLEAN_FIELDS_SQL.format(source="bookings")

# Meeting weekdays of a cleaned ``days`` value, in calendar order.
MEETING_DAYS_SQL = """(CASE
  WHEN upper(trim(days)) IS NULL OR upper(trim(days)) IN ('ARR', 'UNKWN', '') THEN []::VARCHAR[]
  WHEN upper(trim(days)) = 'M-F' THEN ['M', 'T', 'W', 'R', 'F']
  WHEN upper(trim(days)) = 'M-S' THEN ['M', 'T', 'W', 'R', 'F', 'S']
  ELSE list_filter(['M', 'T', 'W', 'R', 'F', 'S', 'U'],
                   lambda d: contains(replace(upper(trim(days)), 'TH', 'R'), d))
END)"""

KNOWN_HALL_SQL = "lower(hall) NOT IN ('unknown', 'arr')"


def with_clean(query: str) -> str:
    """A full statement: ``query`` reads the cleaned bookings as ``clean``.

    A query with its own WITH clause gets ``clean`` prepended to that clause.
    """
    head = query.lstrip()
    for prefix in ("WITH RECURSIVE ", "WITH "):
        if head.startswith(prefix):
            return f"{prefix}clean AS ({CLEAN_BOOKINGS_SQL}),\n{head[len(prefix):]}"
    return f"WITH clean AS ({CLEAN_BOOKINGS_SQL})\n{query}"


NORMALIZE_BOOKINGS_SQL = with_clean("SELECT * FROM clean")
