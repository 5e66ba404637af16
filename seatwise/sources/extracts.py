"""Parse landed extract lines (``schedule_lines``) into cleaned schedule rows.

A line is stripped of a leading byte-order mark and a trailing CR, then
classified: blank and header lines are skipped, lines with fewer than nine
comma-separated fields are quarantined, the rest are loaded. Splitting is on
every comma without quoting, so a title containing a comma shifts the later
fields exactly as delivered; fields after the ninth are ignored.

The same column expressions serve the batch load and the streaming load, so
both produce identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.text import clean_text
from seatwise.operators.cleaning import CLEAN_FIELDS_SQL, KNOWN_HALL_SQL, RAW_FIELDS, SCHEDULE_COLUMNS, clean_exprs

LINE_KEY = ("file_name", "line_no")
LOADED_COLUMNS = ("file_name", "line_no", "received_at", *SCHEDULE_COLUMNS)
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "n_fields")

# Line kinds.
BLANK = "blank"
HEADER = "header"
SHORT = "short"
DATA = "data"


def stripped_line(line: Column | str = "line") -> Column:
    """The line without a leading U+FEFF and a trailing CR."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^\ufeff", ""), "\r$", "")


def classify(lines: DataFrame) -> DataFrame:
    """Adds ``text`` (stripped line), ``fields`` (split on commas), ``n_fields`` and ``kind``."""
    text = stripped_line("line")
    with_text = lines.withColumn("text", text).withColumn("fields", F.split(F.col("text"), ",", -1))
    first = F.lower(clean_text(F.get(F.col("fields"), 0)))
    kind = (
        F.when(clean_text(F.col("text")) == "", F.lit(BLANK))
        .when(first == "row_ref", F.lit(HEADER))
        .when(F.size("fields") < 9, F.lit(SHORT))
        .otherwise(F.lit(DATA))
    )
    return with_text.withColumn("n_fields", F.size("fields")).withColumn("kind", kind)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a line delivered twice counts once."""
    return lines.dropDuplicates(list(LINE_KEY))


def loaded_rows(classified: DataFrame) -> DataFrame:
    """Cleaned schedule rows of the data lines, one for each (file_name, line_no)."""
    # Repeats go before the text is split again, so that no arrays are sorted and shuffled.
    once = distinct_lines(classified.where(F.col("kind") == DATA).select("file_name", "line_no", "received_at", "text"))
    data = once.withColumn("fields", F.split("text", ",", -1))
    fields = {name: f"get(fields, {i})" for i, name in enumerate(RAW_FIELDS)}
    return data.selectExpr("file_name", "line_no", "received_at", *clean_exprs(fields))


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all text files in ``folder`` with the name of their file; a record ends at LF, CR or CRLF."""
    return spark.read.text(folder).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def imported_rows(classified: DataFrame) -> DataFrame:
    """Cleaned bookings of all data records, repeated ones included."""
    fields = {name: f"get(fields, {i})" for i, name in enumerate(RAW_FIELDS)}
    return classified.where(F.col("kind") == DATA).selectExpr("file_name", *clean_exprs(fields))


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Short lines with their field count, for inspection and repair."""
    return distinct_lines(classified.where(F.col("kind") == SHORT)).select(
        "file_name", "line_no", F.col("text").alias("line"), "n_fields"
    )


# -- reference SQL (DuckDB dialect) over the raw ``schedule_lines`` table ----------------

# Distinct lines with their stripped text, fields and kind.
CLASSIFIED_LINES_SQL = """SELECT file_name, line_no, received_at, text, fields, len(fields) AS n_fields,
  CASE WHEN regexp_replace(text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '' THEN 'blank'
       WHEN lower(regexp_replace(fields[1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'row_ref' THEN 'header'
       WHEN len(fields) < 9 THEN 'short'
       ELSE 'data' END AS kind
FROM (
  SELECT *, string_split(text, ',') AS fields FROM (
    SELECT file_name, line_no, received_at,
           regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') AS text
    FROM (SELECT DISTINCT ON (file_name, line_no) * FROM schedule_lines) d) s) f"""

LOADED_FIELDS_SQL = f"""SELECT file_name, line_no, received_at,
  fields[1] AS row_ref, fields[2] AS semester, fields[3] AS location, fields[4] AS days,
  fields[5] AS time_slot, fields[6] AS course_id, fields[7] AS course_name,
  fields[8] AS enrollment, fields[9] AS capacity
FROM ({CLASSIFIED_LINES_SQL}) c WHERE kind = 'data'"""

LOAD_SCHEDULE_EXTRACTS_SQL = f"""WITH lines AS ({LOADED_FIELDS_SQL})
SELECT file_name, line_no, received_at, clean.* EXCLUDE (file_name, line_no, received_at)
FROM ({CLEAN_FIELDS_SQL.replace("SELECT", "SELECT file_name, line_no, received_at,", 1).format(source="lines")}) clean"""

# The same lines imported from files: no line numbers, and a carriage return inside a line ends a record.
IMPORT_CSV_EXTRACTS_SQL = f"""SELECT * EXCLUDE (line_no, received_at) FROM ({LOAD_SCHEDULE_EXTRACTS_SQL}) l"""

# The continuous load ends with exactly the rows of the batch load.
STREAM_SCHEDULE_EXTRACTS_SQL = LOAD_SCHEDULE_EXTRACTS_SQL

STREAM_HALL_SEMESTER_ENROLLMENT_SQL = f"""SELECT hall, semester, sum(enrollment)::BIGINT AS enrollment
FROM ({LOAD_SCHEDULE_EXTRACTS_SQL}) l
WHERE {KNOWN_HALL_SQL} AND enrollment IS NOT NULL GROUP BY hall, semester"""
