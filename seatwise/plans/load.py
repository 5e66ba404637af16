"""Hall, day and slot load: how much teaching each hall, day pattern and slot carries.

Counts are over distinct keys (a course offered in several rooms or delivered
twice counts once) unless an analysis says otherwise. Distinct steps shuffle on
the full distinct key, so a hall holding a third of all rows is spread over
many tasks; the final counts are partial-aggregated before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.days import literal_days, meeting_days
from seatwise.functions.predicates import (
    NO_PLACEHOLDER_DAYS,
    NO_UNKNOWN_DAYS,
    all_of,
    exclude_days,
    in_halls,
    in_semester,
    in_years,
    known_hall,
    known_location,
    known_slot,
    parsed,
)
from seatwise.functions.text import bin_start, iequals, token
from seatwise.operators.aggregates import DAY_COURSE, OFFERING, SLOT_COURSE, count_distinct_by, sum_by
from seatwise.operators.cleaning import KNOWN_HALL_SQL, MEETING_DAYS_SQL, with_clean

# Halls of the room-capacity report by default.
DEFAULT_CAPACITY_HALLS = ("Wexley", "Corrigan", "Talbot", "Pruett")


def hall_semester_enrollment(schedule: DataFrame) -> DataFrame:
    """Total enrollment per hall and semester over all rows (no distinct step).

    Columns: hall, semester, enrollment.
    """
    rows = schedule.where(known_hall() & parsed("enrollment"))
    return sum_by(rows, ["hall", "semester"], "enrollment")


def hall_room_capacity(
    schedule: DataFrame,
    halls: Sequence[str] = DEFAULT_CAPACITY_HALLS,
    years: tuple[int, int] = (2013, 2016),
) -> DataFrame:
    """Seats of selected halls per year; each room counted once per semester at its largest booking.

    Columns: year, hall, capacity.
    """
    rows = schedule.where(
        all_of(known_hall(), in_halls(halls), exclude_days(NO_UNKNOWN_DAYS), known_slot(), in_years(years), parsed("capacity"))
    )
    peaks = rows.groupBy("semester", "location", "year", "hall").agg(
        F.greatest(F.max("capacity"), F.lit(0)).alias("_peak")
    )
    return peaks.groupBy("year", "hall").agg(F.sum(F.col("_peak").cast("long")).alias("capacity"))


def offered_seats_per_hall_year(schedule: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    """Capacity summed over distinct offerings per (year, hall)."""
    rows = schedule.where(known_hall() & in_years(years) & parsed("capacity"))
    offerings = rows.select(*OFFERING, "capacity").distinct()
    return sum_by(offerings, ["year", "hall"], "capacity")


def hall_offered_capacity(schedule: DataFrame, years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Seats offered per hall and year over distinct offerings. Columns: year, hall, capacity."""
    return offered_seats_per_hall_year(schedule, years)


def hall_offered_capacity_compat(schedule: DataFrame, years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Offered seats summed from a positional token, under the literal legacy rule.

    The summed value is the second single-space token of
    ``course_name + ' ' + capacity_raw``: the capacity for a one-word title,
    the title's second word otherwise ('Drawing 2' adds 2). Offerings whose
    token is not a 32-bit integer are dropped. Columns: year, hall, capacity.
    """
    rows = schedule.where(known_hall() & in_years(years))
    offerings = rows.select(*OFFERING).distinct()
    seats = token(F.concat(F.col("course_name"), F.lit(" "), F.col("capacity_raw")), " ", 1).try_cast("int")
    kept = offerings.select("year", "hall", seats.alias("capacity")).where(F.col("capacity").isNotNull())
    return sum_by(kept, ["year", "hall"], "capacity")


def hall_slot_load(schedule: DataFrame, hall: str = "Wexley", years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Distinct courses of one hall per year, day pattern and slot start.

    Slots sharing a start word merge. Columns: year, hall, days, slot_start, n_courses.
    """
    rows = schedule.where(
        all_of(known_hall(), iequals("hall", hall), exclude_days(NO_PLACEHOLDER_DAYS), known_slot(), in_years(years))
    )
    return count_distinct_by(rows, SLOT_COURSE, ["year", "hall", "days", "slot_start"], "n_courses")


def day_course_counts(schedule: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    rows = schedule.where(known_hall() & exclude_days(NO_PLACEHOLDER_DAYS) & in_years(years))
    return count_distinct_by(rows, DAY_COURSE, ["year", "hall", "days"], "n_courses")


def hall_day_load(schedule: DataFrame, years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Distinct courses per year, hall and (unexpanded) day pattern. Columns: year, hall, days, n_courses."""
    return day_course_counts(schedule, years)


def busiest_hall_per_year(schedule: DataFrame) -> DataFrame:
    """The hall(s) hosting the most distinct courses each year; ties all kept.

    The window runs over one row per (year, hall), so each year partition holds
    only that year's halls. Columns: year, hall, n_courses.
    """
    rows = schedule.where(known_hall() & exclude_days(NO_PLACEHOLDER_DAYS) & in_years(None))
    per_hall = count_distinct_by(rows, DAY_COURSE, ["year", "hall"], "n_courses")
    best = F.max("n_courses").over(Window.partitionBy("year"))
    return per_hall.withColumn("_best", best).where(F.col("n_courses") == F.col("_best")).drop("_best")


def hall_offerings(schedule: DataFrame, years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Distinct offerings per hall and year; measures are never parsed. Columns: year, hall, n_offerings."""
    rows = schedule.where(known_hall() & in_years(years))
    return count_distinct_by(rows, OFFERING, ["year", "hall"], "n_offerings")


def subjects_by_year(schedule: DataFrame) -> DataFrame:
    """Distinct (semester, title) pairs per year; a title taught in two semesters counts twice.

    Columns: year, n_subjects.
    """
    rows = schedule.where(all_of(known_location(), exclude_days(NO_UNKNOWN_DAYS), known_slot(), in_years(None)))
    return count_distinct_by(rows, ["semester", "course_name"], ["year"], "n_subjects")


def _weekday_rows(schedule: DataFrame, semester: str) -> DataFrame:
    rows = schedule.where(all_of(known_hall(), in_semester(semester), exclude_days(NO_UNKNOWN_DAYS), known_slot()))
    return rows.select("semester", "course_name", "time_slot", "days").distinct()


def weekday_slot_load(schedule: DataFrame, semester: str = "Spring 2016") -> DataFrame:
    """Distinct courses meeting on each weekday and slot of one semester.

    Distinct (semester, title, slot, pattern) first, then each is expanded to
    its meeting days, so a title with both 'MW' and 'MWF' counts twice on
    Monday. Columns: time_slot, weekday, n_courses.
    """
    tuples = _weekday_rows(schedule, semester)
    expanded = tuples.select("time_slot", F.explode(meeting_days("days")).alias("weekday"))
    return expanded.groupBy("time_slot", "weekday").agg(F.count(F.lit(1)).alias("n_courses"))


def weekday_slot_load_compat(schedule: DataFrame, semester: str = "Spring 2016") -> DataFrame:
    """As ``weekday_slot_load`` with literal character-by-character day expansion."""
    tuples = _weekday_rows(schedule, semester)
    expanded = tuples.select("time_slot", F.explode(literal_days("days")).alias("weekday"))
    return expanded.groupBy("time_slot", "weekday").agg(F.count(F.lit(1)).alias("n_courses"))


def weekday_slot_load_bins(schedule: DataFrame, size: float = 2.73, semester: str = "Spring 2016") -> DataFrame:
    """Histogram of weekday-and-slot course counts in fixed-width bins. Columns: bin_start, n_cells."""
    cells = weekday_slot_load(schedule, semester)
    return cells.groupBy(bin_start("n_courses", size).alias("bin_start")).agg(F.count(F.lit(1)).alias("n_cells"))


def hall_case_variants(schedule: DataFrame) -> DataFrame:
    """Hall names that differ only by letter case.

    The spelling set per lower-case form is bounded by the number of case
    variants, and partial aggregation keeps hot halls to one partial row per
    task. Columns: hall_key, spellings, n_rows.
    """
    rows = schedule.where(known_hall())
    grouped = rows.groupBy(F.lower("hall").alias("hall_key")).agg(
        F.array_sort(F.collect_set("hall")).alias("spellings"), F.count(F.lit(1)).alias("n_rows")
    )
    return grouped.where(F.size("spellings") >= 2)


#: Binary logarithm of the registers in a sketch of distinct courses.
SKETCH_SIZE = 14


def approx_distinct_courses_by_hall(schedule: DataFrame) -> DataFrame:
    """Estimated distinct (course_id, course_name) pairs per hall and year, for dashboards.

    One aggregation with mergeable sketches: each task sends one for a hall and
    year, however many rows it has. Small groups are kept as lists of hashes and
    counted almost exactly; large ones have a standard error below 1%. A null
    part of the pair counts as a value. Columns: year, hall, n_courses_approx.
    """
    rows = schedule.where(known_hall() & F.col("year").isNotNull())
    # A hash passes over nulls, so each part goes in with a mark of whether it is null.
    pair = F.xxhash64(F.isnull("course_id"), "course_id", F.isnull("course_name"), "course_name")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(pair, SKETCH_SIZE))
    return rows.groupBy("year", "hall").agg(estimate.alias("n_courses_approx"))


def meeting_days_rows(schedule: DataFrame) -> DataFrame:
    """One row per booking row and meeting weekday. Columns: row_ref, semester, location, days, time_slot, weekday."""
    return schedule.select(
        "row_ref", "semester", "location", "days", "time_slot", F.explode(meeting_days("days")).alias("weekday")
    )


# -- reference SQL (DuckDB dialect) over the cleaned bookings ``clean`` -------------------

_NOT_PLACEHOLDER_DAYS_SQL = "upper(days) NOT IN ('UNKWN', 'ARR')"
_KNOWN_SLOT_SQL = "lower(time_slot) <> 'unknown'"

HALL_SEMESTER_ENROLLMENT_QUERY = f"""SELECT hall, semester, sum(enrollment)::BIGINT AS enrollment
FROM clean WHERE {KNOWN_HALL_SQL} AND enrollment IS NOT NULL GROUP BY hall, semester"""

HALL_ROOM_CAPACITY_QUERY = f"""WITH p AS (
  SELECT semester, location, year, hall, greatest(max(capacity), 0) AS pk
  FROM clean
  WHERE {KNOWN_HALL_SQL} AND lower(hall) IN ('wexley', 'corrigan', 'talbot', 'pruett')
    AND upper(days) <> 'UNKWN' AND {_KNOWN_SLOT_SQL} AND year BETWEEN 2013 AND 2016 AND capacity IS NOT NULL
  GROUP BY semester, location, year, hall)
SELECT year, hall, sum(pk)::BIGINT AS capacity FROM p GROUP BY year, hall"""

HALL_OFFERED_CAPACITY_QUERY = f"""SELECT year, hall, sum(capacity)::BIGINT AS capacity FROM (
  SELECT DISTINCT season, year, hall, course_id, course_name, enrollment_raw, capacity_raw, capacity
  FROM clean WHERE {KNOWN_HALL_SQL} AND year BETWEEN 2014 AND 2016 AND capacity IS NOT NULL) o
GROUP BY year, hall"""

HALL_OFFERED_CAPACITY_COMPAT_QUERY = f"""WITH o AS (
  SELECT DISTINCT season, year, hall, course_id, course_name, enrollment_raw, capacity_raw
  FROM clean WHERE {KNOWN_HALL_SQL} AND year BETWEEN 2014 AND 2016),
t AS (SELECT year, hall, split_part(course_name || ' ' || capacity_raw, ' ', 2) AS tok FROM o)
SELECT year, hall, sum(try_cast(tok AS INTEGER))::BIGINT AS capacity
FROM t WHERE regexp_full_match(tok, '[+-]?[0-9]+') AND try_cast(tok AS INTEGER) IS NOT NULL
GROUP BY year, hall"""

HALL_SLOT_LOAD_QUERY = f"""SELECT year, hall, days, slot_start, count(*) AS n_courses FROM (
  SELECT DISTINCT season, year, hall, days, course_id, course_name, time_slot, slot_start
  FROM clean
  WHERE {KNOWN_HALL_SQL} AND lower(hall) = 'wexley' AND {_NOT_PLACEHOLDER_DAYS_SQL} AND {_KNOWN_SLOT_SQL}
    AND year BETWEEN 2014 AND 2016) d
GROUP BY year, hall, days, slot_start"""

HALL_DAY_LOAD_QUERY = f"""SELECT year, hall, days, count(*) AS n_courses FROM (
  SELECT DISTINCT season, year, hall, days, course_id, course_name
  FROM clean WHERE {KNOWN_HALL_SQL} AND {_NOT_PLACEHOLDER_DAYS_SQL} AND year BETWEEN 2014 AND 2016) d
GROUP BY year, hall, days"""

BUSIEST_HALL_PER_YEAR_QUERY = f"""WITH c AS (
  SELECT year, hall, count(*) AS n_courses FROM (
    SELECT DISTINCT season, year, hall, days, course_id, course_name
    FROM clean WHERE {KNOWN_HALL_SQL} AND {_NOT_PLACEHOLDER_DAYS_SQL} AND year IS NOT NULL) d
  GROUP BY year, hall)
SELECT year, hall, n_courses FROM c
WHERE n_courses = (SELECT max(n_courses) FROM c c2 WHERE c2.year = c.year)"""

HALL_OFFERINGS_QUERY = f"""SELECT year, hall, count(*) AS n_offerings FROM (
  SELECT DISTINCT season, year, hall, course_id, course_name, enrollment_raw, capacity_raw
  FROM clean WHERE {KNOWN_HALL_SQL} AND year BETWEEN 2014 AND 2016) o
GROUP BY year, hall"""

SUBJECTS_BY_YEAR_QUERY = f"""SELECT year, count(*) AS n_subjects FROM (
  SELECT DISTINCT year, semester, course_name FROM clean
  WHERE lower(location) <> 'unknown' AND NOT starts_with(lower(location), 'arr ')
    AND upper(days) <> 'UNKWN' AND {_KNOWN_SLOT_SQL} AND year IS NOT NULL) s
GROUP BY year"""

_WEEKDAY_TUPLES_SQL = f"""SELECT DISTINCT semester, course_name, time_slot, days FROM clean
  WHERE {KNOWN_HALL_SQL} AND lower(semester) = 'spring 2016' AND upper(days) <> 'UNKWN' AND {_KNOWN_SLOT_SQL}"""

WEEKDAY_SLOT_LOAD_QUERY = f"""SELECT time_slot, weekday, count(*) AS n_courses FROM (
  SELECT time_slot, unnest({MEETING_DAYS_SQL}) AS weekday FROM ({_WEEKDAY_TUPLES_SQL}) t) e
GROUP BY time_slot, weekday"""

WEEKDAY_SLOT_LOAD_COMPAT_QUERY = f"""SELECT time_slot, weekday, count(*) AS n_courses FROM (
  SELECT time_slot, unnest(CASE
    WHEN upper(days) = 'ARR' OR days = '' THEN []::VARCHAR[]
    WHEN days = 'M-F' THEN ['M', 'T', 'W', 'R', 'F']
    ELSE string_split(days, '') END) AS weekday
  FROM ({_WEEKDAY_TUPLES_SQL}) t) e
GROUP BY time_slot, weekday"""

WEEKDAY_SLOT_LOAD_BINS_QUERY = f"""SELECT 2.73::DOUBLE * floor(n_courses::DOUBLE / 2.73::DOUBLE) AS bin_start,
       count(*) AS n_cells
FROM ({WEEKDAY_SLOT_LOAD_QUERY}) w GROUP BY 1"""

HALL_CASE_VARIANTS_QUERY = f"""SELECT lower(hall) AS hall_key, list_sort(list(DISTINCT hall)) AS spellings,
       count(*) AS n_rows
FROM clean WHERE {KNOWN_HALL_SQL} GROUP BY lower(hall) HAVING count(DISTINCT hall) >= 2"""

MEETING_DAYS_ROWS_QUERY = f"""SELECT row_ref, semester, location, days, time_slot, unnest({MEETING_DAYS_SQL}) AS weekday
FROM clean"""

HALL_SEMESTER_ENROLLMENT_SQL = with_clean(HALL_SEMESTER_ENROLLMENT_QUERY)
HALL_ROOM_CAPACITY_SQL = with_clean(HALL_ROOM_CAPACITY_QUERY)
HALL_OFFERED_CAPACITY_SQL = with_clean(HALL_OFFERED_CAPACITY_QUERY)
HALL_OFFERED_CAPACITY_COMPAT_SQL = with_clean(HALL_OFFERED_CAPACITY_COMPAT_QUERY)
HALL_SLOT_LOAD_SQL = with_clean(HALL_SLOT_LOAD_QUERY)
HALL_DAY_LOAD_SQL = with_clean(HALL_DAY_LOAD_QUERY)
BUSIEST_HALL_PER_YEAR_SQL = with_clean(BUSIEST_HALL_PER_YEAR_QUERY)
HALL_OFFERINGS_SQL = with_clean(HALL_OFFERINGS_QUERY)
SUBJECTS_BY_YEAR_SQL = with_clean(SUBJECTS_BY_YEAR_QUERY)
WEEKDAY_SLOT_LOAD_SQL = with_clean(WEEKDAY_SLOT_LOAD_QUERY)
WEEKDAY_SLOT_LOAD_COMPAT_SQL = with_clean(WEEKDAY_SLOT_LOAD_COMPAT_QUERY)
WEEKDAY_SLOT_LOAD_BINS_SQL = with_clean(WEEKDAY_SLOT_LOAD_BINS_QUERY)
HALL_CASE_VARIANTS_SQL = with_clean(HALL_CASE_VARIANTS_QUERY)
MEETING_DAYS_ROWS_SQL = with_clean(MEETING_DAYS_ROWS_QUERY)

APPROX_DISTINCT_COURSES_BY_HALL_SQL = with_clean(f"""SELECT year, hall, count(*) AS n_courses_approx FROM (
  SELECT DISTINCT year, hall, course_id, course_name FROM clean WHERE {KNOWN_HALL_SQL} AND year IS NOT NULL) d
GROUP BY year, hall""")
