"""Course popularity, history, search and identity.

Peaks: a course's enrollment in a semester is the largest section of each ID
(never negative), summed over the IDs that share the title, so repeated rows
and parallel sections do not inflate it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.predicates import (
    NO_UNKNOWN_DAYS,
    NO_UNKNOWN_OR_TR_DAYS,
    all_of,
    exclude_days,
    in_years,
    is_course,
    known_hall,
    known_slot,
    parsed,
)
from seatwise.operators.aggregates import OFFERING, TERM_COURSE, dealt, sum_by, sum_of_peaks
from seatwise.operators.cleaning import KNOWN_HALL_SQL, with_clean
from seatwise.operators.graph import connected_components


def _popular_rows(schedule: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    return schedule.where(
        all_of(known_hall(), exclude_days(NO_UNKNOWN_OR_TR_DAYS), known_slot(), in_years(years), parsed("enrollment"))
    )


def semester_course_enrollment(schedule: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    """Peak enrollment per (semester, title, ID) summed over IDs: semester, course_name, enrollment."""
    return sum_of_peaks(_popular_rows(schedule, years), TERM_COURSE, ["semester", "course_name"], "enrollment")


def popular_courses_by_semester(
    schedule: DataFrame, years: tuple[int, int] = (2011, 2016), min_enrollment: int = 300
) -> DataFrame:
    """Titles whose peaks, summed over IDs, reach ``min_enrollment`` in a semester.

    Columns: semester, course_name, enrollment.
    """
    return semester_course_enrollment(schedule, years).where(F.col("enrollment") >= min_enrollment)


def popular_courses(schedule: DataFrame, years: tuple[int, int] = (2015, 2016), min_enrollment: int = 500) -> DataFrame:
    """Titles whose peaks, summed over IDs and semesters, reach ``min_enrollment``.

    Columns: course_name, enrollment.
    """
    rows = _popular_rows(schedule, years)
    return sum_of_peaks(rows, TERM_COURSE, ["course_name"], "enrollment").where(F.col("enrollment") >= min_enrollment)


def course_slot_enrollment(
    schedule: DataFrame, course: str = "Principles of Chemistry", years: tuple[int, int] = (2015, 2016)
) -> DataFrame:
    """Total enrollment of one course (title matched ignoring case) per time slot; no distinct step.

    Case variants of the title stay separate rows. Columns: course_name, time_slot, enrollment.
    """
    rows = _popular_rows(schedule, years).where(is_course(course))
    return sum_by(rows, ["course_name", "time_slot"], "enrollment")


def course_enrollment_history(
    schedule: DataFrame, course: str = "Distributed Data Systems", years: tuple[int, int] = (2002, 2016)
) -> DataFrame:
    """One course's enrollment per semester from each ID's peak section.

    Columns: semester, course_name, enrollment.
    """
    rows = schedule.where(
        all_of(
            known_hall(),
            exclude_days(NO_UNKNOWN_DAYS),
            known_slot(),
            in_years(years),
            is_course(course),
            parsed("enrollment"),
        )
    )
    return sum_of_peaks(rows, TERM_COURSE, ["semester", "course_name"], "enrollment")


def top_courses_per_semester(schedule: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular titles of every semester; ties share a rank.

    ``rank <= k`` over a window lets Spark insert a partial per-partition
    group limit before the shuffle, so each semester ships only its local
    leaders, never all its titles. Columns: semester, course_name, enrollment, rank.
    """
    per_title = semester_course_enrollment(schedule, None)
    w = Window.partitionBy("semester").orderBy(F.col("enrollment").desc())
    return per_title.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def course_keyword_search(schedule: DataFrame, keyword: str = "data") -> DataFrame:
    """Titles containing ``keyword`` (any case) with booking counts and years offered.

    Columns: course_id, course_name, n_bookings, first_year, last_year.
    """
    rows = schedule.where(F.lower("course_name").contains(keyword.lower()))
    return rows.groupBy("course_id", "course_name").agg(
        F.count(F.lit(1)).alias("n_bookings"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def course_name_variants(schedule: DataFrame) -> DataFrame:
    """Titles seen under two or more course IDs. Columns: course_name, n_ids, course_ids."""
    pairs = (
        schedule.where(F.col("course_id").isNotNull() & F.col("course_name").isNotNull())
        .select("course_name", "course_id")
        .distinct()
    )
    grouped = pairs.groupBy("course_name").agg(
        F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("course_id")).alias("course_ids")
    )
    return grouped.where(F.col("n_ids") >= 2)


def course_identity_groups(spark: SparkSession, schedule: DataFrame) -> DataFrame:
    """Course IDs linked through shared titles, transitively, grouped into one identity.

    Nodes are distinct IDs and titles, edges the (ID, title) pairs seen. IDs
    are tagged to sort before titles, so each component's smallest node is its
    smallest ID (binary order). Columns: course_id, group_id, n_ids, n_names.
    """
    pairs = (
        schedule.where(F.col("course_id").isNotNull() & F.col("course_name").isNotNull())
        .select(F.concat(F.lit("0"), "course_id").alias("src"), F.concat(F.lit("1"), "course_name").alias("dst"))
        .distinct()
    )
    labels = connected_components(spark, pairs)
    sizes = labels.groupBy("component").agg(
        F.count(F.when(F.col("node").startswith("0"), 1)).alias("n_ids"),
        F.count(F.when(F.col("node").startswith("1"), 1)).alias("n_names"),
    )
    ids = labels.where(F.col("node").startswith("0"))
    return ids.join(sizes, "component").select(
        F.expr("substring(node, 2)").alias("course_id"),
        F.expr("substring(component, 2)").alias("group_id"),
        "n_ids",
        "n_names",
    )


def course_enrollment_forecast(schedule: DataFrame) -> DataFrame:
    """Next-year enrollment of each course from a least-squares trend of its yearly totals.

    Yearly total = enrollment summed over distinct offerings (known hall,
    parsed enrollment). The straight line through (year, total) is fitted from
    five sums, so the whole fit is one partial-aggregated ``groupBy``; a course
    seen in one year (or with no spread in years) forecasts its mean. The
    forecast leaves out years without a Fall term, which aren't complete yet, and is for the year after the course's last year, floored at 0.

    Columns: course_id, course_name, n_years, first_year, last_year,
    last_enrollment, trend_per_year, forecast_year, forecast_enrollment.
    """
    # A few years, sent to every task: a join by year would gather all bookings of a year.
    complete = schedule.where(F.lower("season") == "fall").select("year").distinct()
    rows = schedule.where(known_hall() & in_years(None) & parsed("enrollment")).join(F.broadcast(complete), "year", "left_semi")
    yearly = sum_by(dealt(rows.select(*OFFERING, "enrollment")).distinct(), ["course_id", "course_name", "year"], "enrollment")
    x = F.col("year").cast("double")
    y = F.col("enrollment").cast("double")
    fit = yearly.groupBy("course_id", "course_name").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max_by("enrollment", "year").alias("last_enrollment"),
        F.sum(x).alias("_sx"),
        F.sum(y).alias("_sy"),
        F.sum(x * x).alias("_sxx"),
        F.sum(x * y).alias("_sxy"),
    )
    n = F.col("n_years").cast("double")
    den = n * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(den > 0, (n * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / den).otherwise(F.lit(0.0))
    next_year = F.col("last_year").cast("long") + 1
    fitted = (F.col("_sy") - F.col("trend_per_year") * F.col("_sx")) / n + F.col("trend_per_year") * next_year
    return (
        fit.withColumn("trend_per_year", slope)
        .withColumn("forecast_year", next_year)
        .withColumn("forecast_enrollment", F.greatest(fitted, F.lit(0.0)))
        .select(
            "course_id",
            "course_name",
            "n_years",
            "first_year",
            "last_year",
            "last_enrollment",
            "trend_per_year",
            "forecast_year",
            "forecast_enrollment",
        )
    )


def course_section_sizes(schedule: DataFrame) -> DataFrame:
    """How a course's enrollment is split into sections, per course and year.

    A section is a distinct (semester, location, days, time_slot) booking of
    the course with a parsed enrollment (repeated rows count once). Per
    (course_id, course_name, year): n_sections, total_enrollment,
    largest_section and median_section (a value of the group at the middle
    rank, from Spark's mergeable quantile sketch). Columns: course_id,
    course_name, year, n_sections, total_enrollment, largest_section,
    median_section.
    """
    rows = schedule.where(known_hall() & in_years(None) & parsed("enrollment"))
    sections = dealt(
        rows.select("course_id", "course_name", "year", "semester", "location", "days", "time_slot", "enrollment")
    ).distinct()
    return sections.groupBy("course_id", "course_name", "year").agg(
        F.count(F.lit(1)).alias("n_sections"),
        F.sum(F.col("enrollment").cast("long")).alias("total_enrollment"),
        F.max("enrollment").alias("largest_section"),
        F.percentile_approx("enrollment", 0.5, 10000).alias("median_section"),
    )


# -- reference SQL (DuckDB dialect) over the cleaned bookings ``clean`` -------------------

_KNOWN_SLOT_SQL = "lower(time_slot) <> 'unknown'"


def _peaks_sql(where: str) -> str:
    return f"""SELECT semester, course_name, course_id, greatest(max(enrollment), 0) AS pk
  FROM clean
  WHERE {KNOWN_HALL_SQL} AND {_KNOWN_SLOT_SQL} AND enrollment IS NOT NULL AND {where}
  GROUP BY semester, course_name, course_id"""


_POPULAR_DAYS_SQL = "upper(days) NOT IN ('UNKWN', 'TR', 'R')"

POPULAR_COURSES_BY_SEMESTER_QUERY = f"""SELECT semester, course_name, sum(pk)::BIGINT AS enrollment
FROM ({_peaks_sql(f"{_POPULAR_DAYS_SQL} AND year BETWEEN 2011 AND 2016")}) p
GROUP BY semester, course_name HAVING sum(pk) >= 300"""

POPULAR_COURSES_QUERY = f"""SELECT course_name, sum(pk)::BIGINT AS enrollment
FROM ({_peaks_sql(f"{_POPULAR_DAYS_SQL} AND year BETWEEN 2015 AND 2016")}) p
GROUP BY course_name HAVING sum(pk) >= 500"""

COURSE_SLOT_ENROLLMENT_QUERY = f"""SELECT course_name, time_slot, sum(enrollment)::BIGINT AS enrollment
FROM clean
WHERE {KNOWN_HALL_SQL} AND {_POPULAR_DAYS_SQL} AND {_KNOWN_SLOT_SQL} AND year BETWEEN 2015 AND 2016
  AND lower(course_name) = 'principles of chemistry' AND enrollment IS NOT NULL
GROUP BY course_name, time_slot"""

COURSE_ENROLLMENT_HISTORY_QUERY = f"""SELECT semester, course_name, sum(pk)::BIGINT AS enrollment
FROM ({_peaks_sql("upper(days) <> 'UNKWN' AND year BETWEEN 2002 AND 2016 AND lower(course_name) = 'distributed data systems'")}) p
GROUP BY semester, course_name"""

TOP_COURSES_PER_SEMESTER_QUERY = f"""WITH t AS (
  SELECT semester, course_name, sum(pk)::BIGINT AS enrollment
  FROM ({_peaks_sql(f"{_POPULAR_DAYS_SQL} AND year IS NOT NULL")}) p
  GROUP BY semester, course_name),
r AS (SELECT *, (rank() OVER (PARTITION BY semester ORDER BY enrollment DESC))::INTEGER AS rank FROM t)
SELECT semester, course_name, enrollment, rank FROM r WHERE rank <= 10"""

COURSE_KEYWORD_SEARCH_QUERY = """SELECT course_id, course_name, count(*) AS n_bookings,
       min(year) AS first_year, max(year) AS last_year
FROM clean WHERE contains(lower(course_name), 'data') GROUP BY course_id, course_name"""

COURSE_NAME_VARIANTS_QUERY = """SELECT course_name, count(*) AS n_ids, list_sort(list(course_id)) AS course_ids
FROM (SELECT DISTINCT course_name, course_id FROM clean
      WHERE course_id IS NOT NULL AND course_name IS NOT NULL) v
GROUP BY course_name HAVING count(*) >= 2"""

COURSE_IDENTITY_GROUPS_QUERY = """WITH RECURSIVE e AS (
  SELECT DISTINCT '0' || course_id AS a, '1' || course_name AS b FROM clean
  WHERE course_id IS NOT NULL AND course_name IS NOT NULL),
adj AS (SELECT a AS u, b AS v FROM e UNION SELECT b AS u, a AS v FROM e),
reach(node, lab) AS (
  SELECT u, u FROM adj
  UNION
  SELECT adj.v, reach.lab FROM reach JOIN adj ON adj.u = reach.node),
comp AS (SELECT node, min(lab) AS c FROM reach GROUP BY node),
sizes AS (
  SELECT c, count(*) FILTER (WHERE starts_with(node, '0')) AS n_ids,
         count(*) FILTER (WHERE starts_with(node, '1')) AS n_names
  FROM comp GROUP BY c)
SELECT substr(node, 2) AS course_id, substr(comp.c, 2) AS group_id, n_ids, n_names
FROM comp JOIN sizes USING (c) WHERE starts_with(node, '0')"""

POPULAR_COURSES_BY_SEMESTER_SQL = with_clean(POPULAR_COURSES_BY_SEMESTER_QUERY)
POPULAR_COURSES_SQL = with_clean(POPULAR_COURSES_QUERY)
COURSE_SLOT_ENROLLMENT_SQL = with_clean(COURSE_SLOT_ENROLLMENT_QUERY)
COURSE_ENROLLMENT_HISTORY_SQL = with_clean(COURSE_ENROLLMENT_HISTORY_QUERY)
TOP_COURSES_PER_SEMESTER_SQL = with_clean(TOP_COURSES_PER_SEMESTER_QUERY)
COURSE_KEYWORD_SEARCH_SQL = with_clean(COURSE_KEYWORD_SEARCH_QUERY)
COURSE_NAME_VARIANTS_SQL = with_clean(COURSE_NAME_VARIANTS_QUERY)
COURSE_IDENTITY_GROUPS_SQL = with_clean(COURSE_IDENTITY_GROUPS_QUERY)

COURSE_SECTION_SIZES_SQL = with_clean(f"""SELECT course_id, course_name, year, count(*) AS n_sections,
  sum(enrollment)::BIGINT AS total_enrollment, max(enrollment) AS largest_section,
  list_sort(list(enrollment))[ceil(0.5 * count(*))::INTEGER] AS median_section
FROM (SELECT DISTINCT course_id, course_name, year, semester, location, days, time_slot, enrollment FROM clean
      WHERE {KNOWN_HALL_SQL} AND year IS NOT NULL AND enrollment IS NOT NULL) s
GROUP BY course_id, course_name, year""")
