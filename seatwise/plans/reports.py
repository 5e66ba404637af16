"""Report presets: the queries behind dashboard worksheets.

Every worksheet has one shape: filter members, sum a measure by the shown
dimensions, bound the sum, order. ``report`` is that operator; the presets
below fix its arguments. Member lists come from the ``report_filters`` table
(sheet, field, value, action) and are applied with semi and anti joins, which
the planner broadcasts by measured size or runs as shuffle joins beyond it.
Ordered reports return their sort key as a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.functions.predicates import known_hall, parsed
from seatwise.operators.aggregates import OFFERING, crosstab, subtotals
from seatwise.operators.cleaning import KNOWN_HALL_SQL, with_clean
from seatwise.operators.ordering import order_by_total, term_order, with_list_order
from seatwise.plans import courses, load, trends, utilization


def report(
    df: DataFrame,
    dims: Sequence[str],
    measure: str,
    where: Column | None = None,
    having: Column | None = None,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """``where`` -> sum ``measure`` by ``dims`` -> ``having`` -> ``order``."""
    if where is not None:
        df = df.where(where)
    out = df.groupBy(*dims).agg(F.sum(F.col(measure)).alias(measure))
    if having is not None:
        out = out.where(having)
    if order:
        out = out.orderBy(*order)
    return out


def contains_text(column: str, text: str) -> Column:
    """Keyword search on a dimension, ignoring case."""
    return F.lower(F.col(column)).contains(text.lower())


def members(filters: DataFrame, sheet: str, field: str, action: str) -> DataFrame:
    """Distinct listed members of one worksheet filter."""
    return (
        filters.where((F.col("sheet") == sheet) & (F.col("field") == field) & (F.col("action") == action))
        .select("value", "value2")
        .distinct()
    )


def exclude_members(df: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Drops rows whose ``column`` exactly equals a listed value."""
    return df.join(listed.select(F.col("value").alias("_m")), F.col(column) == F.col("_m"), "left_anti")


def keep_members(df: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """Keeps rows whose ``column`` exactly equals a listed value (a value listed twice keeps once)."""
    return df.join(listed.select(F.col("value").alias("_m")), F.col(column) == F.col("_m"), "left_semi")


def exclude_tuples(df: DataFrame, columns: tuple[str, str], listed: DataFrame) -> DataFrame:
    """Drops rows whose pair of columns exactly equals a listed (value, value2) pair."""
    pairs = listed.select(F.col("value").alias("_m1"), F.col("value2").alias("_m2"))
    cond = (F.col(columns[0]) == F.col("_m1")) & (F.col(columns[1]) == F.col("_m2"))
    return df.join(pairs, cond, "left_anti")


# -- presets over popularity ------------------------------------------------


def course_by_semester_grid(popular_by_semester: DataFrame) -> DataFrame:
    """Popular titles by semester (long form of the grid). Columns: course_name, semester, enrollment."""
    return report(popular_by_semester, ["course_name", "semester"], "enrollment")


def popular_course_crosstab(popular_by_semester: DataFrame, calendar: DataFrame) -> DataFrame:
    """Popular titles down, the calendar's semesters with any of them across, in their order."""
    found = popular_by_semester.select("semester").distinct()
    across = [r.semester for r in calendar.join(found, "semester").orderBy("term_order").select("semester").collect()]
    return crosstab(popular_by_semester, ["course_name"], "semester", across, "enrollment").orderBy("course_name")


def favorite_courses(popular: DataFrame, filters: DataFrame) -> DataFrame:
    """Popular titles minus listed catch-all titles. Columns: course_name, enrollment."""
    kept = exclude_members(popular, "course_name", members(filters, "favorite_courses", "course_name", "exclude"))
    return report(kept, ["course_name"], "enrollment")


def favorites_each_semester(popular_by_semester: DataFrame, filters: DataFrame, calendar: DataFrame) -> DataFrame:
    """Popular titles per semester in calendar order, minus listed (semester, title) pairs.

    Columns: semester, course_name, enrollment, term_order.
    """
    listed = filters.where((F.col("sheet") == "favorites_each_semester") & (F.col("action") == "exclude"))
    kept = exclude_tuples(popular_by_semester, ("semester", "course_name"), listed)
    return term_order(kept, calendar).orderBy(F.col("term_order").asc_nulls_last(), F.col("course_name").desc())


def course_slot_totals(course_slots: DataFrame) -> DataFrame:
    """Enrollment of the chosen course per time slot. Columns: course_name, time_slot, enrollment."""
    return report(course_slots, ["course_name", "time_slot"], "enrollment")


def busiest_course_slots(course_slots: DataFrame) -> DataFrame:
    """The same query as ``course_slot_totals``, shown as a second worksheet."""
    return course_slot_totals(course_slots)


def course_timeline(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """One course's history in calendar order. Columns: course_name, semester, enrollment, term_order."""
    return (
        term_order(history, calendar)
        .select("course_name", "semester", "enrollment", "term_order")
        .orderBy(F.col("term_order").asc_nulls_last(), F.col("course_name"))
    )


# -- presets over subjects ----------------------------------------------------


def subject_growth(subjects: DataFrame, filters: DataFrame) -> DataFrame:
    """Subjects per year minus listed incomplete years. Columns: year, n_subjects."""
    listed = members(filters, "subject_growth", "year", "exclude")
    kept = subjects.join(
        listed.select(F.col("value").alias("_m")), F.col("year").cast("string") == F.col("_m"), "left_anti"
    )
    return report(kept, ["year"], "n_subjects")


def subject_trend(subjects: DataFrame) -> DataFrame:
    """Subjects per year as a trend line. Columns: year, n_subjects."""
    return subjects.select("year", "n_subjects").orderBy("year")


# -- presets over halls -------------------------------------------------------


SEASONS = ("winter", "spring", "summer", "fall")


def hall_seats_by_season(schedule: DataFrame, filters: DataFrame) -> DataFrame:
    """Offered seats with years and halls down and seasons across, subtotals included; watched halls come first.

    In a subtotal, year or hall is null. Columns: year, hall, list_order (the hall's
    place in the watch list, else null), winter, spring, summer, fall, total.
    """
    offerings = schedule.where(known_hall() & F.col("year").isNotNull() & parsed("capacity")).select(*OFFERING, "capacity").distinct()
    per_season = offerings.groupBy("year", "hall", F.lower("season").alias("season")).agg(F.sum("capacity").alias("capacity"))
    watched = filters.where("sheet = 'one_hall_days' and field = 'hall' and action = 'keep'").select("value", F.col("filter_id").alias("position"))
    rows = with_list_order(subtotals(per_season, ["year", "hall"], "season", SEASONS, "capacity"), "hall", watched)
    order = ["year", "list_order", "hall"]
    return rows.select(*order[::2], "list_order", *SEASONS, "total").orderBy(*(F.asc_nulls_last(c) for c in order))


def largest_halls(offered: DataFrame, min_total: int = 500) -> DataFrame:
    """Halls whose offered seats over the years total at least ``min_total``. Columns: hall, capacity."""
    return report(offered, ["hall"], "capacity", having=F.col("capacity") >= min_total)


def hall_capacity_grid(room_capacity: DataFrame) -> DataFrame:
    """Selected halls' room capacity by year. Columns: year, hall, capacity."""
    return report(room_capacity, ["year", "hall"], "capacity")


def hall_capacity_ranking(offered: DataFrame) -> DataFrame:
    """Offered seats per year and hall, halls by total descending. Columns: year, hall, capacity, hall_total."""
    return order_by_total(offered, ["hall"], "capacity", "hall_total", True, ["hall", "year"])


def busiest_days(day_load: DataFrame) -> DataFrame:
    """Day-pattern load, halls ranked by total load. Columns: year, days, hall, n_courses, hall_total."""
    ranked = order_by_total(day_load, ["hall"], "n_courses", "hall_total", True, ["hall", "year", "days"])
    return ranked.select("year", "days", "hall", "n_courses", "hall_total")


def busiest_slots(slot_load: DataFrame) -> DataFrame:
    """One hall's load per year and slot, slots ranked by total load; case variants of the hall merge.

    Columns: year, days, slot_start, n_courses, slot_total.
    """
    merged = report(slot_load, ["year", "days", "slot_start"], "n_courses")
    return order_by_total(
        merged, ["days", "slot_start"], "n_courses", "slot_total", True, ["days", "slot_start", "year"]
    )


def one_hall_days(day_load: DataFrame, filters: DataFrame, keyword: str = "corrigan") -> DataFrame:
    """Day-pattern load of watched halls whose name contains ``keyword``. Columns: hall, year, days, n_courses."""
    kept = keep_members(day_load, "hall", members(filters, "one_hall_days", "hall", "keep"))
    return report(kept, ["hall", "year", "days"], "n_courses", where=contains_text("hall", keyword))


def one_hall_slots(slot_load: DataFrame) -> DataFrame:
    """One hall's load per slot start over all years and patterns. Columns: hall, slot_start, n_courses."""
    return report(slot_load, ["hall", "slot_start"], "n_courses")


def week_grid(weekday_load: DataFrame) -> DataFrame:
    """Distinct courses per weekday and slot of one semester. Columns: weekday, time_slot, n_courses."""
    return report(weekday_load, ["weekday", "time_slot"], "n_courses")


# -- presets over utilization ------------------------------------------------------


def year_utilization_ranking(by_year: DataFrame) -> DataFrame:
    """Years by utilization, highest first. Columns: year, utilization_pct."""
    return by_year.orderBy(F.col("utilization_pct").desc_nulls_last(), F.col("year"))


def hall_utilization_ranking(by_hall: DataFrame) -> DataFrame:
    """Halls ranked by summed yearly percentages. Columns: year, hall, utilization_pct, hall_total."""
    return order_by_total(by_hall, ["hall"], "utilization_pct", "hall_total", True, ["hall", "year"])


def course_utilization_ranking(by_course: DataFrame) -> DataFrame:
    """Courses ranked by summed yearly percentages.

    Columns: year, course_id, course_name, utilization_pct, course_total.
    """
    return order_by_total(
        by_course,
        ["course_id", "course_name"],
        "utilization_pct",
        "course_total",
        True,
        ["course_id", "course_name", "year"],
    )


def slot_utilization_ranking(by_slot: DataFrame) -> DataFrame:
    """Slots (days, time_slot) ranked by summed yearly percentages.

    Columns: year, days, time_slot, utilization_pct, slot_total.
    """
    return order_by_total(
        by_slot, ["days", "time_slot"], "utilization_pct", "slot_total", True, ["days", "time_slot", "year"]
    )


# -- presets over year-over-year change ---------------------------------------------


def halls_gaining_capacity(hall_change: DataFrame, min_gain: int = 500) -> DataFrame:
    """Hall year pairs that gained at least ``min_gain`` seats. Columns: year_from, year_to, hall, capacity_change."""
    return report(hall_change, ["year_from", "year_to", "hall"], "capacity_change", having=F.col("capacity_change") >= min_gain)


def expanding_courses(capacity_change: DataFrame, low: int = 100, high: int = 200) -> DataFrame:
    """Titles whose seats grew by ``low`` to ``high`` (summed over IDs).

    Columns: year_from, year_to, course_name, capacity_change.
    """
    return report(
        capacity_change,
        ["year_from", "year_to", "course_name"],
        "capacity_change",
        having=F.col("capacity_change").between(low, high),
    )


def hall_change_ranking(hall_change: DataFrame) -> DataFrame:
    """Hall changes, halls by total change descending.

    Columns: year_from, year_to, hall, capacity_change, hall_total.
    """
    return order_by_total(hall_change, ["hall"], "capacity_change", "hall_total", True, ["hall", "year_from"])


def capacity_change_ranking(capacity_change: DataFrame) -> DataFrame:
    """Course capacity changes, courses by total change ascending.

    Columns: year_from, year_to, course_id, course_name, capacity_change, course_total.
    """
    return order_by_total(
        capacity_change,
        ["course_id", "course_name"],
        "capacity_change",
        "course_total",
        False,
        ["course_id", "course_name", "year_from"],
    )


def enrollment_change_ranking(enrollment_change: DataFrame) -> DataFrame:
    """Course enrollment changes, courses by total change ascending.

    Columns: year_from, year_to, course_id, course_name, enrollment_change, course_total.
    """
    return order_by_total(
        enrollment_change,
        ["course_id", "course_name"],
        "enrollment_change",
        "course_total",
        False,
        ["course_id", "course_name", "year_from"],
    )


def keyword_enrollment_change(
    enrollment_change: DataFrame, filters: DataFrame, keyword: str = "data"
) -> DataFrame:
    """Enrollment change of titles mentioning ``keyword``, minus listed titles, summed over IDs.

    Columns: course_name, year_from, year_to, enrollment_change.
    """
    listed = members(filters, "keyword_enrollment_change", "course_name", "exclude")
    kept = exclude_members(enrollment_change.where(contains_text("course_name", keyword)), "course_name", listed)
    return report(kept, ["course_name", "year_from", "year_to"], "enrollment_change")


def keyword_capacity_growth(capacity_change: DataFrame, keyword: str = "data") -> DataFrame:
    """Titles mentioning ``keyword`` whose seats did not shrink (summed over IDs).

    Columns: course_name, year_from, year_to, capacity_change.
    """
    return report(
        capacity_change,
        ["course_name", "year_from", "year_to"],
        "capacity_change",
        where=contains_text("course_name", keyword),
        having=F.col("capacity_change") >= 0,
    )


# -- reference SQL (DuckDB dialect) over the cleaned bookings ``clean`` -------------------


def _filter_values_sql(sheet: str, field: str, action: str) -> str:
    return (
        f"SELECT DISTINCT value FROM report_filters "
        f"WHERE sheet = '{sheet}' AND field = '{field}' AND action = '{action}'"
    )


COURSE_BY_SEMESTER_GRID_SQL = with_clean(f"""SELECT course_name, semester, sum(enrollment)::BIGINT AS enrollment
FROM ({courses.POPULAR_COURSES_BY_SEMESTER_QUERY}) q GROUP BY course_name, semester""")

FAVORITE_COURSES_SQL = with_clean(f"""SELECT course_name, sum(enrollment)::BIGINT AS enrollment
FROM ({courses.POPULAR_COURSES_QUERY}) q
WHERE course_name IS NULL OR course_name NOT IN ({_filter_values_sql('favorite_courses', 'course_name', 'exclude')})
GROUP BY course_name""")

FAVORITES_EACH_SEMESTER_SQL = with_clean(f"""SELECT q.semester, q.course_name, q.enrollment, t.term_order
FROM ({courses.POPULAR_COURSES_BY_SEMESTER_QUERY}) q
LEFT JOIN term_calendar t ON t.semester = q.semester
WHERE NOT EXISTS (
  SELECT 1 FROM report_filters f
  WHERE f.sheet = 'favorites_each_semester' AND f.action = 'exclude'
    AND f.value = q.semester AND f.value2 = q.course_name)""")

COURSE_SLOT_TOTALS_SQL = with_clean(f"""SELECT course_name, time_slot, sum(enrollment)::BIGINT AS enrollment
FROM ({courses.COURSE_SLOT_ENROLLMENT_QUERY}) q GROUP BY course_name, time_slot""")

BUSIEST_COURSE_SLOTS_SQL = COURSE_SLOT_TOTALS_SQL

COURSE_TIMELINE_SQL = with_clean(f"""SELECT q.course_name, q.semester, q.enrollment, t.term_order
FROM ({courses.COURSE_ENROLLMENT_HISTORY_QUERY}) q LEFT JOIN term_calendar t ON t.semester = q.semester""")

SUBJECT_GROWTH_SQL = with_clean(f"""SELECT year, sum(n_subjects)::BIGINT AS n_subjects
FROM ({load.SUBJECTS_BY_YEAR_QUERY}) q
WHERE CAST(year AS VARCHAR) NOT IN ({_filter_values_sql('subject_growth', 'year', 'exclude')})
GROUP BY year""")

SUBJECT_TREND_SQL = load.SUBJECTS_BY_YEAR_SQL

LARGEST_HALLS_SQL = with_clean(f"""SELECT hall, sum(capacity)::BIGINT AS capacity
FROM ({load.HALL_OFFERED_CAPACITY_QUERY}) q GROUP BY hall HAVING sum(capacity) >= 500""")

HALL_CAPACITY_GRID_SQL = with_clean(f"""SELECT year, hall, sum(capacity)::BIGINT AS capacity
FROM ({load.HALL_ROOM_CAPACITY_QUERY}) q GROUP BY year, hall""")

HALL_CAPACITY_RANKING_SQL = with_clean(f"""SELECT year, hall, capacity,
  (sum(capacity) OVER (PARTITION BY hall))::BIGINT AS hall_total
FROM ({load.HALL_OFFERED_CAPACITY_QUERY}) q""")

BUSIEST_DAYS_SQL = with_clean(f"""SELECT year, days, hall, n_courses,
  (sum(n_courses) OVER (PARTITION BY hall))::BIGINT AS hall_total
FROM ({load.HALL_DAY_LOAD_QUERY}) q""")

BUSIEST_SLOTS_SQL = with_clean(f"""WITH m AS (
  SELECT year, days, slot_start, sum(n_courses)::BIGINT AS n_courses
  FROM ({load.HALL_SLOT_LOAD_QUERY}) q GROUP BY year, days, slot_start)
SELECT year, days, slot_start, n_courses,
  (sum(n_courses) OVER (PARTITION BY days, slot_start))::BIGINT AS slot_total
FROM m""")

ONE_HALL_DAYS_SQL = with_clean(f"""SELECT hall, year, days, sum(n_courses)::BIGINT AS n_courses
FROM ({load.HALL_DAY_LOAD_QUERY}) q
WHERE hall IN ({_filter_values_sql('one_hall_days', 'hall', 'keep')}) AND contains(lower(hall), 'corrigan')
GROUP BY hall, year, days""")

ONE_HALL_SLOTS_SQL = with_clean(f"""SELECT hall, slot_start, sum(n_courses)::BIGINT AS n_courses
FROM ({load.HALL_SLOT_LOAD_QUERY}) q GROUP BY hall, slot_start""")

WEEK_GRID_SQL = with_clean(f"""SELECT weekday, time_slot, sum(n_courses)::BIGINT AS n_courses
FROM ({load.WEEKDAY_SLOT_LOAD_QUERY}) q GROUP BY weekday, time_slot""")

YEAR_UTILIZATION_RANKING_SQL = utilization.UTILIZATION_BY_YEAR_SQL

HALL_UTILIZATION_RANKING_SQL = with_clean(f"""SELECT year, hall, utilization_pct,
  sum(utilization_pct) OVER (PARTITION BY hall) AS hall_total
FROM ({utilization.UTILIZATION_BY_HALL_QUERY}) q""")

COURSE_UTILIZATION_RANKING_SQL = with_clean(f"""SELECT year, course_id, course_name, utilization_pct,
  sum(utilization_pct) OVER (PARTITION BY course_id, course_name) AS course_total
FROM ({utilization.UTILIZATION_BY_COURSE_QUERY}) q""")

SLOT_UTILIZATION_RANKING_SQL = with_clean(f"""SELECT year, days, time_slot, utilization_pct,
  sum(utilization_pct) OVER (PARTITION BY days, time_slot) AS slot_total
FROM ({utilization.UTILIZATION_BY_SLOT_QUERY}) q""")

HALLS_GAINING_CAPACITY_SQL = with_clean(f"""SELECT year_from, year_to, hall, sum(capacity_change)::BIGINT AS capacity_change
FROM ({trends.HALL_CAPACITY_CHANGE_QUERY}) q GROUP BY year_from, year_to, hall HAVING sum(capacity_change) >= 500""")

EXPANDING_COURSES_SQL = with_clean(f"""SELECT year_from, year_to, course_name, sum(capacity_change)::BIGINT AS capacity_change
FROM ({trends.COURSE_CAPACITY_CHANGE_QUERY}) q GROUP BY year_from, year_to, course_name
HAVING sum(capacity_change) BETWEEN 100 AND 200""")

HALL_CHANGE_RANKING_SQL = with_clean(f"""SELECT year_from, year_to, hall, capacity_change,
  (sum(capacity_change) OVER (PARTITION BY hall))::BIGINT AS hall_total
FROM ({trends.HALL_CAPACITY_CHANGE_QUERY}) q""")

CAPACITY_CHANGE_RANKING_SQL = with_clean(f"""SELECT year_from, year_to, course_id, course_name, capacity_change,
  (sum(capacity_change) OVER (PARTITION BY course_id, course_name))::BIGINT AS course_total
FROM ({trends.COURSE_CAPACITY_CHANGE_QUERY}) q""")

ENROLLMENT_CHANGE_RANKING_SQL = with_clean(f"""SELECT year_from, year_to, course_id, course_name, enrollment_change,
  (sum(enrollment_change) OVER (PARTITION BY course_id, course_name))::BIGINT AS course_total
FROM ({trends.COURSE_ENROLLMENT_CHANGE_QUERY}) q""")

KEYWORD_ENROLLMENT_CHANGE_SQL = with_clean(f"""SELECT course_name, year_from, year_to,
  sum(enrollment_change)::BIGINT AS enrollment_change
FROM ({trends.COURSE_ENROLLMENT_CHANGE_QUERY}) q
WHERE contains(lower(course_name), 'data')
  AND course_name NOT IN ({_filter_values_sql('keyword_enrollment_change', 'course_name', 'exclude')})
GROUP BY course_name, year_from, year_to""")

KEYWORD_CAPACITY_GROWTH_SQL = with_clean(f"""SELECT course_name, year_from, year_to,
  sum(capacity_change)::BIGINT AS capacity_change
FROM ({trends.COURSE_CAPACITY_CHANGE_QUERY}) q
WHERE contains(lower(course_name), 'data')
GROUP BY course_name, year_from, year_to HAVING sum(capacity_change) >= 0""")

HALL_SEATS_BY_SEASON_SQL = with_clean(f"""WITH o AS (
  SELECT DISTINCT season, year, hall, course_id, course_name, enrollment_raw, capacity_raw, capacity
  FROM clean WHERE {KNOWN_HALL_SQL} AND year IS NOT NULL AND capacity IS NOT NULL),
listed AS (SELECT value, min(filter_id) AS list_order FROM report_filters
  WHERE sheet = 'one_hall_days' AND field = 'hall' AND action = 'keep' GROUP BY value),
sums AS (
  SELECT year, hall, sum(capacity) FILTER (lower(season) = 'winter') AS winter, sum(capacity) FILTER (lower(season) = 'spring') AS spring,
         sum(capacity) FILTER (lower(season) = 'summer') AS summer, sum(capacity) FILTER (lower(season) = 'fall') AS fall, sum(capacity) AS total
  FROM o GROUP BY GROUPING SETS ((year, hall), (year), (hall), ()))
SELECT year, hall, list_order, winter::BIGINT, spring::BIGINT, summer::BIGINT, fall::BIGINT, total::BIGINT
FROM sums LEFT JOIN listed ON listed.value = sums.hall""")
