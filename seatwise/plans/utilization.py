"""Seat utilization: enrolled students as a percentage of offered seats.

Utilization is always a ratio of sums over *distinct* offerings (repeated rows
and sections that differ only in room, days or slot count once), never a mean
of per-row ratios; 0 seats gives null.

Plan shape: scan -> filter -> distinct (shuffle on the fine-grained offering
key, partial aggregation first) -> group (shuffle of the small distinct result
on the report key). Skewed halls cost nothing extra: both shuffles carry
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.functions.predicates import (
    NO_PLACEHOLDER_DAYS,
    all_of,
    exclude_days,
    in_years,
    known_hall,
    known_slot,
    not_overbooked,
    parsed,
)
from seatwise.operators.aggregates import OFFERING, TIMED_OFFERING, dealt, utilization, utilization_pct
from seatwise.operators.cleaning import KNOWN_HALL_SQL, with_clean
from seatwise.operators.windows import year_over_year


def eligible_offerings(schedule: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    """Rows utilization reads: known hall, year in range, both measures parsed, not overbooked."""
    return schedule.where(all_of(known_hall(), in_years(years), parsed("enrollment", "capacity"), not_overbooked()))


def utilization_by_year(schedule: DataFrame, years: tuple[int, int] = (2006, 2016)) -> DataFrame:
    """Utilization per year. Columns: year, utilization_pct."""
    return utilization(eligible_offerings(schedule, years), OFFERING, ["year"])


def utilization_by_hall(schedule: DataFrame, years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Utilization per year and hall (case-sensitive). Columns: year, hall, utilization_pct."""
    return utilization(eligible_offerings(schedule, years), OFFERING, ["year", "hall"])


def utilization_by_course(schedule: DataFrame, years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Utilization per year and course; a title with two IDs gives two rows.

    Columns: year, course_id, course_name, utilization_pct.
    """
    return utilization(eligible_offerings(schedule, years), OFFERING, ["year", "course_id", "course_name"])


def utilization_by_slot(schedule: DataFrame, years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Utilization per year, day pattern and time slot over distinct timed offerings.

    Columns: year, days, time_slot, utilization_pct.
    """
    rows = eligible_offerings(schedule, years).where(exclude_days(NO_PLACEHOLDER_DAYS) & known_slot())
    return utilization(rows, TIMED_OFFERING, ["year", "days", "time_slot"])


def hall_utilization_change(schedule: DataFrame, years: tuple[int, int] = (2006, 2016)) -> DataFrame:
    """Change in a hall's utilization (percentage points) between consecutive years.

    Columns: year_from, year_to, hall, utilization_change (null when either year is null).
    """
    per_year = utilization_by_hall(schedule, years)
    return year_over_year(per_year, ["hall"], "utilization_pct", "utilization_change")


def utilization_quantiles_by_hall(schedule: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-offering utilization per hall and year.

    Uses Spark's mergeable quantile sketch (``percentile_approx``): partial
    sketches are built map-side and merged, so a hot hall never gathers its
    offerings in one task. With the default accuracy the rank error is at most
    n/10000. Columns: year, hall, n_offerings, p50, p90.
    """
    offerings = (
        dealt(eligible_offerings(schedule, None).select(*OFFERING, "enrollment", "capacity"))
        .distinct()
        .where(F.col("capacity") > 0)
        .select("year", "hall", (F.col("enrollment") * F.lit(100.0) / F.col("capacity")).alias("u"))
    )
    q = F.percentile_approx("u", [0.5, 0.9], accuracy)
    return offerings.groupBy("year", "hall").agg(F.count(F.lit(1)).alias("n_offerings"), q.alias("_q")).select(
        "year", "hall", "n_offerings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def hall_year_profile(schedule: DataFrame) -> DataFrame:
    """One summary row per hall and year.

    n_offerings counts distinct offerings; capacity and enrollment sum the
    parsed values over them; utilization_pct uses only the offerings
    utilization reads (both parsed, not overbooked). One distinct step and one
    aggregation with conditional sums. Columns: year, hall, n_offerings,
    capacity, enrollment, utilization_pct.
    """
    rows = schedule.where(known_hall() & F.col("year").isNotNull())
    offerings = dealt(rows.select(*OFFERING, "enrollment", "capacity")).distinct()
    ok = parsed("enrollment", "capacity") & not_overbooked()
    return offerings.groupBy("year", "hall").agg(
        F.count(F.lit(1)).alias("n_offerings"),
        F.sum(F.col("capacity").cast("long")).alias("capacity"),
        F.sum(F.col("enrollment").cast("long")).alias("enrollment"),
        utilization_pct(F.when(ok, F.col("enrollment")), F.when(ok, F.col("capacity"))).alias("utilization_pct"),
    )


def overbooked_offerings(schedule: DataFrame) -> DataFrame:
    """Distinct offerings with more students than seats, which utilization leaves out.

    Columns: season, year, hall, course_id, course_name, enrollment, capacity, excess.
    """
    keys = ["season", "year", "hall", "course_id", "course_name", "enrollment", "capacity"]
    rows = schedule.where(
        known_hall() & F.col("year").isNotNull() & parsed("enrollment", "capacity") & (F.col("enrollment") > F.col("capacity"))
    )
    return rows.select(*keys).distinct().withColumn(
        "excess", F.try_subtract(F.col("enrollment"), F.col("capacity"))
    )


# -- reference SQL (DuckDB dialect) over the cleaned bookings ``clean`` -------------------


def _offerings_sql(years: str, extra: str = "", extra_cols: str = "") -> str:
    return f"""SELECT DISTINCT season, year, hall, course_id, course_name, enrollment_raw, capacity_raw,
       enrollment, capacity{extra_cols}
FROM clean
WHERE {KNOWN_HALL_SQL} AND {years}
  AND enrollment IS NOT NULL AND capacity IS NOT NULL AND enrollment <= capacity{extra}"""


PCT_SQL = "CASE WHEN sum(capacity) = 0 THEN NULL ELSE 100 * sum(enrollment) / sum(capacity) END"

UTILIZATION_BY_YEAR_QUERY = f"""SELECT year, {PCT_SQL} AS utilization_pct
FROM ({_offerings_sql('year BETWEEN 2006 AND 2016')}) o GROUP BY year"""

UTILIZATION_BY_HALL_QUERY = f"""SELECT year, hall, {PCT_SQL} AS utilization_pct
FROM ({_offerings_sql('year BETWEEN 2014 AND 2016')}) o GROUP BY year, hall"""

UTILIZATION_BY_COURSE_QUERY = f"""SELECT year, course_id, course_name, {PCT_SQL} AS utilization_pct
FROM ({_offerings_sql('year BETWEEN 2014 AND 2016')}) o GROUP BY year, course_id, course_name"""

UTILIZATION_BY_SLOT_QUERY = f"""SELECT year, days, time_slot, {PCT_SQL} AS utilization_pct
FROM ({_offerings_sql(
    'year BETWEEN 2014 AND 2016',
    " AND upper(days) NOT IN ('UNKWN', 'ARR') AND lower(time_slot) <> 'unknown'",
    ', days, time_slot',
)}) o GROUP BY year, days, time_slot"""

HALL_UTILIZATION_CHANGE_QUERY = f"""WITH u AS (
  SELECT year, hall, {PCT_SQL} AS pct
  FROM ({_offerings_sql('year BETWEEN 2006 AND 2016')}) o GROUP BY year, hall)
SELECT a.year AS year_from, b.year AS year_to, b.hall, b.pct - a.pct AS utilization_change
FROM u a JOIN u b ON a.hall = b.hall AND b.year = a.year + 1"""

HALL_YEAR_PROFILE_QUERY = f"""WITH o AS (
  SELECT DISTINCT season, year, hall, course_id, course_name, enrollment_raw, capacity_raw, enrollment, capacity
  FROM clean WHERE {KNOWN_HALL_SQL} AND year IS NOT NULL),
e AS (
  SELECT *, enrollment IS NOT NULL AND capacity IS NOT NULL AND enrollment <= capacity AS ok FROM o)
SELECT year, hall, count(*) AS n_offerings, sum(capacity)::BIGINT AS capacity,
       sum(enrollment)::BIGINT AS enrollment,
       CASE WHEN sum(CASE WHEN ok THEN capacity END) = 0 THEN NULL
            ELSE 100 * sum(CASE WHEN ok THEN enrollment END) / sum(CASE WHEN ok THEN capacity END) END
         AS utilization_pct
FROM e GROUP BY year, hall"""

OVERBOOKED_OFFERINGS_QUERY = f"""SELECT DISTINCT season, year, hall, course_id, course_name, enrollment, capacity,
       enrollment - capacity AS excess
FROM clean
WHERE {KNOWN_HALL_SQL} AND year IS NOT NULL AND enrollment IS NOT NULL AND capacity IS NOT NULL
  AND enrollment > capacity"""

UTILIZATION_BY_YEAR_SQL = with_clean(UTILIZATION_BY_YEAR_QUERY)
UTILIZATION_BY_HALL_SQL = with_clean(UTILIZATION_BY_HALL_QUERY)
UTILIZATION_BY_COURSE_SQL = with_clean(UTILIZATION_BY_COURSE_QUERY)
UTILIZATION_BY_SLOT_SQL = with_clean(UTILIZATION_BY_SLOT_QUERY)
HALL_UTILIZATION_CHANGE_SQL = with_clean(HALL_UTILIZATION_CHANGE_QUERY)
HALL_YEAR_PROFILE_SQL = with_clean(HALL_YEAR_PROFILE_QUERY)
OVERBOOKED_OFFERINGS_SQL = with_clean(OVERBOOKED_OFFERINGS_QUERY)
