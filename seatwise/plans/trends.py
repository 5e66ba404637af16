"""Year-over-year change of offered seats and enrollment.

Yearly totals are sums over distinct offerings; the change is always the later
year minus the earlier one, and only between consecutive years that both have
a total (gaps are not bridged, missing years are not zero).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwise.functions.predicates import in_years, known_hall, parsed
from seatwise.operators.aggregates import OFFERING, sum_by
from seatwise.operators.cleaning import KNOWN_HALL_SQL, with_clean
from seatwise.operators.windows import year_over_year
from seatwise.plans.load import offered_seats_per_hall_year

COURSE = ("course_id", "course_name")


def hall_capacity_change(schedule: DataFrame, years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Change in a hall's offered seats between consecutive years.

    Columns: year_from, year_to, hall, capacity_change.
    """
    totals = offered_seats_per_hall_year(schedule, years)
    return year_over_year(totals, ["hall"], "capacity", "capacity_change")


def _course_totals(schedule: DataFrame, measure: str, years: tuple[int, int]) -> DataFrame:
    rows = schedule.where(known_hall() & in_years(years) & parsed(measure))
    offerings = rows.select(*OFFERING, measure).distinct()
    return sum_by(offerings, [*COURSE, "year"], measure)


def course_enrollment_change(schedule: DataFrame, years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Change in a course's enrollment over distinct offerings between consecutive years.

    Columns: year_from, year_to, course_id, course_name, enrollment_change.
    """
    totals = _course_totals(schedule, "enrollment", years)
    return year_over_year(totals, list(COURSE), "enrollment", "enrollment_change")


def course_capacity_change(schedule: DataFrame, years: tuple[int, int] = (2014, 2016)) -> DataFrame:
    """Change in a course's offered seats over distinct offerings between consecutive years.

    Columns: year_from, year_to, course_id, course_name, capacity_change.
    """
    totals = _course_totals(schedule, "capacity", years)
    return year_over_year(totals, list(COURSE), "capacity", "capacity_change")


# -- reference SQL (DuckDB dialect) over the cleaned bookings ``clean`` -------------------


def _change_sql(entity: str, measure: str) -> str:
    join = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in entity.split(", "))
    return f"""WITH o AS (
  SELECT DISTINCT season, year, hall, course_id, course_name, enrollment_raw, capacity_raw, {measure}
  FROM clean WHERE {KNOWN_HALL_SQL} AND year BETWEEN 2014 AND 2016 AND {measure} IS NOT NULL),
t AS (SELECT {entity}, year, sum({measure})::BIGINT AS total FROM o GROUP BY {entity}, year)
SELECT a.year AS year_from, b.year AS year_to, {", ".join("b." + c for c in entity.split(", "))},
       b.total - a.total AS {measure}_change
FROM t a JOIN t b ON {join} AND b.year = a.year + 1"""


HALL_CAPACITY_CHANGE_QUERY = _change_sql("hall", "capacity")
COURSE_ENROLLMENT_CHANGE_QUERY = _change_sql("course_id, course_name", "enrollment")
COURSE_CAPACITY_CHANGE_QUERY = _change_sql("course_id, course_name", "capacity")

HALL_CAPACITY_CHANGE_SQL = with_clean(HALL_CAPACITY_CHANGE_QUERY)
COURSE_ENROLLMENT_CHANGE_SQL = with_clean(COURSE_ENROLLMENT_CHANGE_QUERY)
COURSE_CAPACITY_CHANGE_SQL = with_clean(COURSE_CAPACITY_CHANGE_QUERY)
