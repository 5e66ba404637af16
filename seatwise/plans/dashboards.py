"""Refreshes all dashboard reports from exported results.

The raw bookings are cleaned once, the analyses that any report needs are exported,
and every report is built from the exports alone, as a reporting tool would that
never sees the bookings.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.plans import reports
from seatwise.plans.publish import ANALYSES_BY_NAME, snapshot_schedule
from seatwise.sources.results import read_table, write_table


@dataclass(frozen=True)
class Dashboard:
    """A report with the analysis it is built from, its key columns and the tables it needs besides."""

    build: Callable[..., DataFrame]
    analysis: str
    key: tuple[str, ...]
    lists: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.build.__name__


DASHBOARDS = (
    Dashboard(reports.course_by_semester_grid, "popular_courses_by_semester", ("course_name", "semester")),
    Dashboard(reports.favorite_courses, "popular_courses", ("course_name",), ("report_filters",)),
    Dashboard(reports.favorites_each_semester, "popular_courses_by_semester", ("semester", "course_name"), ("report_filters", "term_calendar")),
    Dashboard(reports.course_slot_totals, "course_slot_enrollment", ("course_name", "time_slot")),
    Dashboard(reports.busiest_course_slots, "course_slot_enrollment", ("course_name", "time_slot")),
    Dashboard(reports.course_timeline, "course_enrollment_history", ("course_name", "semester"), ("term_calendar",)),
    Dashboard(reports.subject_growth, "subjects_by_year", ("year",), ("report_filters",)),
    Dashboard(reports.subject_trend, "subjects_by_year", ("year",)),
    Dashboard(reports.largest_halls, "hall_offered_capacity", ("hall",)),
    Dashboard(reports.hall_capacity_ranking, "hall_offered_capacity", ("year", "hall")),
    Dashboard(reports.hall_capacity_grid, "hall_room_capacity", ("year", "hall")),
    Dashboard(reports.busiest_days, "hall_day_load", ("year", "days", "hall")),
    Dashboard(reports.one_hall_days, "hall_day_load", ("hall", "year", "days"), ("report_filters",)),
    Dashboard(reports.busiest_slots, "hall_slot_load", ("year", "days", "slot_start")),
    Dashboard(reports.one_hall_slots, "hall_slot_load", ("hall", "slot_start")),
    Dashboard(reports.week_grid, "weekday_slot_load", ("weekday", "time_slot")),
    Dashboard(reports.year_utilization_ranking, "utilization_by_year", ("year",)),
    Dashboard(reports.hall_utilization_ranking, "utilization_by_hall", ("year", "hall")),
    Dashboard(reports.course_utilization_ranking, "utilization_by_course", ("year", "course_id", "course_name")),
    Dashboard(reports.slot_utilization_ranking, "utilization_by_slot", ("year", "days", "time_slot")),
    Dashboard(reports.halls_gaining_capacity, "hall_capacity_change", ("year_from", "year_to", "hall")),
    Dashboard(reports.hall_change_ranking, "hall_capacity_change", ("year_from", "year_to", "hall")),
    Dashboard(reports.expanding_courses, "course_capacity_change", ("year_from", "year_to", "course_name")),
    Dashboard(reports.capacity_change_ranking, "course_capacity_change", ("year_from", "year_to", "course_id", "course_name")),
    Dashboard(reports.keyword_capacity_growth, "course_capacity_change", ("course_name", "year_from", "year_to")),
    Dashboard(reports.enrollment_change_ranking, "course_enrollment_change", ("year_from", "year_to", "course_id", "course_name")),
    Dashboard(reports.keyword_enrollment_change, "course_enrollment_change", ("course_name", "year_from", "year_to"), ("report_filters",)),
)

#: Key columns that a row of all reports has room for.
MEMBERS = 4


def _member_rows(dashboard: Dashboard, report: DataFrame) -> DataFrame:
    """A report's rows in the layout that all reports share."""
    measure = next(c for c in report.columns if c not in dashboard.key)
    members = [F.col(c).cast("string") for c in dashboard.key] + [F.lit(None).cast("string")] * (MEMBERS - len(dashboard.key))
    return report.select(
        F.lit(dashboard.name).alias("report"),
        *(m.alias(f"member_{i}") for i, m in enumerate(members, 1)),
        F.lit(measure).alias("measure"),
        F.col(measure).cast("double").alias("value"),
    )


def refresh_dashboards(
    spark: SparkSession, raw: DataFrame, lists: dict[str, DataFrame], out_dir: str, parallel: int = 4, mode: str = "errorifexists"
) -> DataFrame:
    """Exports the analyses behind the dashboards below ``out_dir`` and builds all reports from the exports.

    ``lists`` holds the tables ``report_filters`` and ``term_calendar``. One row for each
    row of each report. Columns: report, member_1 to member_4 (its key, as text), measure
    (the name of its figure) and value.
    """
    schedule = snapshot_schedule(spark, raw, os.path.join(out_dir, "snapshot"), mode=mode)
    analyses = [ANALYSES_BY_NAME[name] for name in dict.fromkeys(d.analysis for d in DASHBOARDS)]
    paths = {a.name: os.path.join(out_dir, "export", a.name) for a in analyses}
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(lambda a: write_table(a.compute(schedule).select(*a.key.schema().names), paths[a.name], mode=mode), analyses))
    exports = {a.name: read_table(spark, paths[a.name], a.key.schema()) for a in analyses}
    rows = [_member_rows(d, d.build(exports[d.analysis], *(lists[t] for t in d.lists))) for d in DASHBOARDS]
    return reduce(DataFrame.unionByName, rows)


def _member_rows_sql(dashboard: Dashboard) -> str:
    sql = getattr(reports, f"{dashboard.name.upper()}_SQL")
    members = [f"CAST({c} AS VARCHAR)" for c in dashboard.key] + ["NULL"] * (MEMBERS - len(dashboard.key))
    measure = next(f.name for f in reversed(ANALYSES_BY_NAME[dashboard.analysis].key.schema().fields))
    return f"SELECT '{dashboard.name}', {', '.join(members)}, '{measure}', CAST({measure} AS DOUBLE) FROM ({sql}) r"


REFRESH_DASHBOARDS_SQL = "\nUNION ALL\n".join(_member_rows_sql(d) for d in DASHBOARDS)
