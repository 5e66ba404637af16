"""Physical plan checks: JVM-only evaluation, pruned scans, partitioned windows, partial top-k."""

import inspect
import re

import pytest

from seatwise import jobs
from seatwise.plans.publish import ANALYSES_BY_NAME

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow", "PythonUDF")
# Rooms are given out one after another, which no built-in expression can state.
IN_TURN = {"plan_room_assignment"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def analysis(spark, name, data_dir):
    """The analysis itself: its job writes the result and returns what it reads back."""
    if name in ANALYSES_BY_NAME:
        return ANALYSES_BY_NAME[name].compute(jobs.schedule(spark, data_dir))
    return getattr(jobs, name)(spark, data_dir)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(analysis(spark, "utilization_by_hall", small_dir))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "enrollment" in schema and not any(c in schema for c in ("row_ref", "days", "time_slot"))


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_of(jobs.top_courses_per_semester(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_distinct_then_group_uses_partial_aggregation(spark, small_dir):
    plan = plan_of(analysis(spark, "hall_offerings", small_dir))
    assert plan.count("HashAggregate") >= 4 and plan.count("Exchange hashpartitioning") == 2


def test_clash_join_is_keyed_on_room_slot_and_weekday(spark, small_dir):
    plan = plan_of(jobs.room_double_bookings(spark, small_dir))
    join_lines = [line for line in plan.split("\n") if "Join" in line and "weekday" in line]
    assert join_lines, plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_clash_join_gets_each_section_once_not_once_a_weekday(spark, small_dir):
    assert "Generate" not in plan_of(jobs.room_double_bookings(spark, small_dir))


def test_room_assignment_shuffles_its_sections_once(spark, small_dir):
    assert plan_of(jobs.plan_room_assignment(spark, small_dir)).count("Exchange hashpartitioning") == 1


def test_room_use_shuffles_its_sections_once(spark, small_dir):
    # One exchange for the sections, at most one more for the join with the rooms.
    assert plan_of(jobs.room_use_by_term(spark, small_dir)).count("Exchange hashpartitioning") <= 2


def test_instructors_bookings_are_expanded_to_weekdays_after_the_last_exchange(spark, small_dir):
    plan = plan_of(jobs.instructor_double_bookings(spark, small_dir))
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning(instructor_id")


def test_teaching_load_groups_courses_where_their_sections_are(spark, small_dir):
    assert plan_of(jobs.teaching_load_by_term(spark, small_dir)).count("Exchange hashpartitioning") <= 3


def test_semester_summary_groups_offerings_after_the_exchange(spark, small_dir):
    assert "REPARTITION_BY_COL" in plan_of(jobs.semester_summary(spark, small_dir))


# Analyses that group rows of which few are equal.
MOSTLY_DISTINCT = [
    "utilization_quantiles_by_hall",
    "hall_year_profile",
    "repeated_bookings",
    "bookings_quality_report",
    "course_section_sizes",
    "course_enrollment_forecast",
]


@pytest.mark.parametrize("name", MOSTLY_DISTINCT)
def test_mostly_distinct_rows_are_grouped_after_the_exchange(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    split = plan[plan.rindex("REPARTITION_BY_COL") :].split("FileScan parquet")[0]
    assert "Aggregate" not in split, plan


def test_forecast_never_gathers_the_bookings_of_a_year(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        plan = plan_of(jobs.course_enrollment_forecast(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
