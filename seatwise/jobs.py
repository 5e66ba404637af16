"""Runnable jobs: each takes a Spark session and a folder of registrar tables.

A folder holds ``bookings.parquet``, ``schedule_lines.parquet``,
``term_calendar.parquet`` and ``report_filters.parquet``. Every job reads the
tables it needs, runs its analysis lazily and returns the result DataFrame.
Analyses that publish ``key<TAB>value`` text, and loading and publishing jobs,
write under ``out_dir`` or a fresh folder below the session's output root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.operators.cleaning import SCHEDULE_SCHEMA, normalize
from seatwise.plans import availability, courses, dashboards, load, planning, quality, refresh, reports, terms, titles, trends, utilization
from seatwise.plans.publish import ANALYSES_BY_NAME, publish_result_extracts as _publish, read_snapshot
from seatwise.session import new_run_dir
from seatwise.sources import extracts
from seatwise.sources.results import materialize, read_keyed_text, write_keyed_text
from seatwise.sources.tables import read_bookings, read_table, table_path
from seatwise.streaming import extracts as stream


def schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned schedule of the raw bookings in ``data_dir``."""
    return normalize(read_bookings(spark, data_dir))


def _mode(replace: bool) -> str:
    """Save mode for a caller's folder: an existing folder is kept unless ``replace`` is set."""
    return "overwrite" if replace else "errorifexists"


def _published(
    spark: SparkSession, name: str, result: DataFrame, out_dir: str | None, replace: bool = False
) -> DataFrame:
    """Writes ``result`` as keyed text, by default into a fresh folder, and returns the text read back."""
    key = ANALYSES_BY_NAME[name].key
    path = os.path.join(out_dir or new_run_dir(spark, name), name)
    write_keyed_text(result, key, path, mode=_mode(replace))
    return read_keyed_text(spark, path, key)


# -- cleaning and loading -------------------------------------------------------


def normalize_bookings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Cleans the raw bookings and writes the snapshot partitioned by year; returns the snapshot."""
    path = out_dir or new_run_dir(spark, "normalize_bookings")
    materialize(schedule(spark, data_dir), path, partition_by=["year"], mode=_mode(replace))
    return read_snapshot(spark, path)


def load_schedule_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Loads landed extract lines: writes the cleaned schedule (by year) and the quarantine of short lines.

    The output is a function of the distinct lines only, so a rerun with
    ``replace`` over the same lines rewrites identical tables.
    """
    out = out_dir or new_run_dir(spark, "load_schedule_extracts")
    lines = extracts.classify(read_table(spark, data_dir, "schedule_lines"))
    materialize(extracts.loaded_rows(lines), os.path.join(out, "schedule"), partition_by=["year"], mode=_mode(replace))
    materialize(extracts.quarantined_rows(lines), os.path.join(out, "quarantine"), mode=_mode(replace))
    loaded = spark.read.schema(_loaded_schema()).parquet(os.path.join(out, "schedule"))
    return loaded.select(*extracts.LOADED_COLUMNS)


def import_csv_extracts(spark: SparkSession, folder: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    """Reads a folder of raw comma-separated extract files into cleaned bookings.

    Quotes and backslashes are ordinary characters. Records with fewer than nine
    fields are written to the table ``quarantine`` under the output folder.
    """
    out = out_dir or new_run_dir(spark, "import_csv_extracts")
    records = extracts.classify(extracts.read_extract_files(spark, folder))
    short = records.where(F.col("kind") == extracts.SHORT).select("file_name", F.col("text").alias("line"), "n_fields")
    materialize(short, os.path.join(out, "quarantine"), mode=_mode(replace))
    return extracts.imported_rows(records)


def _loaded_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("received_at", T.TimestampNTZType()),
            *SCHEDULE_SCHEMA.fields,
        ]
    )


def stream_schedule_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the landed lines with the continuous loader until all are processed; returns the loaded rows."""
    out = out_dir or new_run_dir(spark, "stream_schedule_extracts")
    query = stream.start_extract_stream(
        spark,
        table_path(data_dir, "schedule_lines"),
        os.path.join(out, "tables"),
        os.path.join(out, "progress"),
    )
    query.awaitTermination()
    return stream.read_loaded(spark, os.path.join(out, "tables"))


def stream_hall_semester_enrollment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running enrollment totals per hall and semester over the landed lines; returns the final totals."""
    out = out_dir or new_run_dir(spark, "stream_hall_semester_enrollment")
    query = stream.start_enrollment_stream(
        spark,
        table_path(data_dir, "schedule_lines"),
        os.path.join(out, "totals"),
        os.path.join(out, "progress"),
    )
    query.awaitTermination()
    return stream.read_totals(spark, os.path.join(out, "totals"))


def publish_result_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """Runs all 21 analyses from one snapshot and publishes text and exports; returns the manifest."""
    out = out_dir or new_run_dir(spark, "publish_result_extracts")
    return _publish(spark, read_bookings(spark, data_dir), out, mode=_mode(replace))


def refresh_dashboards(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    """Exports the analyses behind the dashboards and builds all reports from the exports."""
    out = out_dir or new_run_dir(spark, "refresh_dashboards")
    lists = {name: read_table(spark, data_dir, name) for name in ("report_filters", "term_calendar")}
    return dashboards.refresh_dashboards(spark, read_bookings(spark, data_dir), lists, out, mode=_mode(replace))


def refresh_after_late_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly hall figures from the lines landed before 2014, brought up to date with the later ones."""
    out = out_dir or new_run_dir(spark, "refresh_after_late_extracts")
    return refresh.refresh_after_late_extracts(read_table(spark, data_dir, "schedule_lines"), out)


def bookings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bookings_quality_report(read_bookings(spark, data_dir))


def repeated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_bookings(read_bookings(spark, data_dir))


def late_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_extract_lines(read_table(spark, data_dir, "schedule_lines"), read_table(spark, data_dir, "term_calendar"))


def semester_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.semester_summary(schedule(spark, data_dir), read_table(spark, data_dir, "term_calendar"))


def meeting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per booking row and weekday it meets."""
    return load.meeting_days_rows(schedule(spark, data_dir))


# -- the 21 published analyses ------------------------------------------------------


def hall_semester_enrollment(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "hall_semester_enrollment", load.hall_semester_enrollment(schedule(spark, data_dir)), out_dir, replace)


def utilization_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "utilization_by_year", utilization.utilization_by_year(schedule(spark, data_dir)), out_dir, replace)


def utilization_by_hall(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "utilization_by_hall", utilization.utilization_by_hall(schedule(spark, data_dir)), out_dir, replace)


def utilization_by_course(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "utilization_by_course", utilization.utilization_by_course(schedule(spark, data_dir)), out_dir, replace)


def utilization_by_slot(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "utilization_by_slot", utilization.utilization_by_slot(schedule(spark, data_dir)), out_dir, replace)


def free_rooms(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "free_rooms", availability.free_rooms(schedule(spark, data_dir)), out_dir, replace)


def room_free_days(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "room_free_days", availability.room_free_days(schedule(spark, data_dir)), out_dir, replace)


def popular_courses_by_semester(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    result = courses.popular_courses_by_semester(schedule(spark, data_dir))
    return _published(spark, "popular_courses_by_semester", result, out_dir, replace)


def popular_courses(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "popular_courses", courses.popular_courses(schedule(spark, data_dir)), out_dir, replace)


def hall_room_capacity(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "hall_room_capacity", load.hall_room_capacity(schedule(spark, data_dir)), out_dir, replace)


def hall_offered_capacity(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "hall_offered_capacity", load.hall_offered_capacity(schedule(spark, data_dir)), out_dir, replace)


def hall_slot_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "hall_slot_load", load.hall_slot_load(schedule(spark, data_dir)), out_dir, replace)


def hall_day_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "hall_day_load", load.hall_day_load(schedule(spark, data_dir)), out_dir, replace)


def hall_offerings(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "hall_offerings", load.hall_offerings(schedule(spark, data_dir)), out_dir, replace)


def hall_capacity_change(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "hall_capacity_change", trends.hall_capacity_change(schedule(spark, data_dir)), out_dir, replace)


def course_enrollment_change(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    result = trends.course_enrollment_change(schedule(spark, data_dir))
    return _published(spark, "course_enrollment_change", result, out_dir, replace)


def course_capacity_change(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    result = trends.course_capacity_change(schedule(spark, data_dir))
    return _published(spark, "course_capacity_change", result, out_dir, replace)


def course_slot_enrollment(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    result = courses.course_slot_enrollment(schedule(spark, data_dir))
    return _published(spark, "course_slot_enrollment", result, out_dir, replace)


def course_enrollment_history(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    result = courses.course_enrollment_history(schedule(spark, data_dir))
    return _published(spark, "course_enrollment_history", result, out_dir, replace)


def subjects_by_year(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "subjects_by_year", load.subjects_by_year(schedule(spark, data_dir)), out_dir, replace)


def weekday_slot_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    return _published(spark, "weekday_slot_load", load.weekday_slot_load(schedule(spark, data_dir)), out_dir, replace)


# -- compatibility variants -------------------------------------------------------------


def free_rooms_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.free_rooms_compat(schedule(spark, data_dir))


def room_free_days_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.room_free_days_compat(schedule(spark, data_dir))


def hall_offered_capacity_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.hall_offered_capacity_compat(schedule(spark, data_dir))


def weekday_slot_load_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.weekday_slot_load_compat(schedule(spark, data_dir))


# -- further schedule analyses --------------------------------------------------------------


def room_free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.room_free_slots(schedule(spark, data_dir))


def room_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.room_double_bookings(schedule(spark, data_dir))


def room_weekly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.room_weekly_grid(schedule(spark, data_dir))


def room_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.room_inventory(schedule(spark, data_dir))


def underused_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.underused_rooms(schedule(spark, data_dir))


def room_idle_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.room_idle_terms(schedule(spark, data_dir), read_table(spark, data_dir, "term_calendar"))


def course_section_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return courses.course_section_sizes(schedule(spark, data_dir))


def top_courses_per_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    return courses.top_courses_per_semester(schedule(spark, data_dir))


def course_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return courses.course_keyword_search(schedule(spark, data_dir))


def course_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return courses.course_name_variants(schedule(spark, data_dir))


def course_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return courses.course_identity_groups(spark, schedule(spark, data_dir))


def course_enrollment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return courses.course_enrollment_forecast(schedule(spark, data_dir))


def busiest_hall_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.busiest_hall_per_year(schedule(spark, data_dir))


def hall_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.hall_case_variants(schedule(spark, data_dir))


def approx_distinct_courses_by_hall(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.approx_distinct_courses_by_hall(schedule(spark, data_dir))


def weekday_slot_load_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.weekday_slot_load_bins(schedule(spark, data_dir))


def hall_utilization_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.hall_utilization_change(schedule(spark, data_dir))


def utilization_quantiles_by_hall(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.utilization_quantiles_by_hall(schedule(spark, data_dir))


def hall_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.hall_year_profile(schedule(spark, data_dir))


def overbooked_offerings(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.overbooked_offerings(schedule(spark, data_dir))


# -- report presets ----------------------------------------------------------------------


def _filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_filters")


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "term_calendar")


def popular_course_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.popular_course_crosstab(courses.popular_courses_by_semester(schedule(spark, data_dir)), _calendar(spark, data_dir))


def hall_seats_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hall_seats_by_season(schedule(spark, data_dir), _filters(spark, data_dir))


def course_by_semester_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.course_by_semester_grid(courses.popular_courses_by_semester(schedule(spark, data_dir)))


def favorite_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.favorite_courses(courses.popular_courses(schedule(spark, data_dir)), _filters(spark, data_dir))


def favorites_each_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    popular = courses.popular_courses_by_semester(schedule(spark, data_dir))
    return reports.favorites_each_semester(popular, _filters(spark, data_dir), _calendar(spark, data_dir))


def course_slot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.course_slot_totals(courses.course_slot_enrollment(schedule(spark, data_dir)))


def busiest_course_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_course_slots(courses.course_slot_enrollment(schedule(spark, data_dir)))


def course_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    history = courses.course_enrollment_history(schedule(spark, data_dir))
    return reports.course_timeline(history, _calendar(spark, data_dir))


def subject_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subject_growth(load.subjects_by_year(schedule(spark, data_dir)), _filters(spark, data_dir))


def subject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subject_trend(load.subjects_by_year(schedule(spark, data_dir)))


def largest_halls(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.largest_halls(load.hall_offered_capacity(schedule(spark, data_dir)))


def hall_capacity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hall_capacity_grid(load.hall_room_capacity(schedule(spark, data_dir)))


def hall_capacity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hall_capacity_ranking(load.hall_offered_capacity(schedule(spark, data_dir)))


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_days(load.hall_day_load(schedule(spark, data_dir)))


def busiest_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_slots(load.hall_slot_load(schedule(spark, data_dir)))


def one_hall_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.one_hall_days(load.hall_day_load(schedule(spark, data_dir)), _filters(spark, data_dir))


def one_hall_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.one_hall_slots(load.hall_slot_load(schedule(spark, data_dir)))


def week_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.week_grid(load.weekday_slot_load(schedule(spark, data_dir)))


def year_utilization_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.year_utilization_ranking(utilization.utilization_by_year(schedule(spark, data_dir)))


def hall_utilization_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hall_utilization_ranking(utilization.utilization_by_hall(schedule(spark, data_dir)))


def course_utilization_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.course_utilization_ranking(utilization.utilization_by_course(schedule(spark, data_dir)))


def slot_utilization_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slot_utilization_ranking(utilization.utilization_by_slot(schedule(spark, data_dir)))


def halls_gaining_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.halls_gaining_capacity(trends.hall_capacity_change(schedule(spark, data_dir)))


def expanding_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.expanding_courses(trends.course_capacity_change(schedule(spark, data_dir)))


def hall_change_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hall_change_ranking(trends.hall_capacity_change(schedule(spark, data_dir)))


def capacity_change_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.capacity_change_ranking(trends.course_capacity_change(schedule(spark, data_dir)))


def enrollment_change_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.enrollment_change_ranking(trends.course_enrollment_change(schedule(spark, data_dir)))


def keyword_enrollment_change(spark: SparkSession, data_dir: str) -> DataFrame:
    change = trends.course_enrollment_change(schedule(spark, data_dir))
    return reports.keyword_enrollment_change(change, _filters(spark, data_dir))


def keyword_capacity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.keyword_capacity_growth(trends.course_capacity_change(schedule(spark, data_dir)))


# -- terms of the calendar ------------------------------------------------------------


def term_over_term_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_over_term_utilization(schedule(spark, data_dir))


def campus_seat_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.campus_seat_demand(schedule(spark, data_dir), read_table(spark, data_dir, "rooms"), read_table(spark, data_dir, "term_calendar"))


def teaching_load_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.teaching_load_by_term(schedule(spark, data_dir), read_table(spark, data_dir, "section_instructors"), read_table(spark, data_dir, "term_calendar"))


def instructor_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.instructor_double_bookings(schedule(spark, data_dir), read_table(spark, data_dir, "section_instructors"), read_table(spark, data_dir, "term_calendar"))


def room_use_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.room_use_by_term(schedule(spark, data_dir), read_table(spark, data_dir, "rooms"), read_table(spark, data_dir, "term_calendar"))


def room_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.room_timetable(schedule(spark, data_dir), read_table(spark, data_dir, "term_calendar"))


# -- room planning --------------------------------------------------------------------


def plan_room_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.plan_room_assignment(schedule(spark, data_dir), read_table(spark, data_dir, "rooms"), _calendar(spark, data_dir))


def exam_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.exam_timetable(schedule(spark, data_dir), read_table(spark, data_dir, "section_instructors"), _calendar(spark, data_dir))


def longest_free_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.longest_free_stretches(schedule(spark, data_dir), read_table(spark, data_dir, "rooms"), _calendar(spark, data_dir))


def hall_opening_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.hall_opening_calendar(schedule(spark, data_dir), _calendar(spark, data_dir))


def standard_course_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.standard_course_titles(schedule(spark, data_dir))
