"""Publish the 21 schedule analyses from one cleaned snapshot.

The raw bookings are cleaned once and stored as a Parquet snapshot; every
analysis then reads only its columns of the snapshot, and the cleaning work is
shared. Each result is written twice: as ``key<TAB>value`` text in byte order of the key (the
layout downstream consumers parse) and as a delimited export with one field
per column for reporting tools.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.operators.cleaning import SCHEDULE_COLUMNS, SCHEDULE_SCHEMA, normalize
from seatwise.plans import availability, courses, load, trends, utilization
from seatwise.sources.results import (
    ANY,
    INTEGER,
    NO_SPACE,
    NO_UNDERSCORE,
    KeyLayout,
    field,
    layout,
    materialize,
    write_keyed_text,
    write_table,
)

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()


@dataclass(frozen=True)
class Analysis:
    name: str
    compute: Callable[[DataFrame], DataFrame]
    key: KeyLayout


def _year():
    return field("year", I, INTEGER)


def _range_fields():
    return [field("year_from", I, INTEGER), "-", field("year_to", I, INTEGER)]


# The published analyses and the key layout of each one's text lines.
ANALYSES: tuple[Analysis, ...] = (
    Analysis(
        "hall_semester_enrollment",
        load.hall_semester_enrollment,
        layout([field("hall", S, ANY), "_", field("semester", S, NO_UNDERSCORE)], field("enrollment", L, ANY)),
    ),
    Analysis("utilization_by_year", utilization.utilization_by_year, layout([_year()], field("utilization_pct", D, ANY))),
    Analysis(
        "utilization_by_hall",
        utilization.utilization_by_hall,
        layout([_year(), " ", field("hall", S, ANY)], field("utilization_pct", D, ANY)),
    ),
    Analysis(
        "utilization_by_course",
        utilization.utilization_by_course,
        layout(
            [_year(), " ", field("course_id", S, NO_SPACE), " ", field("course_name", S, ANY)],
            field("utilization_pct", D, ANY),
        ),
    ),
    Analysis(
        "utilization_by_slot",
        utilization.utilization_by_slot,
        layout(
            [_year(), "_", field("days", S, NO_UNDERSCORE), "_", field("time_slot", S, ANY)],
            field("utilization_pct", D, ANY),
        ),
    ),
    Analysis("free_rooms", availability.free_rooms, layout([field("location", S, ANY)], field("capacity", I, ANY))),
    Analysis(
        "room_free_days",
        availability.room_free_days,
        layout([field("location", S, ANY), "_", field("free_days", S, NO_UNDERSCORE)], field("capacity", I, ANY)),
    ),
    Analysis(
        "popular_courses_by_semester",
        courses.popular_courses_by_semester,
        layout([field("semester", S, NO_UNDERSCORE), "_", field("course_name", S, ANY)], field("enrollment", L, ANY)),
    ),
    Analysis(
        "popular_courses",
        courses.popular_courses,
        layout([field("course_name", S, ANY)], field("enrollment", L, ANY)),
    ),
    Analysis(
        "hall_room_capacity",
        load.hall_room_capacity,
        layout([_year(), "_", field("hall", S, ANY)], field("capacity", L, ANY)),
    ),
    Analysis(
        "hall_offered_capacity",
        load.hall_offered_capacity,
        layout([_year(), " ", field("hall", S, ANY)], field("capacity", L, ANY)),
    ),
    Analysis(
        "hall_slot_load",
        load.hall_slot_load,
        layout(
            [
                _year(),
                " ",
                field("hall", S, NO_SPACE),
                " ",
                field("days", S, NO_SPACE),
                " ",
                field("slot_start", S, ANY),
            ],
            field("n_courses", L, ANY),
        ),
    ),
    Analysis(
        "hall_day_load",
        load.hall_day_load,
        layout([_year(), " ", field("hall", S, NO_SPACE), " ", field("days", S, ANY)], field("n_courses", L, ANY)),
    ),
    Analysis(
        "hall_offerings",
        load.hall_offerings,
        layout([_year(), " ", field("hall", S, ANY)], field("n_offerings", L, ANY)),
    ),
    Analysis(
        "hall_capacity_change",
        trends.hall_capacity_change,
        layout([*_range_fields(), " ", field("hall", S, ANY)], field("capacity_change", L, ANY)),
    ),
    Analysis(
        "course_enrollment_change",
        trends.course_enrollment_change,
        layout(
            [*_range_fields(), "_", field("course_id", S, NO_UNDERSCORE), "_", field("course_name", S, ANY)],
            field("enrollment_change", L, ANY),
        ),
    ),
    Analysis(
        "course_capacity_change",
        trends.course_capacity_change,
        layout(
            [*_range_fields(), "_", field("course_id", S, NO_UNDERSCORE), "_", field("course_name", S, ANY)],
            field("capacity_change", L, ANY),
        ),
    ),
    Analysis(
        "course_slot_enrollment",
        courses.course_slot_enrollment,
        layout([field("course_name", S, ANY), "_", field("time_slot", S, NO_UNDERSCORE)], field("enrollment", L, ANY)),
    ),
    Analysis(
        "course_enrollment_history",
        courses.course_enrollment_history,
        layout([field("semester", S, NO_UNDERSCORE), "_", field("course_name", S, ANY)], field("enrollment", L, ANY)),
    ),
    Analysis("subjects_by_year", load.subjects_by_year, layout([_year()], field("n_subjects", L, ANY))),
    Analysis(
        "weekday_slot_load",
        load.weekday_slot_load,
        layout([field("time_slot", S, ANY), "_", field("weekday", S, NO_UNDERSCORE)], field("n_courses", L, ANY)),
    ),
)

ANALYSES_BY_NAME = {a.name: a for a in ANALYSES}


def snapshot_schedule(spark: SparkSession, raw: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Cleans ``raw`` once, stores it and returns the stored snapshot.

    Rows stay in the tasks that read them; gathering each year's rows would shuffle the
    whole table.
    """
    materialize(normalize(raw), path, mode=mode)
    return read_snapshot(spark, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Reads a cleaned snapshot, partitioned by year or not (rows of a null year included)."""
    return spark.read.schema(SCHEDULE_SCHEMA).parquet(path).select(*SCHEDULE_COLUMNS)


def publish_one(analysis: Analysis, schedule: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Writes one analysis as keyed text and as a tab-separated export."""
    result = analysis.compute(schedule).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_keyed_text(result, analysis.key, os.path.join(out_dir, "text", analysis.name), mode=mode)
        write_table(result.select(*analysis.key.schema().names), os.path.join(out_dir, "export", analysis.name), mode=mode)
    finally:
        result.unpersist()


def publish_result_extracts(
    spark: SparkSession, raw: DataFrame, out_dir: str, parallel: int = 4, mode: str = "errorifexists"
) -> DataFrame:
    """Cleans once, runs all 21 analyses from the snapshot and publishes each.

    The analyses are independent, small Spark jobs; ``parallel`` of them are
    submitted at once so the scheduler interleaves their stages instead of
    leaving executors idle between jobs. Returns a manifest read back from
    the published text: one row per analysis with its line count and output
    folders. ``mode`` is the save mode of every output (``"overwrite"`` to
    replace an earlier publication in ``out_dir``).
    """
    schedule = snapshot_schedule(spark, raw, os.path.join(out_dir, "snapshot"), mode=mode)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for done in [pool.submit(publish_one, analysis, schedule, out_dir, mode) for analysis in ANALYSES]:
            done.result()
    text = spark.read.text(os.path.join(out_dir, "text", "*")).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/text/([^/]+)/[^/]+$", 1).alias("analysis")
    )
    counts = text.groupBy("analysis").agg(F.count(F.lit(1)).alias("n_rows"))
    names = spark.createDataFrame([(a.name,) for a in ANALYSES], "analysis string")
    return names.join(counts, "analysis", "left").select(
        "analysis",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.concat(F.lit(os.path.join(out_dir, "text") + "/"), "analysis").alias("text_path"),
        F.concat(F.lit(os.path.join(out_dir, "export") + "/"), "analysis").alias("export_path"),
    )
