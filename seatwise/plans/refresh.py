"""Yearly hall figures that are kept up to date as extracts land, late corrections included.

A folder holds two tables, both partitioned by year and by the number of the refresh
that wrote them: ``rows`` has the loaded bookings, ``figures`` one row for each hall.
A refresh reads and writes only the years that its new lines belong to. It adds newer
figures for them, and the files of all other years stay as they are.

Nothing is ever deleted, so readers see whole years at any time. A refresh counts as
done once its figures are there; one that fails before can simply be run again,
because figures count each offering once, however often its lines were written.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.predicates import known_hall
from seatwise.operators.cleaning import KNOWN_HALL_SQL
from seatwise.plans.utilization import HALL_YEAR_PROFILE_QUERY, hall_year_profile
from seatwise.sources.extracts import LINE_KEY, LOAD_SCHEDULE_EXTRACTS_SQL, classify, loaded_rows
from seatwise.sources.results import materialize

ROW_COLUMNS = (*LINE_KEY, "season", "hall", "course_id", "course_name", "enrollment_raw", "capacity_raw", "enrollment", "capacity", "year")
ROWS = "file_name string, line_no long, season string, hall string, course_id string, course_name string, enrollment_raw string, capacity_raw string, enrollment int, capacity int, year int, refresh int"
FIGURES = "hall string, n_offerings long, capacity long, enrollment long, utilization_pct double, year int, refresh int"


def read_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The current figures: of each year, those of its last refresh."""
    figures = spark.read.schema(FIGURES).parquet(os.path.join(folder, "figures"))
    last = figures.groupBy("year").agg(F.max("refresh").alias("refresh"))
    return figures.join(last, ["year", "refresh"]).select("year", "hall", "n_offerings", "capacity", "enrollment", "utilization_pct", "refresh")


def refresh_hall_figures(lines: DataFrame, folder: str, first: bool = False) -> None:
    """Adds landed lines to the tables in ``folder`` and renews the figures of the years they belong to.

    ``first`` starts a new folder. Lines that were loaded before (same file and line
    number) change nothing; lines without a year or with an unknown hall are left out.
    """
    spark, rows_path, figures_path = lines.sparkSession, os.path.join(folder, "rows"), os.path.join(folder, "figures")
    new = loaded_rows(classify(lines)).where(known_hall() & F.col("year").isNotNull()).select(*ROW_COLUMNS)
    number = 1
    if not first:
        number += spark.read.schema(FIGURES).parquet(figures_path).agg(F.max("refresh")).first()[0] or 0
        years = [r.year for r in new.select("year").distinct().collect()]
        loaded = spark.read.schema(ROWS).parquet(rows_path).where(F.col("year").isin(years) & (F.col("refresh") < number))
        new = new.join(loaded.select(*LINE_KEY, "year"), [*LINE_KEY, "year"], "left_anti")
    both = ["year", "refresh"]
    materialize(new.withColumn("refresh", F.lit(number)), rows_path, partition_by=both, mode="errorifexists" if first else "append")

    rows = spark.read.schema(ROWS).parquet(rows_path)
    years = [r.year for r in rows.where(F.col("refresh") == number).select("year").distinct().collect()]
    figures = hall_year_profile(rows.where(F.col("year").isin(years))).withColumn("refresh", F.lit(number))
    materialize(figures, figures_path, partition_by=both, mode="errorifexists" if first else "append")


def refresh_after_late_extracts(lines: DataFrame, folder: str, cut: datetime = datetime(2014, 1, 1)) -> DataFrame:
    """Loads the lines received before ``cut`` into a new ``folder``, then refreshes it with the later ones.

    Columns: year, hall, n_offerings, capacity, enrollment, utilization_pct and updated
    (the second refresh brought lines of that year).
    """
    early = F.col("received_at") < F.lit(cut).cast("timestamp_ntz")
    refresh_hall_figures(lines.where(early), folder, first=True)
    refresh_hall_figures(lines.where(~early), folder)
    return read_figures(lines.sparkSession, folder).withColumn("updated", F.col("refresh") > 1).drop("refresh")


REFRESH_AFTER_LATE_EXTRACTS_SQL = f"""WITH clean AS ({LOAD_SCHEDULE_EXTRACTS_SQL}),
landed AS (SELECT file_name, line_no, min(received_at) AS first_received FROM schedule_lines GROUP BY file_name, line_no),
late AS (
  SELECT DISTINCT year FROM clean JOIN landed USING (file_name, line_no)
  WHERE {KNOWN_HALL_SQL} AND first_received >= TIMESTAMP '2014-01-01')
SELECT p.*, late.year IS NOT NULL AS updated
FROM ({HALL_YEAR_PROFILE_QUERY}) p LEFT JOIN late ON late.year = p.year"""
