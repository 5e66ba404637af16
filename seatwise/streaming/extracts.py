"""Continuous loading of landed extract lines with Structured Streaming.

The source is a folder of Parquet files with the ``schedule_lines`` columns;
each new file is picked up as it lands (oldest first). Progress (source
offsets and operator state) lives in a checkpoint folder, so a stopped job
restarts where it left off.

Exactly-once output, whatever the order in which files land:

* A line is known by its file_name and line_no. Each micro-batch drops repeats
  inside itself and lines that earlier batches have written; those are read back
  from the output, so nothing has to be kept in memory and no line comes too late.
* Each micro-batch writes folders named by its batch id, which belong to the
  stream. A batch replayed after a failure rewrites its own folders and looks only
  at earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.predicates import known_hall, parsed
from seatwise.operators.cleaning import SCHEDULE_SCHEMA
from seatwise.sources.extracts import LOADED_COLUMNS, classify, loaded_rows, quarantined_rows
from seatwise.sources.results import materialize
from seatwise.sources.tables import SCHEDULE_LINES_SCHEMA

TOTALS = "hall string, semester string, enrollment long"


def read_line_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Streams the Parquet files of landed lines in folder ``source`` (optionally only names matching ``file_glob``)."""
    reader = (
        spark.readStream.schema(SCHEDULE_LINES_SCHEMA)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows in the folders of earlier batches below ``path``."""
    if not batch_id:
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").parquet(path).where(F.col("batch") < batch_id)


def _new_lines(batch: DataFrame, batch_id: int, target: str) -> DataFrame:
    """Lines of a batch that neither stand in it before nor were written by an earlier batch."""
    seen = _earlier(batch.sparkSession, os.path.join(target, "lines"), "file_name string, line_no long", batch_id)
    return batch.dropDuplicates(["file_name", "line_no"]).join(seen, ["file_name", "line_no"], "left_anti")


def _write_keys(lines: DataFrame, batch_id: int, target: str) -> None:
    lines.select("file_name", "line_no").write.mode("overwrite").parquet(os.path.join(target, "lines", f"batch={batch_id}"))


def _write_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = classify(_new_lines(batch, batch_id, target))
        materialize(loaded_rows(lines), os.path.join(target, "schedule", f"batch={batch_id}"), partition_by=["year"], mode="overwrite")
        materialize(quarantined_rows(lines), os.path.join(target, "quarantine", f"batch={batch_id}"), mode="overwrite")
        _write_keys(lines, batch_id, target)

    return write


def start_extract_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    interval: str = "1 minute",
):
    """Starts the continuous load of ``source`` into ``target``.

    ``target/schedule`` receives cleaned rows (partitioned by batch and year)
    and ``target/quarantine`` short lines. With ``available_now`` the query
    processes everything that has landed and stops.
    """
    stream = read_line_stream(spark, source, max_files_per_trigger, file_glob)
    writer = stream.writeStream.foreachBatch(_write_batch(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The cleaned rows written so far by the continuous load."""
    schema = SCHEDULE_SCHEMA
    rows = (
        spark.read.option("basePath", os.path.join(target, "schedule"))
        .parquet(os.path.join(target, "schedule"))
        .drop("batch")
    )
    return rows.select(
        "file_name", "line_no", "received_at", *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    ).select(*LOADED_COLUMNS)


def start_enrollment_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    interval: str = "1 minute",
):
    """Keeps running enrollment totals per (hall, semester) as lines land.

    Each micro-batch adds its new lines to the totals of the batch before and
    writes all of them into its own ``batch=<id>`` folder below
    ``target/totals``, so the newest folder holds the current totals.
    """
    totals = os.path.join(target, "totals")

    def publish(batch: DataFrame, batch_id: int) -> None:
        lines = _new_lines(batch, batch_id, target)
        rows = loaded_rows(classify(lines)).where(known_hall() & parsed("enrollment"))
        added = rows.select("hall", "semester", F.col("enrollment").cast("long").alias("enrollment"))
        before = _newest(_earlier(batch.sparkSession, totals, TOTALS, batch_id))
        current = before.unionByName(added).groupBy("hall", "semester").agg(F.sum("enrollment").alias("enrollment"))
        current.write.mode("overwrite").parquet(os.path.join(totals, f"batch={batch_id}"))
        _write_keys(lines, batch_id, target)

    stream = read_line_stream(spark, source, max_files_per_trigger, file_glob)
    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _newest(totals: DataFrame) -> DataFrame:
    """Rows of the last batch; the batch is a folder, so the others aren't read."""
    last = totals.agg(F.max("batch")).first()[0]
    return totals.where(F.col("batch") == F.lit(last)).drop("batch")


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current running totals per hall and semester."""
    return _newest(spark.read.schema(f"{TOTALS}, batch long").parquet(os.path.join(target, "totals")))
