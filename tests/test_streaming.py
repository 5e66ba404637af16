"""The continuous loader survives a stop and restart and ends with the batch load's rows."""

import os

from pyspark.sql import functions as F

from compare import normalize_rows, spark_rows
from seatwise.jobs import stream_schedule_extracts
from seatwise.functions.predicates import known_hall, parsed
from seatwise.sources import extracts
from seatwise.sources.tables import read_table
from seatwise.streaming.extracts import read_loaded, read_totals, start_enrollment_stream, start_extract_stream


def _land_in_order(spark, lines, landing, cuts):
    """Writes the lines as landed files in received_at order, one write per chunk."""
    bounds = [None, *cuts, None]
    written = []
    for lo, hi in zip(bounds, bounds[1:]):
        chunk = lines
        if lo is not None:
            chunk = chunk.where(F.col("received_at") >= F.lit(lo))
        if hi is not None:
            chunk = chunk.where(F.col("received_at") < F.lit(hi))
        path = os.path.join(landing, f"schedule_lines_{len(written):02d}")
        chunk.coalesce(1).write.parquet(path)
        written.append(path)
    return written


def _cuts(lines, n):
    qs = lines.select(F.col("received_at").cast("timestamp").cast("double").alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.0)
    return [F.lit(q).cast("timestamp").cast("timestamp_ntz") for q in qs]


def _batch_loaded(lines):
    return extracts.loaded_rows(extracts.classify(extracts.distinct_lines(lines)))


def test_lines_that_land_newest_first_are_all_loaded(spark, tmp_path, odd_dir):
    lines = read_table(spark, odd_dir, "schedule_lines")
    chunks = _land_in_order(spark, lines, str(tmp_path / "staged"), _cuts(lines, 3))
    landing = tmp_path / "landing"
    landing.mkdir()
    places = [str(tmp_path / name) for name in ("tables", "progress", "totals", "totals_progress")]
    for chunk in reversed(chunks):
        os.rename(chunk, landing / os.path.basename(chunk))
        start_extract_stream(spark, str(landing), places[0], places[1], file_glob="*.parquet").awaitTermination()
        start_enrollment_stream(spark, str(landing), places[2], places[3], file_glob="*.parquet").awaitTermination()
    wanted = _batch_loaded(lines)
    assert normalize_rows(spark_rows(read_loaded(spark, places[0]))) == normalize_rows(spark_rows(wanted))
    sums = wanted.where(known_hall() & parsed("enrollment")).groupBy("hall", "semester").agg(F.sum(F.col("enrollment").cast("long")))
    assert normalize_rows(spark_rows(read_totals(spark, places[2]))) == normalize_rows(spark_rows(sums))


def test_a_table_of_part_files_streams_like_a_single_file(spark, tmp_path, small_dir):
    read_table(spark, small_dir, "schedule_lines").repartition(3).write.parquet(str(tmp_path / "schedule_lines.parquet"))
    single, parts = (stream_schedule_extracts(spark, str(d)) for d in (small_dir, tmp_path))
    assert single.count() > 0 and normalize_rows(spark_rows(single)) == normalize_rows(spark_rows(parts))


def test_restart_yields_batch_rows_once(spark, tmp_path, odd_dir):
    lines = read_table(spark, odd_dir, "schedule_lines")
    staged = tmp_path / "staged"
    chunks = _land_in_order(spark, lines, str(staged), _cuts(lines, 4))
    landing, target, progress = tmp_path / "landing", str(tmp_path / "tables"), str(tmp_path / "progress")
    landing.mkdir()
    for i, chunk in enumerate(chunks):
        os.rename(chunk, landing / os.path.basename(chunk))
        if i in (1, 3):
            # Stop after the landed files are processed, then restart from saved progress.
            q = start_extract_stream(spark, str(landing), target, progress, max_files_per_trigger=1, file_glob="*.parquet")
            q.awaitTermination()
            landing_files = [p for p in landing.rglob("*.parquet")]
            assert landing_files
    # Re-deliver the first file: its lines must not appear twice.
    first = next(iter(sorted((landing / os.path.basename(chunks[0])).glob("*.parquet"))))
    (landing / "redelivered").mkdir()
    (landing / "redelivered" / "copy.parquet").write_bytes(first.read_bytes())
    q = start_extract_stream(spark, str(landing), target, progress, max_files_per_trigger=1, file_glob="*.parquet")
    q.awaitTermination()
    got = read_loaded(spark, target)
    assert normalize_rows(spark_rows(got)) == normalize_rows(spark_rows(_batch_loaded(lines)))


def test_running_totals_survive_restart(spark, tmp_path, odd_dir):
    lines = read_table(spark, odd_dir, "schedule_lines")
    chunks = _land_in_order(spark, lines, str(tmp_path / "staged"), _cuts(lines, 3))
    landing, target, progress = tmp_path / "landing", str(tmp_path / "totals"), str(tmp_path / "progress")
    landing.mkdir()
    for chunk in chunks:
        os.rename(chunk, landing / os.path.basename(chunk))
        q = start_enrollment_stream(spark, str(landing), target, progress, max_files_per_trigger=1, file_glob="*.parquet")
        q.awaitTermination()
    got = read_totals(spark, target)
    rows = _batch_loaded(lines).where(known_hall() & parsed("enrollment"))
    want = rows.groupBy("hall", "semester").agg(F.sum(F.col("enrollment").cast("long")).alias("enrollment"))
    assert normalize_rows(spark_rows(got)) == normalize_rows(spark_rows(want))


def test_stop_while_running_and_restart(spark, tmp_path, odd_dir):
    lines = read_table(spark, odd_dir, "schedule_lines")
    chunks = _land_in_order(spark, lines, str(tmp_path / "staged"), _cuts(lines, 4))
    landing, target, progress = tmp_path / "landing", str(tmp_path / "tables"), str(tmp_path / "progress")
    landing.mkdir()

    def start():
        return start_extract_stream(
            spark, str(landing), target, progress, available_now=False, max_files_per_trigger=1,
            file_glob="*.parquet", interval="1 second",
        )

    for chunk in chunks[:2]:
        os.rename(chunk, landing / os.path.basename(chunk))
    query = start()
    query.processAllAvailable()
    query.stop()  # stopped while running; more files land while it is down
    for chunk in chunks[2:]:
        os.rename(chunk, landing / os.path.basename(chunk))
    query = start()
    query.processAllAvailable()
    query.stop()
    got = read_loaded(spark, target)
    assert normalize_rows(spark_rows(got)) == normalize_rows(spark_rows(_batch_loaded(lines)))
