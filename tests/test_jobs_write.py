"""Jobs that write: publishing, the batch loader and the cleaned snapshot."""

import os

from compare import normalize_rows, spark_rows
from seatwise import jobs
from seatwise.plans.publish import ANALYSES
from seatwise.sources.results import read_keyed_text, read_table


def test_publish_writes_every_analysis_as_text_and_export(spark, tmp_path, small_dir):
    out = str(tmp_path / "published")
    manifest = {r.analysis: r for r in jobs.publish_result_extracts(spark, small_dir, out_dir=out).collect()}
    assert set(manifest) == {a.name for a in ANALYSES}
    sched = jobs.schedule(spark, small_dir)
    for analysis in ANALYSES:
        expected = analysis.compute(sched)
        text = read_keyed_text(spark, os.path.join(out, "text", analysis.name), analysis.key)
        export = read_table(spark, os.path.join(out, "export", analysis.name), expected.schema, sep="\t")
        want = normalize_rows(spark_rows(expected))
        assert manifest[analysis.name].n_rows == sum(want.values())
        assert normalize_rows(spark_rows(text)) == want, analysis.name
        assert normalize_rows(spark_rows(export)) == want, analysis.name


def test_batch_load_rerun_leaves_tables_unchanged(spark, tmp_path, odd_dir):
    out = str(tmp_path / "loaded")
    first = normalize_rows(spark_rows(jobs.load_schedule_extracts(spark, odd_dir, out_dir=out)))
    quarantine_first = normalize_rows(spark_rows(spark.read.parquet(os.path.join(out, "quarantine"))))
    second = normalize_rows(spark_rows(jobs.load_schedule_extracts(spark, odd_dir, out_dir=out, replace=True)))
    quarantine_second = normalize_rows(spark_rows(spark.read.parquet(os.path.join(out, "quarantine"))))
    assert first == second and quarantine_first == quarantine_second
    assert sum(quarantine_first.values()) > 0
    assert {r[3] for r in quarantine_first} <= set(range(9))


def test_loaded_plus_quarantined_plus_skipped_is_every_line(spark, odd_dir):
    from seatwise.sources import extracts
    from seatwise.sources.tables import read_table as read_source

    lines = read_source(spark, odd_dir, "schedule_lines")
    kinds = {r.kind: r["count"] for r in extracts.classify(extracts.distinct_lines(lines)).groupBy("kind").count().collect()}
    assert sum(kinds.values()) == lines.select("file_name", "line_no").distinct().count()
    assert kinds.get("header", 0) > 0 and kinds.get("blank", 0) > 0 and kinds.get("short", 0) > 0


def test_existing_output_is_kept_unless_replace_is_asked(spark, tmp_path, small_dir):
    import pytest
    from pyspark.errors import AnalysisException

    out = str(tmp_path / "snap")
    jobs.normalize_bookings(spark, small_dir, out_dir=out)
    with pytest.raises(AnalysisException):
        jobs.normalize_bookings(spark, small_dir, out_dir=out)
    assert jobs.normalize_bookings(spark, small_dir, out_dir=out, replace=True).count() > 0
