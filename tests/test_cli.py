"""The command line lists jobs and runs one into an output folder."""

import os

from seatwise.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in job_names())
    assert "utilization_by_hall" in job_names() and "schedule" not in job_names()


def test_run_writes_parquet(spark, tmp_path, small_dir):
    out = str(tmp_path / "room_inventory")
    assert main(["run", "room_inventory", "--data", small_dir, "--out", out]) == 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert spark.read.parquet(out).columns[:2] == ["location", "hall"]


def test_run_publishes_keyed_text_for_core_analyses(spark, tmp_path, small_dir):
    out = str(tmp_path / "text")
    assert main(["run", "free_rooms", "--data", small_dir, "--out", out]) == 0
    lines = [r.value for r in spark.read.text(os.path.join(out, "free_rooms")).collect()]
    assert lines and all("\t" in line for line in lines)


def test_rerun_needs_replace(spark, tmp_path, small_dir):
    import pytest
    from pyspark.errors import AnalysisException

    out = str(tmp_path / "text")
    assert main(["run", "hall_offerings", "--data", small_dir, "--out", out]) == 0
    with pytest.raises(AnalysisException):
        main(["run", "hall_offerings", "--data", small_dir, "--out", out])
    assert main(["run", "hall_offerings", "--data", small_dir, "--out", out, "--replace"]) == 0
