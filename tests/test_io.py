"""Round trips through the sinks and readers: nothing is lost, typed or reordered wrongly."""

from compare import normalize_rows, spark_rows
from seatwise import jobs
from seatwise.jobs import schedule
from seatwise.operators.cleaning import SCHEDULE_COLUMNS
from seatwise.plans import utilization
from seatwise.plans.publish import ANALYSES_BY_NAME, read_snapshot, snapshot_schedule
from seatwise.sources.results import materialize, read_keyed_text, read_table, write_keyed_text, write_table
from seatwise.sources.tables import BOOKINGS_SCHEMA


def test_keyed_text_round_trip_keeps_nulls_and_separators(spark, tmp_path):
    # Invented rows: names with spaces and underscores, a null name and a null percentage.
    rows = [(2014, "000101", "Data_Science Methods", 55.5), (2015, "000007", None, None), (2016, "010203", "A B", 100.0)]
    df = spark.createDataFrame(rows, "year int, course_id string, course_name string, utilization_pct double")
    key = ANALYSES_BY_NAME["utilization_by_course"].key
    write_keyed_text(df, key, str(tmp_path / "t"))
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "t")).collect())
    assert lines[0] == "2014 000101 Data_Science Methods\t55.5"
    assert "2015 000007 \\N\tNaN" in lines
    back = read_keyed_text(spark, str(tmp_path / "t"), key)
    assert normalize_rows(spark_rows(back)) == normalize_rows(rows)


def test_keyed_text_is_in_byte_order(spark, tmp_path, small_dir):
    key = ANALYSES_BY_NAME["utilization_by_hall"].key
    write_keyed_text(utilization.utilization_by_hall(schedule(spark, small_dir)), key, str(tmp_path / "u"))
    files = sorted(p for p in (tmp_path / "u").iterdir() if p.name.startswith("part-"))
    lines = [line for p in files for line in p.read_text().splitlines()]
    assert lines == sorted(lines, key=lambda s: s.encode())


def test_delimited_export_round_trip_keeps_leading_zeros(spark, tmp_path, small_dir):
    result = utilization.utilization_by_course(schedule(spark, small_dir))
    write_table(result, str(tmp_path / "e"), sep="\t")
    back = read_table(spark, str(tmp_path / "e"), result.schema, sep="\t")
    assert normalize_rows(spark_rows(back)) == normalize_rows(spark_rows(result))
    assert back.where("course_id LIKE '0%'").count() > 0


def test_snapshot_round_trip_partitioned_by_year(spark, tmp_path, odd_dir):
    sched = schedule(spark, odd_dir)
    materialize(sched, str(tmp_path / "s"), partition_by=["year"])
    back = read_snapshot(spark, str(tmp_path / "s"))
    assert back.columns == list(SCHEDULE_COLUMNS)
    assert normalize_rows(spark_rows(back)) == normalize_rows(spark_rows(sched))
    assert any(p.name == "year=__HIVE_DEFAULT_PARTITION__" for p in (tmp_path / "s").iterdir())
    plan = back.where("year = 2015")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_keyed_text_keeps_separators_and_line_breaks(spark, tmp_path):
    from seatwise.plans.publish import ANALYSES_BY_NAME
    from seatwise.sources.results import read_keyed_text, write_keyed_text

    odd = ["M W", "a_b\tc", "x\ny\r\nz", "back\\slash \\n", "line\u2028end", "\\N", None]
    for name, analysis in ANALYSES_BY_NAME.items():
        fields = [*analysis.key.fields, analysis.key.value]
        rows = [tuple(t if f.dtype.typeName() == "string" else float(k) if f.dtype.typeName() == "double" else k for f in fields) for k, t in enumerate(odd)]
        given = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dtype.simpleString()}" for f in fields))
        write_keyed_text(given, analysis.key, str(tmp_path / name))
        found = read_keyed_text(spark, str(tmp_path / name), analysis.key)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, given.collect())), name


def test_csv_import_keeps_quotes_and_repeats_and_sets_short_records_aside(spark, tmp_path):
    # Extract records made up for the test.
    row = '7,Fall 2015,Wexley 101,MWF,8:00AM - 8:59AM,000123,"Ink" \\ Paper,20,30'
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text(f"\ufeffrow_ref,semester\r\n{row}\r\n{row}\n\n1,Fall 2015\n", newline="", encoding="utf-8")
    (folder / "b.csv").write_text(f"{row},,note\r,,,,,,,,", newline="", encoding="utf-8")
    found = jobs.import_csv_extracts(spark, str(folder), out_dir=str(tmp_path / "out"))
    rows = sorted((r.file_name, r.course_name or "", r.enrollment) for r in found.collect() if r.enrollment)
    assert rows == [("a.csv", '"Ink" \\ Paper', 20)] * 2 + [("b.csv", '"Ink" \\ Paper', 20)]
    assert found.where("file_name = 'b.csv' and course_name = ''").count() == 1
    short = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [(r.file_name, r.line, r.n_fields) for r in short] == [("a.csv", "1,Fall 2015", 2)]


def test_snapshot_keeps_rows_where_they_were_read(spark, tmp_path):
    terms = ["Fall 2014", "Spring 2015", "Fall", "Fall 2014"]
    rows = [(str(i), term, "Alden 1", "MWF", "9:00AM - 9:59AM", "001", "Botany", "5", "9") for i, term in enumerate(terms)]
    raw = spark.createDataFrame(rows, BOOKINGS_SCHEMA).repartition(2).persist()
    snapshot = snapshot_schedule(spark, raw, str(tmp_path / "s"))
    assert sorted(r.row_ref for r in snapshot.collect()) == ["0", "1", "2", "3"]
    assert snapshot.where("year IS NULL").count() == 1
    assert not [p.name for p in (tmp_path / "s").iterdir() if p.is_dir()]
    raw.unpersist()
