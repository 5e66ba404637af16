"""Room planning, refreshed figures, exports, standard titles and record histories on small made-up rows and the dirty tables."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import duckdb_connection, normalize_rows, spark_rows
from seatwise import jobs
from seatwise.operators.cleaning import KNOWN_HALL_SQL, MEETING_DAYS_SQL, with_clean
from seatwise.plans import refresh
from seatwise.plans.history import CONTENT, booking_history
from seatwise.sources.results import read_table, write_table

SECTIONS_SQL = with_clean(f"""SELECT DISTINCT t.semester, location, days, time_slot, course_id, course_name, enrollment, {MEETING_DAYS_SQL} AS meets
FROM clean JOIN term_calendar t ON lower(t.semester) = lower(clean.semester)
WHERE {KNOWN_HALL_SQL} AND enrollment > 0 AND lower(time_slot) <> 'unknown' AND len({MEETING_DAYS_SQL}) > 0""")


def test_room_assignment_matches_a_plan_made_section_by_section(spark, odd_dir):
    con = duckdb_connection(odd_dir)
    rooms = sorted(con.sql("SELECT seats, location FROM rooms WHERE seats IS NOT NULL").fetchall(), key=lambda r: (r[0], r[1].encode()))
    terms = defaultdict(list)
    for row in con.sql(SECTIONS_SQL).fetchall():
        terms[row[0]].append(row)

    def turn(row):
        semester, location, days, slot, course_id, name, students, _ = row
        return (-students, *((x is None, (x or "").encode()) for x in (course_id, name, days, slot, location)))

    want = []
    for sections in terms.values():
        taken = set()
        for row in sorted(sections, key=turn):
            times = {(row[3], day) for day in row[7]}
            free = (r for r in rooms if r[0] >= row[6] and not any((r[1], t) in taken for t in times))
            seats, location = next(free, (None, None))
            taken |= {(location, t) for t in times if location}
            want.append((*row[:7], location, seats))
    found = spark_rows(jobs.plan_room_assignment(spark, odd_dir))
    assert len(found) > 10_000 and normalize_rows(found) == normalize_rows(want)
    assert any(r[-1] is None for r in found) or any(r[-1] > r[6] for r in found)


EXAMS_SQL = with_clean(f"""WITH booked AS (
  SELECT t.semester, location, days, time_slot, course_id, course_name, row_ref
  FROM clean JOIN term_calendar t ON lower(t.semester) = lower(clean.semester) WHERE {KNOWN_HALL_SQL} AND course_name IS NOT NULL)
SELECT b.* EXCLUDE (row_ref), coalesce(list_sort(list(DISTINCT i.instructor_id) FILTER (i.instructor_id IS NOT NULL)), []) AS instructor_ids
FROM booked b LEFT JOIN section_instructors i ON trim(i.row_ref) = b.row_ref GROUP BY ALL""")


def _check_periods(exams):
    """No two exams that share a room or a person have one period, and none could be earlier."""
    busy = defaultdict(list)
    needs = [[(e.semester, "room", e.location), *((e.semester, "person", i) for i in e.instructor_ids)] for e in exams]
    for exam, shared in zip(exams, needs):
        for x in shared:
            busy[x].append(exam.period)
    assert all(len(set(periods)) == len(periods) for periods in busy.values())
    for exam, shared in zip(exams, needs):
        taken = set().union(*(busy[x] for x in shared))
        assert taken >= set(range(1, exam.period))


def test_exam_periods_never_clash_and_none_could_be_earlier(spark, odd_dir):
    found = jobs.exam_timetable(spark, odd_dir).collect()
    _check_periods(found)
    want = duckdb_connection(odd_dir).sql(EXAMS_SQL).fetchall()
    assert len(want) > 10_000
    assert sorted(map(repr, (tuple(r)[:-1] for r in found))) == sorted(map(repr, want))


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.startswith("part-")}


def test_a_refresh_adds_files_for_the_years_it_touches_only(spark, tmp_path, small_dir):
    lines = jobs.read_table(spark, small_dir, "schedule_lines").withColumn("year", F.regexp_extract("line", "(?:Fall|Spring) (20[0-9]{2})", 1))
    late = (F.col("year") == "2012") & (F.col("line_no") % 2 == 0)
    folder = str(tmp_path / "figures")
    refresh.refresh_hall_figures(lines.where(~late), folder, first=True)
    before = _files(folder)
    refresh.refresh_hall_figures(lines.where(late), folder)
    after = _files(folder)
    assert before.items() <= after.items()
    assert {p.split("year=")[1][:4] for p in after.keys() - before.keys()} == {"2012"}
    once = str(tmp_path / "once")
    refresh.refresh_hall_figures(lines, once, first=True)
    current = [normalize_rows(spark_rows(refresh.read_figures(spark, f).drop("refresh"))) for f in (folder, once)]
    assert current[0] == current[1] and len(current[0]) > 100

    refresh.refresh_hall_figures(lines, folder)  # all of them were loaded before
    assert _files(folder) == after


def test_exports_change_no_value(spark, tmp_path):
    texts = ["007", "a,b;c", 'say "so"', "tab\there", "x\ny\r\nz\r", " blanks ", "", " ", None, "\\N", "\\t", "\\", "line end", "\x00", "été"]
    rows = [(t, float(k) / 3 if k % 4 else None, k if k % 3 else None, dt.date(2015, 1, 1 + k), bool(k % 2)) for k, t in enumerate(texts)]
    given = spark.createDataFrame(rows, "text string, share double, n long, day date, flag boolean")
    for k, sep in enumerate(("\t", ",", "|")):
        for name, df in (("all", given), ("one", given.select("text"))):
            path = str(tmp_path / f"{name}{k}")
            write_table(df, path, sep=sep)
            assert sorted(map(repr, read_table(spark, path, df.schema, sep=sep).collect())) == sorted(map(repr, df.collect()))
    with pytest.raises(Exception, match="not a line of this export"):
        read_table(spark, str(tmp_path / "all0"), given.select("text", "n").schema).collect()


def test_a_record_that_goes_back_to_older_values_gets_a_new_version(spark):
    def delivery(ref, day, line, seats):
        return (ref, "f.csv", line, dt.datetime(2015, 1, day), *(["same", None] * 4)[:7], seats)

    rows = [delivery("a", 1, 1, "10"), delivery("a", 2, 2, "10"), delivery("a", 3, 3, "20"), delivery("a", 4, 4, "10"), delivery("b", 1, 1, None), delivery("b", 1, 2, ""), delivery("", 1, 3, "5"), delivery(None, 1, 4, "5")]
    df = spark.createDataFrame(rows, "row_ref string, file_name string, line_no long, received_at timestamp_ntz, " + ", ".join(f"{c} string" for c in CONTENT))
    found = sorted((r.row_ref, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.capacity_raw) for r in booking_history(df).collect())
    assert found == [("a", 1, 1, 3, "10"), ("a", 2, 3, 4, "20"), ("a", 3, 4, None, "10"), ("b", 1, 1, 1, None), ("b", 2, 1, None, "")]


def test_popular_courses_stand_in_the_order_of_the_calendar(spark, small_dir):
    grid = jobs.popular_course_crosstab(spark, small_dir)
    order = [r.semester for r in jobs.read_table(spark, small_dir, "term_calendar").orderBy("term_order").collect()]
    assert grid.columns[1:] == [s for s in order if s in grid.columns] and len(grid.columns) > 3
    long = {(r.course_name, r.semester): r.enrollment for r in jobs.course_by_semester_grid(spark, small_dir).collect() if r.semester in grid.columns}
    assert {(r.course_name, s): r[s] for r in grid.collect() for s in grid.columns[1:] if r[s] is not None} == long
