"""Expected answers on the invented edge-case extract (one edge case per row)."""

import pytest

from fixture_rows import FIXTURE_CSV
from seatwise.operators.cleaning import normalize
from seatwise.plans import availability, courses, load, trends, utilization
from seatwise.sources.tables import read_schedule_csv


@pytest.fixture(scope="module")
def sched(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("fixture") / "extract.csv"
    path.write_text(FIXTURE_CSV)
    return normalize(read_schedule_csv(spark, str(path))).cache()


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_reads_every_record_positionally(sched):
    assert sched.count() == 22
    salt = sched.where("row_ref = '19'").first()
    assert (salt.course_name, salt.enrollment_raw, salt.capacity_raw, salt.capacity) == ("Salt", "Sea and Sky", "12", 12)
    short = sched.where("row_ref = '22'").first()
    assert short.days is None and short.enrollment is None


def test_hall_semester_enrollment(sched):
    out = rows(load.hall_semester_enrollment(sched))
    assert len(out) == 9
    assert {("Oak", "Fall 2014", 80), ("Oak", "Fall 2015", 100)} <= out


def test_utilization(sched):
    by_year = {y: round(p, 4) for y, p in rows(utilization.utilization_by_year(sched))}
    assert by_year == {2014: 55.5556, 2015: 50.0, 2016: 34.75}
    by_hall = rows(utilization.utilization_by_hall(sched))
    assert len(by_hall) == 7
    assert {(2014, "Oak", 80.0), (2016, "Elm_A", 36.0), (2016, "Fir", None)} <= by_hall
    by_course = rows(utilization.utilization_by_course(sched))
    assert len(by_course) == 9
    assert {(2016, "000404", "Data Ethics", 53.0), (2016, "000505", "Thesis", None)} <= by_course
    by_slot = rows(utilization.utilization_by_slot(sched))
    assert len(by_slot) == 12 and (2016, "M", "5:00PM - 5:59PM", 36.0) in by_slot


def test_free_rooms(sched):
    assert rows(availability.free_rooms(sched)) == set()
    assert rows(availability.free_rooms_compat(sched)) == {("Ash 2", 250)}


def test_room_free_days(sched):
    assert rows(availability.room_free_days(sched)) == {
        ("Elm_A 1", "XWF", 64),
        ("Oak 101", "XXF", 80),
        ("Oak 104", "MWF", 90),
    }
    assert rows(availability.room_free_days_compat(sched)) == {("Elm_A 1", "XWF", 62), ("Oak 101", "MWF", 80)}


def test_popular_courses(sched):
    assert rows(courses.popular_courses_by_semester(sched, min_enrollment=40)) == {
        ("Fall 2014", "Basic Optics", 40),
        ("Spring 2016", "Logic", 45),
        ("Summer 2016", "Logic", 100),
    }
    assert rows(courses.popular_courses(sched, min_enrollment=100)) == {("Logic", 145)}


def test_threshold_is_inclusive(sched):
    assert ("Logic", 145) in rows(courses.popular_courses(sched, min_enrollment=145))
    assert rows(courses.popular_courses(sched, min_enrollment=146)) == set()


def test_hall_capacity(sched):
    assert rows(load.hall_room_capacity(sched, halls=("Oak", "Ash", "Fir", "Yew"))) == {
        (2014, "Oak", 100),
        (2015, "Oak", 60),
        (2016, "Ash", 450),
        (2016, "Oak", 200),
    }
    offered = rows(load.hall_offered_capacity(sched))
    assert len(offered) == 7 and {(2014, "Oak", 50), (2015, "Oak", 132), (2016, "Oak", 200)} <= offered
    compat = rows(load.hall_offered_capacity_compat(sched))
    assert len(compat) == 6 and {(2015, "Oak", 12), (2016, "Oak", 2)} <= compat
    assert not any(r[0] == 2014 and r[1] == "Oak" for r in compat)


def test_loads(sched):
    slot = rows(load.hall_slot_load(sched, hall="Oak"))
    assert len(slot) == 9 and (2016, "Oak", "M-F", "Before", 1) in slot
    day = rows(load.hall_day_load(sched))
    assert len(day) == 13 and {(2014, "Oak", "MWF", 1), (2016, "Elm_A", "M", 2)} <= day
    offerings = rows(load.hall_offerings(sched))
    # The short record of row 22 is an offering of its own: measures are never
    # parsed here and nulls compare equal in the distinct key.
    assert len(offerings) == 7 and {(2014, "Oak", 1), (2015, "Oak", 4), (2016, "Oak", 4)} <= offerings


def test_year_over_year(sched):
    assert rows(trends.hall_capacity_change(sched)) == {(2014, 2015, "Oak", 82), (2015, 2016, "Oak", 68)}
    enrol = rows(trends.course_enrollment_change(sched).where("course_id = '000101'"))
    assert enrol == {(2014, 2015, "000101", "Basic Optics", 60), (2015, 2016, "000101", "Basic Optics", -95)}
    seats = rows(trends.course_capacity_change(sched).where("course_id = '000101'"))
    assert seats == {(2014, 2015, "000101", "Basic Optics", 70), (2015, 2016, "000101", "Basic Optics", -100)}
    assert trends.hall_capacity_change(sched).count() == 2
    assert trends.course_enrollment_change(sched).count() == 2


def test_course_history(sched):
    assert rows(courses.course_slot_enrollment(sched, course="basic optics")) == {
        ("Basic Optics", "9:00AM - 9:59AM", 30),
        ("Basic Optics", "Before 8:00AM", 5),
    }
    assert rows(courses.course_enrollment_history(sched, course="Basic Optics")) == {
        ("Fall 2005", "Basic Optics", 9),
        ("Fall 2014", "Basic Optics", 40),
        ("Fall 2015", "Basic Optics", 70),
        ("Spring 2016", "Basic Optics", 5),
    }


def test_subjects_by_year(sched):
    assert rows(load.subjects_by_year(sched)) == {(2005, 1), (2014, 2), (2015, 3), (2016, 6)}


def test_weekday_slot_load(sched):
    out = rows(load.weekday_slot_load(sched))
    assert len(out) == 12 and ("5:00PM - 5:59PM", "M", 2) in out
    assert {d for s, d, _ in out if s == "6:00PM - 6:59PM"} == {"M", "W", "R"}
    compat = rows(load.weekday_slot_load_compat(sched))
    assert len(compat) == 13
    assert {d for s, d, _ in compat if s == "6:00PM - 6:59PM"} == {"M", "W", "T", "H"}
