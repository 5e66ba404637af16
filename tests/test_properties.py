"""Laws the analyses obey whatever the data: order, repeats, bounds and consistency."""

from pyspark.sql import functions as F

from compare import normalize_rows, spark_rows
from seatwise.jobs import schedule
from seatwise.plans import courses, load, trends, utilization


def test_row_order_and_partitioning_do_not_matter(spark, small_dir):
    sched = schedule(spark, small_dir)
    shuffled = sched.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for f in (utilization.utilization_by_hall, load.hall_day_load, trends.course_capacity_change):
        assert normalize_rows(spark_rows(f(sched))) == normalize_rows(spark_rows(f(shuffled)))


def test_doubling_the_input_doubles_sums_and_keeps_distinct_counts(spark, small_dir):
    sched = schedule(spark, small_dir)
    doubled = sched.unionByName(sched)
    once = {(r.hall, r.semester): r.enrollment for r in load.hall_semester_enrollment(sched).collect()}
    twice = {(r.hall, r.semester): r.enrollment for r in load.hall_semester_enrollment(doubled).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}
    slots_once = {(r.course_name, r.time_slot): r.enrollment for r in courses.course_slot_enrollment(sched, course="Data Organization").collect()}
    slots_twice = {(r.course_name, r.time_slot): r.enrollment for r in courses.course_slot_enrollment(doubled, course="Data Organization").collect()}
    assert slots_twice == {k: 2 * v for k, v in slots_once.items()}
    for f in (utilization.utilization_by_course, load.hall_offerings, load.subjects_by_year, courses.popular_courses_by_semester):
        assert normalize_rows(spark_rows(f(sched))) == normalize_rows(spark_rows(f(doubled)))


def test_utilization_is_a_percentage(spark, odd_dir):
    sched = schedule(spark, odd_dir).where("enrollment >= 0 AND capacity >= 0")
    for f in (utilization.utilization_by_year, utilization.utilization_by_hall, utilization.utilization_by_slot):
        bad = f(sched).where("utilization_pct IS NOT NULL AND (utilization_pct < 0 OR utilization_pct > 100)")
        assert bad.count() == 0


def test_hall_change_is_the_difference_of_offered_capacity(spark, odd_dir):
    sched = schedule(spark, odd_dir)
    offered = {(r.year, r.hall): r.capacity for r in load.hall_offered_capacity(sched).collect()}
    want = {
        (y - 1, y, h): c - offered[(y - 1, h)]
        for (y, h), c in offered.items()
        if (y - 1, h) in offered
    }
    got = {(r.year_from, r.year_to, r.hall): r.capacity_change for r in trends.hall_capacity_change(sched).collect()}
    assert got == want


def test_meeting_days_are_distinct_per_row(spark):
    # Invented day patterns covering ranges, placeholders, 'TH' and repeats.
    patterns = ["MWF", "M-F", "m-s", "MWTH", "TTh", "ARR", "unkwn", "", None, "MMW", "S", "U", "X-Y"]
    df = spark.createDataFrame([(p,) for p in patterns], "days string")
    from seatwise.functions.days import meeting_days

    got = {r.days: r.d for r in df.select("days", meeting_days("days").alias("d")).collect()}
    assert got["MWF"] == ["M", "W", "F"]
    assert got["M-F"] == ["M", "T", "W", "R", "F"]
    assert got["m-s"] == ["M", "T", "W", "R", "F", "S"]
    assert got["MWTH"] == ["M", "W", "R"]
    assert got["TTh"] == ["T", "R"]
    assert got["ARR"] == [] and got["unkwn"] == [] and got[""] == [] and got[None] == []
    assert got["MMW"] == ["M", "W"] and got["S"] == ["S"] and got["U"] == ["U"] and got["X-Y"] == []
