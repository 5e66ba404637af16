"""Unit checks of the shared operators on small rows built here (made up for the tests)."""

from pyspark.sql import functions as F

from seatwise.functions.text import bin_start, clean_text, label, to_int, token, year_range
from seatwise.operators.aggregates import crosstab, free_day_mask, int_mean_by, without_conflict
from seatwise.operators.ordering import order_by_list, order_by_total
from seatwise.operators.windows import year_over_year


def test_crosstab_with_explicit_members(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("a", "x", 3), ("b", "y", 4)], "r string, c string, m int")
    got = {r.r: (r.x, r.y, r.z) for r in crosstab(df, ["r"], "c", ["x", "y", "z"], "m").collect()}
    assert got == {"a": (4, 2, None), "b": (None, 4, None)}


def test_order_by_list_puts_unlisted_last(spark):
    df = spark.createDataFrame([("Fall 2015",), ("Spring 2015",), ("other",)], "s string")
    order = [r.s for r in df.orderBy(order_by_list("s", ["Spring 2015", "Fall 2015"])).collect()]
    assert order == ["Spring 2015", "Fall 2015", "other"]


def test_order_by_total_ranks_members_and_keeps_rows(spark):
    df = spark.createDataFrame([(2014, "A", 1), (2015, "A", 1), (2014, "B", 5), (2015, "C", None)], "year int, hall string, m int")
    rows = order_by_total(df, ["hall"], "m", "total", True, ["hall", "year"]).collect()
    assert [(r.hall, r.total) for r in rows] == [("B", 5), ("A", 2), ("A", 2), ("C", None)]


def test_without_conflict_and_free_day_mask(spark):
    df = spark.createDataFrame(
        [("r1", "M", 10), ("r1", "W", 20), ("r2", "F", 30), ("r3", "M", 5), ("r3", "W", 5), ("r3", "F", 5)],
        "room string, day string, seats int",
    )
    free = without_conflict(df, ["room"], F.col("day") == "M", F.max("seats").alias("seats"))
    assert {tuple(r) for r in free.collect()} == {("r2", 30)}
    mask = free_day_mask(df, ["room"], "MWF", lambda d: F.col("day") == d, F.max("seats").alias("seats"))
    assert {tuple(r) for r in mask.collect()} == {("r1", 20, "XXF"), ("r2", 30, "MWX")}


def test_int_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([("a", 61), ("a", 64), ("b", -7), ("b", 2)], "k string, v int")
    assert {tuple(r) for r in int_mean_by(df, ["k"], "v").collect()} == {("a", 62), ("b", -2)}


def test_year_over_year_needs_both_years(spark):
    df = spark.createDataFrame([("A", 2014, 10), ("A", 2016, 40), ("B", 2014, 5), ("B", 2015, 2), (None, 2014, 1), (None, 2015, 4)], "e string, year int, t long")
    got = {tuple(r) for r in year_over_year(df, ["e"], "t", "d").collect()}
    assert got == {(2014, 2015, "B", -3), (2014, 2015, None, 3)}


def test_text_helpers(spark):
    # Invented values: padding with tabs and CR, a plus sign, overflow, decimals.
    df = spark.createDataFrame([("\t 12 \r", "Fall  2015"), (" +5", "Spring 2016"), ("2147483648", "Fall"), ("12.0", None)], "n string, s string")
    rows = df.select(
        clean_text("n").alias("c"), to_int(clean_text("n")).alias("i"), token("s", " ", 1).alias("t"), label("_", "s", "n").alias("l")
    ).collect()
    assert [r.c for r in rows] == ["12", "+5", "2147483648", "12.0"]
    assert [r.i for r in rows] == [12, 5, None, None]
    assert [r.t for r in rows] == ["", "2016", "", None]
    assert rows[3].l == "\\N_12.0"
    one = spark.range(1).select(year_range(F.lit(2014), F.lit(2015)).alias("r"), bin_start(F.lit(6), 2.73).alias("b")).first()
    assert one.r == "2014-2015" and abs(one.b - 5.46) < 1e-12


def test_order_by_key_is_text_order(spark):
    from seatwise.operators.ordering import order_by_key

    df = spark.createDataFrame([("8:00AM - 8:59AM",), ("10:00AM - 10:59AM",), ("1:00PM - 1:59PM",)], "slot string")
    assert [r.slot for r in order_by_key(df, ["slot"]).collect()] == ["10:00AM - 10:59AM", "1:00PM - 1:59PM", "8:00AM - 8:59AM"]


def test_explode_days_both_modes(spark):
    from seatwise.functions.days import explode_days

    df = spark.createDataFrame([("MWTH",), ("ARR",), ("M-F",)], "days string")
    assert sorted(r.weekday for r in explode_days(df).collect()) == sorted(["M", "W", "R", "M", "T", "W", "R", "F"])
    assert sorted(r.weekday for r in explode_days(df, compat=True).collect()) == sorted(["M", "W", "T", "H", "M", "T", "W", "R", "F"])
