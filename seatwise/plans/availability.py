"""Room availability: free rooms, free days, free cells, clashes and inventory.

A room is a cleaned location that has at least one kept booking; wholly idle
rooms are unknown to the schedule and never appear. "No conflicting booking"
is computed in the same aggregation as the room's largest capacity
(``bool_or``), so each search is one scan and one shuffle on the location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.days import WORK_WEEK, meeting_days, weekday_bits, weekday_letters
from seatwise.functions.predicates import (
    NO_UNKNOWN_DAYS,
    exclude_days,
    in_semester,
    known_hall,
    known_slot,
    occupies,
    parsed,
)
from seatwise.operators.aggregates import free_day_mask, int_mean_by, without_conflict
from seatwise.operators.cleaning import KNOWN_HALL_SQL, MEETING_DAYS_SQL, with_clean

# The 16 time-slot labels in clock order.
TIME_SLOTS = (
    "Before 8:00AM",
    "8:00AM - 8:59AM",
    "9:00AM - 9:59AM",
    "10:00AM - 10:59AM",
    "11:00AM - 11:59AM",
    "12:00PM - 12:59PM",
    "1:00PM - 1:59PM",
    "2:00PM - 2:59PM",
    "3:00PM - 3:59PM",
    "4:00PM - 4:59PM",
    "5:00PM - 5:59PM",
    "6:00PM - 6:59PM",
    "7:00PM - 7:59PM",
    "8:00PM - 8:59PM",
    "9:00PM - 9:59PM",
    "10:00PM and Later",
)


def _semester_rooms(schedule: DataFrame, semester: str) -> DataFrame:
    return schedule.where(known_hall() & in_semester(semester) & parsed("capacity"))


def free_rooms(
    schedule: DataFrame,
    semester: str = "Summer 2016",
    day: str = "M",
    slot: str = "6:00PM - 6:59PM",
    min_capacity: int = 200,
) -> DataFrame:
    """Rooms with at least ``min_capacity`` seats and no class on ``day`` in ``slot``.

    Any kept booking that meets the day in the slot blocks the room, small
    ones included; the seat threshold applies to the room's largest booking.
    Columns: location, capacity.
    """
    rows = _semester_rooms(schedule, semester).where(exclude_days(NO_UNKNOWN_DAYS) & known_slot())
    rooms = without_conflict(rows, ["location"], occupies(day, slot), F.max("capacity").alias("capacity"))
    return rooms.where(F.col("capacity") >= min_capacity)


def free_rooms_compat(
    schedule: DataFrame,
    semester: str = "Summer 2016",
    day: str = "M",
    slot: str = "6:00PM - 6:59PM",
    min_capacity: int = 200,
) -> DataFrame:
    """Free rooms under the literal legacy rules: seat threshold first, day matched by letter.

    Only bookings with at least ``min_capacity`` seats are considered, and a
    booking blocks the slot when its pattern contains the day letter
    (case-sensitive substring). Columns: location, capacity.
    """
    rows = (
        _semester_rooms(schedule, semester)
        .where(exclude_days(NO_UNKNOWN_DAYS) & known_slot())
        .where(F.col("capacity") >= min_capacity)
    )
    busy = F.col("days").contains(day) & (F.col("time_slot") == slot)
    return without_conflict(rows, ["location"], busy, F.max("capacity").alias("capacity"))


def room_free_days(
    schedule: DataFrame,
    semester: str = "Spring 2016",
    days: str = "MWF",
    slot: str = "5:00PM - 5:59PM",
    min_capacity: int = 60,
) -> DataFrame:
    """Which days of ``days`` each large-enough room has free in ``slot``.

    free_days has one character per day of the pattern: the letter if free,
    'X' if some booking meets that day in the slot. Rooms busy on every day
    are dropped. Columns: location, free_days, capacity.
    """
    rows = _semester_rooms(schedule, semester)
    rooms = free_day_mask(rows, ["location"], days, lambda d: occupies(d, slot), F.max("capacity").alias("capacity"))
    return rooms.where(F.col("capacity") >= min_capacity).select("location", "free_days", "capacity")


def room_free_days_compat(
    schedule: DataFrame,
    semester: str = "Spring 2016",
    days: str = "MWF",
    slot: str = "5:00PM - 5:59PM",
    min_capacity: int = 60,
) -> DataFrame:
    """Room free days under the literal legacy rules, with their averaging and letter matching.

    1. Truncated mean capacity per (location, time_slot, days); keep means
       of at least ``min_capacity``.
    2. Each group emits day sets: a lone day of the pattern (any case) in the
       slot emits the other days and the whole pattern; the pattern itself in
       the slot emits nothing; 'TR' emits nothing; anything else emits the
       whole pattern.
    3. Truncated mean of the emitted means per (location, set).
    4. Per location, intersect the sets; capacity is the largest mean.

    Columns: location, free_days, capacity.
    """
    rows = _semester_rooms(schedule, semester)
    groups = int_mean_by(rows, ["location", "time_slot", "days"], "capacity", "m").where(F.col("m") >= min_capacity)
    letters = list(days)
    whole = F.lit(days)
    upper_days = F.upper("days")
    at_slot = F.col("time_slot") == slot
    sets = F.when(at_slot & (upper_days == days.upper()), F.array().cast("array<string>"))
    sets = sets.when(upper_days == "TR", F.array().cast("array<string>"))
    for d in letters:
        others = "".join(x for x in letters if x != d)
        sets = sets.when(at_slot & (upper_days == d.upper()), F.array(F.lit(others), whole))
    sets = sets.otherwise(F.array(whole))
    emitted = groups.select("location", "m", F.explode(sets).alias("day_set"))
    per_set = int_mean_by(emitted, ["location", "day_set"], "m")
    aggs = [F.max("m").alias("capacity")]
    aggs += [F.bool_and(F.col("day_set").contains(d)).alias(f"_free_{i}") for i, d in enumerate(letters)]
    rooms = per_set.groupBy("location").agg(*aggs)
    mask = F.concat(*[F.when(F.col(f"_free_{i}"), F.lit(d)).otherwise(F.lit("X")) for i, d in enumerate(letters)])
    return rooms.select("location", mask.alias("free_days"), "capacity").where(
        F.col("free_days") != "X" * len(letters)
    )


def room_free_slots(schedule: DataFrame, semester: str = "Spring 2016", min_capacity: int = 100) -> DataFrame:
    """Every free working-day and slot cell of each room with at least ``min_capacity`` seats.

    Busy cells are gathered per room as a set of at most 5 x 16 codes (a
    bounded ``collect_set`` with partial aggregation), then each room is
    expanded over the fixed week grid and busy cells are dropped.
    Columns: location, weekday, time_slot, capacity.
    """
    rows = _semester_rooms(schedule, semester)
    day = F.explode_outer(F.array_intersect(meeting_days("days"), F.array(*[F.lit(d) for d in WORK_WEEK])))
    cells = rows.select("location", "capacity", "time_slot", day.alias("weekday"))
    code = F.when(
        F.col("weekday").isNotNull() & F.col("time_slot").isin(*TIME_SLOTS),
        F.concat(F.col("weekday"), F.lit("|"), F.col("time_slot")),
    )
    rooms = cells.groupBy("location").agg(F.max("capacity").alias("capacity"), F.collect_set(code).alias("_busy"))
    grid = F.expr(
        "array("
        + ", ".join(f"named_struct('weekday', '{d}', 'time_slot', '{s}')" for d in WORK_WEEK for s in TIME_SLOTS)
        + ")"
    )
    free = rooms.where(F.col("capacity") >= min_capacity).select(
        "location", "capacity", "_busy", F.explode(grid).alias("cell")
    )
    return free.where(
        ~F.array_contains("_busy", F.concat(F.col("cell.weekday"), F.lit("|"), F.col("cell.time_slot")))
    ).select("location", F.col("cell.weekday").alias("weekday"), F.col("cell.time_slot").alias("time_slot"), "capacity")


SECTION = ("course_id", "course_name", "days")


def room_double_bookings(schedule: DataFrame) -> DataFrame:
    """Pairs of different sections booked into one room, semester and slot on a shared weekday.

    The pairs grow with the square of the sections in a room and slot, so each
    section is prepared once for all its pairs: it gets its weekdays as bits
    and its number in the order of its room and slot, and the join compares
    only these. At most seven sections can meet on different weekdays, so the
    join looks at few pairs that don't clash. Side a is the smaller section by
    (course_id, course_name, days) in binary order, a null sorting after every
    text. Columns: semester, location, time_slot, course_id_a, course_name_a,
    days_a, course_id_b, course_name_b, days_b, shared_days.
    """
    slot_keys = ["semester", "location", "time_slot"]
    rows = schedule.where(known_hall() & known_slot() & F.col("course_name").isNotNull()).select(*slot_keys, *SECTION)
    # A hash of the room and slot sorts faster than their texts, which stay join keys.
    sections = rows.withColumn("place", F.xxhash64(*slot_keys)).repartition("place").distinct()
    order = Window.partitionBy("place").orderBy(F.asc_nulls_last("course_id"), "course_name", "days")
    meeting = (
        sections.withColumn("weekdays", weekday_bits("days")).where(F.col("weekdays") != 0).withColumn("number", F.row_number().over(order))
    )
    keys = ["place", *slot_keys]
    a = meeting.select(*keys, *[F.col(c).alias(f"{c}_a") for c in SECTION], F.col("weekdays").alias("weekdays_a"), F.col("number").alias("number_a"))
    b = meeting.select(*keys, *[F.col(c).alias(f"{c}_b") for c in SECTION], F.col("weekdays").alias("weekdays_b"), F.col("number").alias("number_b"))
    shared = F.col("weekdays_a").bitwiseAND(F.col("weekdays_b"))
    pairs = a.join(b, keys).where((F.col("number_a") < F.col("number_b")) & (shared != 0))
    sides = [f"{c}_{side}" for side in "ab" for c in SECTION]
    return pairs.select(*slot_keys, *sides, weekday_letters(shared).alias("shared_days"))


def room_weekly_grid(schedule: DataFrame) -> DataFrame:
    """Sections meeting in each room, semester, weekday and slot cell.

    Columns: semester, location, weekday, time_slot, n_sections.
    """
    rows = schedule.where(known_hall() & known_slot())
    # A room and slot have few sections a term, so all steps share one exchange on
    # them: repeated bookings go before the days are expanded.
    place = ["semester", "location", "time_slot"]
    sections = rows.select(*place, "days", F.struct(*SECTION).alias("section")).repartition(*place).distinct()
    cells = sections.select(*place, "section", F.explode(meeting_days("days")).alias("weekday"))
    # The section is counted as a struct, so a null part is a value.
    return cells.groupBy("semester", "location", "weekday", "time_slot").agg(
        F.count_distinct("section").alias("n_sections")
    )


def room_inventory(schedule: DataFrame) -> DataFrame:
    """Rooms seen in the schedule with their years of use and largest seat count.

    Columns: location, hall, n_bookings, n_semesters, first_year, last_year, max_capacity.
    """
    rows = schedule.where(known_hall())
    return rows.groupBy("location").agg(
        F.first("hall").alias("hall"),
        F.count(F.lit(1)).alias("n_bookings"),
        F.count_distinct(F.when(F.col("year").isNotNull(), F.col("semester"))).alias("n_semesters"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max("capacity").alias("max_capacity"),
    )


def underused_rooms(schedule: DataFrame, max_pct: float = 50.0, min_bookings: int = 3) -> DataFrame:
    """Rooms whose booked seats mostly go unused in a semester: candidates for smaller rooms.

    Per (semester, location), over distinct bookings (pattern, slot, course
    and raw numbers; repeated rows count once) with both measures parsed and
    seats above zero: utilization_pct = 100 x sum(enrollment) / sum(capacity).
    Keeps rooms with at least ``min_bookings`` such bookings and utilization
    below ``max_pct``. Columns: semester, location, hall, n_bookings,
    enrollment, capacity, utilization_pct.
    """
    keys = ["semester", "location", "hall", "days", "time_slot", "course_id", "course_name", "enrollment_raw", "capacity_raw"]
    bookings = (
        schedule.where(known_hall() & F.col("year").isNotNull() & parsed("enrollment", "capacity") & (F.col("capacity") > 0))
        .select(*keys, "enrollment", "capacity")
        .distinct()
    )
    rooms = bookings.groupBy("semester", "location", "hall").agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.sum(F.col("enrollment").cast("long")).alias("enrollment"),
        F.sum(F.col("capacity").cast("long")).alias("capacity"),
    )
    pct = (F.col("enrollment") * F.lit(100)).cast("double") / F.col("capacity").cast("double")
    return rooms.withColumn("utilization_pct", pct).where(
        (F.col("n_bookings") >= min_bookings) & (F.col("utilization_pct") < max_pct)
    )


def room_idle_terms(schedule: DataFrame, calendar: DataFrame, seasons: tuple[str, ...] = ("Spring", "Fall")) -> DataFrame:
    """Terms in which a room had no booking although it was in use before and after.

    Booked terms are matched to the calendar by exact semester text. Each room
    expands only the range of calendar positions between its first and last
    booked term (a bounded generator per room, no cross join with the
    calendar); booked terms are removed with an anti join. Only terms of
    ``seasons`` count, so routinely quiet summer and winter terms are not
    reported. Columns: location, hall, semester, term_order.
    """
    terms = calendar.where(F.col("season").isin(*seasons)).select("semester", "term_order")
    booked = (
        schedule.where(known_hall())
        .select("location", "hall", "semester")
        .distinct()
        .join(terms, "semester")
        .select("location", "hall", "term_order")
    )
    spans = booked.groupBy("location", "hall").agg(F.min("term_order").alias("_first"), F.max("term_order").alias("_last"))
    candidates = spans.select("location", "hall", F.explode(F.sequence("_first", "_last")).alias("term_order"))
    idle = candidates.join(booked, ["location", "hall", "term_order"], "left_anti")
    return idle.join(terms, "term_order").select("location", "hall", "semester", "term_order")


# -- reference SQL (DuckDB dialect) over the cleaned bookings ``clean`` -------------------

_SLOT_LIST_SQL = "[" + ", ".join(f"'{s}'" for s in TIME_SLOTS) + "]"

FREE_ROOMS_QUERY = f"""SELECT location, max(capacity) AS capacity FROM clean
WHERE {KNOWN_HALL_SQL} AND lower(semester) = 'summer 2016' AND upper(days) <> 'UNKWN'
  AND lower(time_slot) <> 'unknown' AND capacity IS NOT NULL
GROUP BY location
HAVING NOT bool_or(list_contains({MEETING_DAYS_SQL}, 'M') AND time_slot = '6:00PM - 6:59PM')
   AND max(capacity) >= 200"""

FREE_ROOMS_COMPAT_QUERY = f"""SELECT location, max(capacity) AS capacity FROM clean
WHERE {KNOWN_HALL_SQL} AND lower(semester) = 'summer 2016' AND upper(days) <> 'UNKWN'
  AND lower(time_slot) <> 'unknown' AND capacity IS NOT NULL AND capacity >= 200
GROUP BY location
HAVING NOT bool_or(contains(days, 'M') AND time_slot = '6:00PM - 6:59PM')"""

ROOM_FREE_DAYS_QUERY = f"""SELECT * FROM (
  SELECT location,
    (CASE WHEN bool_or(list_contains({MEETING_DAYS_SQL}, 'M') AND time_slot = '5:00PM - 5:59PM') THEN 'X' ELSE 'M' END) ||
    (CASE WHEN bool_or(list_contains({MEETING_DAYS_SQL}, 'W') AND time_slot = '5:00PM - 5:59PM') THEN 'X' ELSE 'W' END) ||
    (CASE WHEN bool_or(list_contains({MEETING_DAYS_SQL}, 'F') AND time_slot = '5:00PM - 5:59PM') THEN 'X' ELSE 'F' END)
      AS free_days,
    max(capacity) AS capacity
  FROM clean
  WHERE {KNOWN_HALL_SQL} AND lower(semester) = 'spring 2016' AND capacity IS NOT NULL
  GROUP BY location) r
WHERE capacity >= 60 AND free_days <> 'XXX'"""

ROOM_FREE_DAYS_COMPAT_QUERY = f"""WITH g AS (
  SELECT location, time_slot, days, (sum(capacity) // count(capacity))::INTEGER AS m FROM clean
  WHERE {KNOWN_HALL_SQL} AND lower(semester) = 'spring 2016' AND capacity IS NOT NULL
  GROUP BY location, time_slot, days),
e AS (
  SELECT location, m, unnest(CASE
      WHEN time_slot = '5:00PM - 5:59PM' AND upper(days) = 'M' THEN ['WF', 'MWF']
      WHEN time_slot = '5:00PM - 5:59PM' AND upper(days) = 'W' THEN ['MF', 'MWF']
      WHEN time_slot = '5:00PM - 5:59PM' AND upper(days) = 'F' THEN ['MW', 'MWF']
      WHEN time_slot = '5:00PM - 5:59PM' AND upper(days) = 'MWF' THEN []::VARCHAR[]
      WHEN upper(days) = 'TR' THEN []::VARCHAR[]
      ELSE ['MWF'] END) AS day_set
  FROM g WHERE m >= 60),
p AS (SELECT location, day_set, (sum(m) // count(m))::INTEGER AS m FROM e GROUP BY location, day_set),
r AS (
  SELECT location,
    (CASE WHEN bool_and(contains(day_set, 'M')) THEN 'M' ELSE 'X' END) ||
    (CASE WHEN bool_and(contains(day_set, 'W')) THEN 'W' ELSE 'X' END) ||
    (CASE WHEN bool_and(contains(day_set, 'F')) THEN 'F' ELSE 'X' END) AS free_days,
    max(m) AS capacity
  FROM p GROUP BY location)
SELECT * FROM r WHERE free_days <> 'XXX'"""

ROOM_FREE_SLOTS_QUERY = f"""WITH base AS (
  SELECT * FROM clean WHERE {KNOWN_HALL_SQL} AND lower(semester) = 'spring 2016' AND capacity IS NOT NULL),
rooms AS (SELECT location, max(capacity) AS capacity FROM base GROUP BY location HAVING max(capacity) >= 100),
busy AS (SELECT DISTINCT location, unnest({MEETING_DAYS_SQL}) AS weekday, time_slot FROM base),
grid AS (
  SELECT w AS weekday, s AS time_slot
  FROM unnest(['M', 'T', 'W', 'R', 'F']) t(w), unnest({_SLOT_LIST_SQL}) u(s))
SELECT r.location, g.weekday, g.time_slot, r.capacity FROM rooms r, grid g
WHERE NOT EXISTS (
  SELECT 1 FROM busy b WHERE b.location = r.location AND b.weekday = g.weekday AND b.time_slot = g.time_slot)"""

ROOM_DOUBLE_BOOKINGS_QUERY = f"""WITH sec AS (
  SELECT DISTINCT semester, location, time_slot, course_id, course_name, days FROM clean
  WHERE {KNOWN_HALL_SQL} AND lower(time_slot) <> 'unknown' AND course_name IS NOT NULL),
d AS (SELECT *, unnest({MEETING_DAYS_SQL}) AS weekday FROM sec)
SELECT a.semester, a.location, a.time_slot,
       a.course_id AS course_id_a, a.course_name AS course_name_a, a.days AS days_a,
       b.course_id AS course_id_b, b.course_name AS course_name_b, b.days AS days_b,
       array_to_string(list_filter(['M', 'T', 'W', 'R', 'F', 'S', 'U'],
                                   lambda x: list_contains(list(a.weekday), x)), '') AS shared_days
FROM d a JOIN d b
  ON a.semester = b.semester AND a.location = b.location AND a.time_slot = b.time_slot AND a.weekday = b.weekday
WHERE (a.course_id, a.course_name, a.days) < (b.course_id, b.course_name, b.days)
GROUP BY ALL"""

ROOM_WEEKLY_GRID_QUERY = f"""SELECT semester, location, weekday, time_slot, count(*) AS n_sections FROM (
  SELECT DISTINCT semester, location, time_slot, course_id, course_name, days,
         unnest({MEETING_DAYS_SQL}) AS weekday
  FROM clean WHERE {KNOWN_HALL_SQL} AND lower(time_slot) <> 'unknown') c
GROUP BY semester, location, weekday, time_slot"""

ROOM_INVENTORY_QUERY = f"""SELECT location, any_value(hall) AS hall, count(*) AS n_bookings,
       count(DISTINCT CASE WHEN year IS NOT NULL THEN semester END) AS n_semesters,
       min(year) AS first_year, max(year) AS last_year, max(capacity) AS max_capacity
FROM clean WHERE {KNOWN_HALL_SQL} GROUP BY location"""

FREE_ROOMS_SQL = with_clean(FREE_ROOMS_QUERY)
FREE_ROOMS_COMPAT_SQL = with_clean(FREE_ROOMS_COMPAT_QUERY)
ROOM_FREE_DAYS_SQL = with_clean(ROOM_FREE_DAYS_QUERY)
ROOM_FREE_DAYS_COMPAT_SQL = with_clean(ROOM_FREE_DAYS_COMPAT_QUERY)
ROOM_FREE_SLOTS_SQL = with_clean(ROOM_FREE_SLOTS_QUERY)
ROOM_DOUBLE_BOOKINGS_SQL = with_clean(ROOM_DOUBLE_BOOKINGS_QUERY)
ROOM_WEEKLY_GRID_SQL = with_clean(ROOM_WEEKLY_GRID_QUERY)
ROOM_INVENTORY_SQL = with_clean(ROOM_INVENTORY_QUERY)

UNDERUSED_ROOMS_SQL = with_clean(f"""SELECT semester, location, hall, count(*) AS n_bookings,
  sum(enrollment)::BIGINT AS enrollment, sum(capacity)::BIGINT AS capacity,
  100 * sum(enrollment) / sum(capacity) AS utilization_pct
FROM (SELECT DISTINCT semester, location, hall, days, time_slot, course_id, course_name, enrollment_raw, capacity_raw,
             enrollment, capacity
      FROM clean WHERE {KNOWN_HALL_SQL} AND year IS NOT NULL AND enrollment IS NOT NULL AND capacity > 0) b
GROUP BY semester, location, hall
HAVING count(*) >= 3 AND 100 * sum(enrollment) / sum(capacity) < 50""")

ROOM_IDLE_TERMS_SQL = with_clean(f"""WITH terms AS (
  SELECT semester, term_order FROM term_calendar WHERE season IN ('Spring', 'Fall')),
booked AS (
  SELECT DISTINCT c.location, c.hall, t.term_order FROM clean c JOIN terms t ON t.semester = c.semester
  WHERE {KNOWN_HALL_SQL}),
spans AS (SELECT location, hall, min(term_order) AS f, max(term_order) AS l FROM booked GROUP BY location, hall)
SELECT s.location, s.hall, t.semester, t.term_order
FROM spans s JOIN terms t ON t.term_order BETWEEN s.f AND s.l
WHERE NOT EXISTS (
  SELECT 1 FROM booked b WHERE b.location = s.location AND b.hall = s.hall AND b.term_order = t.term_order)""")
