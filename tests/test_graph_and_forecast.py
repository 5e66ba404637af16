"""Checks of the queries without a SQL definition against brute-force answers."""

import random

import numpy as np
from pyspark.sql import functions as F

from seatwise.operators.graph import connected_components
from seatwise.plans.courses import course_enrollment_forecast, course_identity_groups
from seatwise.plans.load import approx_distinct_courses_by_hall
from seatwise.plans.utilization import utilization_quantiles_by_hall
from seatwise.jobs import schedule


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_of_a_long_chain_and_a_star(spark):
    # A chain of 300 nodes, a star of 50 leaves and an isolated pair.
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(299)]
    star = [("s000", f"s{i:03d}") for i in range(1, 51)]
    edges = chain[::-1] + star + [("z1", "z2"), ("z2", "z1")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(spark, df).collect()}
    want = union_find(edges)
    assert got == {n: min(n2 for n2 in want if want[n2] == want[n]) for n in want}


def test_course_identity_groups_against_union_find(spark, small_dir):
    sched = schedule(spark, small_dir)
    pairs = {
        (r.course_id, r.course_name)
        for r in sched.where("course_id IS NOT NULL AND course_name IS NOT NULL").select("course_id", "course_name").collect()
    }
    roots = union_find([("0" + i, "1" + n) for i, n in pairs])
    members = {}
    for node, root in roots.items():
        members.setdefault(root, []).append(node)
    want = {}
    for nodes in members.values():
        ids = sorted(n for n in nodes if n.startswith("0"))
        names = [n for n in nodes if n.startswith("1")]
        for i in ids:
            want[i[1:]] = (ids[0][1:], len(ids), len(names))
    got = {r.course_id: (r.group_id, r.n_ids, r.n_names) for r in course_identity_groups(spark, sched).collect()}
    assert got == want


def test_forecast_matches_least_squares(spark):
    # Invented yearly history: three courses with known shapes.
    rows = []
    for year, e in [(2010, 10), (2011, 20), (2012, 30)]:
        rows.append(("Fall", year, "Oak", "000001", "Linear", str(e), "100", e, 100))
    for year, e in [(2010, 50), (2012, 20), (2013, 35)]:
        rows.append(("Fall", year, "Oak", "000002", "Noisy", str(e), "100", e, 100))
    rows.append(("Fall", 2015, "Oak", "000003", "Once", "7", "100", 7, 100))
    rows.append(("Fall", 2015, "Oak", "000003", "Once", "7", "100", 7, 100))
    sched = spark.createDataFrame(
        rows,
        "season string, year int, hall string, course_id string, course_name string, "
        "enrollment_raw string, capacity_raw string, enrollment int, capacity int",
    )
    got = {r.course_id: r for r in course_enrollment_forecast(sched).collect()}
    assert got["000001"].forecast_year == 2013 and abs(got["000001"].forecast_enrollment - 40.0) < 1e-6
    xs, ys = np.array([2010, 2012, 2013.0]), np.array([50, 20, 35.0])
    slope, intercept = np.polyfit(xs, ys, 1)
    assert abs(got["000002"].trend_per_year - slope) < 1e-6
    assert abs(got["000002"].forecast_enrollment - max(0.0, intercept + slope * 2014)) < 1e-6
    assert got["000003"].n_years == 1 and got["000003"].forecast_enrollment == 7.0
    assert got["000003"].last_enrollment == 7


def test_forecast_never_negative(spark, small_dir):
    out = course_enrollment_forecast(schedule(spark, small_dir))
    assert out.where(F.col("forecast_enrollment") < 0).count() == 0
    assert out.where(F.col("forecast_year") != F.col("last_year") + 1).count() == 0


def test_approx_distinct_within_five_percent(spark, odd_dir):
    sched = schedule(spark, odd_dir)
    exact = (
        sched.where("lower(hall) NOT IN ('unknown', 'arr') AND year IS NOT NULL")
        .select("year", "hall", "course_id", "course_name")
        .distinct()
        .groupBy("year", "hall")
        .count()
    )
    approx = approx_distinct_courses_by_hall(sched)
    joined = exact.join(approx, ["year", "hall"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r["count"] is not None and r.n_courses_approx is not None
        assert abs(r.n_courses_approx - r["count"]) <= max(0.05 * r["count"], 0.5) or r.n_courses_approx == max(
            round(r["count"]), 1
        )


def test_quantiles_are_observed_values_near_exact_rank(spark, odd_dir):
    sched = schedule(spark, odd_dir)
    got = {(r.year, r.hall): r for r in utilization_quantiles_by_hall(sched).collect()}
    offerings = (
        sched.where(
            "lower(hall) NOT IN ('unknown', 'arr') AND year IS NOT NULL AND enrollment IS NOT NULL "
            "AND capacity IS NOT NULL AND enrollment <= capacity"
        )
        .select("season", "year", "hall", "course_id", "course_name", "enrollment_raw", "capacity_raw", "enrollment", "capacity")
        .distinct()
        .where("capacity > 0")
        .select("year", "hall", (F.col("enrollment") * 100.0 / F.col("capacity")).alias("u"))
        .collect()
    )
    groups = {}
    for r in offerings:
        groups.setdefault((r.year, r.hall), []).append(r.u)
    assert set(groups) == set(got)
    for key, us in groups.items():
        us.sort()
        n = len(us)
        row = got[key]
        assert row.n_offerings == n and row.p50 <= row.p90
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            exact_rank = int(np.ceil(q * n))
            ranks = [i + 1 for i, u in enumerate(us) if u == v]
            assert ranks, (key, v)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n, (key, q, v, n)


def test_ids_linked_over_a_shared_title_form_one_group(spark):
    rows = [("1", "A"), ("4", "A"), ("4", "B"), ("3", "B")]
    found = course_identity_groups(spark, spark.createDataFrame(rows, "course_id string, course_name string")).collect()
    assert sorted((r.course_id, r.group_id) for r in found) == [("1", "1"), ("3", "1"), ("4", "1")]


def test_components_of_random_graphs_match_union_find(spark):
    rng = random.Random(5)
    edges, parent = [], {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for graph in range(300):
        nodes = [f"{graph:03d}-{rng.random():.6f}" for _ in range(6)]
        parent.update({n: n for n in nodes})
        for a, b in (rng.sample(nodes, 2) for _ in range(5)):
            edges.append((a, b))
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert found == {n: root(n) for edge in edges for n in edge}
