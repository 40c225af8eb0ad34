"""Pairs of close aircraft against a comparison of all pairs, near the poles and the ±180° meridian too."""

from __future__ import annotations

import math
import random

from skyframe.operators.separation import separation_losses


def _distance(a, b):
    (la, oa), (lb, ob) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_pairs_match_brute_force(spark):
    random.seed(4)
    centres = [(0, 180), (0, -180), (51.3, 179.95), (89.97, 10), (89.97, -170), (-89.99, 0), (90, 0), (60.0, 24.5), (-33.3, 0)]
    rows = []
    for i in range(600):  # made-up positions around places where grids are hard
        lat, lon = random.choice(centres)
        lat = max(-90.0, min(90.0, lat + random.uniform(-0.15, 0.15)))
        lon = (lon + random.uniform(-0.3, 0.3) / max(0.01, math.cos(math.radians(lat))) + 180) % 360 - 180
        rows.append((f"{i % 40:06x}", random.randrange(3), lat, lon, random.choice([1000.0, 1200.0, 1300.0, float("inf")])))
    rows += rows[:50]
    expected = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and abs(a[4] - b[4]) < 300 and (m := _distance(a[2:4], b[2:4])) <= 9260:
                old = expected.get((a[0], b[0]), (set(), math.inf))
                expected[a[0], b[0]] = (old[0] | {a[1]}, min(old[1], m))
    found = separation_losses(spark.createDataFrame(rows, "icao24 string, time int, lat double, lon double, geoaltitude double")).collect()
    assert len(expected) > 100
    assert {(r.icao24_a, r.icao24_b): (r.first_time, r.last_time, r.seconds) for r in found} == {k: (min(t), max(t), len(t)) for k, (t, _) in expected.items()}
    assert all(abs(r.min_distance_m - expected[r.icao24_a, r.icao24_b][1]) < 1e-3 for r in found)


def test_the_cells_are_shuffled_once(spark):
    # Made-up positions: a close pair in neighbouring cells, repeated, and rows without an address, a time or a height.
    rows = [("a", 1, 10.0, 20.0, 1000.0), ("b", 1, 10.05, 20.0, 1100.0)] * 2 + [(None, 1, 10.0, 20.0, 1000.0), ("c", None, 10.0, 20.0, 1000.0), ("d", 1, 10.0, 20.0, None)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        found = separation_losses(spark.createDataFrame(rows, "icao24 string, time int, lat double, lon double, geoaltitude double"))
        assert [tuple(r)[:5] for r in found.collect()] == [("a", "b", 1, 1, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum(line.lstrip(" :+-").startswith("Exchange hashpartitioning(time#") for line in plan.splitlines()) == 1
