"""Nearest airports against a comparison with all known points, near the poles and the ±180° meridian too."""

from __future__ import annotations

import math
import random

from skyframe.operators.airports import flight_airports

ESTIMATES = """icao24 string, callsign string, firstseen int, lastseen int, estdepartureairport string, estarrivalairport string,
    track array<struct<time: int, latitude: double, longitude: double, altitude: double>>"""


def _distance(a, b):
    (la, oa), (lb, ob) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_airports_match_brute_force(spark, tmp_dir):
    random.seed(5)
    centres = [(0, 180), (51.3, -179.99), (89.97, 10), (-89.99, 0), (60.0, 24.5)]

    def place():  # made-up positions around places where grids are hard
        lat, lon = random.choice(centres)
        spread = random.choice([0.002, 0.1])
        lat = max(-90.0, min(90.0, lat + random.uniform(-spread, spread)))
        return lat, (lon + random.uniform(-spread, spread) / max(0.01, math.cos(math.radians(lat))) + 180) % 360 - 180

    estimates, points = [], []
    for i in range(60):
        ends = [(t, *place(), random.choice([None, 100.0, 1500.0])) for t in (10, 10, 90)]
        codes = random.choice(["A", "B", None]), random.choice(["C", "D", None])
        estimates.append((f"e{i}", "x", 10, 90, *codes, [*ends, (50, 0.0, 180.0, 0.0)]))
        points += [(code, p[1:3]) for p in ends if (code := codes[p[0] == 90]) and (p[3] is None or p[3] < 1500)]
    estimates += [("e", "x", 10, 90, "A", "C", None), ("e", "x", 10, 90, "A", "C", [(10, None, 1.0, 0.0)])]
    rows = [(f"{i % 150:06x}", "x", 1000 * (i % 2), *place(), random.choice([100.0, 1499.0, 1500.0])) for i in range(500)]
    expected = {}
    for icao24, _, time, lat, lon, height in rows:
        near = [(m, code) for code, p in points if height < 1500 and (m := _distance((lat, lon), p)) <= 10_000]
        expected[icao24, time] = min([expected.get((icao24, time), (math.inf, None)), *near], key=lambda x: (x[0], x[1] or ""))
    kept = spark.createDataFrame(rows, "icao24 string, callsign string, time int, lat double, lon double, geoaltitude double")
    found = flight_airports(spark, kept, spark.createDataFrame(estimates, ESTIMATES), f"{tmp_dir}/airports").collect()
    assert {(r.icao24, r.firstseen): (r.estdepartureairport, r.estarrivalairport) for r in found} == {k: (c, c) for k, (_, c) in expected.items()}
    assert len({c for _, c in expected.values()}) == 5
