"""The stored flight table: late vectors extend or join flights, and batching never changes the result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skyframe.schemas import TABLE_SCHEMA
from skyframe.sinks import flight_table


def _rows(spark, points):
    # Made-up kept vectors: (icao24, callsign, time, hour); the other fields are plausible constants.
    rows = [(False, 1.0, cs, 1.0, 1.0, a, 1.0, 1.0, 10.0, 20.0, False, False, "1000", t, 1.0, 0.0, h)
            for a, cs, t, h in points]
    return spark.createDataFrame(rows, TABLE_SCHEMA)


POINTS = [
    ("a", "X", 0, 0), ("a", "X", 200, 0), ("a", "X", 800, 3600),  # two flights until the bridge arrives
    ("a", "X", 200, 3600),  # a repeat of a stored point
    ("a", "X", 500, 7200),  # late: joins 200 and 800 into one flight
    ("a", "Y", 100, 0), ("b", "X", 5000, 7200), ("b", "X", 5301, 7200),
]


def _apply(spark, root, order):
    for h in order:
        batch = _rows(spark, [p for p in POINTS if p[3] == h])
        flight_table.merge_batch(spark, root, batch, f"hour-{h}")
    return sorted(tuple(r) for r in flight_table.read_flights(spark, root).collect())


def test_late_vector_joins_flights_in_any_order(spark, tmp_dir):
    expected = [("a", "X", 0, 800, 4), ("a", "Y", 100, 100, 1), ("b", "X", 5000, 5000, 1), ("b", "X", 5301, 5301, 1)]
    assert _apply(spark, os.path.join(tmp_dir, "f1"), [0, 3600, 7200]) == expected
    assert _apply(spark, os.path.join(tmp_dir, "f2"), [7200, 0, 3600]) == expected


def test_replayed_batch_changes_nothing(spark, tmp_dir):
    root = os.path.join(tmp_dir, "f3")
    first = _apply(spark, root, [0, 3600])
    assert not flight_table.merge_batch(spark, root, _rows(spark, POINTS[:2]), "hour-0")
    assert sorted(tuple(r) for r in flight_table.read_flights(spark, root).collect()) == first


def test_merge_across_midnight_empties_a_day(spark, tmp_dir):
    # Made-up points: a flight ending just before midnight and one starting just after, joined later.
    day = 86400
    root = os.path.join(tmp_dir, "f4")
    flight_table.merge_batch(spark, root, _rows(spark, [("c", "Z", day - 100, 0)]), "b1")
    flight_table.merge_batch(spark, root, _rows(spark, [("c", "Z", day + 500, 3600)]), "b2")
    assert len(flight_table.read_flights(spark, root).collect()) == 2
    flight_table.merge_batch(spark, root, _rows(spark, [("c", "Z", day + 200, 7200)]), "b3")
    assert sorted(tuple(r) for r in flight_table.read_flights(spark, root).collect()) == [
        ("c", "Z", day - 100, day + 500, 3)]


def test_a_batch_is_read_once(spark, tmp_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(t):
        read.add(1)
        return t

    batch = _rows(spark, POINTS).withColumn("time", F.udf(counted, "int").asNondeterministic()("time"))
    flight_table.merge_batch(spark, os.path.join(tmp_dir, "f5"), batch, "b1")
    assert read.value == len(POINTS)
