"""Stored search requests with one open end against vectors with absurd values, made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyframe.operators import search
from skyframe.operators.cleaning import kept_rows
from skyframe.sources import tables


@pytest.mark.parametrize("field, column, low", [("min_geoaltitude", "geoaltitude", 30_000), ("min_velocity", "velocity", 500)])
def test_values_beyond_all_bands_are_found(spark, sf0001, field, column, low):
    states = tables.states(spark, sf0001)
    usual = kept_rows(states).where(F.col(column) < low).limit(20)
    absurd = usual.limit(1).withColumn(column, F.lit(5_000_000_000_000).cast(states.schema[column].dataType))
    requests = tables.load(spark, sf0001, "search_requests").limit(1)
    requests = requests.select(*[
        F.lit({"request_id": 1, field: low}.get(c.name)).cast(c.dataType).alias(c.name) for c in requests.schema
    ])
    assert [tuple(r) for r in search.batch_search(usual.unionByName(absurd), requests).collect()] == [(1, 1, 1)]


@pytest.mark.parametrize("low, high, column", [
    ("time_from", "time_to", "time"), ("min_geoaltitude", "max_geoaltitude", "geoaltitude"), ("min_velocity", "max_velocity", "velocity"),
])
def test_single_vectors_are_compared_only_at_the_bounds_of_a_range(spark, sf0001, low, high, column):
    kept = kept_rows(tables.states(spark, sf0001))
    a, b = (int(x) for x in kept.agg(F.percentile(column, 0.1), F.percentile(column, 0.9)).first())
    requests = tables.load(spark, sf0001, "search_requests").limit(1)
    requests = requests.select(*[
        F.lit({"request_id": 1, low: a, high: b}.get(c.name)).cast(c.dataType).alias(c.name) for c in requests.schema
    ])
    routes = [r["dim"] for r in search._request_keys(requests, search._extent(kept)).collect()]
    assert len(routes) > 2 and sum(r.islower() for r in routes) == 2
    found = kept.where(F.col(column).between(a, b)).agg(F.count("*"), F.count_distinct("icao24")).first()
    assert [tuple(r) for r in search.batch_search(kept, requests).collect()] == [(1, *found)]
