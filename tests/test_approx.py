"""Approximate aggregates against exact counts, and the altitude model on held-out rows."""

from __future__ import annotations

import math
import random

import pytest

from skyframe.jobs import approx
from skyframe.jobs.fragments import KEPT_PREDICATE_SQL
from skyframe.operators import imputation, sketches
from tests.compare import duckdb_rows


@pytest.fixture(params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_aircraft_within_five_percent(spark, data_dir):
    _, exact = duckdb_rows("SELECT CAST(time - time % 3600 AS BIGINT), count(DISTINCT icao24) FROM state_vectors "
                           "GROUP BY 1", data_dir)
    got = {r.time_hour: r.aircraft_est for r in approx.approx_distinct_aircraft(spark, data_dir).collect()}
    assert set(got) == {h for h, _ in exact}
    for h, n in exact:
        assert abs(got[h] - n) <= 0.05 * n


def test_altitude_quantiles_within_rank_error(spark, data_dir):
    _, rows = duckdb_rows(f"SELECT CAST(time - time % 3600 AS BIGINT), geoaltitude FROM state_vectors "
                          f"WHERE {KEPT_PREDICATE_SQL}", data_dir)
    by_hour: dict[int, list[float]] = {}
    for h, g in rows:
        by_hour.setdefault(h, []).append(g)
    got = {r.time_hour: r for r in approx.approx_altitude_quantiles(spark, data_dir).collect()}
    assert set(got) == set(by_hour)
    for h, values in by_hour.items():
        values.sort()
        n = len(values)
        assert got[h].n == n
        for q, v in ((0.5, got[h].p50), (0.9, got[h].p90), (0.99, got[h].p99)):
            # Ranks covered by the value (1-based, ties share every rank they cover).
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert hi >= lo, f"{v} is not a value of hour {h}"
            # The q-quantile's own rank is ceil(q n), at least 1.
            target = max(1, math.ceil(q * n - 1e-9))
            assert lo - 0.01 * n <= target + 1e-9 and target - 1e-9 <= hi + 0.01 * n


def test_heavy_callsigns_bounds(spark, data_dir):
    _, rows = duckdb_rows(f"SELECT coalesce(upper(trim(callsign, ' ')), '') AS c, count(*) FROM state_vectors "
                          f"WHERE {KEPT_PREDICATE_SQL} GROUP BY 1", data_dir)
    exact = dict(rows)
    total = sum(exact.values())
    got = {r.callsign: r.count_est for r in approx.approx_top_callsigns(spark, data_dir).collect()}
    for c, n in exact.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.009 * total:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.001 * total


def test_heavy_callsigns_need_no_python_pass(spark, sf001):
    plan = approx.approx_top_callsigns(spark, sf001)._jdf.queryExecution().toString()
    assert "approx_top_k" in plan and "MapInPandas" not in plan


def test_heavy_callsigns_on_a_skewed_stream(spark):
    # Made-up stream: one value holds a third of the rows, a few are frequent, most are rare.
    rng = random.Random(7)
    values = ["HOT"] * 30000 + [f"F{i}" for i in range(10) for _ in range(2000)]
    values += [f"R{rng.randrange(40000)}" for _ in range(50000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "callsign string").repartition(7)
    got = {r.callsign: r.count_est for r in sketches.heavy_callsigns(df, phi=0.01, epsilon=0.001).collect()}
    n = len(values)
    assert set(got) == {"HOT"} | {f"F{i}" for i in range(10)}
    assert abs(got["HOT"] - 30000) <= 0.001 * n


def test_altitude_model_beats_baselines_on_held_out_rows(spark, sf001):
    from skyframe.sources import tables

    rows = imputation.training_rows(tables.states(spark, sf001))
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    model = imputation.fit_altitude_model(train)
    scored = test.select("geoaltitude", "baroaltitude", imputation.predict_altitude(model, test).alias("p")).collect()
    mean = sum(r.geoaltitude for r in scored) / len(scored)
    rmse = math.sqrt(sum((r.p - r.geoaltitude) ** 2 for r in scored) / len(scored))
    rmse_mean = math.sqrt(sum((mean - r.geoaltitude) ** 2 for r in scored) / len(scored))
    rmse_baro = math.sqrt(sum((r.baroaltitude - r.geoaltitude) ** 2 for r in scored) / len(scored))
    assert rmse < 0.5 * rmse_mean and rmse <= rmse_baro * 1.01


def test_imputation_fills_only_missing(spark, sf001):
    from skyframe.sources import tables

    df = approx.geoaltitude_imputation(spark, sf001)
    before = tables.states(spark, sf001)
    assert df.count() == before.count()
    filled = df.where("geoaltitude_imputed").select("geoaltitude").collect()
    assert filled and all(r.geoaltitude is not None and not math.isnan(r.geoaltitude) for r in filled)
    kept = df.where("NOT geoaltitude_imputed").select("geoaltitude").exceptAll(before.select("geoaltitude"))
    assert kept.count() == 0
