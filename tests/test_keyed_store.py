"""Key-value store jobs whose results SQL cannot state: hashed keys, skipped loads, repeated cleaning."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyframe import storage
from skyframe.jobs import keyed as keyed_jobs
from skyframe.operators import keyed
from skyframe.plans.explain import formatted_plan
from skyframe.schemas import STATE_COLUMNS, STATE_FIELDS, TABLE_SCHEMA
from skyframe.sources import keyed as keyed_store
from skyframe.sources import tables
from tests.compare import assert_same_bag


def test_load_exports_every_row_once_with_stable_distinct_keys(spark, odd_dir):
    target = f"{storage.run_folder(spark, 'test_load')}/store"
    loaded = keyed_jobs.load_states(spark, odd_dir, target)
    assert loaded is not None
    keys = loaded.select("key")
    assert keys.count() == tables.states(spark, odd_dir).count()
    assert keys.distinct().count() == keys.count()
    assert keys.where(~F.col("key").rlike("^state_vectors:[0-9a-f]{32}$")).count() == 0
    # The bag of field maps, parsed back, equals the input without hour.
    back = keyed.read_keyed(loaded).select(*STATE_COLUMNS)
    assert_same_bag(back, keyed_jobs.KEYED_ROUND_TRIP_SQL, odd_dir)
    # A second export of the same input gives the same keys.
    again = f"{storage.run_folder(spark, 'test_load')}/store"
    keyed_jobs.load_states(spark, odd_dir, again)
    first = {r["key"] for r in loaded.select("key").collect()}
    second = {r["key"] for r in keyed_store.read_records(spark, again).select("key").collect()}
    assert first == second


def test_load_skips_a_target_that_holds_records(spark, odd_dir):
    target = f"{storage.run_folder(spark, 'test_load')}/store"
    keyed_jobs.load_states(spark, odd_dir, target)
    before = keyed_store.read_records(spark, target).count()
    assert keyed_jobs.load_states(spark, odd_dir, target) is None
    assert keyed_store.read_records(spark, target).count() == before


def test_cleaning_twice_deletes_and_processes_nothing_more(spark, odd_dir):
    out = storage.run_folder(spark, "test_clean")
    keyed_store.write_records(keyed_jobs.records(spark, odd_dir), f"{out}/v1", mode="overwrite")
    first = keyed_jobs.clean_store(spark, f"{out}/v1", f"{out}/v2")
    report = keyed_jobs.cleaning_report(spark, odd_dir).first()
    assert first == {"deleted": report["deleted_missing"] + report["deleted_nan"], "processed": report["processed"]}
    second = keyed_jobs.clean_store(spark, f"{out}/v2", f"{out}/v3")
    assert second == {"deleted": 0, "processed": 0}
    v2 = keyed_store.read_records(spark, f"{out}/v2")
    v3 = keyed_store.read_records(spark, f"{out}/v3")
    assert v2.count() == v3.count()
    assert v2.select("key").exceptAll(v3.select("key")).count() == 0


def test_get_by_key_matches_exactly_and_once(spark, odd_dir):
    recs = keyed_jobs.records(spark, odd_dir)
    some = [r["key"] for r in recs.orderBy("key").limit(3).collect()]
    asked = some + [some[0], some[1].upper(), " " + some[2], "state_vectors:absent"]
    got = keyed_jobs.get_by_key(spark, odd_dir, asked)
    assert sorted(r["key"] for r in got.collect()) == sorted(some)


def test_add_geo_is_idempotent(spark, odd_dir):
    recs = keyed_jobs.records(spark, odd_dir)
    cleaned = keyed.clean_records(recs).where(F.col("action").isNull() | ~F.col("action").startswith("deleted"))
    once = keyed.add_geo(cleaned.select("key", "fields"))
    assert once.where(F.col("added")).count() == 0


def test_fields_are_turned_to_text_in_one_pass(spark):
    # Made-up vectors: one with nulls, NaN and padding, one without any value.
    rows = [(True, None, " ab  ", float("nan"), None, "a1", 1.5, None, 1e-7, float("-inf"), False, None, "", 7, 1e10, -0.0, 0), (None,) * 17]
    exported = spark.createDataFrame(rows, TABLE_SCHEMA).select(keyed.fields_map(STATE_FIELDS).alias("fields"))
    assert [r["fields"] for r in exported.collect()] == [
        {"alert": "true", "callsign": " ab  ", "geoaltitude": "NaN", "icao24": "a1", "lastcontact": "1.5", "lat": "1.0E-7", "lon": "-Infinity",
         "onground": "false", "squawk": "", "time": "7", "velocity": "1.0E10", "vertrate": "-0.0"}, {}]
    assert formatted_plan(exported).count("lambdafunction(") == 1
