"""Cleaning and filtering jobs over the state-vector table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe import storage
from skyframe.jobs.fragments import KEPT_PREDICATE_SQL, TABLE_COLUMNS_SQL
from skyframe.operators import cleaning
from skyframe.schemas import TABLE_COLUMNS
from skyframe.sources import tables


def _day_start(states: DataFrame) -> int:
    """UTC midnight of the earliest vector, so windows are placed inside the data's day."""
    t = states.agg(F.min("time").alias("t")).first()["t"]
    return 0 if t is None else int(t) - int(t) % 86400


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.require_fields(tables.states(spark, data_dir))


REQUIRE_FIELDS_SQL = f"""
SELECT {TABLE_COLUMNS_SQL} FROM state_vectors
WHERE icao24 IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL
  AND geoaltitude IS NOT NULL AND velocity IS NOT NULL AND callsign IS NOT NULL
"""


def reject_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reject_nan(tables.states(spark, data_dir))


REJECT_NAN_SQL = f"""
SELECT {TABLE_COLUMNS_SQL} FROM state_vectors
WHERE NOT coalesce(isnan(lon), false) AND NOT coalesce(isnan(lat), false)
  AND NOT coalesce(isnan(geoaltitude), false) AND NOT coalesce(isnan(velocity), false)
  AND coalesce(callsign <> 'NaN', true)
"""


def clean_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every vector kept, missing or nan; write kept rows and a quarantine of rejected rows."""
    kept, rejected = cleaning.clean_states(tables.states(spark, data_dir))
    out = storage.run_folder(spark, "clean_states")
    tables.write_partitioned(kept, f"{out}/kept")
    tables.write_partitioned(rejected, f"{out}/quarantine")
    k = tables.read_partitioned(spark, f"{out}/kept").select(
        *TABLE_COLUMNS, F.lit(cleaning.KEPT).alias("status"), "geo"
    )
    r = tables.read_partitioned(spark, f"{out}/quarantine").select(
        *TABLE_COLUMNS, "status", F.lit(None).cast("string").alias("geo")
    )
    return k.unionByName(r)


CLEAN_STATES_SQL = f"""
SELECT {TABLE_COLUMNS_SQL},
  CASE WHEN icao24 IS NULL OR lon IS NULL OR lat IS NULL OR time IS NULL OR geoaltitude IS NULL
            OR velocity IS NULL OR callsign IS NULL THEN 'missing'
       WHEN isnan(lon) OR isnan(lat) OR isnan(geoaltitude) OR isnan(velocity) OR callsign = 'NaN' THEN 'nan'
       ELSE 'kept' END AS status,
  CASE WHEN {KEPT_PREDICATE_SQL} THEN CAST(lon AS VARCHAR) || ',' || CAST(lat AS VARCHAR) END AS geo
FROM state_vectors
"""


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors that arrived in files of hours 04-10 with own times 05-09 (UTC) of the data's day."""
    states = tables.states(spark, data_dir)
    d = _day_start(states)
    return cleaning.filter_time_range(states, d + 4 * 3600, d + 10 * 3600, d + 5 * 3600, d + 9 * 3600)


FILTER_TIME_RANGE_SQL = f"""
WITH d AS (SELECT min(time) - min(time) % 86400 AS d FROM state_vectors)
SELECT {TABLE_COLUMNS_SQL} FROM state_vectors, d
WHERE hour >= d.d + 4 * 3600 AND hour < d.d + 10 * 3600 AND time >= d.d + 5 * 3600 AND time < d.d + 9 * 3600
"""


def filter_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_fresh(tables.states(spark, data_dir), 15.0)


FILTER_FRESH_SQL = f"""
SELECT {TABLE_COLUMNS_SQL} FROM state_vectors
WHERE lastcontact IS NOT NULL AND NOT isnan(lastcontact) AND CAST(time AS DOUBLE) - lastcontact <= 15.0
"""


def position_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors whose position is at most 60 seconds old."""
    return cleaning.position_age(tables.states(spark, data_dir), 60.0)


POSITION_AGE_SQL = """
SELECT icao24, callsign, time, hour, lat, lon, lastposupdate, CAST(time AS DOUBLE) - lastposupdate AS position_age
FROM state_vectors
WHERE lastposupdate IS NOT NULL AND NOT isnan(lastposupdate) AND CAST(time AS DOUBLE) - lastposupdate <= 60.0
"""


def drop_positionless_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_positionless_aircraft(tables.states(spark, data_dir))


DROP_POSITIONLESS_AIRCRAFT_SQL = f"""
SELECT {TABLE_COLUMNS_SQL} FROM state_vectors
WHERE icao24 IN (SELECT icao24 FROM state_vectors WHERE lat IS NOT NULL)
"""


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.time_buckets(tables.states(spark, data_dir))


TIME_BUCKETS_SQL = """
SELECT icao24, time, hour, CAST(time - (time % 3600 + 3600) % 3600 AS BIGINT) AS time_hour,
       CAST(time - (time % 86400 + 86400) % 86400 AS BIGINT) AS time_day,
       to_timestamp(time - (time % 3600 + 3600) % 3600) AS hour_start
FROM state_vectors
"""


def typed_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project into the narrower typed table and write it."""
    typed = cleaning.typed_state_table(tables.states(spark, data_dir))
    out = storage.run_folder(spark, "typed_state_table")
    tables.write_table(typed, f"{out}/typed")
    return tables.read_table(spark, f"{out}/typed")


TYPED_STATE_TABLE_SQL = """
SELECT CAST(time AS BIGINT) AS et,
       CASE WHEN length(icao24) <= 20 THEN icao24 END AS icao24,
       lat, lon, velocity, heading, vertrate,
       CASE WHEN length(callsign) <= 10 THEN callsign END AS callsign,
       onground, alert, spi,
       CASE WHEN regexp_full_match(squawk, '[0-9]+') THEN TRY_CAST(squawk AS INTEGER) END AS squawk,
       CASE WHEN NOT isnan(baroaltitude) AND NOT isinf(baroaltitude) THEN TRY_CAST(baroaltitude AS DECIMAL(7,2)) END AS baroaltitude,
       CASE WHEN NOT isnan(geoaltitude) AND NOT isinf(geoaltitude) THEN TRY_CAST(geoaltitude AS DECIMAL(7,2)) END AS geoaltitude,
       CASE WHEN NOT isnan(lastposupdate) AND NOT isinf(lastposupdate) THEN TRY_CAST(lastposupdate AS DECIMAL(13,3)) END AS lastposupdate,
       CASE WHEN NOT isnan(lastcontact) AND NOT isinf(lastcontact) THEN TRY_CAST(lastcontact AS DECIMAL(13,3)) END AS lastcontact
FROM state_vectors
"""
