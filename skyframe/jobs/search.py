"""Search jobs over the cleaned state vectors: tags, ranges, circles, stored request batches, the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe import storage
from skyframe.jobs.fragments import KEPT_PREDICATE_SQL, TABLE_COLUMNS_SQL
from skyframe.operators import search
from skyframe.operators.cleaning import kept_rows
from skyframe.sources import tables

# Default parameters of the registered searches. Values are given as users type them: case and outer
# spaces vary on purpose, the search normalises them.
TAG_FIELD = "icao24"
TAG_VALUES = ["000000", " 0A0005 ", "0a0001", "ZZZZZZ"]
RANGE_FIELD = "velocity"
RANGE_LO, RANGE_HI = 220.0, None
# A circle that crosses the ±180° meridian.
RADIUS_CENTER = (179.5, -17.0)
RADIUS_M = 400_000.0
COMBINED_RANGES = {"geoaltitude": (3000.0, 11000.0), "velocity": (150.0, None)}
COMBINED_NEAR = (10.0, 48.0, 800_000.0)

HAVERSINE_SQL = (
    "2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - lat) / 2), 2) "
    "+ cos(radians(lat)) * cos(radians({lat2})) * pow(sin(radians({lon2} - lon) / 2), 2))))"
)


def search_tag(spark: SparkSession, data_dir: str, field: str = TAG_FIELD,
               values: list[str] = TAG_VALUES) -> DataFrame:
    return search.search_tag(kept_rows(tables.states(spark, data_dir)), field, values)


SEARCH_TAG_SQL = f"""
SELECT {TABLE_COLUMNS_SQL} FROM state_vectors
WHERE {KEPT_PREDICATE_SQL}
  AND trim(lower(icao24), ' ') IN ('000000', '0a0005', '0a0001', 'zzzzzz')
"""


def search_range(spark: SparkSession, data_dir: str, field: str = RANGE_FIELD, lo=RANGE_LO,
                 hi=RANGE_HI) -> DataFrame:
    return search.search_range(kept_rows(tables.states(spark, data_dir)), field, lo, hi)


SEARCH_RANGE_SQL = f"""
SELECT {TABLE_COLUMNS_SQL} FROM state_vectors
WHERE {KEPT_PREDICATE_SQL} AND velocity >= 220.0
"""


def search_radius(spark: SparkSession, data_dir: str, lon: float = RADIUS_CENTER[0],
                  lat: float = RADIUS_CENTER[1], radius_m: float = RADIUS_M) -> DataFrame:
    return search.search_radius(kept_rows(tables.states(spark, data_dir)), lon, lat, radius_m)


SEARCH_RADIUS_SQL = f"""
SELECT icao24, callsign, time, hour, lat, lon, geoaltitude, velocity, distance_m FROM (
  SELECT *, {HAVERSINE_SQL.format(lat2="-17.0", lon2="179.5")} AS distance_m FROM state_vectors
  WHERE {KEPT_PREDICATE_SQL} AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
WHERE distance_m <= 400000.0
"""


def search_combined(spark: SparkSession, data_dir: str, tags: dict | None = None,
                    ranges: dict | None = COMBINED_RANGES, near: tuple | None = COMBINED_NEAR) -> DataFrame:
    found = search.search(kept_rows(tables.states(spark, data_dir)), tags, ranges, near)
    return found.select(*search.SEARCH_COLUMNS)


SEARCH_COMBINED_SQL = f"""
SELECT icao24, callsign, time, hour, lat, lon, geoaltitude, velocity FROM state_vectors
WHERE {KEPT_PREDICATE_SQL}
  AND geoaltitude BETWEEN 3000.0 AND 11000.0 AND velocity >= 150.0
  AND lat BETWEEN -90 AND 90
  AND {HAVERSINE_SQL.format(lat2="48.0", lon2="10.0")} <= 800000.0
"""


def batch_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.batch_search(tables.states(spark, data_dir), tables.load(spark, data_dir, "search_requests"))


BATCH_SEARCH_REQUESTS_SQL = f"""
WITH kept AS (
  SELECT *, trim(lower(icao24), ' ') AS i_tag, trim(lower(callsign), ' ') AS c_tag
  FROM state_vectors WHERE {KEPT_PREDICATE_SQL}),
pairs AS (
  SELECT r.request_id, k.icao24 FROM search_requests r JOIN kept k ON
    (r.icao24 IS NULL OR k.i_tag = trim(lower(r.icao24), ' '))
    AND (r.callsign IS NULL OR k.c_tag = trim(lower(r.callsign), ' '))
    AND (r.time_from IS NULL OR k.time >= r.time_from) AND (r.time_to IS NULL OR k.time <= r.time_to)
    AND (r.min_geoaltitude IS NULL OR k.geoaltitude >= r.min_geoaltitude)
    AND (r.max_geoaltitude IS NULL OR k.geoaltitude <= r.max_geoaltitude)
    AND (r.min_velocity IS NULL OR k.velocity >= r.min_velocity)
    AND (r.max_velocity IS NULL OR k.velocity <= r.max_velocity)
    AND (r.center_lon IS NULL OR r.center_lat IS NULL OR r.radius_m IS NULL OR (k.lat BETWEEN -90 AND 90 AND
      2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(r.center_lat - k.lat) / 2), 2)
      + cos(radians(k.lat)) * cos(radians(r.center_lat)) * pow(sin(radians(r.center_lon - k.lon) / 2), 2))))
      <= r.radius_m)))
SELECT r.request_id, count(p.request_id) AS matches, count(DISTINCT p.icao24) AS aircraft
FROM search_requests r LEFT JOIN pairs p ON p.request_id = r.request_id
GROUP BY r.request_id
"""


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the searchable table (hour partitions, tag columns, geo) and describe what was written."""
    out = storage.run_folder(spark, "search_index_build")
    search.write_search_table(tables.states(spark, data_dir), f"{out}/search_table")
    written = spark.read.parquet(f"{out}/search_table")
    return search.search_table_stats(written).select(
        F.col("rows").cast("bigint"), F.col("distinct_icao24").cast("bigint"),
        F.col("distinct_callsign").cast("bigint"), "min_time", "max_time", "min_geoaltitude",
        "max_geoaltitude", "min_velocity", "max_velocity",
    )


SEARCH_INDEX_BUILD_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT trim(lower(icao24), ' ')) AS distinct_icao24,
  count(DISTINCT trim(lower(callsign), ' ')) AS distinct_callsign,
  min(time) AS min_time, max(time) AS max_time, min(geoaltitude) AS min_geoaltitude,
  max(geoaltitude) AS max_geoaltitude, min(velocity) AS min_velocity, max(velocity) AS max_velocity
FROM state_vectors WHERE {KEPT_PREDICATE_SQL}
"""
