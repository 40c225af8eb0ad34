"""Report jobs over the state-vector table: counts, contract checks, traffic and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe import storage
from skyframe.jobs.fragments import KEPT_PREDICATE_SQL, STATE_COLUMNS_SQL, TABLE_COLUMNS_SQL
from skyframe.operators import quality, traffic
from skyframe.schemas import STATE_SCHEMA
from skyframe.sources import tables


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.count_rows(tables.states(spark, data_dir))


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM state_vectors"


def count_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.count_distinct_rows(tables.states(spark, data_dir))


COUNT_DISTINCT_ROWS_SQL = f"SELECT count(*) AS n FROM (SELECT DISTINCT {TABLE_COLUMNS_SQL} FROM state_vectors)"


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.contract_report(tables.states(spark, data_dir))


CONTRACT_REPORT_SQL = f"""
SELECT 'icao24_format' AS rule, count(*) FILTER (WHERE icao24 IS NULL OR NOT regexp_full_match(icao24, '[0-9a-f]{{6}}')) AS violations FROM state_vectors
UNION ALL
SELECT 'squawk_format', count(*) FILTER (WHERE squawk IS NOT NULL AND NOT regexp_full_match(squawk, '[0-7]{{4}}')) FROM state_vectors
UNION ALL
SELECT 'time_order', count(*) FILTER (WHERE
    (lastcontact IS NOT NULL AND NOT isnan(lastcontact) AND time <= lastcontact)
    OR (lastcontact IS NOT NULL AND NOT isnan(lastcontact) AND lastposupdate IS NOT NULL
        AND NOT isnan(lastposupdate) AND lastposupdate > lastcontact)) FROM state_vectors
UNION ALL
SELECT 'required_present', count(*) FILTER (WHERE alert IS NULL OR icao24 IS NULL OR onground IS NULL OR spi IS NULL OR time IS NULL) FROM state_vectors
UNION ALL
SELECT 'one_per_aircraft_second', count(*) FROM (
  SELECT icao24, time FROM (SELECT DISTINCT {STATE_COLUMNS_SQL} FROM state_vectors)
  GROUP BY icao24, time HAVING count(*) >= 2)
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.preview_rows(tables.states(spark, data_dir), 100)


PREVIEW_ROWS_SQL = f"""
SELECT {TABLE_COLUMNS_SQL} FROM state_vectors
ORDER BY hour NULLS FIRST, time NULLS FIRST, icao24 NULLS FIRST, callsign NULLS FIRST, alert NULLS FIRST,
  baroaltitude NULLS FIRST, geoaltitude NULLS FIRST, heading NULLS FIRST, lastcontact NULLS FIRST,
  lastposupdate NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, onground NULLS FIRST, spi NULLS FIRST,
  squawk NULLS FIRST, velocity NULLS FIRST, vertrate NULLS FIRST
LIMIT 100
"""


def distinct_states_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct vector once, under its first arrival hour, partitioned by hour."""
    d = quality.distinct_states(tables.states(spark, data_dir))
    out = storage.run_folder(spark, "distinct_states_table")
    tables.write_partitioned(d, f"{out}/distinct_states")
    stored = tables.read_partitioned(spark, f"{out}/distinct_states")
    return stored.select(*STATE_SCHEMA.names, "hour", "copies")


DISTINCT_STATES_TABLE_SQL = f"""
SELECT {STATE_COLUMNS_SQL}, min(hour) AS hour, count(*) AS copies
FROM state_vectors GROUP BY ALL
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_traffic(tables.states(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
WITH d AS (SELECT DISTINCT {STATE_COLUMNS_SQL} FROM state_vectors)
SELECT CAST(time - time % 3600 AS BIGINT) AS time_hour, count(*) AS vectors, count(DISTINCT icao24) AS aircraft,
       count(DISTINCT CASE WHEN onground = false THEN icao24 END) AS airborne
FROM d GROUP BY 1
"""


def late_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.late_vectors(tables.states(spark, data_dir))


LATE_VECTORS_SQL = """
SELECT hour, count(*) AS rows, count(*) FILTER (WHERE hour - (time - time % 3600) > 0) AS late_rows,
       max(CASE WHEN hour - (time - time % 3600) > 0 THEN hour - (time - time % 3600) END) AS max_delay_s
FROM state_vectors GROUP BY hour HAVING count(*) FILTER (WHERE hour - (time - time % 3600) > 0) > 0
"""


def busiest_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.busiest_aircraft(tables.states(spark, data_dir), 10)


BUSIEST_AIRCRAFT_SQL = """
WITH a AS (SELECT icao24, count(DISTINCT time) AS seconds, count(*) AS vectors FROM state_vectors GROUP BY icao24)
SELECT CAST(row_number() OVER (ORDER BY seconds DESC, icao24 ASC NULLS FIRST) AS INTEGER) AS rank, icao24, seconds, vectors
FROM a ORDER BY seconds DESC, icao24 ASC NULLS FIRST LIMIT 10
"""


def callsign_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.callsign_changes(tables.states(spark, data_dir))


CALLSIGN_CHANGES_SQL = """
WITH c AS (
  SELECT DISTINCT icao24, upper(trim(callsign, ' ')) AS cs FROM state_vectors
  WHERE callsign IS NOT NULL AND trim(callsign, ' ') <> '' AND upper(trim(callsign, ' ')) <> 'NAN'
)
SELECT icao24, count(*) AS callsign_count, list_sort(list(cs)) AS callsigns FROM c GROUP BY icao24 HAVING count(*) >= 2
"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.coverage_gaps(tables.states(spark, data_dir), 300)


COVERAGE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT icao24, time FROM state_vectors),
p AS (SELECT icao24, lag(time) OVER (PARTITION BY icao24 ORDER BY time) AS t1, time AS t2 FROM t)
SELECT icao24, t1 AS gap_start, t2 AS gap_end, CAST(t2 - t1 AS INTEGER) AS gap_s FROM p WHERE t2 - t1 > 300
"""


def emergency_squawks(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.emergency_squawks(tables.states(spark, data_dir))


EMERGENCY_SQUAWKS_SQL = f"""
WITH d AS (SELECT DISTINCT {STATE_COLUMNS_SQL} FROM state_vectors WHERE squawk IN ('7500', '7600', '7700'))
SELECT icao24, squawk, min(time) AS first_time, max(time) AS last_time, count(*) AS vectors,
       coalesce(list_sort(list(DISTINCT callsign) FILTER (WHERE callsign IS NOT NULL)), []) AS callsigns
FROM d GROUP BY icao24, squawk
"""


def shared_address_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.shared_address_detection(tables.states(spark, data_dir))


SHARED_ADDRESS_DETECTION_SQL = """
WITH p AS (
  SELECT icao24, time, count(DISTINCT (lat, lon)) AS n FROM state_vectors
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) GROUP BY icao24, time
), a AS (
  SELECT icao24, count(*) FILTER (WHERE n >= 2) AS conflict_seconds, count(*) AS seconds FROM p GROUP BY icao24
), c AS (SELECT icao24, count(DISTINCT callsign) AS callsigns FROM state_vectors GROUP BY icao24)
SELECT a.icao24, a.conflict_seconds, a.seconds, coalesce(c.callsigns, 0) AS callsigns
FROM a LEFT JOIN c ON a.icao24 IS NOT DISTINCT FROM c.icao24 WHERE a.conflict_seconds > 0
"""


def implausible_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.implausible_jumps(tables.states(spark, data_dir), 1000.0)


IMPLAUSIBLE_JUMPS_SQL = """
WITH p AS (
  SELECT DISTINCT icao24, time, lat, lon FROM state_vectors
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), s AS (SELECT icao24, time, min(lat) AS lat, min(lon) AS lon FROM p GROUP BY icao24, time HAVING count(*) = 1),
c AS (
  SELECT icao24, lag(time) OVER w AS t1, time AS t2, lag(lat) OVER w AS lat1, lag(lon) OVER w AS lon1, lat AS lat2, lon AS lon2
  FROM s WINDOW w AS (PARTITION BY icao24 ORDER BY time)
), d AS (
  SELECT icao24, t1, t2, 2 * 6371008.8 * asin(least(1.0, sqrt(
           pow(sin(radians(lat2 - lat1) / 2), 2)
           + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))) AS distance_m
  FROM c WHERE t1 IS NOT NULL
)
SELECT icao24, t1 AS time_from, t2 AS time_to, distance_m, distance_m / (t2 - t1) AS speed_ms
FROM d WHERE distance_m / (t2 - t1) > 1000
"""


def traffic_density_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.traffic_density_top_cells(tables.states(spark, data_dir), 5)


TRAFFIC_DENSITY_TOP_CELLS_SQL = f"""
WITH k AS (
  SELECT * FROM state_vectors WHERE {KEPT_PREDICATE_SQL} AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), c AS (
  SELECT CAST(time - time % 3600 AS BIGINT) AS time_hour, CAST(floor(lat) AS INTEGER) AS lat_cell,
         CAST(floor(lon) AS INTEGER) AS lon_cell, count(DISTINCT icao24) AS aircraft
  FROM k GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY time_hour ORDER BY aircraft DESC, lat_cell, lon_cell) AS INTEGER) AS rank FROM c
)
SELECT time_hour, rank, lat_cell, lon_cell, aircraft FROM r WHERE rank <= 5
"""
