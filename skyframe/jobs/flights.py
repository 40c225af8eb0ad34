"""Flight jobs over the state-vector and estimated-flight tables of a data folder.

Each job takes ``(spark, data_dir)``; the ``*_SQL`` constant beside it states the same result in plain
SQL over tables registered under their names (used to test the job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe import storage
from skyframe.jobs.fragments import KEPT_PREDICATE_SQL
from skyframe.operators import airports, cleaning, flights, separation
from skyframe.operators.keyed import flight_records
from skyframe.sources import tables
from skyframe.sources.keyed import write_records

# The full window: every hour, day and time passes.
FULL_WINDOW = {"before_hour": -(2**62), "after_hour": 2**62, "before_time": -(2**31), "after_time": 2**31}

ENDPOINT_COLUMNS_SQL = (
    "icao24, callsign, lat2, lon2, alt2, hour, firstseen, estdepartureairport, lastseen, "
    "estarrivalairport, day, lat1, lon1, alt1"
)


def flight_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where did each estimated flight start and end: first track point and the vector at last-seen."""
    states = tables.states(spark, data_dir)
    estimates = tables.load(spark, data_dir, "flight_estimates")
    return flights.flight_endpoints(states, estimates, **FULL_WINDOW)


FLIGHT_ENDPOINTS_SQL = f"""
WITH o AS (
  SELECT f.icao24, f.callsign, f.firstseen, f.lastseen, f.estdepartureairport, f.estarrivalairport, f.day,
         t.p.latitude AS lat1, t.p.longitude AS lon1, t.p.altitude AS alt1
  FROM flight_estimates f, (SELECT unnest(f.track) AS p) t
  WHERE f.day IS NOT NULL AND t.p.time = f.firstseen
)
SELECT s.icao24, s.callsign, s.lat AS lat2, s.lon AS lon2, s.baroaltitude AS alt2, s.hour,
       o.firstseen, o.estdepartureairport, o.lastseen, o.estarrivalairport, o.day, o.lat1, o.lon1, o.alt1
FROM state_vectors s JOIN o ON s.icao24 = o.icao24 AND s.callsign = o.callsign AND s.time = o.lastseen
WHERE s.hour IS NOT NULL
"""


def flight_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-off positions of every estimated flight (day window covering all days)."""
    estimates = tables.load(spark, data_dir, "flight_estimates")
    return flights.flight_origins(estimates, FULL_WINDOW["before_hour"], FULL_WINDOW["after_hour"])


FLIGHT_ORIGINS_SQL = """
SELECT f.icao24, f.callsign, f.firstseen, f.lastseen, f.estdepartureairport, f.estarrivalairport, f.day,
       t.p.time AS t1, t.p.latitude AS lat1, t.p.longitude AS lon1, t.p.altitude AS alt1
FROM flight_estimates f, (SELECT unnest(f.track) AS p) t
WHERE f.day IS NOT NULL AND t.p.time = f.firstseen
"""


def unnest_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per estimated track point."""
    return flights.unnest_track(tables.load(spark, data_dir, "flight_estimates"))


UNNEST_TRACK_SQL = """
SELECT f.icao24, f.callsign, f.firstseen, f.lastseen, f.day, CAST(t.pos - 1 AS INTEGER) AS pos,
       f.track[t.pos].time AS time, f.track[t.pos].latitude AS latitude,
       f.track[t.pos].longitude AS longitude, f.track[t.pos].altitude AS altitude
FROM flight_estimates f, (SELECT unnest(generate_series(1, len(f.track))) AS pos) t
WHERE f.track IS NOT NULL AND len(f.track) > 0
"""


def _distinct_kept(spark: SparkSession, data_dir: str, include_hour: bool) -> DataFrame:
    states = tables.states(spark, data_dir)
    kept = cleaning.kept_rows(states)
    if include_hour:
        return kept.distinct()
    return kept.drop("hour").distinct()


def flight_builder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build flights from cleaned, distinct vectors; write the flights table and a keyed record per flight."""
    rows = _distinct_kept(spark, data_dir, include_hour=False)
    built = flights.build_flights(rows, gap_s=300)
    out = storage.run_folder(spark, "flight_builder")
    tables.write_table(built, f"{out}/flights")
    stored = tables.read_table(spark, f"{out}/flights")
    write_records(flight_records(stored), f"{out}/flight_records")
    return stored


FLIGHT_BUILDER_SQL = """
WITH k AS (
  SELECT DISTINCT alert, baroaltitude, callsign, geoaltitude, heading, icao24, lastcontact, lastposupdate,
         lat, lon, onground, spi, squawk, time, velocity, vertrate
  FROM state_vectors
  WHERE icao24 IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL
    AND geoaltitude IS NOT NULL AND velocity IS NOT NULL AND callsign IS NOT NULL
    AND NOT isnan(lon) AND NOT isnan(lat) AND NOT isnan(geoaltitude) AND NOT isnan(velocity)
    AND callsign <> 'NaN'
), t AS (SELECT DISTINCT icao24, callsign, time FROM k),
g AS (
  SELECT icao24, callsign, time,
         CASE WHEN time - lag(time) OVER (PARTITION BY icao24, callsign ORDER BY time) > 300 THEN 1 ELSE 0 END AS brk
  FROM t
), s AS (
  SELECT icao24, callsign, time,
         sum(brk) OVER (PARTITION BY icao24, callsign ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
)
SELECT k.icao24, k.callsign, CAST(min(k.time) AS INTEGER) AS firstseen, CAST(max(k.time) AS INTEGER) AS lastseen,
       CAST(NULL AS VARCHAR) AS estdepartureairport, CAST(NULL AS VARCHAR) AS estarrivalairport,
       CAST(max(k.time) - max(k.time) % 86400 AS BIGINT) AS day,
       list({'time': k.time, 'latitude': k.lat, 'longitude': k.lon, 'altitude': k.baroaltitude}
            ORDER BY k.time, k.lat, k.lon, k.baroaltitude) AS track
FROM k JOIN s ON k.icao24 = s.icao24 AND k.callsign = s.callsign AND k.time = s.time
GROUP BY k.icao24, k.callsign, s.sid
"""

_KEPT_17_SQL = """
  SELECT DISTINCT * FROM state_vectors
  WHERE icao24 IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL
    AND geoaltitude IS NOT NULL AND velocity IS NOT NULL AND callsign IS NOT NULL
    AND NOT isnan(lon) AND NOT isnan(lat) AND NOT isnan(geoaltitude) AND NOT isnan(velocity)
    AND callsign <> 'NaN'
"""


def built_flight_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end of every flight built from the cleaned vectors (full window)."""
    kept = _distinct_kept(spark, data_dir, include_hour=True)
    return flights.built_flight_endpoints(kept, **FULL_WINDOW)


BUILT_FLIGHT_ENDPOINTS_SQL = f"""
WITH k AS ({_KEPT_17_SQL}),
t AS (SELECT DISTINCT icao24, callsign, time FROM k),
g AS (
  SELECT icao24, callsign, time,
         CASE WHEN time - lag(time) OVER (PARTITION BY icao24, callsign ORDER BY time) > 300 THEN 1 ELSE 0 END AS brk
  FROM t
), s AS (
  SELECT icao24, callsign, time,
         sum(brk) OVER (PARTITION BY icao24, callsign ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
), f AS (
  SELECT icao24, callsign, min(time) AS firstseen, max(time) AS lastseen,
         CAST(max(time) - max(time) % 86400 AS BIGINT) AS day
  FROM s GROUP BY icao24, callsign, sid
)
SELECT f.icao24, f.callsign, e.lat AS lat2, e.lon AS lon2, e.baroaltitude AS alt2, e.hour, f.firstseen,
       CAST(NULL AS VARCHAR) AS estdepartureairport, f.lastseen, CAST(NULL AS VARCHAR) AS estarrivalairport,
       f.day, o.lat AS lat1, o.lon AS lon1, o.baroaltitude AS alt1
FROM f
JOIN k o ON o.icao24 = f.icao24 AND o.callsign = f.callsign AND o.time = f.firstseen
JOIN k e ON e.icao24 = f.icao24 AND e.callsign = f.callsign AND e.time = f.lastseen
WHERE f.day IS NOT NULL AND e.hour IS NOT NULL
"""


def flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, track length, top altitude and point count per distinct estimated flight."""
    return flights.flight_summary(tables.load(spark, data_dir, "flight_estimates"))


FLIGHT_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM flight_estimates),
n AS (SELECT *, row_number() OVER () AS rid FROM d),
legs AS (
  SELECT n.rid,
         sum(CASE WHEN a.latitude IS NOT NULL AND a.longitude IS NOT NULL AND b.latitude IS NOT NULL
                   AND b.longitude IS NOT NULL THEN
             2 * 6371.0088 * asin(least(1.0, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
             ELSE 0.0 END) AS km
  FROM n, (SELECT unnest(generate_series(1, len(n.track) - 1)) AS i) g,
       (SELECT n.track[g.i] AS a, n.track[g.i + 1] AS b) p
  WHERE len(n.track) >= 2
  GROUP BY n.rid
)
SELECT n.icao24, n.callsign, n.firstseen, n.lastseen, CAST(n.lastseen - n.firstseen AS INTEGER) AS duration_s,
       CAST(coalesce(len(n.track), 0) AS INTEGER) AS points, coalesce(legs.km, 0.0) AS distance_km,
       list_max(list_transform(n.track, lambda x: x.altitude)) AS max_altitude
FROM n LEFT JOIN legs ON legs.rid = n.rid
"""


def flight_estimate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many flights built from the vectors overlap each estimated flight."""
    kept = cleaning.kept_rows(tables.states(spark, data_dir))
    estimates = tables.load(spark, data_dir, "flight_estimates")
    return flights.flight_estimate_match(kept, estimates)


FLIGHT_ESTIMATE_MATCH_SQL = """
WITH k AS (
  SELECT DISTINCT icao24, callsign, time FROM state_vectors
  WHERE icao24 IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL
    AND geoaltitude IS NOT NULL AND velocity IS NOT NULL AND callsign IS NOT NULL
    AND NOT isnan(lon) AND NOT isnan(lat) AND NOT isnan(geoaltitude) AND NOT isnan(velocity)
    AND callsign <> 'NaN'
), g AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY icao24, callsign ORDER BY time) > 300 THEN 1 ELSE 0 END AS brk
  FROM k
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY icao24, callsign ORDER BY time ROWS UNBOUNDED PRECEDING) AS sid FROM g
), b AS (
  SELECT icao24, callsign, min(time) AS bf, max(time) AS bl FROM s GROUP BY icao24, callsign, sid
), e AS (SELECT DISTINCT icao24, callsign, firstseen, lastseen FROM flight_estimates)
SELECT e.icao24, e.callsign, e.firstseen, e.lastseen,
       count(b.bf) AS built,
       CAST(coalesce(sum(CASE WHEN b.bf IS NOT NULL THEN least(b.bl, e.lastseen) - greatest(b.bf, e.firstseen) END), 0) AS BIGINT) AS covered_s,
       coalesce(bool_or(b.bf = e.firstseen AND b.bl = e.lastseen), false) AS exact
FROM e LEFT JOIN b ON b.icao24 = e.icao24 AND b.callsign = e.callsign AND b.bf <= e.lastseen AND b.bl >= e.firstseen
GROUP BY e.icao24, e.callsign, e.firstseen, e.lastseen
"""


def track_point_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed of the latest vector at or before each estimated track point, within 300 s."""
    return flights.track_point_velocity(
        tables.load(spark, data_dir, "flight_estimates"), tables.states(spark, data_dir)
    )


TRACK_POINT_VELOCITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM flight_estimates),
p AS (
  SELECT d.icao24, d.callsign, d.firstseen, CAST(g.i - 1 AS INTEGER) AS pos, d.track[g.i].time AS point_time
  FROM d, (SELECT unnest(generate_series(1, len(d.track))) AS i) g
  WHERE d.track IS NOT NULL AND len(d.track) > 0
), v AS (
  SELECT icao24, time, max(velocity) AS v FROM state_vectors
  WHERE velocity IS NOT NULL AND NOT isnan(velocity) GROUP BY icao24, time
), best AS (
  SELECT k.icao24, k.point_time, max(v.time) AS vt
  FROM (SELECT DISTINCT icao24, point_time FROM p) k
  JOIN v ON v.icao24 = k.icao24 AND v.time BETWEEN k.point_time - 300 AND k.point_time
  GROUP BY k.icao24, k.point_time
)
SELECT p.icao24, p.callsign, p.firstseen, p.pos, p.point_time, best.vt AS vector_time, v.v AS velocity
FROM p LEFT JOIN best ON best.icao24 = p.icao24 AND best.point_time = p.point_time
LEFT JOIN v ON v.icao24 = best.icao24 AND v.time = best.vt
"""


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated departures and arrivals per airport and UTC day."""
    from skyframe.operators.traffic import airport_traffic as op

    return op(tables.load(spark, data_dir, "flight_estimates"))


AIRPORT_TRAFFIC_SQL = """
WITH d AS (SELECT DISTINCT * FROM flight_estimates),
ev AS (
  SELECT estdepartureairport AS airport, CAST(to_timestamp(firstseen) AT TIME ZONE 'UTC' AS DATE) AS date, 1 AS dep, 0 AS arr
  FROM d WHERE estdepartureairport IS NOT NULL
  UNION ALL
  SELECT estarrivalairport, CAST(to_timestamp(lastseen) AT TIME ZONE 'UTC' AS DATE), 0, 1
  FROM d WHERE estarrivalairport IS NOT NULL
)
SELECT airport, date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals
FROM ev GROUP BY airport, date
"""


def flight_endpoint_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where did each estimated flight end: the vector nearest to its last-seen time."""
    return flights.with_nearest_vector(tables.load(spark, data_dir, "flight_estimates_1s"), tables.states(spark, data_dir))


FLIGHT_ENDPOINT_NEAREST_SQL = """
WITH v AS (SELECT * FROM state_vectors WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
f AS (SELECT row_number() OVER () AS id, * FROM flight_estimates_1s),
c AS (
  SELECT f.id, v.time, v.lat, v.lon, v.baroaltitude,
         row_number() OVER (PARTITION BY f.id ORDER BY abs(v.time - f.lastseen), v.time, v.lat, v.lon, v.baroaltitude NULLS LAST) AS n
  FROM f JOIN v USING (icao24, callsign) WHERE abs(v.time - f.lastseen) <= 300
)
SELECT f.* EXCLUDE (id), c.time AS end_time, c.lat AS lat2, c.lon AS lon2, c.baroaltitude AS alt2
FROM f LEFT JOIN c ON f.id = c.id AND c.n = 1
"""


def separation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which airborne aircraft came within five nautical miles and 300 m of height of each other."""
    return separation.separation_losses(cleaning.kept_rows(tables.states(spark, data_dir)).where("NOT onground"))


SEPARATION_LOSSES_SQL = f"""
WITH k AS (
  SELECT DISTINCT icao24, time, lat, lon, geoaltitude FROM state_vectors
  WHERE {KEPT_PREDICATE_SQL} AND NOT onground AND abs(lat) <= 90 AND isfinite(geoaltitude)
), d AS (
  SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, a.time,
         2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS m
  FROM k a JOIN k b ON a.time = b.time AND a.icao24 < b.icao24 AND abs(a.geoaltitude - b.geoaltitude) < 300 AND abs(a.lat - b.lat) < 0.1
)
SELECT icao24_a, icao24_b, min(time) AS first_time, max(time) AS last_time, count(DISTINCT time) AS seconds, min(m) AS min_distance_m
FROM d WHERE m <= 9260 GROUP BY icao24_a, icao24_b
"""


def flight_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """From and to which airport went every flight built from the vectors, by where estimated flights took off and landed."""
    kept = cleaning.kept_rows(tables.states(spark, data_dir))
    return airports.flight_airports(spark, kept, tables.load(spark, data_dir, "flight_estimates"), storage.run_folder(spark, "flight_airports"))


FLIGHT_AIRPORTS_SQL = f"""
WITH k AS (SELECT DISTINCT icao24, callsign, time, lat, lon, geoaltitude FROM state_vectors WHERE {KEPT_PREDICATE_SQL}),
t AS (SELECT DISTINCT icao24, callsign, time FROM k),
g AS (SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY icao24, callsign ORDER BY time) <= 300 THEN 0 ELSE 1 END AS s FROM t),
i AS (SELECT *, sum(s) OVER (PARTITION BY icao24, callsign ORDER BY time) AS n FROM g),
f AS (SELECT icao24, callsign, min(time) AS firstseen, max(time) AS lastseen FROM i GROUP BY icao24, callsign, n),
e AS (SELECT *, unnest(track) AS p FROM flight_estimates),
p AS (
  SELECT estdepartureairport AS code, p.latitude AS lat, p.longitude AS lon FROM e
  WHERE p.time = firstseen AND estdepartureairport IS NOT NULL AND (p.altitude IS NULL OR p.altitude < 1500)
  UNION
  SELECT estarrivalairport, p.latitude, p.longitude FROM e
  WHERE p.time = lastseen AND estarrivalairport IS NOT NULL AND (p.altitude IS NULL OR p.altitude < 1500)
), d AS (
  SELECT k.icao24, k.callsign, k.time, p.code,
         2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(p.lat - k.lat) / 2), 2)
           + cos(radians(k.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - k.lon) / 2), 2)))) AS m
  FROM k JOIN p ON abs(k.lat - p.lat) < 0.1
  WHERE k.geoaltitude < 1500 AND (k.icao24, k.callsign, k.time) IN (SELECT (icao24, callsign, firstseen) FROM f UNION SELECT (icao24, callsign, lastseen) FROM f)
), c AS (
  SELECT icao24, callsign, time, code, row_number() OVER (PARTITION BY icao24, callsign, time ORDER BY m, code) AS r FROM d WHERE m <= 10000
)
SELECT f.icao24, f.callsign, CAST(f.firstseen AS INTEGER) AS firstseen, CAST(f.lastseen AS INTEGER) AS lastseen,
       a.code AS estdepartureairport, b.code AS estarrivalairport
FROM f LEFT JOIN c a ON a.icao24 = f.icao24 AND a.callsign = f.callsign AND a.time = f.firstseen AND a.r = 1
LEFT JOIN c b ON b.icao24 = f.icao24 AND b.callsign = f.callsign AND b.time = f.lastseen AND b.r = 1
"""
