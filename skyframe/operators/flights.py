"""Flights: assembling state vectors into flights, unnesting tracks and pairing flight endpoints.

Flights have the shape of an estimated-flight table: ``icao24, callsign, firstseen, lastseen,
estdepartureairport, estarrivalairport, day, track``, where ``track`` is a time-ordered array of
``struct(time, latitude, longitude, altitude)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.geo import haversine_m
from skyframe.functions.time import day_of
from skyframe.operators.cleaning import filter_time_range
from skyframe.operators.sessions import session_starts

FLIGHT_KEYS = ["icao24", "callsign"]
ENDPOINT_COLUMNS = [
    "icao24", "callsign", "lat2", "lon2", "alt2", "hour", "firstseen", "estdepartureairport",
    "lastseen", "estarrivalairport", "day", "lat1", "lon1", "alt1",
]


def build_flights(rows: DataFrame, gap_s: int = 300, bucket_s: int = 3600) -> DataFrame:
    """Flights from cleaned vectors: runs of one (icao24, callsign) split where a step exceeds ``gap_s``.

    ``rows`` are the vectors to assemble (callers deduplicate as their use needs). The track holds one
    element per row in ascending time, with ``altitude = baroaltitude``. Tracks are assembled in two
    stages, sorted per (flight, hour bucket) in parallel and then concatenated in bucket order, so the
    sort of a very long flight is spread over many tasks. Airports are null: vectors carry none.
    """
    starts = session_starts(rows, FLIGHT_KEYS, "time", gap_s, bucket_s)
    point = F.struct(
        F.col("time").alias("time"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("baroaltitude").alias("altitude"),
    )
    located = rows.select(*FLIGHT_KEYS, "time", "lat", "lon", "baroaltitude").join(
        starts, on=[*FLIGHT_KEYS, "time"], how="inner"
    )
    pieces = located.groupBy(*FLIGHT_KEYS, "session_start", F.floor(F.col("time") / F.lit(bucket_s)).alias("_b")).agg(
        F.min("time").alias("_first"),
        F.max("time").alias("_last"),
        F.array_sort(F.collect_list(point)).alias("_piece"),
    )
    flights = pieces.groupBy(*FLIGHT_KEYS, "session_start").agg(
        F.min("_first").alias("firstseen"),
        F.max("_last").alias("lastseen"),
        F.array_sort(F.collect_list(F.struct("_b", "_piece"))).alias("_pieces"),
    )
    return flights.select(
        "icao24",
        "callsign",
        F.col("firstseen").cast("int").alias("firstseen"),
        F.col("lastseen").cast("int").alias("lastseen"),
        F.lit(None).cast("string").alias("estdepartureairport"),
        F.lit(None).cast("string").alias("estarrivalairport"),
        day_of("lastseen").alias("day"),
        F.flatten(F.transform("_pieces", lambda p: p["_piece"])).alias("track"),
    )


def unnest_track(flights: DataFrame) -> DataFrame:
    """One row per track element with its 0-based position; null or empty tracks give no row."""
    return flights.select(
        "icao24", "callsign", "firstseen", "lastseen", "day", F.posexplode("track").alias("pos", "p")
    ).select(
        "icao24", "callsign", "firstseen", "lastseen", "day",
        F.col("pos").cast("int").alias("pos"),
        F.col("p.time").alias("time"),
        F.col("p.latitude").alias("latitude"),
        F.col("p.longitude").alias("longitude"),
        F.col("p.altitude").alias("altitude"),
    )


def flight_origins(flights: DataFrame, before_hour: int, after_hour: int) -> DataFrame:
    """Take-off positions: track elements at ``firstseen`` of flights with ``day`` in an inclusive range.

    The track is filtered before it is exploded, so only matching elements become rows.
    """
    in_window = flights.where(F.col("day").between(F.lit(before_hour), F.lit(after_hour)))
    at_first = F.filter("track", lambda p: p["time"] == F.col("firstseen"))
    return in_window.select(
        "icao24", "callsign", "firstseen", "lastseen", "estdepartureairport", "estarrivalairport", "day",
        F.explode(at_first).alias("p"),
    ).select(
        "icao24", "callsign", "firstseen", "lastseen", "estdepartureairport", "estarrivalairport", "day",
        F.col("p.time").alias("t1"),
        F.col("p.latitude").alias("lat1"),
        F.col("p.longitude").alias("lon1"),
        F.col("p.altitude").alias("alt1"),
    )


def flight_endpoints(states: DataFrame, flights: DataFrame, before_hour: int, after_hour: int,
                     before_time: int, after_time: int) -> DataFrame:
    """Each flight's first track position paired with the vectors seen at its last-seen time.

    An inner equi-join on (icao24, callsign, time = lastseen); nothing is deduplicated, so repeated
    flights, repeated vectors and tied track points multiply rows. The vector side is range-filtered
    at the scan; the optimizer picks broadcast or sort-merge from the measured size of the origins.
    """
    origins = flight_origins(flights, before_hour, after_hour)
    vectors = filter_time_range(states, before_hour, after_hour, before_time, after_time).select(
        "icao24", "callsign", "time", "lat", "lon", "baroaltitude", "hour"
    )
    joined = vectors.join(
        origins,
        (vectors["icao24"] == origins["icao24"]) & (vectors["callsign"] == origins["callsign"])
        & (vectors["time"] == origins["lastseen"]),
        "inner",
    )
    return joined.select(
        vectors["icao24"].alias("icao24"),
        vectors["callsign"].alias("callsign"),
        vectors["lat"].alias("lat2"),
        vectors["lon"].alias("lon2"),
        vectors["baroaltitude"].alias("alt2"),
        vectors["hour"].alias("hour"),
        "firstseen", "estdepartureairport", "lastseen", "estarrivalairport", "day", "lat1", "lon1", "alt1",
    )


def built_flight_endpoints(kept: DataFrame, before_hour: int, after_hour: int, before_time: int,
                           after_time: int, gap_s: int = 300) -> DataFrame:
    """Endpoints of flights built from the vectors themselves.

    Flights are built on ``kept`` (cleaned, deduplicated rows); each flight with ``day`` in the inclusive
    hour window is paired with its rows at ``firstseen`` (origin) and, within the half-open windows, at
    ``lastseen`` (end). Only flight bounds are needed, so no track is assembled.
    """
    starts = session_starts(kept, FLIGHT_KEYS, "time", gap_s)
    bounds = starts.groupBy(*FLIGHT_KEYS, "session_start").agg(
        F.min("time").alias("firstseen"), F.max("time").alias("lastseen")
    ).select(*FLIGHT_KEYS, "firstseen", "lastseen", day_of("lastseen").alias("day"))
    bounds = bounds.where(F.col("day").between(F.lit(before_hour), F.lit(after_hour)))
    origin_rows = kept.select(
        *FLIGHT_KEYS, F.col("time").alias("firstseen"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
        F.col("baroaltitude").alias("alt1"),
    )
    end_rows = filter_time_range(kept, before_hour, after_hour, before_time, after_time).select(
        *FLIGHT_KEYS, F.col("time").alias("lastseen"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
        F.col("baroaltitude").alias("alt2"), "hour",
    )
    out = bounds.join(origin_rows, on=[*FLIGHT_KEYS, "firstseen"]).join(end_rows, on=[*FLIGHT_KEYS, "lastseen"])
    return out.select(
        "icao24", "callsign", "lat2", "lon2", "alt2", "hour", "firstseen",
        F.lit(None).cast("string").alias("estdepartureairport"), "lastseen",
        F.lit(None).cast("string").alias("estarrivalairport"), "day", "lat1", "lon1", "alt1",
    )


def flight_summary(flights: DataFrame) -> DataFrame:
    """Per distinct flight: duration, great-circle track length (km), top altitude and point count."""
    d = flights.distinct()
    n = F.coalesce(F.size("track"), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n)

    def leg(i):
        a = F.element_at("track", i)
        b = F.element_at("track", i + 1)
        ok = a["latitude"].isNotNull() & a["longitude"].isNotNull() & b["latitude"].isNotNull() & b["longitude"].isNotNull()
        dist = haversine_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) / F.lit(1000.0)
        return F.when(ok, dist).otherwise(F.lit(0.0))

    legs = F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0.0), lambda acc, i: acc + leg(i))
    distance = F.when(n >= 2, legs).otherwise(F.lit(0.0))
    return d.select(
        "icao24", "callsign", "firstseen", "lastseen",
        (F.col("lastseen") - F.col("firstseen")).cast("int").alias("duration_s"),
        n.cast("int").alias("points"),
        distance.alias("distance_km"),
        F.array_max(F.transform(F.coalesce("track", F.array()), lambda p: p["altitude"])).alias("max_altitude"),
    )


def flight_estimate_match(kept: DataFrame, estimates: DataFrame, gap_s: int = 300,
                          bucket_s: int = 86400) -> DataFrame:
    """For each distinct estimate, the built flights of the same aircraft and callsign that overlap it.

    Both interval sets are exploded into the day buckets they touch and equi-joined on
    (icao24, callsign, bucket); each overlapping pair is counted once, in the first bucket both share.
    This keeps the join fan-out to flights that meet in time instead of all pairs of one aircraft.
    """
    starts = session_starts(kept, FLIGHT_KEYS, "time", gap_s)
    built = starts.groupBy(*FLIGHT_KEYS, "session_start").agg(
        F.min("time").alias("b_first"), F.max("time").alias("b_last")
    ).drop("session_start")
    est = estimates.select(*FLIGHT_KEYS, "firstseen", "lastseen").distinct()

    def buckets(first, last):
        lo = F.floor(F.col(first) / F.lit(bucket_s))
        hi = F.floor(F.col(last) / F.lit(bucket_s))
        return F.explode(F.sequence(lo, F.greatest(lo, hi)))

    bb = built.select("*", buckets("b_first", "b_last").alias("_bucket"))
    eb = est.where(F.col("callsign").isNotNull()).select("*", buckets("firstseen", "lastseen").alias("_bucket"))
    pairs = eb.join(bb, on=[*FLIGHT_KEYS, "_bucket"], how="inner").where(
        (F.col("b_first") <= F.col("lastseen")) & (F.col("b_last") >= F.col("firstseen"))
        & (F.col("_bucket") == F.greatest(
            F.floor(F.col("b_first") / F.lit(bucket_s)), F.floor(F.col("firstseen") / F.lit(bucket_s))
        ))
    )
    per_est = pairs.groupBy(*FLIGHT_KEYS, "firstseen", "lastseen").agg(
        F.count("*").alias("built"),
        F.sum(
            (F.least("b_last", "lastseen") - F.greatest("b_first", "firstseen")).cast("bigint")
        ).alias("covered_s"),
        F.max((F.col("b_first") == F.col("firstseen")) & (F.col("b_last") == F.col("lastseen"))).alias("exact"),
    )
    out = est.join(per_est, on=[*FLIGHT_KEYS, "firstseen", "lastseen"], how="left")
    return out.select(
        *FLIGHT_KEYS, "firstseen", "lastseen",
        F.coalesce("built", F.lit(0)).cast("bigint").alias("built"),
        F.coalesce("covered_s", F.lit(0)).cast("bigint").alias("covered_s"),
        F.coalesce("exact", F.lit(False)).alias("exact"),
    )


def track_point_velocity(estimates: DataFrame, states: DataFrame, horizon_s: int = 300) -> DataFrame:
    """Each track point with the speed of the aircraft's latest vector in [point time - horizon, point time].

    An as-of lookup expressed as an equi-join: vectors are first reduced to one row per (icao24, second)
    with the largest velocity, then matched to the two ``horizon_s`` buckets that a point's window can
    touch. Each point meets at most ``2 * horizon_s`` per-second rows, whatever the key skew. The lookup
    runs once per distinct (icao24, point time) and is joined back to every point.
    """
    points = estimates.distinct().select(
        "icao24", "callsign", "firstseen", F.posexplode("track").alias("pos", "p")
    ).select("icao24", "callsign", "firstseen", F.col("pos").cast("int").alias("pos"),
             F.col("p.time").alias("point_time"))

    per_second = (
        states.where(F.col("velocity").isNotNull() & ~F.isnan("velocity"))
        .groupBy("icao24", "time").agg(F.max("velocity").alias("v"))
        .withColumn("_bucket", F.floor(F.col("time") / F.lit(horizon_s)))
    )
    keys = points.where(F.col("point_time").isNotNull()).select("icao24", "point_time").distinct()
    keyed = keys.withColumn("_k", F.floor(F.col("point_time") / F.lit(horizon_s))).select(
        "icao24", "point_time", F.explode(F.array(F.col("_k") - 1, F.col("_k"))).alias("_bucket")
    )
    cand = keyed.join(per_second, on=["icao24", "_bucket"], how="inner").where(
        (F.col("time") >= F.col("point_time") - F.lit(horizon_s)) & (F.col("time") <= F.col("point_time"))
    )
    best = cand.groupBy("icao24", "point_time").agg(F.max(F.struct("time", "v")).alias("b"))
    out = points.join(best, on=["icao24", "point_time"], how="left")
    return out.select(
        "icao24", "callsign", "firstseen", "pos", "point_time",
        F.col("b.time").alias("vector_time"), F.col("b.v").alias("velocity"),
    )


def with_nearest_vector(flights: DataFrame, states: DataFrame, tolerance_s: int = 300) -> DataFrame:
    """Each of ``flights`` with the vector of its aircraft and callsign nearest to its last-seen time, at most ``tolerance_s`` away.

    Of equally near vectors the earlier one counts, then the smallest lat, lon and baroaltitude (NaN after numbers, null last). Flights without any keep
    their row with nulls. Vectors and flights meet in windows of time, of which each flight touches two, so one address' many vectors are
    spread over windows, and only the nearest one of each flight goes on.
    """
    span = 2 * tolerance_s + 1
    ends = flights.select("icao24", "callsign", "lastseen").distinct()
    first, last = (F.floor((F.col("lastseen").cast("bigint") + d) / span) for d in (-tolerance_s, tolerance_s))
    ends = ends.withColumn("window", F.explode(F.sequence(first, last)))
    placed = ~F.isnan("lat") & ~F.isnan("lon") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    vectors = states.where(placed).select("icao24", "callsign", F.floor(F.col("time").cast("bigint") / span).alias("window"), "time", "lat", "lon", "baroaltitude")
    away = F.abs(F.col("time").cast("bigint") - F.col("lastseen"))
    order = F.struct(away.alias("away"), "time", "lat", "lon", F.col("baroaltitude").isNull().alias("no_altitude"), "baroaltitude")
    found = ends.join(vectors, ["icao24", "callsign", "window"]).where(away <= tolerance_s)
    nearest = found.groupBy("icao24", "callsign", "lastseen").agg(F.min(order).alias("end"))
    return flights.join(nearest, ["icao24", "callsign", "lastseen"], "left").select(
        *[flights[c] for c in flights.columns], F.col("end.time").alias("end_time"), F.col("end.lat").alias("lat2"),
        F.col("end.lon").alias("lon2"), F.col("end.baroaltitude").alias("alt2"),
    )
