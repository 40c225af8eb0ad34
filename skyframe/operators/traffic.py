"""Traffic reports over state vectors and estimated flights.

All of these are aggregations. Each pre-aggregates to (aircraft, second) or (group, value) before
the per-aircraft step, so a hot address (many transmitters on one address, many vectors per second) is
reduced map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.functions.geo import haversine_m, valid_position
from skyframe.functions.text import normalise_callsign
from skyframe.functions.time import hour_of, utc_date
from skyframe.operators.cleaning import kept_rows
from skyframe.operators.sessions import consecutive_pairs
from skyframe.schemas import STATE_COLUMNS

EMERGENCY_SQUAWKS = ["7500", "7600", "7700"]


def distinct_vectors(states: DataFrame) -> DataFrame:
    """Distinct rows over the 16 vector fields (the arrival hour ignored)."""
    return states.select(*STATE_COLUMNS).distinct()


def hourly_traffic(states: DataFrame) -> DataFrame:
    """Vectors, aircraft and airborne aircraft per event-time hour, each distinct vector once."""
    d = distinct_vectors(states).withColumn("time_hour", hour_of("time"))
    return d.groupBy("time_hour").agg(
        F.count("*").alias("vectors"),
        F.count_distinct("icao24").alias("aircraft"),
        F.count_distinct(F.when(F.col("onground") == F.lit(False), F.col("icao24"))).alias("airborne"),
    )


def late_vectors(states: DataFrame) -> DataFrame:
    """Per hourly file: rows, rows that belong to earlier hours, and the largest delay among them."""
    delay = F.col("hour") - hour_of("time")
    return (
        states.withColumn("_delay", delay)
        .groupBy("hour")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("_delay") > 0).alias("late_rows"),
            F.max(F.when(F.col("_delay") > 0, F.col("_delay"))).alias("max_delay_s"),
        )
        .where(F.col("late_rows") > 0)
        .select("hour", "rows", "late_rows", "max_delay_s")
    )


def busiest_aircraft(states: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` addresses seen in the most distinct seconds (ties by address), ranked 1..n."""
    per_second = states.groupBy("icao24", "time").agg(F.count("*").alias("_n"))
    per_aircraft = per_second.groupBy("icao24").agg(
        F.count("time").alias("seconds"), F.sum("_n").alias("vectors")
    )
    top = per_aircraft.orderBy(F.col("seconds").desc(), F.col("icao24").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("seconds").desc(), F.col("icao24").asc_nulls_first())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "icao24", "seconds", "vectors")


def callsign_changes(states: DataFrame) -> DataFrame:
    """Addresses that broadcast two or more distinct normalised callsigns."""
    cs = normalise_callsign("callsign")
    pairs = (
        states.select("icao24", cs.alias("cs"))
        .where(F.col("cs").isNotNull() & (F.col("cs") != F.lit("")) & (F.col("cs") != F.lit("NAN")))
        .distinct()
    )
    return (
        pairs.groupBy("icao24")
        .agg(F.count("*").alias("callsign_count"), F.array_sort(F.collect_list("cs")).alias("callsigns"))
        .where(F.col("callsign_count") >= 2)
    )


def coverage_gaps(states: DataFrame, gap_s: int = 300) -> DataFrame:
    """Silences longer than ``gap_s`` between consecutive distinct times of an address."""
    times = states.select("icao24", "time").distinct()
    pairs = consecutive_pairs(times, ["icao24"], "time")
    return pairs.where((F.col("t2") - F.col("t1")) > F.lit(gap_s)).select(
        "icao24",
        F.col("t1").cast("int").alias("gap_start"),
        F.col("t2").cast("int").alias("gap_end"),
        (F.col("t2") - F.col("t1")).cast("int").alias("gap_s"),
    )


def emergency_squawks(states: DataFrame, codes: list[str] = EMERGENCY_SQUAWKS) -> DataFrame:
    """Aircraft that squawked an emergency code: first and last time, vectors and callsigns used."""
    d = distinct_vectors(states.where(F.col("squawk").isin(codes)))
    return d.groupBy("icao24", "squawk").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count("*").alias("vectors"),
        F.array_sort(F.collect_set("callsign")).alias("callsigns"),
    )


def _located(states: DataFrame) -> DataFrame:
    return states.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    )


def shared_address_detection(states: DataFrame) -> DataFrame:
    """Addresses reporting two or more different positions in the same second."""
    positions = _located(states).select("icao24", "time", "lat", "lon").distinct()
    per_second = positions.groupBy("icao24", "time").agg(F.count("*").alias("_positions"))
    per_aircraft = per_second.groupBy("icao24").agg(
        F.count_if(F.col("_positions") >= 2).alias("conflict_seconds"), F.count("*").alias("seconds")
    ).where(F.col("conflict_seconds") > 0)
    callsigns = (
        states.where(F.col("callsign").isNotNull()).select("icao24", "callsign").distinct()
        .groupBy("icao24").agg(F.count("*").alias("callsigns"))
    )
    return per_aircraft.join(callsigns, on="icao24", how="left").select(
        "icao24", "conflict_seconds", "seconds", F.coalesce("callsigns", F.lit(0)).cast("bigint").alias("callsigns")
    )


def implausible_jumps(states: DataFrame, max_speed_ms: float = 1000.0) -> DataFrame:
    """Consecutive positions of an address implying a ground speed above ``max_speed_ms``.

    Seconds with two or more distinct positions (several transmitters) are left out first; the rest
    have one position each.
    """
    positions = states.where(valid_position()).select("icao24", "time", "lat", "lon").distinct()
    single = positions.groupBy("icao24", "time").agg(
        F.count("*").alias("_n"), F.first("lat").alias("lat"), F.first("lon").alias("lon")
    ).where(F.col("_n") == 1).drop("_n")
    pairs = consecutive_pairs(single, ["icao24"], "time", ["lat", "lon"])
    dist = haversine_m(F.col("lat_1"), F.col("lon_1"), F.col("lat_2"), F.col("lon_2"))
    out = pairs.select(
        "icao24",
        F.col("t1").cast("int").alias("time_from"),
        F.col("t2").cast("int").alias("time_to"),
        dist.alias("distance_m"),
    ).withColumn("speed_ms", F.col("distance_m") / (F.col("time_to") - F.col("time_from")).cast("double"))
    return out.where(F.col("speed_ms") > F.lit(max_speed_ms))


def traffic_density_top_cells(states: DataFrame, n: int = 5) -> DataFrame:
    """Per event-time hour, the ``n`` one-degree cells with the most distinct aircraft.

    The window ranks cells within an hour; an hour has at most 64,800 cells, so its partition is bounded.
    """
    k = kept_rows(states).where(valid_position())
    cells = k.select(
        hour_of("time").alias("time_hour"),
        F.floor("lat").cast("int").alias("lat_cell"),
        F.floor("lon").cast("int").alias("lon_cell"),
        "icao24",
    ).distinct()
    counts = cells.groupBy("time_hour", "lat_cell", "lon_cell").agg(F.count("*").alias("aircraft"))
    w = Window.partitionBy("time_hour").orderBy(F.col("aircraft").desc(), "lat_cell", "lon_cell")
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "time_hour", "rank", "lat_cell", "lon_cell", "aircraft"
    )


def airport_traffic(estimates: DataFrame) -> DataFrame:
    """Estimated departures and arrivals per airport and UTC day."""
    d = estimates.distinct()
    dep = d.where(F.col("estdepartureairport").isNotNull()).select(
        F.col("estdepartureairport").alias("airport"), utc_date("firstseen").alias("date"),
        F.lit(1).alias("d"), F.lit(0).alias("a"),
    )
    arr = d.where(F.col("estarrivalairport").isNotNull()).select(
        F.col("estarrivalairport").alias("airport"), utc_date("lastseen").alias("date"),
        F.lit(0).alias("d"), F.lit(1).alias("a"),
    )
    return dep.unionByName(arr).groupBy("airport", "date").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
