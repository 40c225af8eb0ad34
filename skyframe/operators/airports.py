"""Airports of flights that carry none, learned from where known flights took off and landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.geo import cells_within, grid_cell, haversine_m
from skyframe.operators.flights import FLIGHT_KEYS
from skyframe.operators.sessions import session_starts

METRES_PER_DEGREE = 111_195.0
#: The first search goes this far. Most ends lie on a runway near known points and need no other, so busy airports yield few pairs.
CLOSE_M = 500.0


def known_points(estimates: DataFrame, below_m: float) -> DataFrame:
    """Distinct code, lat, lon of low track points at which flights with known airports took off or landed."""

    def ends(code: str, time: str) -> DataFrame:
        low = F.filter("track", lambda p: (p["time"] == F.col(time)) & (p["altitude"].isNull() | (p["altitude"] < below_m)))
        return estimates.where(F.col(code).isNotNull()).select(F.col(code).alias("code"), F.explode(low).alias("p"))

    points = ends("estdepartureairport", "firstseen").union(ends("estarrivalairport", "lastseen"))
    return points.select("code", F.col("p.latitude").alias("lat"), F.col("p.longitude").alias("lon")).where(_placed()).distinct()


def _placed():
    return (F.abs("lat") <= 90) & (F.abs("lon") < float("inf"))


def nearest_codes(ends: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """For each end (``FLIGHT_KEYS``, firstseen, end), of which any row counts, the code of the nearest point within the radius; of equally near ones the smallest."""
    band = radius_m / METRES_PER_DEGREE
    at_home = points.select("code", F.col("lat").alias("lat_p"), F.col("lon").alias("lon_p"), grid_cell(F.col("lat"), F.col("lon"), band).alias("place"))
    visits = ends.withColumn("place", F.explode(cells_within(F.col("lat"), F.col("lon"), radius_m, band)))
    met = visits.join(at_home, "place").withColumn("distance", haversine_m("lat", "lon", "lat_p", "lon_p")).where(F.col("distance") <= radius_m)
    return met.groupBy(*FLIGHT_KEYS, "firstseen", "end").agg(F.min(F.struct("distance", "code"))["code"].alias("code"))


def flight_airports(
    spark: SparkSession, kept: DataFrame, estimates: DataFrame, path: str, radius_m: float = 10_000.0, below_m: float = 1500.0, gap_s: int = 300
) -> DataFrame:
    """Every flight built from ``kept`` vectors with the airports nearest to its low first and last positions, null where none is within the radius.

    Flights and their ends are kept at ``path``, a new folder.
    """

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    starts = session_starts(kept, FLIGHT_KEYS, "time", gap_s)
    bounds = starts.groupBy(*FLIGHT_KEYS, "session_start").agg(F.min("time").cast("int").alias("firstseen"), F.max("time").cast("int").alias("lastseen"))
    flights = stored(bounds.drop("session_start"), "flights")
    times = F.array(*[F.struct(F.lit(end).alias("end"), F.col(time).alias("time")) for end, time in (("departure", "firstseen"), ("arrival", "lastseen"))])
    low = kept.where((F.col("geoaltitude") < below_m) & _placed()).select(*FLIGHT_KEYS, "time", "lat", "lon")
    ends = flights.select(*FLIGHT_KEYS, "firstseen", F.inline(times)).join(low, [*FLIGHT_KEYS, "time"]).drop("time").distinct()
    ends, points = stored(ends, "ends"), stored(known_points(estimates, below_m), "points")
    close = stored(nearest_codes(ends, points, min(CLOSE_M, radius_m)), "close")
    key = [*FLIGHT_KEYS, "firstseen", "end"]
    found = close.unionByName(nearest_codes(ends.join(close, key, "left_anti"), points, radius_m))
    codes = found.groupBy(*FLIGHT_KEYS, "firstseen").agg(
        F.max(F.when(F.col("end") == "departure", F.col("code"))).alias("estdepartureairport"),
        F.max(F.when(F.col("end") == "arrival", F.col("code"))).alias("estarrivalairport"),
    )
    return flights.join(codes, [*FLIGHT_KEYS, "firstseen"], "left").select(*FLIGHT_KEYS, "firstseen", "lastseen", "estdepartureairport", "estarrivalairport")
