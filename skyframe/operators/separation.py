"""Pairs of aircraft that came too close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.geo import cells_within, grid_cell, haversine_m

#: Height of a grid cell as a multiple of the distance: most aircraft then lie in one cell only.
CELL = 4
METRES_PER_DEGREE = 111_195.0


def separation_losses(airborne: DataFrame, distance_m: float = 9260.0, height_m: float = 300.0) -> DataFrame:
    """Pairs of addresses that were within ``distance_m`` and less than ``height_m`` apart in height at the same second.

    Vectors meet in cells of space and time: each stands in its own cell and in those after it, by band and number, that lie within the distance.
    So two close vectors both stand in the later one of their own cells. One table serves as both sides of the join and is shuffled once.
    Cells hold one second each, so a crowded region is spread over many of them.
    """
    band = CELL * distance_m / METRES_PER_DEGREE
    finite = F.abs("geoaltitude") < float("inf")
    rows = airborne.where(finite & (F.abs("lat") <= 90) & (F.abs("lon") < float("inf"))).select("icao24", "time", "lat", "lon", "geoaltitude").distinct()
    lat, lon = F.col("lat"), F.col("lon")
    cells = rows.select("*", F.inline(cells_within(lat, lon, distance_m, band))).where(F.struct("band", "cell") >= grid_cell(lat, lon, band))
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("time", "band", "cell")]
    too_close = (F.col("a.icao24") < F.col("b.icao24")) & (F.abs(F.col("a.geoaltitude") - F.col("b.geoaltitude")) < height_m)
    met = cells.alias("a").join(cells.alias("b"), same_cell).where(too_close)
    met = met.withColumn("distance", haversine_m("a.lat", "a.lon", "b.lat", "b.lon")).where(F.col("distance") <= distance_m)
    seconds = met.groupBy(F.col("a.icao24").alias("icao24_a"), F.col("b.icao24").alias("icao24_b"), F.col("a.time").alias("time")).agg(F.min("distance").alias("distance"))
    return seconds.groupBy("icao24_a", "icao24_b").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count("*").alias("seconds"), F.min("distance").alias("min_distance_m"),
    )
