"""Great-circle geometry as JVM-side column expressions.

Distances use the haversine formula on a sphere of the mean Earth radius (R1 of the IUGG, 6,371,008.8 m).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in metres between two points given in degrees.

    Any argument may be a column, a column name or a Python number. The ``asin`` argument is clamped to 1
    so rounding never yields NaN for antipodal points.
    """

    def c(x):
        return F.lit(float(x)) if isinstance(x, (int, float)) else _col(x)

    phi1, phi2 = F.radians(c(lat1)), F.radians(c(lat2))
    dphi = F.radians(c(lat2) - c(lat1))
    dlmb = F.radians(c(lon2) - c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def bounding_box(lon: float, lat: float, radius_m: float) -> tuple[float, float, list[tuple[float, float]]]:
    """A conservative latitude band and longitude intervals that contain a circle.

    Returns ``(lat_min, lat_max, lon_intervals)``. The intervals wrap at the ±180° meridian, and a circle
    that covers a pole spans every longitude. The box only pre-filters: callers still apply the exact
    distance test, so the slack added for rounding never changes a result.
    """
    slack = 1e-9 * radius_m + 1.0
    dlat = math.degrees((radius_m + slack) / EARTH_RADIUS_M)
    lat_min, lat_max = lat - dlat, lat + dlat
    if lat_min <= -90.0 or lat_max >= 90.0 or radius_m + slack >= math.pi * EARTH_RADIUS_M / 2:
        return max(lat_min, -90.0), min(lat_max, 90.0), [(-180.0, 180.0)]
    # Largest longitude offset of any point in the circle (the tangent meridians).
    ang = (radius_m + slack) / EARTH_RADIUS_M
    sin_ratio = math.sin(ang) / math.cos(math.radians(lat))
    if sin_ratio >= 1.0:
        return lat_min, lat_max, [(-180.0, 180.0)]
    dlon = math.degrees(math.asin(sin_ratio))
    lo, hi = lon - dlon, lon + dlon
    if lo < -180.0:
        return lat_min, lat_max, [(lo + 360.0, 180.0), (-180.0, hi)]
    if hi > 180.0:
        return lat_min, lat_max, [(lo, 180.0), (-180.0, hi - 360.0)]
    return lat_min, lat_max, [(lo, hi)]


def within_box(lat_col, lon_col, lon: float, lat: float, radius_m: float) -> Column:
    """Column predicate for :func:`bounding_box`; simple comparisons that Parquet can push down."""
    lat_min, lat_max, intervals = bounding_box(lon, lat, radius_m)
    la, lo = _col(lat_col), _col(lon_col)
    cond = None
    for a, b in intervals:
        part = (lo >= F.lit(a)) & (lo <= F.lit(b))
        cond = part if cond is None else (cond | part)
    return (la >= F.lit(lat_min)) & (la <= F.lit(lat_max)) & cond


def valid_position(lat_col="lat", lon_col="lon") -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180]; null and NaN fail."""
    la, lo = _col(lat_col), _col(lon_col)
    return (
        la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
        & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
    )


def cells_per_band(band: Column, band_deg: float) -> Column:
    """Into how many cells of at least about the band's own height a latitude band is divided."""
    farthest = F.greatest(F.abs(band * band_deg), F.abs((band + 1) * band_deg))
    return F.greatest(F.lit(1), F.floor(F.cos(F.radians(F.least(farthest, F.lit(90.0)))) * 360.0 / band_deg)).cast("int")


def grid_cell(lat: Column, lon: Column, band_deg: float) -> Column:
    """The cell that holds a point: its latitude band of ``band_deg`` degrees and its number in the band; lon 180 is lon -180."""
    band = F.floor(lat / band_deg).cast("int")
    n = cells_per_band(band, band_deg)
    return F.struct(band.alias("band"), F.pmod(F.floor((lon + 180.0) * n / 360.0), n).cast("int").alias("cell"))


def cells_within(lat: Column, lon: Column, radius_m: float, band_deg: float) -> Column:
    """All cells of :func:`grid_cell` that a circle may touch, also across the ±180° meridian and over the poles."""
    reach = math.degrees(radius_m / EARTH_RADIUS_M) * 1.000001 + 1e-9
    ratio = F.lit(math.sin(math.radians(reach))) / F.cos(F.radians(lat))
    # The circle's widest meridians; one that holds a pole touches all.
    width = F.when((F.abs(lat) + reach >= 90.0) | (ratio >= 1.0), F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * 1.000001 + 1e-9)
    bands = F.sequence(F.floor((lat - reach) / band_deg).cast("int"), F.floor((lat + reach) / band_deg).cast("int"))

    def in_band(band: Column) -> Column:
        n = cells_per_band(band, band_deg)
        first, last = (F.floor((lon + d + 180.0) * n / 360.0).cast("int") for d in (-width, width))
        return F.transform(F.sequence(first, F.least(last, first + n - 1)), lambda c: F.struct(band.alias("band"), F.pmod(c, n).cast("int").alias("cell")))

    return F.flatten(F.transform(bands, in_band))
