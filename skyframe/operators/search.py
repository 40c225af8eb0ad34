"""Search over cleaned state vectors: tags, numeric ranges, great-circle radius, and batches of requests.

The searchable table is a layout, not a separate index structure: kept rows with normalised tag columns
and a geo point, partitioned by arrival hour and sorted by tag and time inside each partition. Parquet
min/max statistics and bloom filters on the tag columns then let a scan skip most row groups, and every
search predicate here is a plain comparison that Spark pushes into that scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyframe.functions.geo import EARTH_RADIUS_M, haversine_m, within_box
from skyframe.functions.text import normalise_tag, normalise_tag_value
from skyframe.functions.time import HOUR_S, hour_of
from skyframe.operators.cleaning import geo_text, kept_rows

TAG_FIELDS = ("icao24", "callsign")
RANGE_FIELDS = ("time", "geoaltitude", "velocity")
SEARCH_COLUMNS = ["icao24", "callsign", "time", "hour", "lat", "lon", "geoaltitude", "velocity"]


def tag_column(field: str) -> str:
    return f"{field}_tag"


def with_tags(df: DataFrame) -> DataFrame:
    """Add the normalised tag columns ``icao24_tag`` and ``callsign_tag``."""
    for f in TAG_FIELDS:
        df = df.withColumn(tag_column(f), normalise_tag(f))
    return df


def _tag(df: DataFrame, field: str) -> Column:
    """The stored tag column when the table has one (pushed down), else the normalised field."""
    return F.col(tag_column(field)) if tag_column(field) in df.columns else normalise_tag(field)


def search_table(states: DataFrame) -> DataFrame:
    """Kept rows with tag columns and geo text: the rows of the searchable table."""
    return with_tags(kept_rows(states)).withColumn("geo", geo_text())


def write_search_table(states: DataFrame, path: str, sort_tag: str = "icao24") -> None:
    """Write the searchable table partitioned by hour, sorted by (tag, time), with tag bloom filters."""
    t = search_table(states)
    tag = tag_column(sort_tag)
    t = t.repartition("hour", F.pmod(F.xxhash64(tag), F.lit(8))).sortWithinPartitions("hour", tag, "time")
    (
        t.write.mode("overwrite")
        .option("parquet.bloom.filter.enabled#icao24_tag", "true")
        .option("parquet.bloom.filter.enabled#callsign_tag", "true")
        .partitionBy("hour")
        .parquet(path)
    )


def search_table_stats(table: DataFrame) -> DataFrame:
    """Size, distinct tags and numeric extremes of a searchable table, in one aggregate."""
    return table.agg(
        F.count("*").alias("rows"),
        F.count_distinct(_tag(table, "icao24")).alias("distinct_icao24"),
        F.count_distinct(_tag(table, "callsign")).alias("distinct_callsign"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.min("geoaltitude").alias("min_geoaltitude"),
        F.max("geoaltitude").alias("max_geoaltitude"),
        F.min("velocity").alias("min_velocity"),
        F.max("velocity").alias("max_velocity"),
    )


def tag_condition(df: DataFrame, field: str, values: list[str]) -> Column:
    if not values:
        return F.lit(False)
    return _tag(df, field).isin([normalise_tag_value(v) for v in values])


def search_tag(df: DataFrame, field: str, values: list[str] | DataFrame) -> DataFrame:
    """Rows whose normalised ``field`` equals a normalised value; ``values`` may be a one-column DataFrame.

    A list becomes an ``IN`` filter that reaches the scan. A DataFrame of values (for example the tags
    named by stored requests) becomes a left-semi join on the normalised tag.
    """
    if field not in TAG_FIELDS:
        raise ValueError(f"tag field must be one of {TAG_FIELDS}")
    if isinstance(values, DataFrame):
        wanted = values.select(normalise_tag(values.columns[0]).alias("_tag")).where(F.col("_tag").isNotNull()).distinct()
        keyed = df.withColumn("_tag", _tag(df, field))
        return keyed.join(wanted, on="_tag", how="left_semi").drop("_tag")
    return df.where(tag_condition(df, field, values))


def range_condition(field: str, lo=None, hi=None) -> Column:
    """Inclusive range, either bound optional; NaN never passes; infinities compare as usual."""
    if field not in RANGE_FIELDS:
        raise ValueError(f"range field must be one of {RANGE_FIELDS}")
    c = F.col(field)
    cond = c.isNotNull()
    if field != "time":
        cond = cond & ~F.isnan(c)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def search_range(df: DataFrame, field: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= field <= hi``; a missing bound imposes nothing, ``lo > hi`` gives no rows."""
    return df.where(range_condition(field, lo, hi))


def radius_condition(lon: float, lat: float, radius_m: float, require_valid_lon: bool = True) -> Column:
    """Haversine distance at most ``radius_m``, behind a bounding box that Parquet can push down."""
    la, lo = F.col("lat"), F.col("lon")
    valid = la.between(-90.0, 90.0)
    if require_valid_lon:
        valid = valid & lo.between(-180.0, 180.0)
    box = within_box("lat", "lon", lon, lat, radius_m)
    return valid & box & (haversine_m(la, lo, lat, lon) <= F.lit(float(radius_m)))


def search_radius(df: DataFrame, lon: float, lat: float, radius_m: float) -> DataFrame:
    """Rows within ``radius_m`` of (lon, lat), with ``distance_m``; wraps at ±180° and over the poles."""
    return df.where(radius_condition(lon, lat, radius_m)).select(
        *SEARCH_COLUMNS, haversine_m(F.col("lat"), F.col("lon"), lat, lon).alias("distance_m")
    )


def search(df: DataFrame, tags: dict[str, list[str]] | None = None,
           ranges: dict[str, tuple] | None = None, near: tuple[float, float, float] | None = None) -> DataFrame:
    """Rows meeting every given condition in one scan: tags, inclusive ranges and a circle."""
    cond = F.lit(True)
    for field, values in (tags or {}).items():
        cond = cond & tag_condition(df, field, values)
    for field, (lo, hi) in (ranges or {}).items():
        cond = cond & range_condition(field, lo, hi)
    if near is not None:
        cond = cond & radius_condition(*near, require_valid_lon=False)
    return df.where(cond)


# ---------------------------------------------------------------------------------------------------
# Batches of stored search requests
# ---------------------------------------------------------------------------------------------------

# Widths of the bands that route requests without a tag, circle or time range to candidate vectors.
ALTITUDE_BAND_M = 100.0
VELOCITY_BAND_MS = 5.0
# The first and last band also hold everything beyond these ranges, so one absurd value adds no bands.
ALTITUDE_RANGE_M = (-500.0, 20_000.0)
VELOCITY_RANGE_MS = (0.0, 400.0)
# Routes by a range. A request without any other condition needs no look at single vectors in the hours or bands between those of its
# bounds: there it is paired with counts per aircraft, under the route's name in upper case.
RANGE_ROUTES = ("t", "a", "v")
# Cells that route circle requests: one-degree latitude/longitude cells.
CELL_DEG = 1


def _request_matches() -> Column:
    """The full predicate of a (vector, request) pair; a null request field sets no condition."""
    def r(c: str) -> Column:
        return F.col(f"r_{c}")

    cond = (r("icao24").isNull() | (F.col("icao24_tag") == r("icao24_tag")))
    cond = cond & (r("callsign").isNull() | (F.col("callsign_tag") == r("callsign_tag")))
    cond = cond & (r("time_from").isNull() | (F.col("time") >= r("time_from")))
    cond = cond & (r("time_to").isNull() | (F.col("time") <= r("time_to")))
    cond = cond & (r("min_geoaltitude").isNull() | (F.col("geoaltitude") >= r("min_geoaltitude")))
    cond = cond & (r("max_geoaltitude").isNull() | (F.col("geoaltitude") <= r("max_geoaltitude")))
    cond = cond & (r("min_velocity").isNull() | (F.col("velocity") >= r("min_velocity")))
    cond = cond & (r("max_velocity").isNull() | (F.col("velocity") <= r("max_velocity")))
    has_circle = r("center_lon").isNotNull() & r("center_lat").isNotNull() & r("radius_m").isNotNull()
    dist = haversine_m(F.col("lat"), F.col("lon"), r("center_lat"), r("center_lon"))
    cond = cond & (~has_circle | (F.col("lat").between(-90.0, 90.0) & (dist <= r("radius_m"))))
    return cond


def _norm_lon(c: Column) -> Column:
    return F.pmod(c + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def _band(c: Column, width: float, lo: float, hi: float) -> Column:
    """Band index of ``c`` clamped to [lo, hi] so everything beyond falls into the edge bands."""
    return F.floor(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)) / F.lit(width)).cast("bigint")


def _vector_keys(kept: DataFrame, dims: list[str]) -> DataFrame:
    """Every kept vector once per routing dimension that some request uses: (dimension, key)."""
    by_dim = {
        "i": F.col("icao24_tag"),
        "c": F.col("callsign_tag"),
        "g": F.concat_ws(":", F.floor("lat").cast("bigint").cast("string"),
                         F.floor(_norm_lon(F.col("lon"))).cast("bigint").cast("string")),
        "t": hour_of("time").cast("string"),
        "a": _band(F.col("geoaltitude"), ALTITUDE_BAND_M, *ALTITUDE_RANGE_M).cast("string"),
        "v": _band(F.col("velocity"), VELOCITY_BAND_MS, *VELOCITY_RANGE_MS).cast("string"),
    }
    keys = F.array(*[F.struct(F.lit(d).alias("dim"), by_dim[d].alias("key")) for d in by_dim if d in dims])
    return kept.select("*", F.explode(keys).alias("_k")).select(
        "*", F.col("_k.dim").alias("dim"), F.col("_k.key").alias("key")
    ).drop("_k")


def _circle_cells(lon: Column, lat: Column, radius_m: Column) -> Column:
    """The one-degree cells ('lat:lon' text) a circle may touch, as a JVM-side array expression.

    Mirrors :func:`bounding_box`: a latitude band widened by the radius plus slack, and the widest
    longitude offset of the circle; circles that reach a pole span every longitude. Cell longitudes wrap
    at ±180° the same way vector cells do.
    """
    slack = radius_m * F.lit(1e-9) + F.lit(1.0)
    ang = (radius_m + slack) / F.lit(EARTH_RADIUS_M)
    dlat = F.degrees(ang)
    lat_min, lat_max = lat - dlat, lat + dlat
    ratio = F.sin(ang) / F.cos(F.radians(lat))
    polar = (lat_min <= F.lit(-90.0)) | (lat_max >= F.lit(90.0)) | (ratio >= F.lit(1.0)) | (
        radius_m + slack >= F.lit(math.pi * EARTH_RADIUS_M / 2))
    dlon = F.when(polar, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))))
    lat_cells = F.sequence(F.floor(F.greatest(lat_min, F.lit(-90.0))).cast("int"),
                           F.floor(F.least(lat_max, F.lit(90.0))).cast("int"))
    lon_cells = F.when(polar, F.sequence(F.lit(-180), F.lit(179))).otherwise(
        F.sequence(F.floor(lon - dlon).cast("int"), F.floor(lon + dlon).cast("int")))
    wrapped = F.array_distinct(F.transform(lon_cells, lambda b: F.pmod(b + F.lit(180), F.lit(360)) - F.lit(180)))
    return F.flatten(F.transform(lat_cells, lambda a: F.transform(
        wrapped, lambda b: F.concat_ws(":", a.cast("string"), b.cast("string")))))


def _request_keys(requests: DataFrame, extent: dict) -> DataFrame:
    """Each request routed to exactly one dimension, as (dimension, key) rows.

    Priority: address tag, callsign tag, circle cells, hours of the time range, altitude bands, velocity
    bands. Where every vector of a key matches, the dimension is in upper case. Requests with none of these are routed to ``('*', '*')`` and matched by a separate path.
    """
    t_lo = F.coalesce(F.col("time_from"), F.lit(extent["t_lo"]))
    t_hi = F.coalesce(F.col("time_to"), F.lit(extent["t_hi"]))
    t_lo, t_hi = F.greatest(t_lo, F.lit(extent["t_lo"])), F.least(t_hi, F.lit(extent["t_hi"]))
    hours = F.transform(F.sequence(hour_of(t_lo), F.greatest(hour_of(t_lo), hour_of(t_hi)), F.lit(HOUR_S).cast("bigint")),
                        lambda h: h.cast("string"))

    def bands(lo_col, hi_col, width, lo, hi):
        b_lo = _band(F.coalesce(F.col(lo_col), F.lit(lo)), width, lo, hi)
        b_hi = _band(F.coalesce(F.col(hi_col), F.lit(hi)), width, lo, hi)
        return F.transform(F.sequence(b_lo, F.greatest(b_lo, b_hi)), lambda b: b.cast("string"))

    def route(dim: str, keys: Column) -> Column:
        return F.struct(F.lit(dim).alias("dim"), keys.alias("keys"))

    has_circle = F.col("center_lon").isNotNull() & F.col("center_lat").isNotNull() & F.col("radius_m").isNotNull()
    routed = (
        F.when(F.col("icao24").isNotNull(), route("i", F.array(normalise_tag("icao24"))))
        .when(F.col("callsign").isNotNull(), route("c", F.array(normalise_tag("callsign"))))
        .when(has_circle, route("g", _circle_cells(F.col("center_lon"), F.col("center_lat"), F.col("radius_m"))))
        .when(F.col("time_from").isNotNull() | F.col("time_to").isNotNull(), route("t", hours))
        .when(F.col("min_geoaltitude").isNotNull() | F.col("max_geoaltitude").isNotNull(),
              route("a", bands("min_geoaltitude", "max_geoaltitude", ALTITUDE_BAND_M, *ALTITUDE_RANGE_M)))
        .when(F.col("min_velocity").isNotNull() | F.col("max_velocity").isNotNull(),
              route("v", bands("min_velocity", "max_velocity", VELOCITY_BAND_MS, *VELOCITY_RANGE_MS)))
        .otherwise(route("*", F.array(F.lit("*"))))
    )
    r = requests
    prefixed = r.select(*[F.col(c).alias(f"r_{c}") for c in r.columns], routed.alias("_route"))
    prefixed = prefixed.withColumn("r_icao24_tag", normalise_tag("r_icao24")).withColumn(
        "r_callsign_tag", normalise_tag("r_callsign")
    )
    ranges = [("time_from", "time_to"), ("min_geoaltitude", "max_geoaltitude"), ("min_velocity", "max_velocity")]
    used = [(F.col(f"r_{a}").isNotNull() | F.col(f"r_{b}").isNotNull()).cast("int") for a, b in ranges]
    single = F.col("_route.dim").isin(*RANGE_ROUTES) & (used[0] + used[1] + used[2] == F.lit(1))
    inner = single & (F.col("_at") > F.lit(0)) & (F.col("_at") < F.size("_route.keys") - F.lit(1))
    keyed = prefixed.select("*", F.posexplode("_route.keys").alias("_at", "key"))
    return keyed.withColumn("dim", F.when(inner, F.upper("_route.dim")).otherwise(F.col("_route.dim"))).drop("_route", "_at")


def _extent(kept: DataFrame) -> dict:
    """First and last time of the vectors (one small aggregate)."""
    row = kept.agg(F.min("time").alias("t_lo"), F.max("time").alias("t_hi")).first()
    return {k: row[k] or 0 for k in ("t_lo", "t_hi")}


def batch_search(states: DataFrame, requests: DataFrame) -> DataFrame:
    """Match counts and distinct aircraft per stored request against the kept vectors.

    Requests are routed to one indexed dimension each and equi-joined with the vectors' keys of that
    dimension, then the full predicate filters the candidates; each matching (vector, request) pair is
    produced once, and non-candidates are never paired. Hours and bands that lie wholly inside a request's
    only range are counted per aircraft before they are paired. Requests with no routable condition (at most
    the ones that set nothing, or only conditions that every vector meets) match all kept vectors and are
    answered by one global aggregate instead of a join.
    """
    kept = with_tags(kept_rows(states)).select(*SEARCH_COLUMNS, "icao24_tag", "callsign_tag")
    extent = _extent(kept)
    rkeys = _request_keys(requests, extent)
    routed = rkeys.where(F.col("dim") != F.lit("*"))
    # At most ten dimension names: vectors are keyed only on dimensions that requests route to.
    dims = [r["dim"] for r in routed.select("dim").distinct().collect()]
    whole = [d.upper() for d in RANGE_ROUTES if d.upper() in dims]
    vkeys = _vector_keys(kept, [d for d in dims if d not in whole])
    pairs = vkeys.join(routed.where(~F.col("dim").isin(whole)), on=["dim", "key"], how="inner").where(_request_matches())
    found = pairs.groupBy("r_request_id", "icao24").agg(F.count("*").alias("n"))
    if whole:
        per_aircraft = _vector_keys(kept, [d.lower() for d in whole]).groupBy(F.upper("dim").alias("dim"), "key", "icao24").count()
        inside = per_aircraft.join(routed.select("dim", "key", "r_request_id"), on=["dim", "key"], how="inner")
        found = found.unionByName(inside.groupBy("r_request_id", "icao24").agg(F.sum("count").alias("n")))
    counted = found.groupBy("r_request_id", "icao24").agg(F.sum("n").alias("n")).groupBy("r_request_id").agg(
        F.sum("n").alias("matches"), F.count("*").alias("aircraft")
    )
    everything = kept.agg(F.count("*").alias("m_all"), F.count_distinct("icao24").alias("a_all")).withColumn(
        "_all", F.lit(True)
    )
    unrouted = rkeys.where(F.col("dim") == F.lit("*")).select("r_request_id", F.lit(True).alias("_all")).distinct()
    # The one aggregate row is attached to each request that needs it by an equi-join on a constant key.
    unrouted_counts = unrouted.join(everything, on="_all", how="inner").select(
        "r_request_id", F.col("m_all").alias("matches"), F.col("a_all").alias("aircraft")
    )
    all_counts = counted.unionByName(unrouted_counts)
    out = requests.select(F.col("request_id").alias("r_request_id")).join(all_counts, on="r_request_id", how="left")
    return out.select(
        F.col("r_request_id").alias("request_id"),
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("aircraft", F.lit(0)).cast("bigint").alias("aircraft"),
    )

