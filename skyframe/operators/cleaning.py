"""Row-level cleaning and filtering of state vectors.

Every operator here is a narrow transformation (filter or projection), so it runs inside one
whole-stage-codegen span with no shuffle. The only exception is :func:`drop_positionless_aircraft`, which
needs a semi-join against the set of aircraft that reported a latitude.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyframe.functions.time import day_of, hour_of
from skyframe.schemas import NAN_CHECKED_FIELDS, REQUIRED_FIELDS, TABLE_COLUMNS

KEPT, MISSING, NAN = "kept", "missing", "nan"


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def missing_any(cols: list[str] = REQUIRED_FIELDS) -> Column:
    """True when any of ``cols`` is null. NaN counts as a value here."""
    return _any([F.col(c).isNull() for c in cols])


def nan_any(cols: list[str] = NAN_CHECKED_FIELDS) -> Column:
    """True when a double of ``cols`` is NaN or the callsign is exactly the text 'NaN'.

    Null is not NaN (``isnan(NULL)`` is false); case and padding count, so 'NaN     ' is a value.
    """
    conds = []
    for c in cols:
        if c == "callsign":
            conds.append(F.coalesce(F.col(c) == F.lit("NaN"), F.lit(False)))
        else:
            conds.append(F.isnan(F.col(c)))
    return _any(conds)


def is_kept() -> Column:
    """The cleaning rule as one predicate: all required fields present and none NaN."""
    return ~missing_any() & ~nan_any()


def status() -> Column:
    """'missing', else 'nan', else 'kept'; a row with both problems is 'missing'."""
    return F.when(missing_any(), F.lit(MISSING)).when(nan_any(), F.lit(NAN)).otherwise(F.lit(KEPT))


def geo_text(lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
    """Point text 'lon,lat', longitude first. Spark's double-to-text form parses back exactly."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    return F.concat(lo.cast("string"), F.lit(","), la.cast("string"))


def require_fields(df: DataFrame, cols: list[str] = REQUIRED_FIELDS) -> DataFrame:
    """Keep rows carrying every field of ``cols``; the null tests push down into the Parquet scan."""
    return df.where(~missing_any(cols))


def reject_nan(df: DataFrame, cols: list[str] = NAN_CHECKED_FIELDS) -> DataFrame:
    """Drop rows whose position, altitude, speed or callsign is the not-a-number marker."""
    return df.where(~nan_any(cols))


def kept_rows(df: DataFrame) -> DataFrame:
    """Rows that pass cleaning, duplicates kept."""
    return df.where(is_kept())


def label_states(df: DataFrame) -> DataFrame:
    """Every row with ``status`` and, for kept rows, ``geo``; input columns unchanged."""
    labelled = df.withColumn("status", status())
    return labelled.withColumn(
        "geo", F.when(F.col("status") == F.lit(KEPT), geo_text()).otherwise(F.lit(None).cast("string"))
    )


def clean_states(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into kept rows with ``geo`` and rejected rows with their ``status``."""
    labelled = label_states(df)
    kept = labelled.where(F.col("status") == F.lit(KEPT)).drop("status")
    rejected = labelled.where(F.col("status") != F.lit(KEPT)).drop("geo")
    return kept, rejected


def with_geo(df: DataFrame) -> DataFrame:
    """Kept rows with their geo point text."""
    return kept_rows(df).withColumn("geo", geo_text())


def filter_time_range(df: DataFrame, before_hour: int, after_hour: int, before_time: int, after_time: int) -> DataFrame:
    """Half-open ranges on the arrival hour and on the vector's own time; ``before_*`` are lower bounds.

    The ``hour`` terms prune hour partitions of a partitioned table; both pairs push down to the scan.
    """
    return df.where(
        (F.col("hour") >= F.lit(before_hour)) & (F.col("hour") < F.lit(after_hour))
        & (F.col("time") >= F.lit(before_time)) & (F.col("time") < F.lit(after_time))
    )


def filter_fresh(df: DataFrame, max_age: float = 15.0) -> DataFrame:
    """Rows whose last signal is at most ``max_age`` seconds older than the vector (null and NaN drop)."""
    age = F.col("time").cast("double") - F.col("lastcontact")
    return df.where(F.col("lastcontact").isNotNull() & ~F.isnan(F.col("lastcontact")) & (age <= F.lit(float(max_age))))


def position_age(df: DataFrame, max_age: float) -> DataFrame:
    """Rows whose position is at most ``max_age`` seconds old, with that age as ``position_age``."""
    age = F.col("time").cast("double") - F.col("lastposupdate")
    return (
        df.where(F.col("lastposupdate").isNotNull() & ~F.isnan(F.col("lastposupdate")))
        .select("icao24", "callsign", "time", "hour", "lat", "lon", "lastposupdate", age.alias("position_age"))
        .where(F.col("position_age") <= F.lit(float(max_age)))
    )


def drop_positionless_aircraft(df: DataFrame) -> DataFrame:
    """Remove every row of aircraft that never reported a latitude (NaN counts as reported).

    The set of aircraft with a latitude is pre-aggregated before the semi-join; adaptive execution
    broadcasts it when its measured size allows and splits skewed address partitions otherwise.
    """
    with_lat = df.where(F.col("lat").isNotNull()).select("icao24").distinct()
    return df.join(with_lat, on="icao24", how="left_semi").select(*df.columns)


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows without an aircraft address."""
    return df.dropna(subset=["icao24"])


def time_buckets(df: DataFrame) -> DataFrame:
    """The hour and day of each vector's own time, as epoch seconds and as a UTC timestamp."""
    return df.select(
        "icao24",
        "time",
        "hour",
        hour_of("time").alias("time_hour"),
        day_of("time").alias("time_day"),
        F.timestamp_seconds(hour_of("time")).alias("hour_start"),
    )


def _fits_decimal(c: Column, precision: int, scale: int) -> Column:
    """``c`` as decimal(precision, scale), null for null, NaN, infinities and values too large."""
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.when(finite, c.try_cast(f"decimal({precision},{scale})"))


def typed_state_table(df: DataFrame) -> DataFrame:
    """The narrower typed projection: values the target types cannot hold become null."""
    squawk = F.when(F.col("squawk").rlike(r"^[0-9]+\z"), F.col("squawk").try_cast("int"))
    return df.select(
        F.col("time").cast("bigint").alias("et"),
        F.when(F.length("icao24") <= 20, F.col("icao24")).alias("icao24"),
        "lat",
        "lon",
        "velocity",
        "heading",
        "vertrate",
        F.when(F.length("callsign") <= 10, F.col("callsign")).alias("callsign"),
        "onground",
        "alert",
        "spi",
        squawk.alias("squawk"),
        _fits_decimal(F.col("baroaltitude"), 7, 2).alias("baroaltitude"),
        _fits_decimal(F.col("geoaltitude"), 7, 2).alias("geoaltitude"),
        _fits_decimal(F.col("lastposupdate"), 13, 3).alias("lastposupdate"),
        _fits_decimal(F.col("lastcontact"), 13, 3).alias("lastcontact"),
    )


def state_table(df: DataFrame) -> DataFrame:
    """The 17 table columns in their canonical order."""
    return df.select(*TABLE_COLUMNS)
