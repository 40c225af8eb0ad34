"""Epoch-second time buckets; independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_S = 3600
DAY_S = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c: Column | str, unit_s: int) -> Column:
    """Start of the bucket of ``unit_s`` seconds holding the epoch second ``c``, as bigint."""
    t = _col(c).cast("bigint")
    return t - F.pmod(t, F.lit(unit_s).cast("bigint"))


def hour_of(c: Column | str = "time") -> Column:
    return floor_to(c, HOUR_S)


def day_of(c: Column | str = "time") -> Column:
    return floor_to(c, DAY_S)


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an epoch second, computed without the session time zone."""
    return F.date_from_unix_date(F.floor(_col(c).cast("bigint") / F.lit(DAY_S)).cast("int"))


def utc_hour_text(c: Column | str) -> tuple[Column, Column]:
    """UTC 'YYYY-MM-DD' and two-digit hour texts of an epoch second."""
    t = _col(c).cast("bigint")
    date_text = F.date_format(utc_date(t), "yyyy-MM-dd")
    hh = F.lpad(F.floor(F.pmod(t, F.lit(DAY_S)) / F.lit(HOUR_S)).cast("string"), 2, "0")
    return date_text, hh


def epoch_of_file_hour(name: Column | str) -> Column:
    """Epoch second of the 'YYYY-MM-DD-HH' stamp inside an hourly file name, or null."""
    m = F.regexp_extract(_col(name), r"(\d{4}-\d{2}-\d{2})-(\d{2})", 1)
    hh = F.regexp_extract(_col(name), r"(\d{4}-\d{2}-\d{2})-(\d{2})", 2)
    days = F.unix_date(F.try_to_date(F.nullif(m, F.lit("")), "yyyy-MM-dd"))
    return days.cast("bigint") * F.lit(DAY_S) + F.nullif(hh, F.lit("")).try_cast("bigint") * F.lit(HOUR_S)
