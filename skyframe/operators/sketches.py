"""Approximate aggregates with stated error bounds, for traffic reports over very large tables.

* Distinct aircraft per hour: HyperLogLog++ (``approx_count_distinct``), a fixed-size sketch per group
  merged across tasks; repeated rows cannot change it.
* Altitude quantiles per hour: ``percentile_approx``, a mergeable quantile summary whose rank error is
  at most ``n / accuracy``.
* Heavy-hitter callsigns: ``approx_top_k``, a frequent-items sketch of fixed size per task, merged across
  tasks. With ``m`` tracked items a count is over by at most ``3.5 N / m`` and never under.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.text import normalise_callsign
from skyframe.functions.time import hour_of


def distinct_aircraft_per_hour(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses per event-time hour; ``rsd`` is the sketch's relative standard error."""
    return df.groupBy(hour_of("time").alias("time_hour")).agg(
        F.approx_count_distinct("icao24", rsd).cast("bigint").alias("aircraft_est")
    )


def altitude_quantiles_per_hour(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact row count and p50/p90/p99 GNSS altitude per hour, each within ``n / accuracy`` ranks."""
    q = F.percentile_approx("geoaltitude", [0.5, 0.9, 0.99], accuracy)
    return df.groupBy(hour_of("time").alias("time_hour")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "time_hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_callsigns(df: DataFrame, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Callsigns with at least ``phi`` of all rows, with counts over by at most ``epsilon`` of the rows.

    Every callsign at or above ``phi * N`` is listed; none below ``(phi - epsilon) * N`` is. Callsigns are
    normalised (outer spaces trimmed, upper case) before counting.
    """
    most, tracked = math.ceil(1.0 / (phi - epsilon)), math.ceil(3.5 / epsilon)
    values = df.select(F.coalesce(normalise_callsign("callsign"), F.lit("")).alias("value"))
    top = values.agg(F.expr(f"approx_top_k(value, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    return top.select("n", F.inline("top")).where(F.col("count") >= F.lit(phi) * F.col("n")).select(
        F.col("item").alias("callsign"), F.col("count").cast("bigint").alias("count_est")
    )
