"""Gap-based sessionisation that stays parallel under heavy key skew.

A session is a run of times of one key in which no step to the next distinct time exceeds ``gap_s``.
A plain window partitioned by the key would put every row of a hot key (a shared transponder address can
hold a large share of all rows) into one task. Instead:

1. reduce to distinct (key, time) values, with map-side partial aggregation;
2. cut time into buckets of ``bucket_s`` seconds; a window partitioned by (key, bucket) finds the session
   starts inside each bucket, so no window partition holds more than ``bucket_s`` distinct times;
3. a window over the small per-(key, bucket) summaries decides whether each bucket's first time opens a
   session and carries the open session's start across bucket edges.

The result maps every distinct (key, time) to ``session_start``, the first time of its session, which
with the key identifies the session.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_starts(df: DataFrame, keys: list[str], time_col: str = "time", gap_s: int = 300,
                   bucket_s: int = 3600) -> DataFrame:
    """Distinct (keys..., time) rows of ``df`` with the ``session_start`` of the session holding each."""
    t = F.col(time_col).cast("bigint")
    times = df.select(*keys, F.col(time_col)).distinct()
    times = times.withColumn("_bucket", F.floor(t / F.lit(bucket_s)))

    w_in = Window.partitionBy(*keys, "_bucket").orderBy(time_col)
    prev = F.lag(time_col).over(w_in)
    inner_start = F.when(prev.isNotNull() & ((t - prev) > F.lit(gap_s)), F.col(time_col))
    flagged = times.withColumn("_inner", inner_start)
    flagged = flagged.withColumn(
        "_running", F.max("_inner").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    summary = flagged.groupBy(*keys, "_bucket").agg(
        F.min(time_col).alias("_bmin"), F.max(time_col).alias("_bmax"), F.max("_inner").alias("_last_inner")
    )
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    prev_max = F.lag("_bmax").over(w_b)
    summary = summary.withColumn(
        "_first_starts", prev_max.isNull() | ((F.col("_bmin").cast("bigint") - prev_max) > F.lit(gap_s))
    )
    summary = summary.withColumn(
        "_bucket_last", F.coalesce(F.col("_last_inner"), F.when(F.col("_first_starts"), F.col("_bmin")))
    )
    summary = summary.withColumn(
        "_carried",
        F.last("_bucket_last", ignorenulls=True).over(w_b.rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*keys, "_bucket", "_bmin", "_first_starts", "_carried")

    joined = flagged.join(summary, on=[*keys, "_bucket"], how="inner")
    start = F.coalesce(
        F.col("_running"), F.when(F.col("_first_starts"), F.col("_bmin")), F.col("_carried")
    )
    return joined.select(*keys, F.col(time_col), start.cast("int").alias("session_start"))


def sessions(df: DataFrame, keys: list[str], time_col: str = "time", gap_s: int = 300,
             bucket_s: int = 3600) -> DataFrame:
    """One row per session: keys, firstseen, lastseen and the number of distinct times (``points``).

    Each bucket is first reduced to the runs of times inside it; only these few rows are then joined up
    across bucket edges. Rows without a key or time belong to no session.
    """
    times = df.select(*keys, time_col).where(reduce(and_, [F.col(c).isNotNull() for c in [*keys, time_col]])).distinct()
    t = F.col(time_col).cast("bigint")
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(time_col)
    prev = F.lag(time_col).over(w_in)
    runs = times.withColumn("_bucket", F.floor(t / F.lit(bucket_s))).withColumn(
        "_start", F.when(prev.isNull() | ((t - prev) > F.lit(gap_s)), F.col(time_col))
    )
    runs = runs.withColumn("_run", F.max("_start").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = runs.groupBy(*keys, "_bucket", "_run").agg(F.max(time_col).alias("_end"), F.count("*").alias("_points"))

    w = Window.partitionBy(*keys).orderBy("_run")
    prev_end = F.lag("_end").over(w)
    opens = prev_end.isNull() | ((F.col("_run").cast("bigint") - prev_end) > F.lit(gap_s))
    joined = runs.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(w))
    return joined.groupBy(*keys, "_session").agg(
        F.min("_run").alias("firstseen"), F.max("_end").alias("lastseen"), F.sum("_points").alias("points")
    ).drop("_session")


def consecutive_pairs(df: DataFrame, keys: list[str], time_col: str = "time", values: list[str] | None = None,
                      bucket_s: int = 3600) -> DataFrame:
    """Every pair of consecutive times per key, with the values at both ends.

    ``df`` must hold one row per (keys, time). Pairs inside a bucket come from ``lag`` over a window
    partitioned by (keys, bucket); pairs across bucket edges come from a window over the per-bucket first
    and last rows, which is small. Returns keys, ``t1``, ``t2`` and ``{v}_1``, ``{v}_2`` for each value.
    """
    values = values or []
    b = F.floor(F.col(time_col).cast("bigint") / F.lit(bucket_s))
    rows = df.select(*keys, F.col(time_col), *values).withColumn("_bucket", b)
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(time_col)
    inner = rows.select(
        *keys,
        F.lag(time_col).over(w_in).alias("t1"),
        F.col(time_col).alias("t2"),
        *[F.lag(v).over(w_in).alias(f"{v}_1") for v in values],
        *[F.col(v).alias(f"{v}_2") for v in values],
    ).where(F.col("t1").isNotNull())

    point = F.struct(F.col(time_col).alias("t"), *[F.col(v) for v in values])
    edges = rows.groupBy(*keys, "_bucket").agg(F.min(point).alias("_first"), F.max(point).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    cross = edges.select(*keys, F.lag("_last").over(w_b).alias("_prev"), "_first").where(F.col("_prev").isNotNull())
    cross = cross.select(
        *keys,
        F.col("_prev.t").alias("t1"),
        F.col("_first.t").alias("t2"),
        *[F.col(f"_prev.{v}").alias(f"{v}_1") for v in values],
        *[F.col(f"_first.{v}").alias(f"{v}_2") for v in values],
    )
    return inner.unionByName(cross)
