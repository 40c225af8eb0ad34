"""A flight table kept current batch by batch, exact under late vectors and replayed batches.

Stored state is two day-partitioned tables under one root: the distinct (icao24, callsign, time) points
seen so far (partitioned by the day of ``time``), and the flights built from them (partitioned by the day
of ``firstseen``). A batch

1. finds, per aircraft and callsign it touches, the stored flights overlapping its time span widened by
   the gap; only those flights can change, because stored flights are more than the gap apart;
2. rebuilds them from their points plus the batch's new points with the skew-safe sessioniser, so a
   late vector may extend a flight or join two stored flights into one;
3. replaces only the days that hold changed flights, all in one commit, and appends the new points not
   stored yet;
4. records the batch id in the ``_batches`` table.

Points are a set and the rebuilt flights follow from them, so the result does not depend on how vectors
are batched. A batch whose id is recorded is skipped; a batch that failed part-way is simply run again:
its flight partitions are recomputed from what is stored and the batch, and points already appended are
not appended again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.functions.time import DAY_S
from skyframe.operators import cleaning, sessions
from skyframe.sinks.versioned_table import VersionedTable

KEYS = ["icao24", "callsign"]
GAP_S = 300
FLIGHT_COLUMNS = ["icao24", "callsign", "firstseen", "lastseen", "points"]
_POINTS = T.StructType(
    [T.StructField("icao24", T.StringType()), T.StructField("callsign", T.StringType()),
     T.StructField("time", T.IntegerType()), T.StructField("day", T.LongType())]
)
_FLIGHTS = T.StructType(
    [T.StructField("icao24", T.StringType()), T.StructField("callsign", T.StringType()),
     T.StructField("firstseen", T.IntegerType()), T.StructField("lastseen", T.IntegerType()),
     T.StructField("points", T.LongType()), T.StructField("day", T.LongType())]
)


def _day(c: str):
    return F.floor(F.col(c).cast("bigint") / F.lit(DAY_S)).cast("bigint")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def merged_batches(spark: SparkSession, root: str) -> set[str]:
    """Ids of the batches already merged (one small row per batch)."""
    rows = _read(spark, f"{root}/_batches", T.StructType([T.StructField("batch_id", T.StringType())])).collect()
    return {r["batch_id"] for r in rows}


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> bool:
    """Merge the kept vectors of ``batch`` into the flight table at ``root``; False if already merged."""
    if batch_id in merged_batches(spark, root):
        return False
    points_path, flights = f"{root}/points", VersionedTable(spark, f"{root}/flights", "day")
    old_points = _read(spark, points_path, _POINTS)
    old_flights = flights.read(_FLIGHTS)

    # What is used more than once is kept on the executors for this batch (lost blocks are recomputed).
    new_points = cleaning.kept_rows(batch).select(*KEYS, "time").distinct().persist()
    span = new_points.groupBy(*KEYS).agg(F.min("time").alias("_lo"), F.max("time").alias("_hi"))
    affected = old_flights.join(span, KEYS, "inner").where(
        (F.col("lastseen") >= F.col("_lo") - F.lit(GAP_S)) & (F.col("firstseen") <= F.col("_hi") + F.lit(GAP_S))
    ).select(*KEYS, "firstseen", "lastseen", "day").persist()
    ranges = span.join(
        affected.groupBy(*KEYS).agg(F.min("firstseen").alias("_f"), F.max("lastseen").alias("_l")), KEYS, "left"
    ).select(*KEYS, F.least("_lo", "_f").alias("_lo"), F.greatest("_hi", "_l").alias("_hi"))

    # Times the batch can change, one small aggregate: they bound the stored points that must be read.
    bounds = ranges.agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
    if bounds["lo"] is None:
        _record(spark, root, batch_id)
        return True
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    nearby = old_points.where(F.col("day").between(lo // DAY_S, hi // DAY_S) & F.col("time").between(lo, hi))
    involved = nearby.join(ranges, KEYS, "inner").where(F.col("time").between(F.col("_lo"), F.col("_hi")))
    points = involved.select(*KEYS, "time", F.lit(True).alias("_stored")).unionByName(
        new_points.withColumn("_stored", F.lit(False))
    ).groupBy(*KEYS, "time").agg(F.max("_stored").alias("_stored")).persist()
    rebuilt = sessions.sessions(points, KEYS, gap_s=GAP_S)
    rebuilt = rebuilt.select(*FLIGHT_COLUMNS, _day("firstseen").alias("day")).persist()

    # Flights: in every day holding an affected or rebuilt flight, keep the unaffected flights and add the
    # rebuilt ones.
    days = [r["day"] for r in affected.select("day").unionByName(rebuilt.select("day")).distinct().collect()]
    kept_flights = flights.read(_FLIGHTS, days).join(
        affected.select(*KEYS, "firstseen"), [*KEYS, "firstseen"], "left_anti"
    )
    flights.replace(kept_flights.unionByName(rebuilt), days)
    # Points are only ever added: the batch's points that are not stored yet are appended.
    points_out = points.where(~F.col("_stored")).withColumn("day", _day("time"))
    points_out.select(*_POINTS.names).repartition("day", *KEYS).write.mode("append").partitionBy("day").parquet(
        points_path
    )
    for kept in (rebuilt, points, affected, new_points):
        kept.unpersist()
    _record(spark, root, batch_id)
    return True


def _record(spark: SparkSession, root: str, batch_id: str) -> None:
    spark.createDataFrame([(batch_id,)], "batch_id string").coalesce(1).write.mode("append").parquet(
        f"{root}/_batches"
    )


def read_flights(spark: SparkSession, root: str) -> DataFrame:
    """The current flight table: one row per flight with its first and last time and distinct points."""
    return VersionedTable(spark, f"{root}/flights", "day").read(_FLIGHTS).drop("day")
