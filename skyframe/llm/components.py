"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns a, b of one type) can reach: columns node, root.

    Alternates two steps until the edges no longer change: every node tells its larger neighbours, then its smaller ones, of the
    smallest node it knows (Kiveris and others, "Connected Components in MapReduce and Beyond", 2014). The number of rows never
    grows, the number of rounds grows with the logarithm of the largest component, and each round is kept as a table in ``folder``.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = _kept(spark, edges.where("a != b").select(larger, smaller).distinct(), f"{folder}/0")
    state = _state(current)
    for i in range(1, 100):
        both = current.union(current.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Smallest nodes keep no edge to themselves, so what has no smaller neighbour after this step is a root.
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        told = large.join(least, "a")
        small = told.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(told.select("a", F.col("m").alias("b")))
        current = _kept(spark, small.where("a != b").distinct(), f"{folder}/{i}")
        if (now := _state(current)) == state:
            break
        state = now
    else:
        raise RuntimeError("The components still change after 99 rounds")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select("b", "b").distinct())


def _kept(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
