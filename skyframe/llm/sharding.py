"""Uniform random order of documents over shards of exact sizes.

How many rows of each input partition go to each shard is drawn at once for all partitions, from the distribution that a uniform shuffle would
give: row by row of a matrix, each a multivariate hypergeometric draw from the places that are still free. Every partition then deals its
rows by a random arrangement of just these numbers, and each shard orders what it received at random. Shard sizes differ by one row at most.

A shard is ordered in blocks of about ``BLOCK_ROWS`` rows by the leading bits of a random number, so no task ever holds a whole shard. The
rows are written once before the draw, with their partition and place in it; a repeated task therefore decides as the first did.

Null texts count one byte. Repeated rows and null ids are rows like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.sources.tables import load
from skyframe.storage import run_folder

BLOCK_ROWS = 1_000_000
#: So many rows are dealt by one draw at most; numpy draws from less than 10**9 places.
DRAW_ROWS = 999_999_999


def communication_matrix(partition_sizes: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows from each partition (down) to each shard (across); columns sum to equal sizes, up to one.

    Beyond ``DRAW_ROWS`` rows, each run of that many has equal shares of its own, which add up to those of the whole.
    """
    total, done = int(partition_sizes.sum()), 0
    places = lambda rows: rows // shards + (np.arange(shards) < rows % shards)
    free = np.zeros(shards, np.int64)
    random = np.random.default_rng(seed)
    out = np.zeros((len(partition_sizes), shards), np.int64)
    for i, left in enumerate(partition_sizes.tolist()):
        while left:
            if not free.any():
                free = places(min(total, done + DRAW_ROWS)) - places(done)
            size = min(left, int(free.sum()))
            drawn = random.multivariate_hypergeometric(free, size, method="marginals")
            out[i] += drawn
            free -= drawn
            left, done = left - size, done + size
    return out


def sharded(spark: SparkSession, documents: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (from 0, without gaps) for every row of ``documents``."""
    path = f"{run_folder(spark, 'sharding')}/rows"
    text = F.coalesce("text", F.lit(""))
    place = F.monotonically_increasing_id()  # partition number above, place in it in the lower 33 bits
    documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), place.alias("place")
    ).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("part", F.shiftright("place", 33).cast("int"))
    sizes = {r["part"]: r["n"] for r in rows.groupBy("part").agg(F.count("*").alias("n")).collect()}  # one small row for each partition
    parts = np.array(sorted(sizes), np.int64)
    matrix = spark.sparkContext.broadcast(communication_matrix(np.array([sizes[p] for p in parts.tolist()], np.int64), shards, seed))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, dealt = -1, np.zeros(0, np.int32)
        for batch in batches:
            part, at = batch["part"].to_numpy(), batch["place"].to_numpy() & ((1 << 33) - 1)
            shard = np.zeros(len(part), np.int32)
            for p in np.unique(part).tolist():
                if p != current:
                    row = int(np.searchsorted(parts, p))
                    dealt = np.random.default_rng((seed, p)).permutation(np.repeat(np.arange(shards, dtype=np.int32), matrix.value[row]))
                    current = p
                shard[part == p] = dealt[at[part == p]]
            yield batch.append_column("shard", pa.array(shard))

    blocks = max(1, -(-sum(sizes.values()) // (shards * BLOCK_ROWS)))
    mixed = rows.mapInArrow(deal, "doc_id bigint, size bigint, text_crc32 bigint, place bigint, part int, shard int")
    order = F.xxhash64(F.lit(seed), "place")
    mixed = mixed.withColumn("order", order).withColumn("block", F.pmod(F.shiftright("order", 20), F.lit(blocks)))
    filled = mixed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = filled.select("shard", "block", before.alias("start"))
    rank = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order", "place")) - 1
    return mixed.withColumn("rank", rank).join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank")).cast("bigint").alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the law that holds is that shards differ by one row at most."""
    found = sharded(spark, load(spark, data_dir, "documents"))
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
