"""A filter of fixed size for rows that a join would drop anyway, so that they need not be shuffled.

It holds one bit for each place that a value's hash can have. Values outside the set pass where they share a place with a member, so the join must follow. The
size doesn't depend on the number of members; with very many of them more rows pass, and results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 27
#: Bytes of a bitmap that a lookup gets to see; it copies them.
PART = 256


def bits(places: DataFrame, n: int) -> np.ndarray:
    """Which of the numbers 0 to ``n`` - 1 the only column of ``places`` holds. The driver gets a bit for each number at most."""
    number = F.col(places.columns[0]) + 1  # Spark's bitmaps begin at 1
    rows = places.select(F.bitmap_bucket_number(number).alias("bucket"), F.bitmap_bit_position(number).alias("bit"))
    out = np.zeros(n // 8, np.uint8)
    for bucket, bitmap in rows.groupBy("bucket").agg(F.bitmap_construct_agg("bit")).collect():
        start = (bucket - 1) * len(bitmap)
        out[start : start + len(bitmap)] = np.frombuffer(bitmap, np.uint8)[: len(out) - start]
    return out


def _place(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(PLACES))


def may_be_in(rows: DataFrame, value: str, members: DataFrame) -> DataFrame:
    """``rows`` whose column ``value`` is in the only column of ``members``, and few others.

    The bitmaps, 16 MB at most, are broadcast; no row leaves the JVM.
    """
    place = F.col("place") + 1
    bitmaps = (
        members.select(_place(F.col(members.columns[0])).alias("place"))
        .select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
        .select("bucket", "bitmap", F.explode(F.sequence(F.lit(0), F.lit(4096 // PART - 1))).alias("k"))
        .select((F.col("bucket") * (4096 // PART) + F.col("k")).alias("part"), F.substring("bitmap", F.col("k") * PART + 1, F.lit(PART)).alias("bits"))
    )
    own = _place(rows[value]) + 1
    bit = F.bitmap_bit_position(own)
    at = F.shiftright(bit, 3).cast("int")
    part = F.bitmap_bucket_number(own) * (4096 // PART) + F.floor(at / PART)
    byte = F.conv(F.hex(F.substring(bitmaps["bits"], at % PART + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(bitmaps), part == bitmaps["part"])
    return joined.where(F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1).select(*[rows[c] for c in rows.columns])
