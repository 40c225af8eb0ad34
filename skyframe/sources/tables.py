"""Reading the input tables and writing the tables jobs produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.schemas import TABLE_COLUMNS

# Files written per hour partition: rows of one hour are spread over this many writer tasks, so a hot
# hour (a backfill, a replayed file) never lands in a single task.
HOUR_WRITE_SPREAD = 8


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir`` (one ``{name}.parquet`` file or folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state-vector table in its canonical column order."""
    return load(spark, data_dir, "state_vectors").select(*TABLE_COLUMNS)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "hour", mode: str = "overwrite",
                      spread_cols: list[str] | None = None) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``.

    Rows are hash-distributed on the partition value plus a spread key, so each partition is written by
    a bounded number of tasks: few files per partition, and no single task for a hot partition. With
    ``mode="overwrite"`` and dynamic partition overwrite, only the partitions present in ``df`` are
    replaced.
    """
    spread = spread_cols or [c for c in ("icao24", "time") if c in df.columns]
    if spread:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(HOUR_WRITE_SPREAD))
        df = df.repartition(partition_col, salt)
    else:
        df = df.repartition(partition_col)
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     partition_col: str = "hour", partition_type: str = "bigint") -> DataFrame:
    """Read a partitioned table back, with the partition column in its original type."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.withColumn(partition_col, F.col(partition_col).cast(partition_type))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
