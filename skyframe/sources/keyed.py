"""Key-value targets for keyed records.

The default target is a Parquet table of ``key, fields`` on shared storage: a file-backed key-value
store that Spark scans with prefix pushdown. For a networked store, :func:`write_to_client` sends each
partition's records in batches through a client the caller provides; nothing is collected on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyframe.storage import exists

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType(), True), True),
    ]
)


class KeyValueClient(Protocol):
    """What :func:`write_to_client` needs from a key-value client."""

    def write_hashes(self, items: list[tuple[str, dict[str, str]]]) -> None: ...

    def close(self) -> None: ...


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a file-backed target; an absent target reads as empty."""
    if not exists(spark, path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def write_records(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write records to a file-backed target."""
    records.select("key", "fields").write.mode(mode).parquet(path)


def target_is_empty(spark: SparkSession, path: str) -> bool:
    """True when the target holds no record (a missing target is empty). Reads at most one row."""
    return read_records(spark, path).isEmpty()


def write_to_client(records: DataFrame, client_factory: Callable[[], KeyValueClient], batch_size: int = 500) -> None:
    """Send every record through ``client_factory()`` clients, one client per partition, in batches."""

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: list[tuple[str, dict[str, str]]] = []
            for r in rows:
                batch.append((r["key"], dict(r["fields"] or {})))
                if len(batch) >= batch_size:
                    client.write_hashes(batch)
                    batch = []
            if batch:
                client.write_hashes(batch)
        finally:
            client.close()

    records.select("key", "fields").foreachPartition(send)
