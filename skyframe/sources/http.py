"""Fetching URLs on the executors: one response row per URL, written by the task that fetched it.

URLs are spread over tasks by a hash of the URL, and each task fetches its share with a small pool of
threads (the work is network-bound, not CPU-bound). A failed request is recorded, never raised, so one
slow or broken endpoint cannot fail the job: a timeout or connection error gives a null status code, an
HTTP error gives its code and whatever body the server sent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _fetch_one(url: str, timeout: float, retries: int) -> tuple:
    import socket
    import urllib.error
    import urllib.request

    last_error = None
    for _ in range(retries + 1):
        fetched_at = dt.datetime.now(dt.timezone.utc)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                raw = resp.read()
                code = getattr(resp, "status", None) or 200
            return url, fetched_at, int(code), raw.decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            raw = err.read() if err.fp is not None else b""
            return url, fetched_at, int(err.code), raw.decode("utf-8", errors="replace"), None
        except (urllib.error.URLError, socket.timeout, TimeoutError, ConnectionError, OSError) as err:
            last_error = f"{type(err).__name__}: {err}"
    return url, fetched_at, None, None, last_error


def _fetcher(timeout: float, retries: int, threads: int):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                urls = [u for u in batch["url"].tolist() if u is not None]
                rows = list(pool.map(lambda u: _fetch_one(u, timeout, retries), urls))
                out = pd.DataFrame(rows, columns=RESPONSE_SCHEMA.names)
                out["status_code"] = out["status_code"].astype("Int32")
                out["fetched_at"] = pd.to_datetime(out["fetched_at"], utc=True)
                yield out

    return fetch


def fetch_urls(urls: DataFrame, url_col: str = "url", partitions: int | None = None, timeout: float = 10.0,
               retries: int = 2, threads: int = 8) -> DataFrame:
    """Fetch each distinct URL of ``urls[url_col]``; returns url, fetched_at, status_code, body, error."""
    distinct = urls.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    n = partitions or urls.sparkSession.sparkContext.defaultParallelism
    spread = distinct.repartition(n, F.xxhash64("url"))
    return spread.mapInPandas(_fetcher(timeout, retries, threads), RESPONSE_SCHEMA)
