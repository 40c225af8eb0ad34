"""Carrying out archive steps on the executors: download, unpack and publish, one status row per file.

Each function takes a plan DataFrame (from ``skyframe.operators.staging``), spreads its rows over tasks
by a hash of the target, and performs the step per row inside ``mapInPandas``. Every step is safe to
repeat: files appear under their name only when complete, a complete target is never fetched again,
unpacking skips archives already unpacked, and publishing never replaces an existing object. Archives are
unpacked on a mounted file system; downloads and publishing reach every store of
``skyframe.sources.file_store``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.sources import file_store
from skyframe.storage import new_id, to_local_path

STATUS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]
)
_CHUNK = 1 << 20


def _spread(plan: DataFrame, key: str, partitions: int | None) -> DataFrame:
    n = partitions or plan.sparkSession.sparkContext.defaultParallelism
    return plan.repartition(n, F.xxhash64(key))


def _download(url: str, target: str, length: int | None, timeout: float) -> tuple:
    try:
        present = file_store.size(target)
        if present is not None and length in (None, present):
            return url, target, "present", present
        with file_store.open_file(url, timeout) as source:
            written = file_store.write_file(target, file_store.chunks(source), length, replace=True)
        return url, target, "downloaded", written
    except OSError as err:
        return url, target, f"failed: {type(err).__name__}: {err}", None


def download_all(plan: DataFrame, timeout: float = 60.0, partitions: int | None = None) -> DataFrame:
    """Download each ``url`` of the plan to its ``target`` (columns url, target, length)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [_download(u, t, None if pd.isna(n) else int(n), timeout)
                    for u, t, n in zip(b["url"], b["target"], b["length"])]
            yield pd.DataFrame(rows, columns=STATUS.names).astype({"bytes": "Int64"})

    return _spread(plan.select("url", "target", "length"), "target", partitions).mapInPandas(run, STATUS)


def _safe_member(member, root: str) -> bool:
    name = member.name
    if not member.isfile() or os.path.isabs(name) or name.startswith(("/", "\\")):
        return False
    full = os.path.realpath(os.path.join(root, name))
    return full.startswith(os.path.realpath(root) + os.sep) and ".." not in name.replace("\\", "/").split("/")


def _unpack(archive: str, target: str) -> tuple:
    import tarfile

    archive, target = to_local_path(archive), to_local_path(target)
    if os.path.exists(target):
        return archive, target, "present", os.path.getsize(target)
    root = os.path.dirname(archive)
    try:
        extracted, rejected = 0, 0
        with tarfile.open(archive) as tar:
            for member in tar.getmembers():
                if not _safe_member(member, root):
                    rejected += 1
                    continue
                dest = os.path.join(root, member.name)
                os.makedirs(os.path.dirname(dest), exist_ok=True)
                part = f"{dest}.{new_id()}.part"
                with tar.extractfile(member) as src, open(part, "wb") as out:
                    while chunk := src.read(_CHUNK):
                        out.write(chunk)
                os.replace(part, dest)
                extracted += 1
        if not os.path.exists(target):
            return archive, target, f"member missing ({extracted} extracted, {rejected} rejected)", None
        status = "unpacked" if rejected == 0 else f"unpacked, {rejected} unsafe members rejected"
        return archive, target, status, os.path.getsize(target)
    except (OSError, tarfile.TarError) as err:
        return archive, target, f"failed: {type(err).__name__}: {err}", None


def unpack_all(plan: DataFrame, partitions: int | None = None) -> DataFrame:
    """Unpack each ``archive`` beside itself unless its ``target`` member already exists."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [_unpack(a, t) for a, t in zip(b["archive"], b["target"])]
            yield pd.DataFrame(rows, columns=STATUS.names).astype({"bytes": "Int64"})

    return _spread(plan.select("archive", "target"), "target", partitions).mapInPandas(run, STATUS)


def _publish(local_path: str, bucket_path: str) -> tuple:
    try:
        with file_store.open_file(local_path) as source:
            written = file_store.write_file(bucket_path, file_store.chunks(source))
        return local_path, bucket_path, "exists" if written is None else "published", file_store.size(bucket_path)
    except OSError as err:
        return local_path, bucket_path, f"failed: {type(err).__name__}: {err}", None


def publish_all(plan: DataFrame, partitions: int | None = None) -> DataFrame:
    """Copy each ``local_path`` to its ``bucket_path``; an existing object is never replaced."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [_publish(s, d) for s, d in zip(b["local_path"], b["bucket_path"])]
            yield pd.DataFrame(rows, columns=STATUS.names).astype({"bytes": "Int64"})

    return _spread(plan.select("local_path", "bucket_path"), "bucket_path", partitions).mapInPandas(run, STATUS)
