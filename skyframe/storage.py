"""Where jobs put the tables, checkpoints and staged files they produce.

On a cluster every job output must live on storage all executors share. The session setting
``spark.checkpoint.dir`` names that folder; jobs create a fresh sub-folder per run below it, so reruns
and concurrent runs never collide, and they never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when the session names none."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder on shared storage before running jobs that write"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def to_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python-side file I/O can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def new_id() -> str:
    """A short unique name for a new file or table version."""
    return uuid.uuid4().hex[:12]


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` belongs to."""
    return _hadoop_path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, on whatever storage it names."""
    return file_system(spark, path).exists(_hadoop_path(spark, path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it does not exist."""
    if not exists(spark, path):
        return []
    return sorted(s.getPath().getName() for s in file_system(spark, path).listStatus(_hadoop_path(spark, path)))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a new file of known, small size."""
    stream = file_system(spark, path).create(_hadoop_path(spark, path), False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """The content of a file of known, small size."""
    stream = file_system(spark, path).open(_hadoop_path(spark, path))
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file that appears complete or not at all; fails if there is one already."""
    part = f"{path}.{new_id()}.part"
    write_bytes(spark, part, data)
    if exists(spark, path) or not file_system(spark, path).rename(_hadoop_path(spark, part), _hadoop_path(spark, path)):
        file_system(spark, part).delete(_hadoop_path(spark, part), False)
        raise FileExistsError(f"{path} was written by another job")
