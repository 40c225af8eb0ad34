"""Exact document deduplication against a persistent index of text digests.

The index is a Parquet table of (digest, keep_id), bucketed and sorted by digest. A batch of new documents is
reduced to one row per digest, anti-joined with the index by sort-merge, and the digests that remain are appended.
The index side of that join is neither shuffled nor read into memory, however large it has grown.

Texts are equal when they are identical after each run of white space is replaced by one space; null counts as empty.
Of the documents of a batch with a new text, the one with the smallest ``doc_id`` stays; a text that the index holds
already stays with the document that brought it. Null ids lose against others. Rows that repeat an id (or have none) and its text
share one decision; where they stay, ``without_copies`` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.row_filter import only_kept
from skyframe.sources.tables import load
from skyframe.storage import child_names, new_id, run_folder


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the text with white space normalised, as 32 bytes."""
    spaced = F.regexp_replace(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced, 256))


def open_index(spark: SparkSession, path: str) -> str:
    """The name under which this session knows the index at ``path``; a new index is created where there is none.

    A new index gets as many buckets as the session has shuffle partitions, so a batch arrives at it as it was grouped.
    An existing one keeps its number, which the folder's name holds.
    """
    made = [name for name in child_names(spark, path) if name.startswith("buckets-")]
    buckets = int(made[0].removeprefix("buckets-")) if made else int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"digest_index_{new_id()}"
    spark.sql(
        f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/buckets-{buckets}'"
    )
    return name


def deduplicate(spark: SparkSession, documents: DataFrame, index_path: str) -> DataFrame:
    """Add the texts of ``documents`` to the index and tell for every row which document stays for its text.

    Returns doc_id, keep_id, group_size (rows of this batch with the text), kept and digest. A batch that is given again after
    a failure finds its own digests in the index and gets the same result.
    """
    work = run_folder(spark, "exact_dedup")
    index = open_index(spark, index_path)
    documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_digest(documents["text"]).alias("digest")).write.parquet(f"{work}/digests")
    digests = spark.read.parquet(f"{work}/digests")
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size"))
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("first_id").alias("keep_id")).write.insertInto(index)
    # Written, so that the join below shuffles both sides and a digest with very many rows can be split.
    groups.join(spark.table(index).hint("merge"), "digest").select("digest", "keep_id", "group_size").write.parquet(f"{work}/groups")
    return digests.join(spark.read.parquet(f"{work}/groups"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def kept_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document of the table the one that stays for its text, judged against an index of its own."""
    found = deduplicate(spark, load(spark, data_dir, "documents"), f"{run_folder(spark, 'digest_index')}")
    return found.withColumn("digest", F.lower(F.hex("digest"))).withColumnRenamed("digest", "text_sha256")


def without_copies(spark: SparkSession, documents: DataFrame, index_path: str) -> DataFrame:
    """One row of ``documents`` for each text that the index didn't hold before."""
    decisions = deduplicate(spark, documents, index_path).select("doc_id", F.col("digest").alias("mark"), "kept")
    return only_kept(documents, decisions, text_digest(documents["text"]), run_folder(spark, "exact_dedup"))
