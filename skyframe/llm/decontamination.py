"""Benchmark decontamination: find word windows of test items in training documents and remove what they touch.

Texts are compared as words: A-Z count as a-z, and a word is a run of ASCII letters, digits and characters beyond ASCII.
An item's windows are all its runs of ten consecutive words; an item of fewer words is one window. The windows form a hash
table that is broadcast. One pass over the documents hashes the window that begins at each word, looks it up, and compares the
words themselves on a match. If the items have more windows than ``WINDOWS_AT_ONCE``, the table goes out in parts of that size, each
with a pass of its own.

Null and blank texts have no words and are clean. Items without words, or without text, have no window. Items without an id mark words
but aren't counted. Rows that repeat a ``doc_id`` and its text each get the same result.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.sources.tables import load
from skyframe.storage import run_folder

WINDOW_WORDS = 10
WINDOWS_AT_ONCE = 1_000_000

# ASCII letters and digits, and all characters beyond ASCII; the complement.
WORD = r"[\p{Alnum}[^\p{ASCII}]]+"
NO_WORD = r"[\p{ASCII}&&\P{Alnum}]"


def words(text: Column | str) -> Column:
    """The words of a text in order, A-Z as a-z; none for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window once: a hash of its words, the words, how many they are, and the ids of the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words("text").alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(WINDOW_WORDS))
    starts = F.sequence(F.lit(1), F.size("w") - length + 1)
    return (
        items.withColumn("length", length)
        .select("item", "length", F.explode(F.transform(starts, lambda i: F.slice("w", i, F.col("length")))).alias("window"))
        .groupBy("window", "length")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("hashes", F.transform("window", lambda w: F.xxhash64(w)))
        .withColumn("window_hash", F.xxhash64(*[F.get("hashes", F.lit(k)) for k in range(WINDOW_WORDS)]))  # nulls don't count
        .drop("hashes")
    )


def _window_hashes(length: int) -> Column:
    """For each word the hash of the window of ``length`` words that begins there, null where the text is too short."""
    window = lambda i: [F.get("hashes", i + k) for k in range(length)]
    return F.transform("hashes", lambda _, i: F.when(i + length <= F.size("hashes"), F.xxhash64(*window(i))))


def _matches(documents: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for each document, without a window, and one for each place where one of ``windows`` begins."""
    hashed = documents.withColumn("hashes", F.transform("w", lambda w: F.xxhash64(w)))
    # Element 0 stands for the document itself; behind it lie the hashes for each length in turn.
    places = F.concat(F.array(F.lit(None).cast("bigint")), *[_window_hashes(n) for n in lengths])
    # The outer form: the other one adds a filter on the array's size, for which the optimizer computes all hashes once more.
    begins = hashed.select("doc_id", "text_hash", "w", places.alias("places")).select("doc_id", "text_hash", "w", F.posexplode_outer("places").alias("k", "place"))
    start = (F.col("k") - 1) % F.greatest(F.size("w"), F.lit(1))
    equal = (F.col("place") == F.col("window_hash")) & (F.slice("w", F.col("at") + 1, F.col("length")) == F.col("window"))
    found = begins.withColumn("at", F.when(F.col("k") > 0, start).otherwise(0)).join(F.broadcast(windows), equal, "left")
    return found.where("k = 0 OR window_hash IS NOT NULL").select("doc_id", "text_hash", F.size("w").alias("n_words"), "at", "length", "items")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``documents`` its doc_id, text_hash, n_words, spans of words [start, end) that windows touch, n_hit and items."""
    spark = documents.sparkSession
    path = f"{run_folder(spark, 'decontamination')}/windows"
    benchmark_windows(benchmark).write.parquet(path)
    windows = spark.read.parquet(path)
    by_length = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}  # ten rows at most
    lengths = sorted(by_length) or [WINDOW_WORDS]
    parts = max(1, -(-sum(by_length.values()) // WINDOWS_AT_ONCE))
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words("text").alias("w"))
    found = functools.reduce(
        DataFrame.union,
        [_matches(texts, windows.where(F.pmod("window_hash", F.lit(parts)) == part), lengths) for part in range(parts)],
    )
    span = F.when(F.col("length").isNotNull(), F.struct(F.col("at").alias("start"), (F.col("at") + F.col("length")).alias("end")))
    by_document = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        (F.count_if(F.col("length").isNull()) / parts).cast("int").alias("rows"),
    )
    begin = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach"))
    add = lambda sofar, s: F.struct(
        (sofar["hit"] + F.greatest(s["end"] - F.greatest(s["start"], sofar["reach"]), F.lit(0))).alias("hit"),
        F.greatest(s["end"], sofar["reach"]).alias("reach"),
    )
    return by_document.select(
        "doc_id", "text_hash", "n_words", "spans", F.aggregate("spans", begin, add)["hit"].alias("n_hit"), "items",
        F.explode(F.sequence(F.lit(1), "rows")).alias("row"),
    ).drop("row")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how many of its words lie in windows of benchmark items, and of which items."""
    found = contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.col("n_hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _found_in(documents: DataFrame, found: DataFrame) -> tuple[DataFrame, Column]:
    """``found`` under names of its own, once for each text, and the condition that joins it with ``documents``."""
    found = found.where("n_hit > 0").select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), F.col("spans").alias("found_spans"))
    found = found.dropDuplicates(["found_id", "found_hash"])
    return found, documents["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(documents["text"]) == found["found_hash"])


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` less those that hold a window of a benchmark item."""
    found, same = _found_in(documents, contamination(documents, benchmark))
    return documents.join(found, same, "left_anti")


def without_spans(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with the words that lie in benchmark windows cut from ``text``, each with what follows it up to the next word."""
    found, same = _found_in(documents, contamination(documents, benchmark))
    pieces = F.regexp_extract_all(documents["text"], F.lit(f"{WORD}{NO_WORD}*"), F.lit(0))
    before = F.regexp_extract(documents["text"], f"^{NO_WORD}*", 0)
    touched = lambda i: F.exists(found["found_spans"], lambda s: (s["start"] <= i) & (i < s["end"]))
    rest = F.concat(before, F.array_join(F.filter(pieces, lambda _, i: ~touched(i)), ""))
    text = F.when(found["found_id"].isNotNull() | found["found_hash"].isNotNull(), rest).otherwise(documents["text"])
    return documents.join(found, same, "left").select(*[text.alias(c) if c == "text" else documents[c] for c in documents.columns])
