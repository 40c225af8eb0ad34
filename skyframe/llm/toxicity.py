"""Toxicity severity of documents by a cumulative-link ordinal regression over sparse text features.

A document's features are its words and the stems of its words, hashed to a fixed range. One weight per
feature is shared by all severity thresholds: with score ``x``, the chance that the severity exceeds grade
``k`` is ``sigmoid(x - cut[k])``, and the expected severity is the sum of these chances.

Labels say only whether a document is toxic. The grades of toxic training documents follow from how often
they use evidence features, those that are much more frequent in toxic than in clean documents: grade 1
for the third of toxic documents with the least evidence, 3 for the third with the most. Clean ones have grade 0.

Null and empty texts have no features and get the severity of the cuts alone, which is near zero. Repeated
rows get equal results. Without any labelled toxic document the model gives every text severity zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.word_hashes import ALPHANUMERIC, by_pieces, hashed_words
from skyframe.sources.tables import load
from skyframe.storage import run_folder

FEATURE_BITS = 18
STEM_BYTES = 4
GRADES = 3


@dataclass(frozen=True)
class SeverityModel:
    """``weights`` by feature and the ascending ``cuts`` between grades."""

    weights: np.ndarray
    cuts: np.ndarray

    def exceedance(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chances that the severity exceeds 0, 1, ..."""
        return 1 / (1 + np.exp(np.clip(self.cuts[None, :] - scores[:, None], -60, 60)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, one per word and one per stem, with the bounds of each text."""
    words, bounds = hashed_words(texts, ALPHANUMERIC)
    stems, _ = hashed_words(texts, ALPHANUMERIC, STEM_BYTES)
    both = np.empty(2 * len(words), np.int32)
    both[::2] = (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    both[1::2] = (stems >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) + (1 << FEATURE_BITS)
    return both, 2 * bounds


def _damped(counts: np.ndarray) -> np.ndarray:
    return np.log1p(counts).astype(np.float32)


def labelled_features(documents: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """Distinct features and their counts for at most ``sample`` labelled documents, the ones first by hash of id."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(sample)
    )

    def counted(texts: pa.Array) -> pa.Array:
        numbers, bounds = text_features(texts)
        parts = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
        ends = pa.array(np.cumsum([0, *(len(f) for f, _ in parts)]), pa.int32())
        flat = [np.concatenate([p[k] for p in parts] or [np.zeros(0)]).astype(np.int32) for k in (0, 1)]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(x)) for x in flat], ["features", "counts"])

    @F.arrow_udf("struct<features: array<int>, counts: array<int>>")
    def sparse(texts: pa.Array) -> pa.Array:
        return by_pieces(counted, texts)

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))  # at most ``sample`` narrow rows
    return rows.select("label", sparse("text").alias("x")).select("label", "x.features", "x.counts")


def fit(
    spark: SparkSession, documents: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 1_024, steps: int = 300
) -> SeverityModel:
    """Fit on at most ``sample`` labelled documents with the ``features`` that separate toxic from clean ones best.

    Both numbers bound what reaches the driver: counts of the chosen features in the sampled documents.
    """
    path = f"{run_folder(spark, 'toxicity')}/features"
    labelled_features(documents, labels, sample).write.parquet(path)
    rows = spark.read.parquet(path)
    totals = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    width = 2 << FEATURE_BITS
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic:
        return SeverityModel(np.zeros(width, np.float32), np.full(GRADES, 60.0))
    toxic_share = F.col("toxic") / F.lit(n_toxic)
    clean_share = F.col("clean") / F.lit(max(n_clean, 1))
    best = (
        rows.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
        .select("feature", toxic_share.alias("toxic"), clean_share.alias("clean"), (toxic_share + clean_share).alias("seen"))
        .orderBy(F.desc(F.pow(F.col("toxic") - F.col("clean"), F.lit(2)) / F.col("seen")), "feature")
        .limit(features)
        .toPandas()
    )
    best["column"] = best["feature"].rank().astype("int32") - 1
    cells = (
        rows.withColumn("row", F.monotonically_increasing_id())
        .select("label", "row", F.explode(F.arrays_zip("features", "counts")).alias("x"))
        .join(F.broadcast(spark.createDataFrame(best[["feature", "column"]])), F.col("x.features") == F.col("feature"))
        .select("row", "label", "column", "x.counts")
        .toArrow()
    )
    _, first, row = np.unique(cells["row"].to_numpy(), return_index=True, return_inverse=True)
    labels_, column, counts = cells["label"].to_numpy()[first], cells["column"].to_numpy(), cells["counts"].to_numpy()
    best = best.sort_values("feature")
    evidence = ((best["toxic"] > 0.002) & (best["toxic"] > 20 * best["clean"])).to_numpy()
    used = np.bincount(row, counts * evidence[column], len(labels_))
    limits = np.quantile(used[labels_ == 1], [1 / 3, 2 / 3])
    grades = np.where(labels_ == 1, 1 + np.searchsorted(limits, used), 0)
    own, cuts = fit_ordinal(row, column, _damped(counts), grades, len(best), steps)
    weights = np.zeros(width, np.float32)
    weights[best["feature"].to_numpy()] = own
    return SeverityModel(weights, cuts)


def fit_ordinal(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, grades: np.ndarray, width: int, steps: int, penalty: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered cuts by gradient descent with per-parameter step sizes (Adam).

    The matrix is given by coordinates; the loss is the mean logistic loss over all thresholds, each grade weighing alike
    at its threshold, plus ``penalty`` times the squared weights.
    """
    above = grades[:, None] > np.arange(GRADES)[None, :]
    share = above.mean(0).clip(1e-6, 1 - 1e-6)
    balance = np.where(above, 0.5 / share, 0.5 / (1 - share))
    p = np.concatenate([np.zeros(width), np.log((1 - share) / share)])
    first, second = np.zeros_like(p), np.zeros_like(p)
    for t in range(1, steps + 1):
        score = np.bincount(row, value * p[:width][column], len(grades))
        error = balance * (1 / (1 + np.exp(np.clip(p[width:] - score[:, None], -60, 60))) - above) / len(grades)
        slope = np.bincount(column, value * error.sum(1)[row], width) + 2 * penalty * p[:width]
        slope = np.concatenate([slope, -error.sum(0)])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        p -= 0.05 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-10)
    return p[:width], np.sort(p[width:])


def severity(model: SeverityModel, text: Column | str) -> Column:
    """A struct column: ``severity`` (expected grade, 0 to 3) and ``toxic_chance`` (that the grade is over 0)."""
    weights, cuts = model.weights, model.cuts

    def graded(texts: pa.Array) -> pa.Array:
        numbers, bounds = text_features(texts)
        scores = np.zeros(len(texts))
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            own = weights[numbers[a:b]]
            used = np.flatnonzero(own)
            if len(used):
                number, counts = np.unique(numbers[a:b][used], return_counts=True)
                scores[i] = float(weights[number] @ _damped(counts))
        chances = SeverityModel(weights, cuts).exceedance(scores)
        return pa.StructArray.from_arrays([pa.array(chances.sum(1)), pa.array(chances[:, 0])], ["severity", "toxic_chance"])

    @F.arrow_udf("struct<severity: double, toxic_chance: double>")
    def grade(texts: pa.Array) -> pa.Array:
        return by_pieces(graded, texts)

    return grade(text)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected severity, and whether it is more likely toxic than not."""
    documents = load(spark, data_dir, "documents")
    model = fit(spark, documents, load(spark, data_dir, "labels"))
    graded = documents.select("doc_id", severity(model, "text").alias("s"))
    return graded.select("doc_id", "s.severity", "s.toxic_chance", (F.col("s.toxic_chance") >= 0.5).alias("toxic"))


def without_toxic(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` less those that are more likely toxic than not; columns and repeated rows stay as they are."""
    model = fit(spark, documents, labels)
    return documents.where(severity(model, documents["text"])["toxic_chance"] < 0.5)
