"""Document quality by histogram gradient-boosted trees over document statistics.

Each text becomes a row of numbers: sizes, shares of kinds of characters, and how far its words and lines repeat. Trees are grown level by
level from histograms of binned values. All trees are then laid out in flat arrays, so that a batch of documents walks down all trees together
in a few numpy steps per level.

Null and empty texts have statistics of zero and get the score that the trees give such a row. Repeated rows get equal scores. Without labelled
documents every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.word_hashes import SPACED, by_pieces, hashed_words, pieces, text_buffer
from skyframe.sources.tables import load

BINS = 64
#: Statistics of a text.
WIDTH = 14


def _kinds_of_bytes() -> np.ndarray:
    """For each byte value a row that tells its kinds: lower, upper, digit, space, new line, common and other marks, beyond ASCII."""
    kinds = np.zeros((256, 8))
    for b in range(256):
        c = chr(b)
        tests = (c.islower(), c.isupper(), c.isdigit(), c in " \t", c == "\n", c in ".,;:'\"()-?", True)
        kinds[b, 7 if b > 127 else tests.index(True)] = 1
    return kinds


_KINDS = _kinds_of_bytes()


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text."""
    data, offsets = text_buffer(texts)
    words, bounds = hashed_words(texts, SPACED)
    out = np.zeros((len(texts), WIDTH))
    for i, text in enumerate(zip(offsets[:-1], offsets[1:], bounds[:-1], bounds[1:])):
        a, b, first, last = map(int, text)
        if a == b:
            continue
        size, n_words = b - a, last - first
        own = words[first:last]
        lines = bytes(data[a:b]).split(b"\n")
        out[i, :8] = np.bincount(data[a:b], minlength=256) @ _KINDS / size
        out[i, 8:] = (
            np.log1p(size),
            np.log1p(n_words),
            size / max(1, n_words),
            len(np.unique(own)) / max(1, n_words),
            len(set(lines)) / len(lines),
            np.log1p(size / len(lines)),
        )
    return out


@dataclass(frozen=True)
class Forest:
    """Trees of one depth as flat arrays: node ``i`` of a tree has children ``2i + 1`` and ``2i + 2``; leaves follow the last level."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of numbers."""
        n_trees, inner = self.feature.shape
        total = np.full(len(rows), self.start)
        trees = np.arange(n_trees)[None, :]
        for at in range(0, len(rows), 4_096):
            part = rows[at : at + 4_096]
            node = np.zeros((len(part), n_trees), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                value = np.take_along_axis(part, self.feature[trees, node], 1)
                node = 2 * node + 1 + (value > self.limit[trees, node])
            total[at : at + 4_096] += self.leaf[trees, node - inner].sum(1)
        return 1 / (1 + np.exp(-np.clip(total, -60, 60)))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, penalty: float = 1.0) -> Forest:
    """Trees that follow each other's logistic loss; a split needs no more than the sums of gradients in each bin."""
    inner, width = 2**depth - 1, rows.shape[1]
    feature, limit, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    start = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return Forest(feature, limit, leaf, start)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)  # by feature, the upper ends of all bins but the last
    bins = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], 1)
    cells = bins + BINS * np.arange(width)
    total = np.full(len(rows), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            n, first = 2**level, 2**level - 1
            place = ((node - first)[:, None] * (BINS * width) + cells).ravel()
            g, h = (
                np.bincount(place, np.repeat(x, width), n * width * BINS).reshape(n, width, BINS).cumsum(2) for x in (slope, bend)
            )
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all**2 / (h_all + penalty)
            gain[:, :, -1] = 0
            gain[(h < 1) | (h_all - h < 1)] = 0
            best = gain.reshape(n, -1).argmax(1)
            split = gain.reshape(n, -1)[np.arange(n), best] > 1e-9
            feature[t, first : first + n] = best // BINS
            limit[t, first : first + n] = np.where(split, edges[np.minimum(best % BINS, BINS - 2), best // BINS], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > limit[t, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, bend))
        leaf[t] = rate * g / (h + penalty)
        total += leaf[t, node - inner]
    return Forest(feature, limit, leaf, start)


def fit(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> Forest:
    """Fit on at most ``sample`` labelled documents, the ones first by hash of their id."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label")
        .limit(sample)
    )

    @F.arrow_udf("array<double>")
    def numbers(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([statistics(texts.slice(at, n)) for at, n in pieces(texts)] or [statistics(texts)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))

    found = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))  # at most ``sample`` narrow rows
    table = found.select("label", numbers("text").alias("x")).toArrow()
    rows = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, WIDTH)
    return grow(rows, table["label"].to_numpy())


def quality_score(forest: Forest, text: Column | str) -> Column:
    """The chance that a text is of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return by_pieces(lambda part: pa.array(forest.scores(statistics(part))), texts)

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is left for testing: a third of all, by the checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from labels that aren't held out."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    forest = fit(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(forest, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
