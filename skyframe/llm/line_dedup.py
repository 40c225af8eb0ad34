"""Line deduplication: a line goes if an earlier one stays that is equal or differs by one word.

Lines are compared as words between white space, A-Z as a-z. Two lines within one inserted, deleted or replaced word have a common variant
when at most one word of each is left out (their deletion neighbourhoods meet). All variants are emitted as hashes; equal ones meet in a
grouping that keeps only the earliest line of each, so a variant that very many lines share costs one row for each of them and no pairs.
A line that goes makes no other one go; those near it only are compared again without it. The pairs found are then checked word by word.

To emit few variants, a line takes part only if another line has the same first or last half: one changed word leaves one of the halves as
it was. The changed word may be one in ``WORDS_PER_CHANGE`` of the longer line at most, so "first one" doesn't repeat "first only". Lines without
words are never repeated ones.

Order is by doc_id, then line number; rows without doc_id come last. Rows that share an id, or have none, are told apart by a hash of their text.
Rows that repeat an id and its text count as one. Null texts have no lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.bitmap_filter import may_be_in
from skyframe.llm.word_hashes import SPACED, hashed_words, mix, pieces
from skyframe.sources.tables import load
from skyframe.storage import run_folder

WORDS_PER_CHANGE = 3
#: What names a row of the documents, in order, without nulls.
ROW = ["no_id", "doc_id", "text_hash"]
_ROW = "no_id boolean, doc_id bigint, text_hash bigint"

_BASE = 0xD6E8FEB86659FD93


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(n + 1, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class _Sequences:
    """Hashes of any run of words of a batch, in constant time each."""

    def __init__(self, words: np.ndarray):
        self.up, self.down = _powers(len(words))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * self.up[:-1], dtype=np.uint64)])

    def run(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[first]) * self.down[first]

    def without(self, first: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The run less the word ``at``."""
        return self.run(first, at) + self.run(at + 1, end) * self.up[at - first]


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For all lines of a batch the number of their text, their own number in it, and the line."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    sizes = pc.list_value_length(split).to_numpy()
    row = np.repeat(np.arange(len(texts)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), split.flatten()


def _tagged(hashes: np.ndarray, tag: np.ndarray | int) -> np.ndarray:
    return mix(hashes + mix(np.asarray(tag, np.uint64) + np.uint64(1))).view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, n in pieces(batch["text"]):
            yield batch.slice(at, n)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        row, number, lines = _lines(batch["text"])
        words, bounds = hashed_words(lines, SPACED)
        first, end = bounds[:-1], bounds[1:]
        n = end - first
        sequences = _Sequences(words)
        whole = sequences.run(first, end)
        other = _Sequences(mix(words ^ np.uint64(0xA5A5A5A5A5A5A5A5))).run(first, end)
        # A pair has lengths m - 1 or m, and m; its equal half has m // 2 words.
        halves = []
        for m in (n, n + 1):
            half = np.minimum(m // 2, n)
            halves += [_tagged(sequences.run(first, first + half), 2 * m), _tagged(sequences.run(end - half, end), 2 * m + 1)]
        halves = pa.array(np.stack(halves, 1).ravel())
        yield pa.RecordBatch.from_arrays(
            [
                *[batch[c].take(pa.array(row)) for c in ROW],
                pa.array(number, pa.int32()),
                pa.array(n, pa.int32()),
                pa.array(_tagged(whole, n)),
                pa.array(_tagged(other, n)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * 4), halves),
            ],
            [*ROW, "line_no", "n_words", "key", "key2", "halves"],
        ).filter(pa.array(n > 0))


_VARIANTS = "p bigint, role int, variant bigint, line string"


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chosen line's variants. Role 0: one word is replaced, at a known place. Role 1: one word is left out. Role 2: none is."""
    for batch in _parts(batches):
        chosen = batch["lines"]
        row, wanted, p = pc.list_parent_indices(chosen).to_numpy(), *(chosen.flatten().field(k) for k in ("line_no", "p"))
        all_rows, _, lines = _lines(batch["text"])
        lines = lines.take(pa.array(np.searchsorted(all_rows, row) + wanted.to_numpy()))
        words, bounds = hashed_words(lines, SPACED)
        first, end, sequences = bounds[:-1], bounds[1:], _Sequences(words)
        n = end - first
        line = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(words))
        long = n[line] >= WORDS_PER_CHANGE  # a shorter line can only be what a longer one is without a word
        less = sequences.without(first[line], end[line], at)
        replaced = _tagged(less, 4 * (n[line] * (1 << 20) + at - first[line]) + 1)
        # Equal neighbours give equal variants; one of them is enough.
        fresh = np.concatenate([[True], (less[1:] != less[:-1]) | (line[1:] != line[:-1])])[: len(less)]
        fresh &= long
        parts = [(line[long], replaced[long], 0), (line[fresh], _tagged(less, 4 * (n[line] - 1))[fresh], 1), (np.arange(len(n)), _tagged(sequences.run(first, end), 4 * n), 2)]
        for own, variant, role in parts:
            source = pa.array(own)
            text = lines.take(source) if role == 2 else pa.nulls(len(own), pa.string())
            columns = [p.take(source), pa.array(np.full(len(own), role, np.int32)), pa.array(variant), text.cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["p", "role", "variant", "line"])


def one_word_apart(left: str, right: str) -> bool:
    """Whether the lines are equal, or one inserted, deleted or replaced word makes them so and is a small enough part of the longer one."""
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    a, b = (x.translate(fold).encode().split() for x in (left, right))
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    skip = (start + (len(a) >= len(b)), start + (len(b) >= len(a)))
    return a == b or (max(len(a), len(b)) >= WORDS_PER_CHANGE and a[skip[0] :] == b[skip[1] :])


def _position() -> F.Column:
    return F.struct(*ROW, "line_no")


def _id(prefix: str = "") -> F.Column:
    """The row's doc_id as the documents have it."""
    return F.when(~F.col(f"{prefix}no_id"), F.col(f"{prefix}doc_id"))


def _kept(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def lines_with_partners(lines: DataFrame, path: str) -> DataFrame:
    """Those of the distinct ``lines`` (key, key2, first, n_words, halves) that share a half with another, numbered as ``p`` in the order of ``first``."""
    # The last two halves are those for a partner with one word more, the only one that a line just below the bound can have.
    partners = F.when(F.col("n_words") >= WORDS_PER_CHANGE, F.col("halves")).otherwise(F.slice("halves", 3, 2))
    halves = lines.where(F.col("n_words") >= WORDS_PER_CHANGE - 1).select("key", F.explode(partners).alias("half"))
    shared = _kept(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), f"{path}/halves")
    keys = may_be_in(halves, "half", shared).join(shared, "half", "left_semi").select("key").distinct()
    ordered = lines.join(keys, "key", "left_semi").select("key", "key2", "first").orderBy("first")
    return _kept(ordered.withColumn("p", F.monotonically_increasing_id()), f"{path}/chosen")


def staying_partners(variants: DataFrame, path: str) -> DataFrame:
    """For each line p of ``variants`` (variant, role, p) that goes, the earliest line one word apart that stays: columns p, near.

    A line stays if none stays that is one word apart and comes before. In each round the lines whose earliest open neighbour has no earlier one itself go, and
    the others look again among the lines that are left. So there are as many rounds as the longest chain of lines, each near the one before, needs.
    """
    gone = []
    while True:
        work = f"{path}/round-{len(gone)}"
        whole, less = (F.min(F.when(test, F.col("p"))) for test in (F.col("role") != 1, F.col("role") == 1))
        least = variants.groupBy("variant").agg(whole.alias("whole"), less.alias("less"), F.count("*").alias("n")).where("n > 1")
        least = _kept(least.drop("n"), f"{work}/least")
        near = F.when(F.col("role") == 2, F.col("less")).otherwise(F.col("whole"))
        met = may_be_in(variants, "variant", least.select("variant")).join(least, "variant")
        met = _kept(met.select("variant", "role", "p", near.alias("near")), f"{work}/met")
        repeats = _kept(met.where("near < p").groupBy("p").agg(F.min("near").alias("near")), f"{work}/repeats")
        open_ = repeats.select(F.col("p").alias("near"))
        gone.append(_kept(repeats.join(open_, "near", "left_anti").select("p", "near"), f"{work}/gone"))
        rest = _kept(repeats.join(open_, "near", "left_semi").select("p"), f"{work}/rest")
        if rest.isEmpty():
            return reduce(DataFrame.union, gone)
        touched = met.join(rest, "p", "left_semi").select("variant").distinct()
        variants = met.join(gone[-1], "p", "left_anti").join(touched, "variant", "left_semi").select("variant", "role", "p")


def near_earlier_lines(documents: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """For those of the distinct ``lines`` of ``documents`` (``ROW``, text) that go for another one, its position: columns key, key2, near."""
    chosen = lines_with_partners(lines, path)
    by_text = chosen.groupBy(*[F.col(f"first.{c}").alias(c) for c in ROW]).agg(F.collect_list(F.struct("first.line_no", "p")).alias("lines"))
    documents.join(by_text, ROW).select("text", "lines").mapInArrow(_variants, _VARIANTS).write.partitionBy("role").parquet(f"{path}/variants")
    rows = documents.sparkSession.read.schema("p bigint, variant bigint, line string, role int").parquet(f"{path}/variants")
    near = staying_partners(rows.select("variant", "role", "p"), path)
    whole = rows.where("role = 2").select("p", "line").dropDuplicates(["p"])  # repeated rows have the same lines
    pairs = near.join(whole, "p").join(whole.select(F.col("p").alias("near"), F.col("line").alias("near_line")), "near")

    @F.arrow_udf("boolean")
    def confirmed(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([one_word_apart(a, b) for a, b in zip(left.to_pylist(), right.to_pylist())], pa.bool_())

    pairs = pairs.where(confirmed("line", "near_line")).select("p", F.col("near").alias("near_p"))
    places = chosen.select(F.col("p").alias("near_p"), F.col("first").alias("near"))
    return pairs.join(places, "near_p").join(chosen.select("p", "key", "key2"), "p").select("key", "key2", "near")


def repeated(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """doc_id, text_hash and line_no of every line that goes, with the position of the earlier one that stays for it, and whether both are equal."""
    work = run_folder(spark, "line_dedup")
    own = F.col("doc_id").cast("bigint")
    texts = documents.select(own.isNull().alias("no_id"), F.coalesce(own, F.lit(0)).cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    schema = f"{_ROW}, line_no int, n_words int, key bigint, key2 bigint, halves array<bigint>"
    places = _kept(texts.mapInArrow(_described, schema), f"{work}/places")
    lines = places.groupBy("key", "key2").agg(
        F.min(_position()).alias("first"), F.first("n_words").alias("n_words"), F.first("halves").alias("halves"), F.count("*").alias("copies")
    )
    lines = _kept(lines, f"{work}/lines")
    near = near_earlier_lines(texts, lines, work)
    known = lines.select("key", "key2", "first", "copies").join(near, ["key", "key2"], "left").where("copies > 1 OR near IS NOT NULL")
    known = _kept(known.select("key", "key2", F.coalesce("near", "first").alias("keep"), near["near"].isNull().alias("equal")), f"{work}/known")
    return (
        may_be_in(places.select("key", "key2", *ROW, "line_no"), "key", known.select("key"))
        .join(known, ["key", "key2"])
        .where(_position() != F.col("keep"))
        .select(_id().alias("doc_id"), "text_hash", "line_no", _id("keep.").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"), "equal")
    )


def without_repeated_lines(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``; a document that has none stays as it is."""
    dropped = repeated(spark, documents).groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash")).agg(F.collect_set("line_no").alias("cut_lines"))
    rest = F.filter(F.split(documents["text"], "\n"), lambda _, i: ~F.array_contains(dropped["cut_lines"], i))
    text = F.when(dropped["cut_lines"].isNotNull(), F.array_join(rest, "\n")).otherwise(documents["text"])
    same = documents["doc_id"].eqNullSafe(dropped["cut_id"]) & (F.xxhash64(documents["text"]) == dropped["cut_hash"])
    joined = documents.join(dropped, same, "left")
    return joined.select(*[text.alias(c) if c == "text" else documents[c] for c in documents.columns])


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of all documents that repeat an earlier one, up to one word."""
    return repeated(spark, load(spark, data_dir, "documents")).drop("text_hash")
