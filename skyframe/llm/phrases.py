"""Phrase collocations by dynamic itemset counting: word sequences that occur more often than their parts suggest.

Texts are dealt into ``SHARDS`` shards, which are scanned in turn, again and again. Single words are counted from the first scan on. A longer phrase
joins in as soon as the phrase without its last word and the one without its first word have both reached ``LEAST`` occurrences, and leaves after
a full cycle, when every shard has been counted once. So lengths are counted side by side, and most phrases are complete after little more
than two cycles. The scans end when no phrase is open any more.

Which phrases have reached the threshold, and in which scan, is kept in a table of fixed size by hash. Where two phrases share a place, some phrase may be
counted that needn't be; it is counted for a full cycle like the others, so counts are exact in any case.

Most phrases that take part turn out to be rare, so open counts travel as sorted runs of 64-bit hashes, packed into a row for each range of hashes, and
the frequent ones get their text in the end. The number of ranges grows with the number of words, so each is merged in bounded memory.

Words lie between spaces and tabs, A-Z count as a-z; punctuation and line breaks end a phrase. Everything is counted for each language of its own; a null
language counts as ``und``, a null text as empty.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.llm.bitmap_filter import bits
from skyframe.llm.word_hashes import byte_classes, hashed_spans, mix, pieces, text_buffer
from skyframe.sources.tables import load
from skyframe.storage import run_folder

LONGEST = 4
LEAST = 30
BEST = 2000
#: A shorter phrase goes if a longer one that holds it has this percentage of its occurrences.
ABSORBED = 80
SHARDS = 3
#: Places of the table of phrases that have reached the threshold, one byte each, and the value of a free place.
PLACES, FREE = 1 << 25, 255

#: Bounds, out of the last one, of the parts of the texts that are searched for the wording of frequent phrases.
PARTS = (2, 8, 32)
#: Entries of a run, and words for each range of hashes.
RUN = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[9] = 32
_SPACED = byte_classes(b" \n")
_ENDS = np.zeros(256, bool)
_ENDS[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _plain(texts: pa.Array) -> pa.Array:
    """The texts with A-Z as a-z, one line break for each mark or line break, and one space for each run of spaces and tabs."""
    data, offsets = text_buffer(texts)
    data = _LOWER[data[offsets[0] : offsets[-1]]]
    data[_ENDS[data]] = 10
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    bounds = np.concatenate([[0], np.cumsum(keep)])[offsets - offsets[0]]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(data[keep])]).cast(pa.string())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, n in pieces(batch["text"], 2 << 20):
            yield batch.slice(at, n)


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        texts = _plain(batch["text"])
        _, offsets = text_buffer(texts)
        words = np.diff(np.searchsorted(_Words(texts).first, offsets))
        yield pa.RecordBatch.from_arrays([batch["shard"], batch["lang"], texts, pa.array(words)], ["shard", "lang", "text", "words"])


class _Words:
    """The words of prepared texts: their hashes, where they stand, and which of them follow each other in a phrase."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = text_buffer(texts)
        self.hashes, self.first, self.end = hashed_spans(self.data, offsets, _SPACED)
        self.text = np.searchsorted(offsets, self.first, "right") - 1
        gap = self.end[:-1]
        self.joined = (self.first[1:] == gap + 1) & (self.text[1:] == self.text[:-1])
        self.joined[self.joined] = self.data[gap[self.joined]] == 32

    def phrases(self, langs: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the phrases' keys, by first word, and which of them there are. The two lowest bits of a key tell the length."""
        names = langs.dictionary_encode()
        seeds = np.array([zlib.crc32(x.encode()) for x in names.dictionary.to_pylist()] or [0], np.uint64)
        seeds = mix(seeds[names.indices.to_numpy()])[self.text] if len(self.text) else np.zeros(0, np.uint64)
        hashes, whole = self.hashes, np.ones(len(self.hashes), bool)
        for length in range(1, min(LONGEST, len(self.hashes)) + 1):
            if length > 1:
                hashes, whole = hashes[:-1] * _BASE + self.hashes[length - 1 :], whole[:-1] & self.joined[length - 2 :]
            yield length, mix(hashes + seeds[: len(hashes)]) & ~np.uint64(3) | np.uint64(length - 1), whole


def _place(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(2) & np.uint64(PLACES - 1)).astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, all lowest ones first, because the zeros of small numbers compress well that way."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(rows: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64).ravel() for x in rows]


_RUNS = "range int, keys binary, n binary, since binary, old boolean"
_MERGED = f"{_RUNS}, reached array<int>, found array<struct<key: bigint, n: bigint>>"


def _summed(keys: np.ndarray, since: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, when they joined, and the sums of their counts."""
    if not len(keys):
        return keys, since, *counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], since[order][starts], *[np.add.reduceat(n[order], starts) for n in counts]


def _counts(scan: int, ranges: int, reached: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of the phrases that take part in this scan, with the scan that they joined in."""
    table = reached.value

    def runs(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        keys, since, n = _summed(*(np.concatenate(x) for x in zip(*found)))
        range_ = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        cuts = [0, *(np.flatnonzero(range_[1:] != range_[:-1]) + 1).tolist(), len(keys)]
        rows = [(int(range_[a]), _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(n[a:b]), _packed(since[a:b]), False) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()))], ["range", "keys", "n", "since", "old"])

    found, size = [], 0
    for batch in _parts(batches):
        for length, keys, whole in _Words(batch["text"]).phrases(batch["lang"]):
            since = np.zeros(len(keys), np.int64)
            if length > 1:
                # FREE is beyond every scan, so a phrase with a part that is not there yet stays out.
                since = np.maximum(parts[:-1], parts[1:]) + 1
                whole = whole & (since <= scan)
            at = np.flatnonzero(whole)
            parts = np.full(len(keys), FREE, np.int64)
            parts[at] = np.maximum(table[_place(keys[at])], since[at])  # no phrase gets there before it joins in
            at = at[since[at] > scan - SHARDS]
            found.append(_summed(keys[at], since[at], np.ones(len(at), np.int64)))
            size += len(found[-1][0])
        if size > RUN // 2:
            yield from runs(found)
            found, size = [], 0
    if found:
        yield from runs(found)


def _merger(scan: int) -> Callable[[pa.Table], pa.Table]:
    def merge(rows: pa.Table) -> pa.Table:
        return _merge(scan, rows)

    return merge


def _merge(scan: int, rows: pa.Table) -> pa.Table:
    """All runs of a range as one, without the phrases that are complete; of these, the frequent ones are ``found``."""
    old = rows["old"].to_pylist()
    keys = [np.cumsum(x, dtype=np.uint64) for x in _unpacked(rows["keys"])]
    n, since = _unpacked(rows["n"]), _unpacked(rows["since"])
    before = np.concatenate([x * np.uint64(o) for x, o in zip(n, old)])
    keys, since, n, before = _summed(np.concatenate(keys), np.concatenate(since).astype(np.int64), np.concatenate(n), before)
    new = (n >= LEAST) & (before < LEAST) & (keys & np.uint64(3) < LONGEST - 1)
    open_ = since > scan + 1 - SHARDS
    found = ~open_ & (n >= LEAST)
    pairs = pa.StructArray.from_arrays([pa.array(keys[found].view(np.int64)), pa.array(n[found].astype(np.int64))], ["key", "n"])
    row = [rows["range"][0].as_py(), _packed(np.diff(keys[open_], prepend=np.uint64(0))), _packed(n[open_]), _packed(since[open_]), True]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (pa.array(_place(keys[new]), pa.int32()), pairs)]
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.bool_())
    return pa.table([*[pa.array([x], t) for x, t in zip(row, kinds)], *lists], ["range", "keys", "n", "since", "old", "reached", "found"])


def _named(frequent: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key, language and text of the phrases whose place is among the ``frequent`` ones, mostly once for each task."""
    seen = np.zeros(0, np.uint64)
    for batch in _parts(batches):
        words = _Words(batch["text"])
        for length, keys, whole in words.phrases(batch["lang"]):
            place = _place(keys)
            at = np.flatnonzero(whole & ((frequent.value[place >> 3] >> (place & 7)) & 1 == 1))
            unique, one = np.unique(keys[at], return_index=True)
            fresh = ~np.isin(unique, seen, assume_unique=True)
            unique, at = unique[fresh], at[one[fresh]]
            seen = np.concatenate([seen if len(seen) < RUN else seen[:0], unique])
            texts = _slices(words.data, words.first[at], words.end[at + length - 1])
            langs = batch["lang"].take(pa.array(words.text[at]))
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), langs, texts, pa.array(np.full(len(at), length, np.int32))], ["key", "lang", "phrase", "length"])


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The pieces of ``data`` as strings."""
    bounds = np.concatenate([[0], np.cumsum(end - start)])
    at = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], end - start)
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(data[at])]).cast(pa.string())


def frequent_phrases(spark: SparkSession, documents: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Phrases of ``documents`` (lang, text) with ``LEAST`` occurrences or more (lang, phrase, length, n), and the number of words of each language (lang, n)."""
    texts = documents.select((F.monotonically_increasing_id() % SHARDS).cast("int").alias("shard"), F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    texts.mapInArrow(_prepared, "shard int, lang string, text string, words bigint").write.partitionBy("shard").parquet(f"{path}/texts")
    texts = spark.read.schema("lang string, text string, words bigint, shard int").parquet(f"{path}/texts")
    words = texts.groupBy("lang").agg(F.sum("words").alias("n"))
    ranges = 1 + (words.agg(F.sum("n")).first()[0] or 0) // RUN
    table = np.full(PLACES, FREE, np.uint8)
    scan, last_new, running = 0, -1, spark.createDataFrame([], _RUNS)
    while scan <= last_new + SHARDS:
        reached = spark.sparkContext.broadcast(table)
        runs = texts.where(F.col("shard") == scan % SHARDS).select("lang", "text").mapInArrow(functools.partial(_counts, scan, ranges, reached), _RUNS)
        merged = running.union(runs).groupBy("range").applyInArrow(_merger(scan), _MERGED)
        merged.write.parquet(f"{path}/scans/scan={scan}")
        reached.destroy()
        merged = spark.read.schema(_MERGED).parquet(f"{path}/scans/scan={scan}")
        at = np.flatnonzero(np.unpackbits(bits(merged.select(F.explode("reached").alias("place")), PLACES), bitorder="little"))
        table[at[table[at] == FREE]] = scan
        last_new = scan if len(at) else last_new
        running = merged.select("range", "keys", "n", "since", "old")
        scan += 1
    found = spark.read.schema(_MERGED).parquet(f"{path}/scans").select(F.explode("found").alias("x")).select("x.*")
    return _with_text(found, texts, f"{path}/named"), words


def _with_text(found: DataFrame, texts: DataFrame, path: str) -> DataFrame:
    """The frequent phrases ``found`` (key, n) with language, text and length.

    Most of them occur in any part of the texts. So each scan takes a larger part, and only looks for those that the scans before have not come across.
    """
    spark, part, done = texts.sparkSession, F.pmod(F.xxhash64("text", "lang"), F.lit(PARTS[-1])), 0
    schema = "key bigint, n bigint, lang string, phrase string, length int"
    for k, until in enumerate(PARTS):
        place = F.shiftright("key", 2).bitwiseAND(PLACES - 1)
        frequent = spark.sparkContext.broadcast(bits(found.select(place.alias("place")), PLACES))
        own = texts.where((part >= done) & (part < until)).select("lang", "text")
        names = own.mapInArrow(functools.partial(_named, frequent), "key bigint, lang string, phrase string, length int")
        names = names.groupBy("key").agg(F.min(F.struct("lang", "phrase", "length")).alias("own"))
        found.join(names, "key").select("key", "n", "own.*").write.parquet(f"{path}/part={k}")
        frequent.destroy()
        found = found.join(spark.read.schema(schema).parquet(f"{path}/part={k}"), "key", "left_anti")
        done = until
    return spark.read.schema(schema).parquet(path).select("lang", "phrase", "length", "n")


def collocations(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The ``BEST`` first collocations of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase. Of its cuts in two the one with the lowest score counts, the earliest of equal ones; ``l`` and ``r`` count its parts, and the score is
    floor(2,000,000 a / (l + r)). ``n`` counts all words of the language. Equal scores are ordered by ``a``, then by the phrase.
    """
    path = run_folder(spark, "phrases")
    found, words = frequent_phrases(spark, documents, path)
    found.write.parquet(f"{path}/frequent")
    found = spark.read.parquet(f"{path}/frequent")
    longer = found.where("length > 1")
    parts = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(parts, start, length), " ")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    cuts = cuts.join(found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("cast(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div cast(l + r as decimal(19, 0)) as bigint)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = longer.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    holders = inner.select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("held"))
    absorbed = F.col("held").cast("decimal(19, 0)") * 100 >= F.col("a").cast("decimal(19, 0)") * ABSORBED
    own = scored.join(holders, ["lang", "phrase"], "left").where(F.col("held").isNull() | ~absorbed)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first collocations of each language of the documents."""
    return collocations(spark, load(spark, data_dir, "documents"))
