"""Near-duplicate documents by MinHash signatures, an inverted join on their coordinates and a check on full shingle sets.

A document's set holds its distinct five-word shingles (see ``shingle_sets`` for short texts); words end at white space and
A-Z count as a-z. Documents whose sets overlap by 75 % or more of their union are linked, and linked documents form groups.

1. Documents with equal sets count once. Every other step works on one row per distinct set.
2. Each set is posted under all coordinate-value pairs of its signature. Two sets with a similarity of 0.75 agree in 48 of 64
   coordinates on average, and in fewer than ``MATCHES`` with a chance of about 1 in 23,000. A set that shares fewer coordinates
   than that with any others is done: it has no partner.
3. A pair with ``MATCHES`` common postings has one among the ``COORDINATES - MATCHES + 1`` shortest lists of either set, so only
   those are merged and the longest are skipped. That leaves out what long common passages bring about. Of lists with equal
   members one is merged.
4. Each list is split into blocks of bounded size; a task takes two blocks, counts common coordinates and links those above the
   threshold by a tree, so a list yields no more rows than it has members.
5. Within the groups that result, sets are compared in full, again in blocks, and the confirmed links form the final groups.

Null, empty and blank texts have an empty set and no links. Rows that repeat a ``doc_id`` share one result; if their texts differ,
the id links these texts; of rows that repeat id and text one stays. A row without ``doc_id`` belongs to the group of another row with the same set, else to none, and stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.llm.bitmap_filter import may_be_in
from skyframe.llm.components import components
from skyframe.llm.row_filter import only_kept
from skyframe.llm.word_hashes import hashed_words, mix, pieces, shingle_sets
from skyframe.sources.tables import load
from skyframe.storage import run_folder

WORDS = 5
COORDINATES = 64
MATCHES = 34
#: Members of a list, and shingles of a group, that one task holds of either block at most.
LIST_BLOCK, SHINGLE_BLOCK = 16_384, 4_000_000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1_001, 1_001 + COORDINATES, dtype=np.uint64))


def similar(common: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``left`` and ``right`` with ``common`` members in common are near duplicates."""
    return 100 * common >= 75 * (left + right - common)


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash signatures of the non-empty sets: rows of coordinate-value pairs, the coordinate in the upper half of each."""
    starts, ends = bounds[:-1][np.diff(bounds) > 0], bounds[1:][np.diff(bounds) > 0]
    out = np.empty((len(starts), COORDINATES), np.int64)
    at = 0
    while at < len(starts):  # so many sets at a time that their hashes stay in the processor's cache
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + 65_536)))
        own = sets[starts[at] : ends[to - 1]]
        for i in range(COORDINATES):
            least = np.minimum.reduceat((own * _FACTORS[i] + _SHIFTS[i]) >> np.uint64(32), starts[at:to] - starts[at])
            out[at:to, i] = least.astype(np.int64) + (i << 32)
        at = to
    return out


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, n in pieces(batch["text"], 2 << 20):
            yield batch.slice(at, n)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        sets, bounds = shingle_sets(*hashed_words(batch["text"]), WORDS)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        keys, postings = np.zeros((len(full), 2), np.uint64), np.zeros((0, COORDINATES), np.int64)
        if len(full):
            keys[:, 0] = np.add.reduceat(mix(sets), bounds[full])
            keys[:, 1] = np.bitwise_xor.reduceat(mix(sets + np.uint64(0x632BE59BD9B4E019)), bounds[full])
            postings = signatures(sets, bounds)
        row = np.zeros(len(sizes), np.int64)
        row[full] = np.arange(len(full))
        row = pa.array(row, mask=sizes == 0)
        postings = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * COORDINATES), pa.array(postings.ravel()))
        columns = [batch["doc_id"], batch["text_hash"], pa.array(sizes), _binary(keys).take(row), postings.take(row)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "set_key", "postings"])


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(rows))])


def links_between(rows: np.ndarray, columns: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray], same: bool) -> list[tuple[int, int]]:
    """Links that connect what the near pairs of two blocks connect, and no more than that takes.

    ``near(i, others)`` tells which ``others`` are near item ``i``. Starting anywhere, all items not yet reached are compared with
    one reached item after another, so a group of near copies costs about one comparison for each member.
    """
    open_, found = [np.asarray(rows), np.asarray(columns)], []
    if same:
        open_[1] = open_[0]
    while len(open_[0]) and len(open_[1]):
        queue = [(int(open_[0][0]), 0)]
        open_[0] = open_[0][1:]
        if same:
            open_[1] = open_[0]
        while queue:
            item, side = queue.pop()
            other = open_[1 - side]
            if not len(other):
                continue
            hit = near(item, other)
            found += [(item, int(x)) for x in other[hit]]
            queue += [(int(x), 1 - side) for x in other[hit]]
            open_[1 - side] = other[~hit]
            if same:
                open_[side] = open_[1 - side]
    return found


def _linked(key: tuple, table: pa.Table, near: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """The links of one pair of blocks; ``key`` ends with the numbers of both."""
    block, nodes = table["block"].to_numpy(), table["node"].to_numpy()
    low, high = key[-2].as_py(), key[-1].as_py()
    found = links_between(np.flatnonzero(block == low), np.flatnonzero(block == high), near, low == high)
    ends = nodes[np.array(found, np.int64).reshape(-1, 2)]
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def _by_signature(key: tuple, table: pa.Table) -> pa.Table:
    lists = table["postings"].combine_chunks()
    postings = lists.flatten().to_numpy()
    own = np.full((len(lists), COORDINATES), -1, np.int64)  # -1 where no other set has the same value
    own[pc.list_parent_indices(lists).to_numpy(), postings >> 32] = postings
    return _linked(key, table, lambda i, others: ((own[others] == own[i]) & (own[i] >= 0)).sum(1) >= MATCHES)


def _by_set(key: tuple, table: pa.Table) -> pa.Table:
    shingles = table["shingles"].combine_chunks()
    starts, sets = shingles.offsets.to_numpy(), shingles.values.to_numpy().view(np.uint64)  # in this order they are sorted
    sizes = np.diff(starts).astype(np.int64)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own, common = sets[starts[i] : starts[i + 1]], np.zeros(len(others), np.int64)
        fits = 100 * np.minimum(sizes[i], sizes[others]) >= 75 * np.maximum(sizes[i], sizes[others])
        for k in np.flatnonzero(fits):
            theirs = sets[starts[others[k]] : starts[others[k] + 1]]
            at = np.searchsorted(own, theirs)
            common[k] = np.count_nonzero(own[np.minimum(at, len(own) - 1)] == theirs)
        return fits & similar(common, sizes[i], sizes[others])

    return _linked(key, table, near)


def _in_blocks(rows: DataFrame, blocks: str) -> DataFrame:
    """Each row once for every pair of blocks that its own takes part in; ``blocks`` says into how many its group is dealt."""
    return (
        rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other", blocks)
    )


def candidate_links(sets: DataFrame, path: str) -> DataFrame:
    """Links between sets (node, postings) with ``MATCHES`` equal coordinates or more, enough to connect all such pairs.

    The sizes of the lists are kept at ``path``.
    """
    postings = sets.select("node", F.explode("postings").alias("posting"))
    postings.groupBy("posting").agg(F.count("*").alias("members")).where("members > 1").write.parquet(path)
    lists = sets.sparkSession.read.parquet(path)
    postings = may_be_in(postings, "posting", lists.select("posting"))
    # What a set has in lists of its own comes first in the order by length and needs no merging.
    shared = (
        postings.join(lists, "posting")
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("members", "posting"))).alias("lists"))
        .where(F.size("lists") >= MATCHES)
    )
    shortest = F.slice("lists", F.lit(1), F.size("lists") - (MATCHES - 1))
    merged = shared.select("node", F.explode(shortest).alias("list")).select("node", "list.posting")
    members = F.struct(F.count("*").alias("n"), F.min("node"), F.max("node"), F.bit_xor(F.xxhash64("node")))
    once = merged.groupBy("posting").agg(members.alias("members")).where("members.n > 1").groupBy("members").agg(F.min("posting").alias("posting"))
    rows = merged.join(once.select("posting", F.ceil(F.col("members.n") / LIST_BLOCK).alias("blocks")), "posting")
    rows = rows.join(shared.select("node", F.col("lists.posting").alias("postings")), "node")
    return _in_blocks(rows, "blocks").groupBy("posting", "low", "high").applyInArrow(_by_signature, "a bigint, b bigint")


def confirmed_links(groups: DataFrame, documents: DataFrame, path: str) -> DataFrame:
    """Links between the members of candidate ``groups`` (node, root) whose full sets are similar, enough to connect all such pairs.

    The full sets of the members are kept at ``path``.
    """

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets, bounds = shingle_sets(*hashed_words(batch["text"]), WORDS)
            shingles = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["root"], shingles], ["node", "root", "shingles"])

    texts = may_be_in(documents.select(F.col("doc_id").alias("node"), "text"), "node", groups.select("node"))
    texts = texts.join(groups, "node").select("node", "root", "text")
    texts.mapInArrow(full, "node bigint, root bigint, shingles array<bigint>").write.parquet(path)
    members = texts.sparkSession.read.parquet(path)
    sizes = members.groupBy("root").agg(F.ceil(F.sum(F.size("shingles")) / SHINGLE_BLOCK).alias("blocks"))
    return _in_blocks(members.join(sizes, "root"), "blocks").groupBy("root", "low", "high").applyInArrow(_by_set, "a bigint, b bigint")


def grouped(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """For every row of ``documents`` its doc_id, text_hash, n_shingles, component_id and whether it is the one of its group that stays."""
    work = run_folder(spark, "near_dedup")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    described = kept(hashed.mapInArrow(_described, "doc_id bigint, text_hash bigint, n_shingles bigint, set_key binary, postings array<bigint>"), "described")
    own = described.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    own = kept(own.where("node IS NOT NULL"), "sets")
    first = described.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("node"), "set_key", "postings")
    sets = first.join(own, ["node", "set_key"], "left_semi").select("node", "postings")
    groups = kept(components(spark, candidate_links(sets, f"{work}/lists"), f"{work}/candidates"), "groups")
    roots = components(spark, confirmed_links(groups, texts, f"{work}/members"), f"{work}/confirmed")
    named = kept(own.join(roots, "node", "left").select("set_key", F.coalesce("root", "node").alias("component_id")), "named")
    component = F.coalesce("component_id", "doc_id")
    return described.join(named, "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the table."""
    return grouped(spark, load(spark, data_dir, "documents")).drop("text_hash")


def without_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with one document, the one with the smallest id, of each group."""
    decisions = grouped(spark, documents).select("doc_id", F.col("text_hash").alias("mark"), "kept")
    return only_kept(documents, decisions, F.xxhash64(documents["text"]), run_folder(spark, "near_dedup"))
