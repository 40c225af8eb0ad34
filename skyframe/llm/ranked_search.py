"""Ranked lexical search: the best documents for each of many queries, in a pipeline over owners of terms.

The terms of the queries are dealt to owners by the number of documents that hold them, rarest first. Documents lie in blocks. For each block
a bundle with the queries' sparse accumulators (document, score so far) passes from owner to owner; each owner adds what its terms contribute,
from its own postings of that block, and sends the bundle on. After the last one, the best documents of all blocks meet in the final selection.

A document leaves a bundle as soon as it can't be among the best of its own block any more, whatever its remaining terms add. That is exact, and
keeps bundles small, because the frequent terms come last. A block has a bounded number of documents and bytes, so a term that all documents hold
is spread over all blocks.

Scores are whole numbers. A term's weight is floor(1000 ln((2 N + 2) / (2 df + 1))), and a document with tf occurrences and n terms adds
weight * (10^9 tf div (1000 tf + 8 m)), m = 25 + 75 n N div L, for each time that the query names the term. N counts the documents with terms,
L all their terms. Terms are runs of ASCII letters and digits and characters beyond ASCII, A-Z as a-z; they are told apart by 64-bit hashes.

Queries are worked off in groups of bounded size, each in one pass over all documents. Null and blank texts have no terms: such documents are
never found, such queries find nothing. Repeated queries and documents count as often as they occur; documents without an id come last among equals.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.llm.word_hashes import ALPHANUMERIC, hashed_words, pieces
from skyframe.sources.tables import load
from skyframe.storage import run_folder

BEST = 10
OWNERS = 4
#: Queries of a group and bytes of their texts at most, but always one query; documents of a block and bytes of their texts, likewise.
GROUP_QUERIES, GROUP_BYTES = 500, 4 << 20
BLOCK_DOCUMENTS, BLOCK_BYTES = 4096, 8 << 20

_POSTINGS = "block bigint, doc_ids array<bigint>, lengths array<int>, terms array<int>, counts array<int>, docs array<int>, tfs array<int>"
_BUNDLES = "block bigint, query int, docs array<int>, scores array<bigint>"
_FOUND = "query int, doc_id bigint, score bigint"


class Group(NamedTuple):
    """A group of queries: the sorted hashes of its terms, and which query names which term how often."""

    ids: list
    terms: np.ndarray
    named: list[tuple[np.ndarray, np.ndarray]]


def _group(rows: list[tuple]) -> Group:
    words, bounds = hashed_words(pa.array([text for _, text in rows], pa.string()), ALPHANUMERIC)
    query = np.repeat(np.arange(len(rows)), np.diff(bounds))
    terms, term = np.unique(words, return_inverse=True)
    pairs, times = np.unique(term * len(rows) + query, return_counts=True)
    ends = np.searchsorted(pairs, np.arange(1, len(terms)) * len(rows))
    named = list(zip(np.split(pairs % len(rows), ends), np.split(times, ends))) if len(terms) else []
    return Group([i for i, _ in rows], terms, named)


def query_groups(queries: DataFrame) -> Iterator[Group]:
    """The queries (id, text) in groups of bounded size."""
    rows, size = [], 0
    for row in queries.toLocalIterator():
        if rows and (len(rows) == GROUP_QUERIES or size + len(row[1] or "") > GROUP_BYTES):
            yield _group(rows)
            rows, size = [], 0
        rows.append((row[0], row[1]))
        size += len(row[1] or "")
    if rows:
        yield _group(rows)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def postings(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """A row for each block of ``documents`` (doc_id, text): ids and lengths of its documents, and the postings of ``terms`` one term after another."""
    known = np.zeros(1 << 20, bool)
    known[terms & np.uint64(len(known) - 1)] = True

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCUMENTS):
                own = batch.slice(start, BLOCK_DOCUMENTS)
                for at, n in pieces(own["text"], BLOCK_BYTES):
                    words, bounds = hashed_words(own["text"].slice(at, n), ALPHANUMERIC)
                    hit = np.flatnonzero(known[words & np.uint64(len(known) - 1)])
                    term = np.minimum(np.searchsorted(terms, words[hit]), max(0, len(terms) - 1))
                    same = terms[term] == words[hit] if len(terms) else np.zeros(0, bool)
                    doc = np.searchsorted(bounds, hit[same], "right") - 1
                    pairs, tfs = np.unique(term[same] * n + doc, return_counts=True)
                    held, counts = np.unique(pairs // n, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([block], pa.int64()),
                            pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), own["doc_id"].slice(at, n)),
                            *[_lists(x, pa.int32()) for x in (np.diff(bounds), held, counts, pairs % n, tfs)],
                        ],
                        ["block", "doc_ids", "lengths", "terms", "counts", "docs", "tfs"],
                    )
                    block += 1

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(posted, _POSTINGS)


class Owner(NamedTuple):
    """What the owner of some terms knows: its terms with their weights, the totals, and the most that each query can still gain afterwards."""

    weights: dict[int, int]
    documents: int
    words: int
    open: np.ndarray
    last: bool


def owners(group: Group, df: dict[int, int], documents: int, words: int) -> list[Owner]:
    """The terms that occur, dealt to ``OWNERS`` by rising document frequency so that each has about as many postings."""
    order = sorted(df, key=lambda t: (df[t], t))
    share = np.cumsum([df[t] for t in order]) * OWNERS / max(1, sum(df.values()))
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) for t in order}
    out, open_ = [], np.zeros(len(group.ids), np.int64)
    for k in reversed(range(OWNERS)):
        own = {t: weight[t] for t, x in zip(order, share) if min(OWNERS - 1, int(x - 1e-9)) == k}
        out.append(Owner(own, documents, words, open_.copy(), k == OWNERS - 1))
        for t in own:
            queries, times = group.named[t]
            open_[queries] += 1_000_000 * weight[t] * times  # a term adds less than this, however often it occurs
    return out[::-1]


def _added(group: Group, owner: Owner, bundles: pa.Table, own: pa.Table) -> pa.Table:
    """The bundles of one block after ``owner`` has added its terms' scores; after the last owner, the best documents."""
    if not len(own):
        raise RuntimeError("a bundle came to a block without postings")
    block, ids = own["block"][0].as_py(), own["doc_ids"].combine_chunks().flatten()
    lengths, terms, counts, docs, tfs = (own[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in own.column_names[2:])
    scores = np.zeros((len(group.ids), len(lengths)), np.int64)
    if len(bundles):
        found, score = (bundles[c].combine_chunks() for c in ("docs", "scores"))
        scores[np.repeat(bundles["query"].to_numpy(), np.diff(found.offsets.to_numpy())), found.flatten().to_numpy()] = score.flatten().to_numpy()
    size = 25 + 75 * lengths * owner.documents // max(1, owner.words)
    gain = 1_000_000_000 * tfs // (1000 * tfs + 8 * size[docs])
    end = np.cumsum(counts)
    for term, a, b in zip(terms.tolist(), (end - counts).tolist(), end.tolist()):
        if term in owner.weights:
            queries, times = group.named[term]
            scores[queries[:, None], docs[a:b]] += (owner.weights[term] * times)[:, None] * gain[a:b]
    order = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    out = []
    for query in np.flatnonzero(scores.any(1)).tolist():
        own_scores = scores[query]
        least = max(1, int(np.partition(own_scores, -BEST)[-BEST]) if len(own_scores) >= BEST else 1)
        found = np.flatnonzero((own_scores > 0) & (own_scores + owner.open[query] >= least))
        if owner.last:
            found = found[np.lexsort((order[found], -own_scores[found]))[:BEST]]
        out.append((query, found, own_scores[found]))
    sizes = [len(x[1]) for x in out]
    found, score = (np.concatenate([np.zeros(0, np.int64), *[x[k] for x in out]]) for k in (1, 2))
    if owner.last:
        return pa.table([pa.array(np.repeat([x[0] for x in out], sizes), pa.int32()), ids.take(pa.array(found)), pa.array(score)], ["query", "doc_id", "score"])
    bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x, kind)) for x, kind in ((found, pa.int32()), (score, pa.int64()))]
    return pa.table([pa.array([block] * len(out), pa.int64()), pa.array([x[0] for x in out], pa.int32()), *lists], ["block", "query", "docs", "scores"])


def _best(documents: DataFrame, group: Group, path: str) -> DataFrame:
    """query (its place in the group), rank, doc_id and score of the best documents of each query of ``group``."""
    spark = documents.sparkSession
    postings(documents, group.terms).write.parquet(path)
    own = spark.read.schema(_POSTINGS).parquet(path)
    lengths = own.select(F.explode("lengths").alias("n"))
    totals = lengths.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = own.select(F.explode(F.arrays_zip("terms", "counts")).alias("x")).groupBy("x.terms").agg(F.sum("x.counts"))
    bundles = spark.createDataFrame([], _BUNDLES)
    for owner in owners(group, dict(map(tuple, held.collect())), *totals):  # a row for each term of the group at most
        stage = bundles.groupBy("block").cogroup(own.groupBy("block"))
        bundles = stage.applyInArrow(functools.partial(_added, group, owner), _FOUND if owner.last else _BUNDLES)
    ranking = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return bundles.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= BEST)


def search(spark: SparkSession, documents: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``BEST`` best ``documents`` (doc_id, text) for each row of ``queries`` (item_id, text): item_id, rank, doc_id, score."""
    work = run_folder(spark, "ranked_search")
    kind = queries.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    for k, group in enumerate(query_groups(queries.select("item_id", "text"))):
        names = spark.createDataFrame(list(enumerate(group.ids)), f"query int, item_id {kind}")
        best = _best(documents, group, f"{work}/postings-{k}").join(F.broadcast(names), "query")  # GROUP_QUERIES rows at most
        best.select("item_id", "rank", "doc_id", "score").write.parquet(f"{work}/found-{k}")
        found = found.union(spark.read.parquet(f"{work}/found-{k}"))
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most."""
    return search(spark, load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
