import math
import random
import re
from collections import Counter

from skyframe.llm import ranked_search
from tests.llm.rows import documents, odd_texts


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, queries):
    """query id -> [(doc_id, score)] by scoring every document for every query."""
    bags = [(i, Counter(terms(text)), len(terms(text))) for i, text in texts]
    n_docs, n_words = sum(n > 0 for _, _, n in bags), sum(n for _, _, n in bags)
    df = Counter(t for _, bag, _ in bags for t in bag)
    out = {}
    for query, text in queries:
        scored = []
        for i, bag, n in bags:
            m = 25 + 75 * n * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if bag[t])
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out[query] = [(None if none else i, -score) for score, none, i in sorted(scored)[:10]]
    return out


def ranked(spark, texts, queries):
    found = ranked_search.search(spark, documents(spark, texts), spark.createDataFrame(queries, "item_id int, text string, rank string")).collect()
    out = {query: [] for query, _, _ in queries}
    for r in sorted(found, key=lambda r: (r.item_id, r["rank"])):
        out[r.item_id].append((r.doc_id, r.score))
        assert r["rank"] == len(out[r.item_id])
    return out


def test_results_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 16)  # so that bundles lose documents
    monkeypatch.setattr(ranked_search, "GROUP_QUERIES", 5)
    random.seed(5)
    words = [f"w{k}é" if k % 3 else f"W{k}" for k in range(300)]
    text = lambda n: " ".join(words[min(299, int(random.expovariate(0.03)))] for _ in range(n))
    texts = odd_texts() + [(100 + i, text(random.randint(1, 60))) for i in range(400)] + [(1000 + i, "w1é same w2é, text-w200é") for i in range(30)]
    queries = [(i, text(random.randint(1, 25)), "x") for i in range(12)] + [(20, None, "x"), (21, " .,", "x"), (22, "same same text", "x"), (23, "nowhere", "x")]
    assert ranked(spark, texts, queries) == brute_force(texts, [q[:2] for q in queries])


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "some words", "x")]) == {1: []}
    assert ranked(spark, [(1, None)], []) == {}
