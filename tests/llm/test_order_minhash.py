import hashlib
import random

from pyspark.sql import functions as F

from skyframe.llm.order_minhash import COORDINATES, DIGITS, fingerprint, likeness
from tests.llm.rows import documents, odd_texts, sentence


def share(a, b, width=5):
    """What the likeness estimates, by brute force: the share of 4,000 random orders in which the same two shingles come first, in the same text order."""

    def numbered(text):
        words, seen, out = text.lower().split(), {}, []
        for k in range(max(1, len(words) - width + 1)):
            s = tuple(words[k : k + width])
            seen[s] = seen.get(s, 0) + 1
            out.append((s, seen[s]))
        return out

    left, right = numbered(a), numbered(b)
    both = list(dict.fromkeys(left + right))
    equal = 0
    for _ in range(4000):
        rank = {x: random.random() for x in both}
        pick = lambda own: [x[0] for x in sorted(sorted(own, key=rank.get)[:2], key=own.index)]
        equal += pick(left) == pick(right)
    return equal / 4000


def likenesses(spark, pairs):
    table = spark.createDataFrame(pairs, "a string, b string")
    return [r[0] for r in table.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]


def test_likeness_estimates_common_ordered_shingles(spark):
    random.seed(2)
    text = sentence(0, 120)
    changed = text.replace("word30 ", "other ").replace("word80 ", "")
    moved = sentence(60, 60) + " " + sentence(0, 60)
    repeated = sentence(0, 30) + " " + sentence(0, 30)
    pairs = [(text, changed), (text, moved), (text, sentence(0, 80) + " " + sentence(500, 40)), (repeated, sentence(0, 30)), (text, sentence(900, 100))]
    found = likenesses(spark, pairs)
    for (a, b), near in zip(pairs, found):
        assert abs(near - share(a, b)) < 0.2  # three standard deviations of 64 coordinates
    assert found[0] > found[1] > found[4] == 0  # the same shingles in another order are less alike


def test_equal_texts_and_odd_rows(spark):
    rows = odd_texts() + [(20, "a b"), (21, "A  b"), (22, "a b c d e f"), (23, "b a")]
    found = {r.doc_id: r.f for r in documents(spark, rows).select("doc_id", fingerprint("text").alias("f")).collect()}
    assert found[1] == found[2] == found[3] == ""
    assert found[20] == found[21] != found[23]
    assert {len(found[i]) for i in (None, 5, 6, 20, 22)} == {COORDINATES * DIGITS}
    assert likenesses(spark, [("", " "), ("", "a"), ("a", "a"), (None, "a b")]) == [1, 0, 1, 0]
    assert documents(spark, []).select(fingerprint("text"), likeness(fingerprint("text"), fingerprint("text"))).count() == 0


def test_fingerprints_do_not_depend_on_the_batch(spark):
    texts = [hashlib.sha256(bytes([i])).hexdigest() + " " + sentence(i, i) for i in range(200)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    alone = [table.where(F.col("text") == t).select(fingerprint("text")).first()[0] for t in texts[::50]]
    together = {r.text: r.f for r in table.coalesce(1).select("text", fingerprint("text").alias("f")).collect()}
    assert alone == [together[t] for t in texts[::50]]
