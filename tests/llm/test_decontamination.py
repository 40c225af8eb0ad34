import re

from skyframe.llm import decontamination
from tests.llm.rows import documents, odd_texts, sentence

ITEMS = [("b", sentence(0, 14)), ("a", sentence(3, 12)), ("c", "Short item"), ("n", None), ("e", "  "), (None, sentence(500, 10)), ("b", sentence(0, 14))]


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text):
    own, hit, items = words(text), set(), set()
    for item, content in ITEMS:
        theirs = words(content)
        n = min(10, len(theirs))
        for k in range(len(theirs) - n + 1 if n else 0):
            for i in range(len(own) - n + 1):
                if own[i : i + n] == theirs[k : k + n]:
                    hit |= set(range(i, i + n))
                    items |= {item} - {None}
    return len(own), len(hit), sorted(items)


def test_hits_match_brute_force(spark, monkeypatch):
    rows = [
        (10, f"Before. {sentence(0, 14).upper()}, after"), (11, sentence(2, 9)), (12, sentence(2, 11) + " x " + sentence(2, 11)),
        (13, "a short-item and ÉTÉ short item"), (14, sentence(495, 20)), (15, "clean"),
    ] + odd_texts()[:6]
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    expected = sorted(repr((i, *brute_force(text))) for i, text in rows)
    for at_once in (1_000_000, 4):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
        found = decontamination.contamination(documents(spark, rows), items).collect()
        assert sorted(repr((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in found) == expected


def test_documents_or_spans_are_removed(spark):
    table = documents(spark, [(1, f"Keep this, {sentence(0, 10)}. And this."), (2, "clean"), (3, None)])
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert sorted(r.doc_id for r in decontamination.without_contaminated(table, items).collect()) == [2, 3]
    rest = decontamination.without_spans(table, items)
    assert rest.columns == table.columns
    assert {r.doc_id: r.text for r in rest.collect()} == {1: "Keep this, And this.", 2: "clean", 3: None}
    assert decontamination.without_contaminated(table, items.limit(0)).count() == 3
    assert decontamination.without_contaminated(table.limit(0), items).count() == 0
