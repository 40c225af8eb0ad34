import random
import re
from collections import Counter, defaultdict

from skyframe.llm import phrases
from tests.llm.rows import odd_texts

COLUMNS = "doc_id bigint, text string, lang string, phrase string, n int, place int"


def brute_force(rows, least, best):
    """Every phrase counted, for each language, by the definition."""
    f = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            f[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = {}
    for lang, counts in f.items():
        held, scored = Counter(), []
        for p, n in counts.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    held[p[i : i + k]] = max(held[p[i : i + k]], n if n >= least else 0)
        for p, a in counts.items():
            if len(p) > 1 and a >= least and not (held[p] and 100 * held[p] >= 80 * a):
                cut = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-cut[0], -a, " ".join(p).encode(), counts[p[: cut[1]]], counts[p[cut[1] :]]))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1):
            out[lang, rank] = (p.decode(), -a, l, r, n, -score)
    return out


def found(spark, rows):
    table = spark.createDataFrame([(i, text, lang, "x", 1, 2) for i, text, lang in rows], COLUMNS)
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in phrases.collocations(spark, table).collect()}


def test_phrases_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BEST", 40)
    random.seed(11)
    fixed = ["new york  City", "in\tspite of the", "à la carte", "Nul\x00l byte"]
    word = lambda: random.choice(fixed) if random.random() < 0.1 else f"w{int(random.expovariate(0.2))}"
    text = lambda: " ".join(word() + random.choice(["", "", "", "", ".", " ,", "\n"]) for _ in range(random.randint(0, 60)))
    rows = [(i, text(), random.choice(["en", "en", "de", None])) for i in range(600)]
    # A phrase of which all occurrences come late, and very many copies.
    rows += [(1000 + i, "late words come last", "en") for i in range(31)] + [(2000 + i, "copy of a copy of a copy", "fr") for i in range(500)]
    rows += [(i, t, None) for i, t in odd_texts()]
    expected = brute_force(rows, phrases.LEAST, 40)
    assert len(expected) > 60
    assert found(spark, rows) == expected


def test_empty_table(spark):
    assert found(spark, []) == {}
