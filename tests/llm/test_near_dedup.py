import random
import re

from skyframe.llm import near_dedup
from skyframe.llm.components import components
from tests.llm.rows import documents, odd_texts, sentence


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """The smallest id that each id reaches over links of 75 % or more."""
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_groups_match_brute_force(spark):
    random.seed(3)
    rows = [(100 + i, sentence(1000 * i, 60)) for i in range(10)]
    for i in range(60):  # copies of copies, each with a few words replaced or cut
        words = random.choice(rows)[1].split(" ")
        for _ in range(random.randint(0, 2)):
            words[random.randrange(len(words))] = f"new{random.random()}"
        rows.append((200 + i, " ".join(words[random.randint(0, 3) :])))
    rows += [(1, None), (2, ""), (3, "\n \t"), (4, "short one"), (5, "SHORT  one"), (6, "short"), (7, sentence(0, 5) + " " + sentence(0, 5)), (8, "nul\x00l is a letter here"), (9, "nul\x00l is a letter")]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.grouped(spark, documents(spark, rows)).collect()}
    assert found == brute_force(rows)


def test_odd_rows_and_columns_stay_as_they_are(spark):
    table = documents(spark, odd_texts())
    kept = near_dedup.without_near_duplicates(spark, table)
    assert kept.columns == table.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "5", "6", "None"]  # one of the repeated rows
    assert near_dedup.without_near_duplicates(spark, documents(spark, [])).count() == 0


def test_only_the_copy_goes_where_ids_are_missing(spark):
    rows = [(1, sentence(0)), (None, sentence(0)), (None, sentence(1000))]
    rest = near_dedup.without_near_duplicates(spark, documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.text) for r in rest) == [("1", sentence(0)), ("None", sentence(1000))]


def test_components_of_a_long_path(spark, tmp_dir):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101)], "a bigint, b bigint")
    found = {r.node: r.root for r in components(spark, edges, tmp_dir + "/c").collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}
