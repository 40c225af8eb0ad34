import hashlib
import re

from skyframe.llm import exact_dedup
from tests.llm.rows import documents, odd_texts


def test_groups_match_brute_force(spark, tmp_dir):
    rows = [(9, "a b"), (4, "a \n\tb"), (7, "a b "), (8, "A b"), (3, "a\x1cb"), *odd_texts()]
    found = exact_dedup.deduplicate(spark, documents(spark, rows), f"{tmp_dir}/index").collect()
    groups = {}
    for i, text in rows:
        digest = hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).digest()
        groups.setdefault(digest, []).append(i)
    expected = [
        (i, min((x for x in ids if x is not None), default=None), len(ids), digest) for digest, ids in groups.items() for i in ids
    ]
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.keep_id, r.group_size, bytes(r.digest))) for r in found)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_later_batches_lose_against_the_index(spark, tmp_dir):
    index = f"{tmp_dir}/index"
    assert exact_dedup.without_copies(spark, documents(spark, [(5, "old"), (6, "old")]), index).count() == 1
    second = documents(spark, [(1, "old"), (2, "new"), (3, "new")])
    for _ in range(2):  # a batch that is given again gets the same result
        assert [r.doc_id for r in exact_dedup.without_copies(spark, second, index).collect()] == [2]


def test_only_the_copy_goes_where_ids_are_missing_or_repeated(spark, tmp_dir):
    rows = [(1, "a"), (None, "a"), (None, "b"), (2, "a"), (2, "c")]
    rest = exact_dedup.without_copies(spark, documents(spark, rows), f"{tmp_dir}/index").collect()
    assert sorted((str(r.doc_id), r.text) for r in rest) == [("1", "a"), ("2", "c"), ("None", "b")]


def test_one_of_repeated_rows_stays(spark, tmp_dir):
    table = documents(spark, [(None, "a"), (None, "a"), (None, "a "), (None, None), (3, "b"), (3, "b"), (4, "b")])
    rest = exact_dedup.without_copies(spark, table, f"{tmp_dir}/index")
    assert rest.columns == table.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in rest.collect()) == [("3", "b"), ("None", "None"), ("None", "a"), ("None", "a ")]


def test_empty_table(spark, tmp_dir):
    assert exact_dedup.without_copies(spark, documents(spark, []), f"{tmp_dir}/index").count() == 0
