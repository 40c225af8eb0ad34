import random

from skyframe.llm import line_dedup
from tests.llm.rows import documents, odd_texts, sentence


def test_earliest_of_equal_and_near_lines_stays(spark):
    line = sentence(0, 12)
    rows = [
        (1, f"{line}\nfirst only"), (2, line.upper()), (3, line.replace("word4 ", "other ")), (4, line.replace("word7 ", "")),
        (5, line + " more"), (6, line.replace("word4 ", "other ").replace("word8 ", "y ")), (7, "first  only\nfirst one"), (8, None), (9, "\n\n"),
    ]
    found = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no, r.equal) for r in line_dedup.repeated(spark, documents(spark, rows)).collect()}
    # Line 6 has two words changed against line 1, and only one against line 3, which doesn't stay.
    assert found == {(2, 0): (1, 0, True), (3, 0): (1, 0, False), (4, 0): (1, 0, False), (5, 0): (1, 0, False), (7, 0): (1, 1, True)}


def test_every_line_that_goes_has_one_that_stays(spark):
    random.seed(5)
    lines = [" ".join(random.choices("abc", k=random.randint(1, 6))) for _ in range(150)]
    lines += [" ".join(f"w{k}" for k in range(n)) for n in range(2, 9)]  # each one word longer than the one before
    staying, expected = {}, {}
    for i, line in enumerate(lines):
        near = next((k for k, other in staying.items() if line_dedup.one_word_apart(other, line)), None)
        if near is None:
            staying[i] = line
        else:
            expected[i] = (near, lines[near] == line)
    rows = [(i // 4, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)]
    found = line_dedup.repeated(spark, documents(spark, rows)).collect()
    assert {4 * r.doc_id + r.line_no: (4 * r.keep_doc_id + r.keep_line_no, r.equal) for r in found} == expected


def test_short_lines_one_word_apart(spark):
    rows = [(1, "Home News About Contact"), (2, "Home News Imprint Contact"), (3, "all rights reserved"), (4, "rights reserved"), (5, "rights waived"), (6, "home")]
    found = {(r.doc_id, r.keep_doc_id, r.equal) for r in line_dedup.repeated(spark, documents(spark, rows)).collect()}
    assert found == {(2, 1, False), (4, 3, False)}


def test_rows_with_missing_or_repeated_ids(spark):
    line = sentence(0, 12)
    near = line.replace("word4 ", "other ")
    rows = [(1, line), (2, "short"), (2, f"a\nb\nc\n{near}"), (None, f"{line}\nfirst"), (None, f"second\n{near}"), (None, "third"), (None, "third")]
    rest = line_dedup.without_repeated_lines(spark, documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.text) for r in rest) == [
        ("1", line), ("2", "a\nb\nc"), ("2", "short"), ("None", "first"), ("None", "second"), ("None", "third"), ("None", "third")
    ]


def test_odd_rows_and_columns_stay_as_they_are(spark):
    table = documents(spark, odd_texts())
    rest = line_dedup.without_repeated_lines(spark, table)
    assert rest.columns == table.columns and rest.count() == 7
    assert line_dedup.repeated(spark, documents(spark, [])).count() == 0


def test_one_word_apart():
    assert line_dedup.one_word_apart("a b c", "A  b c") and line_dedup.one_word_apart("a b c", "a c") and line_dedup.one_word_apart("a b c", "a x c")
    assert not line_dedup.one_word_apart("a b c", "b a c") and not line_dedup.one_word_apart("a b c", "a")
