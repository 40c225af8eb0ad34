import os
import random
from array import array

import pytest

from skyframe.llm import bpe, tokenizer_folder
from tests.llm.rows import documents, odd_texts

TEXTS = [
    "<|endoftext|>a<|ENDOFTEXT|>b", "ΣΑΣ İstanbul ß ſ é \x1c\x85  x　y", "don't WE'LL 12345 ½ Ⅷ ²  =====", "日本語 👍🏽", "a" * 3000, "\x00\x01", "'S 'RE'", " ",
]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_ids_and_texts_match_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(f"{tokenizer_folder()}/word_bpe_49k.json")
    own.no_padding()
    own.no_truncation()
    rows = [(100 + i, text) for i, text in enumerate(TEXTS)] + odd_texts()
    found = bpe.encoded(spark, documents(spark, rows)).collect()
    ids = [own.encode(text or "", add_special_tokens=False).ids for _, text in rows]
    expected = [(i, e, own.decode(e, skip_special_tokens=False)) for (i, _), e in zip(rows, ids)]
    assert sorted((str(r.doc_id), r.ids, r.decoded) for r in found) == sorted((str(i), e, text) for i, e, text in expected)
    assert bpe.encoded(spark, documents(spark, [])).count() == 0


def test_lexicon_finds_its_words_and_no_others():
    entries = [(w, (k, k + 1)) for k, w in enumerate(sorted([b"tap", b"taps", b"top", b"tops", b"s"]))]
    lexicon = bpe.Lexicon(bpe.compile_lexicon(entries))
    assert lexicon.lookup([w for w, _ in entries] + [b"t", b"tapss", b"x", b""]) == [ids for _, ids in entries] + [None] * 4
    assert len(lexicon.key) == 6  # t, a, o, p, s and the s of "s": the ends of "taps" and "tops" are shared
    assert bpe.Lexicon(bpe.compile_lexicon([])).lookup([b"a"]) == [None]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_words_merged_together_get_the_ids_that_each_gets_alone():
    with open(f"{tokenizer_folder()}/word_bpe_49k.json", encoding="utf-8") as file:
        rules = bpe.WordRules(file.read())
    pick = random.Random(1)
    # Made-up words of one to 40 letters, some of which repeat a pair.
    words = ["".join(pick.choices("aabbeinorstthé日", k=n)) for n in range(1, 41) for _ in range(50)] + ["<|endoftext|>", "a" * 32, "a" * 33, "ab" * 16]
    assert [tuple(array("i", ids)) for ids in rules.merged_together(words)] == [rules.merged(word) for word in words]
    assert rules.merged_together([]) == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_frequent_words_fit_the_limit(spark, tmp_dir):
    with open(f"{tokenizer_folder()}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    rows = documents(spark, [(1, "a a a a b b b c c d"), (2, "a b c c e" + " " + "x" * 100), (3, "x" * 100), (4, None)])
    found = [sorted(bpe.frequent_words(rows, definition, limit, f"{tmp_dir}/{limit}")) for limit in (0, 1, 2, 3, 9)]
    assert found == [[], ["a"], ["a"], ["a", "b", "c"], ["a", "b", "c"]]  # b and c are equally frequent
