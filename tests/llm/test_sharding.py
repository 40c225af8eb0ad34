import zlib

import numpy as np

from skyframe.llm.sharding import communication_matrix, sharded
from tests.llm.rows import documents, odd_texts


def test_matrix_sums():
    sizes = np.array([100, 0, 7, 1000])
    matrix = communication_matrix(sizes, 16, 1)
    assert (matrix.sum(1) == sizes).all() and np.ptp(matrix.sum(0)) <= 1 and (matrix >= 0).all()


def test_matrix_of_billions_of_rows():
    sizes = np.array([900_000_000, 3, 2_500_000_000, 700_000_001])
    matrix = communication_matrix(sizes, 16, 1)
    assert (matrix.sum(1) == sizes).all() and np.ptp(matrix.sum(0)) <= 1 and (matrix >= 0).all()


def test_every_row_has_one_place(spark):
    rows = [(100 + i, "é" * (i % 7)) for i in range(500)] + odd_texts()
    found = sharded(spark, documents(spark, rows)).collect()
    facts = lambda i, text: (str(i), len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
    assert sorted(facts(*r) for r in rows) == sorted((str(r.doc_id), r["size"], r.text_crc32) for r in found)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {31, 32}


def test_blocks_leave_no_gaps(spark, monkeypatch):
    monkeypatch.setattr("skyframe.llm.sharding.BLOCK_ROWS", 10)
    found = sharded(spark, documents(spark, [(i, "x") for i in range(300)]), shards=3).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in range(3) for k in range(100)]
    assert sharded(spark, documents(spark, [])).count() == 0
