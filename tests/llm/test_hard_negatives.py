"""Hard-negative mining against all inner products, on small random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineforge.llm import hard_negatives as mining

SCHEMA = "score string, id long, label int, task int, vector array<long>"


def expected(rows: dict[int, tuple[int, np.ndarray]], anchors: list[int], k: int) -> list[tuple]:
    out = []
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-int(vector @ v), i, x == label) for i, (x, v) in rows.items() if i != anchor)
        for positive, i, _ in [s for s in scored if s[2]][:k]:
            hard = [s for s in scored if not s[2] and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:k]
            out += [(anchor, i, rank + 1, j, -positive, -score) for rank, (score, j, _) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize(("spread", "lengths"), [(3, 1), (60, 20)])
def test_negatives_equal_brute_force(spark, monkeypatch, spread, lengths):
    monkeypatch.setattr(mining, "BUCKET_ROWS", 64)
    monkeypatch.setattr(mining, "TASK_QUERIES", 16)
    chance = np.random.default_rng(4)
    centres = chance.integers(-spread, spread + 1, (6, 12))
    rows = {}
    for i in chance.permutation(900).tolist():  # close groups, each with several labels, repeated and zero vectors
        vector = centres[i % 6] + chance.integers(-spread // 3, spread // 3 + 1, 12)
        rows[i - 100] = (int(chance.integers(0, 3)), vector * int(chance.integers(1, lengths + 1)) * (i % 50 != 0))
    for i in range(100):
        rows[2000 + i] = (i % 2, centres[0])
    stored = [("clash", i, label, 1, vector.tolist()) for i, (label, vector) in rows.items()]
    odd = [("", None, 1, 1, [1]), ("", 3001, None, 1, [1]), ("", 3010, 1, 1, None), ("", 3020, 1, 1, [1, None])]
    frame = spark.createDataFrame(stored + stored[:50] + odd, SCHEMA)
    found = mining.hard_negatives(frame, F.col("id") % 10 == 0, 4, 4)
    want = expected(rows, [i for i in rows if i % 10 == 0], 4)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 500


def test_few_rows_give_few_negatives(spark):
    rows = [("", 0, 1, 1, [10]), ("", 1, 1, 1, [10, 0]), ("", 2, 2, 1, [9]), ("", 3, 2, 1, [7])]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 100, 90)]
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") == 0).count() == 0


def test_buckets_leave_out_most_rows_of_other_directions():
    chance = np.random.default_rng(6)
    rows = chance.integers(-100, 100, (2000, 8))
    bucket = mining.Bucket(np.arange(2000), np.zeros(2000, int), rows)
    scores = rows @ rows[0]
    least = int(np.sort(scores)[-5])
    found = bucket.candidates(rows[0], least)
    assert set(np.flatnonzero(scores >= least)) <= set(found.tolist()) and len(found) < 1000
