"""Revisit resolution and exact top-k search on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from lineforge.llm.revisits import RECORD_SCHEMA, resolve
from lineforge.llm.top_k import top_k


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hours: datetime(2026, 6, 1) + timedelta(hours=hours)
    tag = lambda value: [("ETag", value), ("Content-Length", "0")]
    rows = [
        ("a", "http://www.Site.org/x/", at(0), 200, [("etag", "1"), ("Content-Length", "9")], "old"),
        ("b", "https://site.org/x#top", at(30), 200, [("ETag", "2"), ("Content-Length", "8")], "new"),
        ("r1", "https://site.org/x", at(29), 304, tag("1"), None),
        ("r2", "https://site.org/x", at(100), 304, tag('W/2'), None),
        ("r3", "https://site.org/x", at(31), 304, tag("1"), None),
        ("r4", "https://site.org/x", at(0), 304, None, None),
        ("r5", "https://site.org/other", at(5), 304, None, None),
        ("r6", None, None, 304, None, None),
    ]
    found = {r.record_id: r for r in resolve(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}
    assert {k: (r.outcome, r.response_id, r.payload_digest) for k, r in found.items()} == {
        "r1": ("resolved", "a", "old"), "r2": ("resolved", "b", "new"), "r3": ("validator_mismatch", None, None),
        "r4": ("no_response", None, None), "r5": ("no_response", None, None), "r6": ("no_response", None, None),
    }
    assert sorted(map(tuple, found["r2"].headers)) == [("Content-Length", "8"), ("ETag", "W/2")]


def test_top_k_equals_brute_force_with_ties(spark):
    chance = np.random.default_rng(5)
    vectors = {int(i): chance.integers(-3, 4, 40) for i in chance.permutation(600)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(9000, None), (9001, [1, None])]
    found = top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 20 == 0, 7).collect()
    want = []
    for q in (i for i in vectors if i % 20 == 0):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:7]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert top_k(spark.createDataFrame([], "id long, vector array<long>"), F.col("id") % 20 == 0).count() == 0


def test_a_response_stored_twice_resolves_a_revisit_once(spark):
    at = lambda hours: datetime(2026, 6, 1) + timedelta(hours=hours)
    response = ("a", "http://site.org", at(0), 200, [("ETag", "1")], "digest")
    rows = [response, response, ("r", "http://site.org", at(1), 304, None, None)]
    assert [(r.record_id, r.response_id) for r in resolve(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()] == [("r", "a")]
