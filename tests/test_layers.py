"""Layer invariants on small built rows, and the plan shape of the layer transforms."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lineforge.functions.stamps import refined_json
from lineforge.operators import layers

T0 = datetime(2026, 6, 2, 3, 4, 5, 6000, tzinfo=timezone.utc)
STAMP = "2026-07-16 01:04:16.844"

# Odd rows on purpose: null, empty, spaces only, a tab only, a no-break space only,
# repeated lines, a long line and characters that NFKC changes.
LINES = [
    "  HELLO    AI DATA PIPELINE",
    None,
    "",
    "   ",
    "\t",
    chr(0xA0),
    "repeated line",
    "repeated line",
    "x" * 20000 + " END",
    chr(0xFB01) + "NE " + chr(0xFF21),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(0, i, line, T0) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "partition int, offset bigint, line string, ingest_time timestamp")


KEY = ("partition", "offset")


def test_bronze_keeps_every_record(raw):
    bronze = layers.bronze(raw, STAMP, keep=KEY)
    assert bronze.columns == ["partition", "offset", "line", "ingest_time", "stored_at"]
    rows = bronze.collect()
    assert len(rows) == len(LINES)
    assert Counter(r["line"] for r in rows) == Counter(LINES)


def test_silver_gold_refined_agree(raw):
    silver = layers.silver(raw, STAMP, keep=KEY)
    gold = layers.gold(silver, keep=KEY)
    refined = layers.refined(silver, keep=KEY)
    valid = [line for line in LINES if line is not None and line.strip(" ") != ""]
    assert silver.count() == gold.count() == refined.count() == len(valid)
    assert sorted(r["original_line"] for r in silver.collect()) == sorted(valid)
    # Gold equals silver without the original line, as a multiset.
    slim = Counter(tuple(r) for r in silver.drop("original_line").collect())
    assert slim == Counter(tuple(r) for r in gold.collect())
    # Repeated lines stay repeated.
    assert sum(1 for r in gold.collect() if r["normalized_line"] == "repeated line") == 2
    by_offset = {r["offset"]: r for r in silver.collect()}
    assert by_offset[4]["normalized_line"] == "" and by_offset[4]["character_count"] == 0
    assert by_offset[8]["character_count"] == 20004
    assert by_offset[9]["normalized_line"] == "fine a"


def test_refined_is_silver_as_json(spark, raw):
    silver = layers.silver(raw, STAMP, keep=KEY)
    refined = layers.refined(silver, keep=KEY)
    parsed = refined.select(*KEY, F.from_json("json", silver.drop(*KEY).schema, {"timeZone": "UTC"}).alias("r")).select(*KEY, "r.*")
    assert Counter(tuple(r) for r in parsed.collect()) == Counter(tuple(r) for r in silver.collect())


def test_layer_transforms_do_not_shuffle(raw):
    silver = layers.silver(raw, STAMP, keep=KEY)
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    gold_plan = layers.gold(silver, keep=KEY)._jdf.queryExecution().executedPlan().toString()
    assert gold_plan.count("ArrowEvalPython") == 1 and "Exchange" not in gold_plan


def test_normalizer_sees_valid_lines_only(raw):
    plan = layers.silver(raw, STAMP, keep=KEY)._jdf.queryExecution().optimizedPlan().toString()
    # The validity filter sits below the Python step in the plan.
    assert plan.index("ArrowEvalPython") < plan.rindex("Filter")
