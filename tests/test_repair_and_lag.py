"""Replayed batches, the refined topic's lag, and reports that normalize each line only as often as they must."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from lineforge.operators import refined_lag, replays
from lineforge.plans import quality_jobs, stream_jobs, topic_jobs
from lineforge.schemas import BRONZE_LINES
from lineforge.sinks import tables
from lineforge.sources.workspace import new_run_dir
from lineforge.streaming import stages

START = datetime(2026, 6, 1)


def repaired(rows: list[tuple]) -> Counter:
    batches = defaultdict(Counter)
    for row in rows:
        batches[row[2]][row] += 1
    return sum((Counter({row: n // math.gcd(*batch.values()) for row, n in batch.items()}) for batch in batches.values()), Counter())


def test_replayed_batches_are_undone(spark, monkeypatch):
    monkeypatch.setattr(replays, "REPEAT_BLOCK", 3)
    counts = [(2, 2, 4), (1, 2, 2), (6, 9, 21), (7,), (1,), (40, 60)]
    rows = [(line, START, START + timedelta(hours=k)) for k, batch in enumerate(counts) for line, n in zip((None, "a", "A "), batch) for _ in range(n)]
    counted = replays.counted_rows(spark.createDataFrame(rows, BRONZE_LINES))
    copies = replays.batch_copies(counted)
    once = replays.without_replays(counted, copies)
    assert Counter(map(tuple, once.collect())) == repaired(rows)
    assert {r.stored_at.hour: (r.copies, r.rows_removed) for r in replays.removed_rows(copies).collect()} == {0: (2, 4), 2: (3, 24), 3: (7, 6), 5: (20, 95)}
    again = replays.counted_rows(once)
    assert replays.removed_rows(replays.batch_copies(again)).count() == 0


def test_refined_topic_lag(spark, odd_dir):
    read = lambda name: spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).collect()
    millis = lambda t: (t - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
    raw = {(r.partition, r.offset): r for r in read("raw_records")}
    delays, count, furthest = defaultdict(list), Counter(), {}
    for m in read("refined_messages"):
        count[m.partition] += 1
        delays[m.partition] += [millis(m.timestamp) - millis(raw[key].timestamp)] if (key := (m.source_partition, m.source_offset)) in raw else []
        if None not in key:
            furthest[key[0]] = max(furthest.get(key[0], (-1, 0)), (key[1], -m.partition))
    behind = Counter()
    for (partition, offset), r in raw.items():
        valid = r.value is not None and bytes(r.value).strip(b" ") != b""
        if valid and partition in furthest and offset > furthest[partition][0]:
            behind[-furthest[partition][1]] += 1
    want = {p: (n, behind[p], sorted(d)[(len(d) - 1) // 2] if (d := delays[p]) else None, max(d, default=None)) for p, n in count.items()}
    assert {r[0]: tuple(r)[1:] for r in topic_jobs.refined_topic_lag(spark, odd_dir).collect()} == want


def test_messages_without_a_raw_record_have_no_delay(spark):
    messages = spark.createDataFrame([(0, None, None, START), (1, 5, 9, START)], "partition int, source_partition int, source_offset long, timestamp timestamp")
    records = spark.createDataFrame([(5, 10, START, b"x"), (5, 11, START, b" "), (6, 1, START, b"x")], "partition int, offset long, timestamp timestamp, value binary")
    assert sorted(map(tuple, refined_lag.lag_by_partition(messages, records).collect())) == [(0, 1, 0, None, None), (1, 1, 1, None, None)]


@pytest.mark.parametrize("job, steps", [(quality_jobs.unstable_normalization_lines, 2), (quality_jobs.top_repeated_normalized_lines, 1)])
def test_filters_do_not_repeat_normalization(spark, small_dir, job, steps):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == steps


def test_minutes_of_another_stream_do_not_count(spark):
    folder = new_run_dir(spark, "minutes")
    database = "minutes_" + folder.rsplit("-", 1)[-1]
    tables.create_database(spark, database, folder)
    name = tables.create_table(spark, database, "minutes", stream_jobs.QUALITY_SCHEMA, f"{folder}/minutes", replayable=True)
    for stream, batch, records in (("old", 7, 70), ("new", 0, 1), ("new", 1, 2)):
        tables.overwrite_batch(spark.createDataFrame([(START, records, 0, 0, 0, 0, 0)], stream_jobs.QUALITY_SCHEMA), name, stream, batch)
    assert [r.records for r in stages.latest_minutes(spark, name, "new").collect()] == [2]
