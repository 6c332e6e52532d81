"""Refined messages for raw records that the refined topic skipped."""

from __future__ import annotations

from datetime import datetime

from lineforge.plans import stream_jobs
from lineforge.sources.workspace import new_run_dir

T0 = datetime(2026, 6, 2)
VALUES = {0: b"Zero", 1: b" ONE ", 2: None, 3: b"  ", 4: b"\t", 5: b"a\xff", 6: b"Six", 7: b"Seven"}


def test_gaps_are_published_once(spark):
    topic_dir = f"{new_run_dir(spark, 'republish')}/refined"
    records = spark.createDataFrame([(p, o, v, T0) for p in range(3) for o, v in VALUES.items()], "partition int, offset long, value binary, timestamp timestamp")
    # Partition 0 got as far as offset 6, partition 1 has only messages without a full source, partition 2 is complete up to 1.
    sources = [(0, 0), (0, 6), (0, 6), (None, 5), (1, None), (2, 0), (2, 1)]
    messages = spark.createDataFrame([("refined-data", *s) for s in sources], "topic string, source_partition int, source_offset long")
    found = stream_jobs.republish_skipped(spark, records, messages, topic_dir)
    want = [(0, 1, " ONE ", "one", 3), (0, 4, "\t", "", 0), (0, 5, "a" + chr(0xFFFD), "a" + chr(0xFFFD), 2)]
    assert sorted(tuple(r)[:5] for r in found.collect()) == want and all(r.processed_at for r in found.collect())
    assert stream_jobs.republish_skipped(spark, records, messages, topic_dir).count() == 3
    more = messages.union(spark.createDataFrame([("refined-data", 0, 7)], messages.schema))
    assert stream_jobs.republish_skipped(spark, records, more, topic_dir).count() == 3
    more = messages.union(spark.createDataFrame([("refined-data", 1, 7)], messages.schema))
    assert stream_jobs.republish_skipped(spark, records, more, topic_dir).count() == 3 + 5
