"""The streaming layer job: fan-out, restart after a stop between two sink writes, no doubles."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lineforge.plans import stream_jobs
from lineforge.schemas import TOPIC_RECORD
from lineforge.sources.topic import read_topic_stream
from lineforge.sources.workspace import new_run_dir
from lineforge.streaming import layers as layer_stream

T0 = datetime(2026, 6, 2, 3, 4, 5, tzinfo=timezone.utc)

# Record values include a null, an empty value, spaces only, a tab, invalid UTF-8 and a repeat.
VALUES = [b"  HELLO    AI", None, b"", b"   ", b"\t", b"a\xffb", b"same", b"same", "café Ａ".encode()]


def _records(spark, offsets):
    rows = [
        (None, VALUES[o % len(VALUES)], "raw-data", o % 2, o, T0 + timedelta(milliseconds=o), 0, None)
        for o in offsets
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD)


CONTENT = ("sink", "partition", "offset", "line", "original_line", "normalized_line", "character_count")


def _content(df):
    return Counter(tuple(r) for r in df.select(*CONTENT).collect())


class Stop(RuntimeError):
    pass


def test_fan_out_and_restart(spark):
    run_dir = new_run_dir(spark, "test-restart")
    topic_dir = f"{run_dir}/topic"
    _records(spark, range(0, 20)).write.parquet(f"{topic_dir}/portion=1")

    def stop_after_silver(sink, batch_id):
        if sink == "silver":
            raise Stop(sink)

    def run(hook=None):
        return stream_jobs.run_layers(spark, read_topic_stream(spark, topic_dir), run_dir, on_sink_written=hook)

    with pytest.raises(RuntimeError):
        run(stop_after_silver)
    outputs = run()
    first = _content(layer_stream.layer_rows(spark, outputs))
    assert first == _content(layer_stream.layer_rows(spark, run()))  # no new input adds nothing
    _records(spark, range(20, 45)).write.parquet(f"{topic_dir}/portion=2")
    final = layer_stream.layer_rows(spark, run())

    # The uninterrupted run over all records, on a fresh checkpoint.
    clean_dir = new_run_dir(spark, "test-clean")
    _records(spark, range(0, 45)).write.parquet(f"{clean_dir}/topic")
    clean = layer_stream.layer_rows(spark, stream_jobs.run_layers(spark, read_topic_stream(spark, f"{clean_dir}/topic"), clean_dir))

    assert _content(final) == _content(clean)
    counts = Counter(r["sink"] for r in final.select("sink").collect())
    valid = sum(1 for o in range(45) if VALUES[o % len(VALUES)] not in (None, b"", b"   "))
    assert counts == {"bronze": 45, "silver": valid, "gold": valid, "refined": valid}
    # Each record appears once per sink.
    keys = final.groupBy("sink", "partition", "offset").count().where(F.col("count") > 1)
    assert keys.count() == 0
    decoded = {r["offset"]: r["line"] for r in final.where("sink = 'bronze'").collect()}
    assert decoded[5] == "a�b"
