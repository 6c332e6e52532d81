"""Published lines against their input, table appends, and the bounds of the processing stamp."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from lineforge.functions.stamps import processing_stamp, refined_json, stamp_or_now
from lineforge.plans import layer_jobs, stream_jobs
from lineforge.plans.common import table
from lineforge.sinks import tables
from lineforge.sources.workspace import new_run_dir


def test_raw_lines_are_published_unchanged_and_unkeyed(spark, odd_dir):
    want = Counter(r.value and bytes(r.value) for r in table(spark, odd_dir, "raw_records").select("value").collect())
    found = stream_jobs.publish_raw_lines(spark, odd_dir).collect()
    assert Counter(r.value and bytes(r.value) for r in found) == want and all(r.key is None for r in found)


def test_refined_messages_hold_the_silver_rows(spark, odd_dir):
    at = datetime(2026, 7, 1, 2, 3, 4, 567891)
    silver = layer_jobs.silver_lines(spark, odd_dir).withColumn("processed_at", stamp_or_now(at))
    want = Counter(map(tuple, silver.select("partition", "offset", refined_json()).collect()))
    assert Counter(map(tuple, stream_jobs.publish_refined_json(spark, odd_dir, at).collect())) == want
    assert all('"processed_at":"2026-07-01T02:03:04.567Z"}' in text for _, _, text in want)


def test_appends_keep_earlier_rows_and_the_schema(spark):
    run_dir = new_run_dir(spark, "append")
    database, at = stream_jobs.database_of(run_dir), datetime(2026, 6, 1)
    rows = lambda *lines: spark.createDataFrame([(at, line, at) for line in lines], "stored_at timestamp, line string, ingest_time timestamp")
    for lines in (["a", "a"], [None], ["b"]):
        name = tables.ensure_bronze_table(spark, database, f"{run_dir}/tables")
        tables.append(rows(*lines), name)
    assert Counter(r.line for r in spark.table(name).collect()) == {"a": 2, None: 1, "b": 1}
    assert spark.table(name).columns == ["line", "ingest_time", "stored_at"]


def test_stamps_are_now_in_whole_milliseconds(spark):
    before = datetime.now(timezone.utc) - timedelta(milliseconds=1)
    found = spark.range(0, 1000, 1, 4).select(F.unix_micros(processing_stamp()).alias("at")).distinct().collect()
    after = datetime.now(timezone.utc)
    assert len(found) == 1 and found[0].at % 1000 == 0
    assert before.timestamp() * 1e6 <= found[0].at <= after.timestamp() * 1e6
    fixed = spark.range(1).select(stamp_or_now(datetime(2026, 6, 1, 0, 0, 0, 1999))).first()[0]
    assert fixed == datetime(2026, 6, 1, 0, 0, 0, 1000)
