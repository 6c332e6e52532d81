"""Layer jobs over a stored topic: bounded batches, group commits, re-sent lines, timed batches, whole batches."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lineforge.plans import stream_jobs
from lineforge.schemas import TOPIC_RECORD
from lineforge.sources.topic import read_topic_stream
from lineforge.sources.workspace import new_run_dir
from lineforge.streaming import backlog
from lineforge.streaming.layers import create_outputs, layer_rows

T0 = datetime(2026, 6, 2)


class Stop(Exception):
    """Stops a job between two sinks."""


def record(partition, offset, value=b"Line", key=b"a.txt", headers=None):
    return (key, value, "raw-data", partition, offset, T0 + timedelta(seconds=offset), 0, headers)


def put(spark, topic_dir, rows):
    """Add records to the topic as one file."""
    spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(topic_dir)


def job_outputs(spark, run_dir, **how):
    return create_outputs(spark, f"{run_dir}/tables", stream_jobs.database_of(run_dir), stream_jobs.RECORD_KEY_SCHEMA, **how)


def test_plans_are_bounded_and_leave_nothing_out():
    chance = random.Random(4)
    for _ in range(200):
        offsets = {p: sorted(chance.sample(range(5, 90), chance.randint(1, 60))) for p in range(chance.randint(1, 4))}
        width, most = chance.randint(1, 6), chance.randint(6, 30)
        waiting = [backlog.Block(p, max(o) + 1, len(o)) for p, own in offsets.items() for k in range(90) if (o := [x for x in own if x // width == k])]
        plan = backlog.plan(waiting, {0: 5}, most, 3)
        taken = Counter((p, x, batch) for batch, p, start, stop in plan for x in offsets[p] if start <= x < stop)
        assert {(p, x) for p, x, _ in taken} == {(p, x) for p, own in offsets.items() for x in own} and sum(taken.values()) == sum(map(len, offsets.values()))
        assert max(Counter(batch for _, _, batch in taken).values()) <= most
        for p, own in offsets.items():  # ranges follow each other, and end with the last record
            ranges = [(start, stop) for _, q, start, stop in plan if q == p]
            assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:])) and ranges[-1][1] == own[-1] + 1


def test_one_large_file_is_worked_off_in_bounded_batches(spark):
    run_dir = new_run_dir(spark, "bounded")
    put(spark, f"{run_dir}/topic", [record(o % 3, 2 * o, [b"One", None, b" ", b"\xff"][o % 4]) for o in range(300)])
    outputs = job_outputs(spark, run_dir)

    def run(**how):
        return backlog.work_off(spark, f"{run_dir}/topic", outputs, f"{run_dir}/state", "group", max_records=80, **how)

    def stop(sink, batch):
        if (sink, batch) == ("gold", 1):
            raise Stop

    with pytest.raises(Stop):
        run(on_sink_written=stop)
    assert {r.batch for r in backlog.commits(spark, f"{run_dir}/state").collect()} == {0}
    assert run() >= 3 and run() == 0
    rows = backlog.rows_read(spark, outputs).collect()
    assert Counter((r.partition, r.offset) for r in rows) == Counter((o % 3, 2 * o) for o in range(300))
    assert max(Counter(r.batch for r in rows).values()) <= 80
    assert {(r.line, r.valid, r.normalized_line) for r in rows} == {("One", True, "one"), (None, False, None), (" ", False, None), (chr(0xFFFD), True, chr(0xFFFD))}
    assert Counter(r.sink for r in layer_rows(spark, outputs).collect()) == {"bronze": 300, "silver": 150, "gold": 150, "refined": 150}


def test_a_batch_reads_only_its_own_records(spark, monkeypatch):
    run_dir, read = new_run_dir(spark, "own"), {}
    put(spark, f"{run_dir}/topic", [record(o % 2, o) for o in range(60)])
    monkeypatch.setattr(backlog, "layer_writer", lambda *_: lambda rows, batch: read.update({batch: (set(rows.inputFiles()), rows.count())}))
    assert backlog.work_off(spark, f"{run_dir}/topic", job_outputs(spark, run_dir), f"{run_dir}/state", "group", max_records=20) == len(read) >= 3
    assert sum(n for _, n in read.values()) == 60
    assert all(f"/batch={batch}/" in file for batch, (files, _) in read.items() for file in files)


def test_a_later_run_reads_only_new_records(spark):
    run_dir = new_run_dir(spark, "commits")
    topic_dir, state = f"{run_dir}/topic", f"{run_dir}/state"
    put(spark, topic_dir, [record(0, o) for o in range(10, 20)])  # the later offsets lie in the first file
    put(spark, topic_dir, [record(0, o) for o in range(10)] + [record(1, o) for o in range(4)])
    outputs = job_outputs(spark, run_dir)
    backlog.work_off(spark, topic_dir, outputs, state, "group", starts={0: 3}, max_records=6)
    put(spark, topic_dir, [record(0, 20), record(1, 7), record(2, 0)])
    assert backlog.work_off(spark, topic_dir, outputs, state, "group", starts={0: 3}) == 1
    rows = backlog.rows_read(spark, outputs).collect()
    assert sorted((r.partition, r.offset) for r in rows) == [(0, o) for o in range(3, 21)] + [(1, o) for o in [*range(4), 7]] + [(2, 0)]
    second = [tuple(r) for r in backlog.commits(spark, state).where("run = 2").select("partition", "run_start", "committed_offset").collect()]
    assert sorted(second) == [(0, 20, 21), (1, 4, 8), (2, None, 1)]


def test_resent_lines_are_kept_once_in_any_order(spark):
    run_dir = new_run_dir(spark, "resends")
    topic_dir, line_no = f"{run_dir}/topic", lambda n: [("line_no", str(n).encode())]
    keyed = [record(0, 1, headers=line_no(1)), record(0, 5, headers=line_no(1)), record(0, 9, headers=line_no(1)), record(0, 7, headers=line_no(2))]
    more = [record(1, 5, headers=line_no(1)), record(0, 2, key=b"b.txt"), record(0, 3, key=b"b.txt"), record(0, 4, key=b"b.txt", headers=[]), record(0, 6, b"\xff"), record(0, 8, b"\xfe")]
    unkeyed = [record(0, o, key=None) for o in (11, 12)] + [record(0, o, value) for o, value in ((13, None), (14, None), (15, b"  "))]
    rows = keyed + more + unkeyed
    first = {}
    for row in sorted(rows, key=lambda r: r[4]):
        first.setdefault((row[3], row[0], row[1], repr(row[7]), row[4] if row[0] is None else None), row)
    want = {(r[3], r[4]) for r in first.values() if r[1] and r[1].strip()}
    random.Random(1).shuffle(rows)
    for start in range(0, len(rows), 4):  # each run restarts the job on its checkpoint, with a file or two more
        put(spark, topic_dir, rows[start : start + 2])
        if rows[start + 2 : start + 4]:
            put(spark, topic_dir, rows[start + 2 : start + 4])
        silver = stream_jobs.drop_resends(spark, topic_dir, run_dir, max_files_per_trigger=1)
    found = [(r.partition, r.offset) for r in silver.collect()]
    assert len(found) == len(set(found)) and set(found) == want
    bronze = spark.table(f"{stream_jobs.database_of(run_dir)}.bronze_lines")
    assert bronze.count() == len(rows)


def test_a_timed_job_takes_each_arrival_once(spark):
    run_dir = new_run_dir(spark, "timed")
    topic_dir = f"{run_dir}/topic"
    put(spark, topic_dir, [record(0, o) for o in range(5)])
    query, outputs = stream_jobs.start_layers(spark, read_topic_stream(spark, topic_dir), run_dir, interval="1 second")
    try:
        query.processAllAvailable()
        put(spark, topic_dir, [record(0, o) for o in range(5, 8)])
        query.processAllAvailable()
    finally:
        query.stop()
    found = layer_rows(spark, outputs, batch="batch").groupBy("sink", "batch").agg(F.sort_array(F.collect_list("offset")).alias("o")).collect()
    batches = sorted({r.batch for r in found})
    assert len(batches) == 2 and len(found) == 8
    assert all(r.o == (list(range(5)) if r.batch == batches[0] else [5, 6, 7]) for r in found)


def test_readers_see_only_finished_batches(spark):
    run_dir = new_run_dir(spark, "whole")
    topic_dir = f"{run_dir}/topic"
    put(spark, topic_dir, [record(0, 0)])
    put(spark, topic_dir, [record(0, 1)])

    def stop(sink, batch):
        if (sink, batch) == ("gold", 1):
            raise Stop

    def run(hook=None):
        return stream_jobs.run_layers(spark, read_topic_stream(spark, topic_dir, max_files_per_trigger=1), run_dir, hook, whole_batches=True)

    with pytest.raises(RuntimeError):
        run(stop)
    seen = [r.sink for r in layer_rows(spark, job_outputs(spark, run_dir, whole_batches=True)).collect()]
    assert sorted(seen) == ["bronze", "gold", "refined", "silver"]
    assert layer_rows(spark, job_outputs(spark, run_dir)).count() == 7  # without the marks, the unfinished batch shows
    assert layer_rows(spark, run()).count() == 8


def test_tasks_share_the_waiting_lines_of_a_batch(spark):
    folder = new_run_dir(spark, "test-groups")
    text = F.concat_ws(" ", *[F.sha2(F.concat("id", F.lit(f"-{k}")), 512) for k in range(8)])
    columns = {"key": F.lit(None).cast("binary"), "value": text.cast("binary"), "topic": F.lit("raw-data"), "partition": F.lit(0), "offset": F.col("id")}
    rows = spark.range(0, 20_000, 1, 1).withColumns(columns).withColumn("timestamp", F.current_timestamp())
    backlog.lay_out(rows, [(0, 0, 0, 20_000)], ("partition", "offset"), f"{folder}/waiting")
    batch = spark.read.parquet(f"{folder}/waiting/batch=0")
    assert len(batch.inputFiles()) == 1 and batch.count() == 20_000
    assert pq.ParquetFile(batch.inputFiles()[0].removeprefix("file://")).num_row_groups > 2
