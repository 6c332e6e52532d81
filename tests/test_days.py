"""Folding small batches by day: no row is lost, doubled or changed, whatever happens in between."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lineforge.plans.stream_jobs import database_of
from lineforge.sinks import days, tables
from lineforge.sources.workspace import new_run_dir

SCHEMA = "line string, ingest_time timestamp, stored_at timestamp"


@pytest.fixture
def table(spark):
    run_dir = new_run_dir(spark, "days")
    return tables.create_layer_tables(spark, database_of(run_dir), f"{run_dir}/tables")[tables.BRONZE_TABLE]


def put(spark, table, batch, day, lines, hour=12):
    at = datetime(2026, 6, day, hour)
    tables.overwrite_batch(spark.createDataFrame([(line, at, at) for line in lines], SCHEMA), table, "s", batch)


def content(spark, table):
    return Counter((r.day.day, r.line) for r in days.read(spark, table, "stored_at").collect())


def parts(spark, table):
    return spark.sql(f"SHOW PARTITIONS {table}").count()


def test_finished_days_become_one_part(spark, table):
    put(spark, table, 0, 1, ["a", "a", None], hour=0)
    put(spark, table, 1, 1, ["a"], hour=23)
    put(spark, table, 2, 2, ["b"])
    put(spark, table, 3, 3, ["c"])
    put(spark, table, 4, 3, ["d", "d"])
    before = content(spark, table)
    assert days.fold(spark, table, "stored_at") == [date(2026, 6, 1), date(2026, 6, 2)]
    assert content(spark, table) == before == Counter({(1, "a"): 3, (1, None): 1, (2, "b"): 1, (3, "c"): 1, (3, "d"): 2})
    assert parts(spark, table) == 2  # only the newest day's batches are left
    files = spark.read.parquet(days.folder_of(spark, table)).groupBy("day").agg(F.countDistinct("_metadata.file_path").alias("files"))
    assert [r.files for r in files.collect()] == [1, 1]
    put(spark, table, 4, 3, ["d", "d"])  # the newest batch is written again
    assert days.fold(spark, table, "stored_at") == [] and content(spark, table) == before


def test_late_batches_join_their_day(spark, table):
    put(spark, table, 0, 1, ["a"])
    put(spark, table, 1, 2, ["b"])
    days.fold(spark, table, "stored_at")
    put(spark, table, 2, 1, ["late", "a"])
    want = Counter({(1, "a"): 2, (1, "late"): 1, (2, "b"): 1})
    assert content(spark, table) == want
    assert days.fold(spark, table, "stored_at") == [date(2026, 6, 1)] and content(spark, table) == want


def test_a_stop_before_the_batches_are_dropped_changes_nothing(spark, table, monkeypatch):
    put(spark, table, 0, 1, ["a"])
    put(spark, table, 1, 2, ["b"])
    with monkeypatch.context() as patch:
        patch.setattr(days, "_forget", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            days.fold(spark, table, "stored_at")
    assert content(spark, table) == Counter({(1, "a"): 1, (2, "b"): 1}) and parts(spark, table) == 2
    assert days.fold(spark, table, "stored_at") == [] and parts(spark, table) == 1
    assert content(spark, table) == Counter({(1, "a"): 1, (2, "b"): 1})


def test_an_empty_table_has_nothing_to_fold(spark, table):
    assert days.fold(spark, table, "stored_at") == [] and not content(spark, table)


def test_rows_stay_persisted_while_several_tables_take_them(spark, table):
    at = datetime(2026, 6, 1)
    rows = spark.createDataFrame([("a", at, at)], SCHEMA).persist()
    try:
        tables.overwrite_batch(rows, table, "s", 0)
        assert rows.storageLevel.useMemory
    finally:
        rows.unpersist()
    assert content(spark, table) == Counter([(1, "a")])
