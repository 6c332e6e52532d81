"""Stream jobs over tables stored as one file or as a folder, empty topics, and reprocessed windows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lineforge import lowercase
from lineforge.operators import topic_stats
from lineforge.plans import stream_jobs
from lineforge.schemas import TOPIC_RECORD
from lineforge.sinks.topic import read_messages
from lineforge.sources.topic import kafka_source_options
from lineforge.sources.workspace import new_run_dir


@pytest.fixture(scope="module")
def folder_dir(spark, odd_dir) -> str:
    """The same tables, each stored as a folder of part files."""
    out = new_run_dir(spark, "folder-tables")
    for name in ("raw_records", "inbox_files"):
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def test_streams_read_files_and_folders_alike(spark, odd_dir, folder_dir):
    inbox_lines = lambda *of: stream_jobs.layers_from_inbox_files(*of).select("sink", "path", "modified_at", "line_no", "line", "normalized_line")
    for job in (stream_jobs.publish_raw_lines, inbox_lines):
        one, many = (Counter(map(str, job(spark, d).collect())) for d in (odd_dir, folder_dir))
        assert one and one == many


def test_topic_of_blank_lines_gives_bronze_rows_only(spark):
    folder = new_run_dir(spark, "blank")
    rows = [(None, value, "raw-data", 0, k, datetime(2026, 6, 1), 0, None) for k, value in enumerate([b"", b"   ", None])]
    spark.createDataFrame(rows, TOPIC_RECORD).write.parquet(f"{folder}/raw_records.parquet")
    assert stream_jobs.layers_from_raw_topic(spark, folder).count() == 3
    assert read_messages(spark, f"{folder}/never_written").count() == 0


@pytest.mark.parametrize("block", [1, 3, 10_000])
def test_loss_by_file_counts_blocks_and_their_end(spark, monkeypatch, block):
    monkeypatch.setattr(topic_stats, "LINE_BLOCK", block)
    # Made-up files: (line numbers received, announced count).
    files = {"a": ([1, 2, 2, 4, 7, 8], 7), "b": ([1, 2, 3], 3), "c": ([2, 3, 3, 3], 2), "d": ([1], 9)}
    header = lambda name, value: (name, str(value).encode())
    rows = [(f.encode(), b"x", "raw-data", 0, k, datetime(2026, 6, 1), 0, [header("line_no", n), header("line_count", count)]) for f, (lines, count) in files.items() for k, n in enumerate(lines)]
    want = defaultdict(tuple)
    for name, (lines, count) in files.items():
        inside = [n for n in lines if n <= count]
        row = (count, len(set(inside)), count - len(set(inside)), len(inside) - len(set(inside)), len(lines) - len(inside))
        if any(row[2:]):
            want[name] = row
    assert {r[0]: tuple(r)[1:] for r in topic_stats.loss_by_file(spark.createDataFrame(rows, TOPIC_RECORD)).collect()} == want


def test_kafka_options():
    options = kafka_source_options("broker:9092", max_offsets_per_trigger=10)
    assert options["includeHeaders"] == "true" and options["startingOffsets"] == "earliest"
    assert options["subscribe"] == "raw-data" and options["maxOffsetsPerTrigger"] == "10"


def test_full_lowercase_mapping(spark):
    pairs = [("Ⱟ", "ⱟ"), ("Ꟁ", "ꟁ"), ("İ", "i̇"), ("ΟΔΟΣ", "οδος"), ("STRASSE ß", "strasse ß")]
    found = spark.createDataFrame(pairs, "a string, b string").select(lowercase(F.col("a")), "b").collect()
    assert all(a == b for a, b in found)
