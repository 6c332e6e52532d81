"""Per-minute line quality of a stream, counted again in plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

from lineforge.plans import stream_jobs
from lineforge.schemas import TOPIC_RECORD
from lineforge.sources.workspace import new_run_dir

VALUES = [b" One ", None, b"", b"   ", b"\t", b"two"]
#: Records, null lines, blank lines, valid lines, empty normalized lines and characters of each value.
COUNTS = [(1, 0, 0, 1, 0, 3), (1, 1, 0, 0, 0, 0), (1, 0, 1, 0, 0, 0), (1, 0, 1, 0, 0, 0), (1, 0, 0, 1, 1, 0), (1, 0, 0, 1, 0, 3)]


def test_minutes_are_counted_with_late_records(spark):
    folder, start = new_run_dir(spark, "minutes"), datetime(2026, 6, 2, 3, 4)
    rows, want = [], defaultdict(lambda: [0] * 6)
    for offset in range(60):
        at = start + timedelta(seconds=37 * (offset * 7 % 60))  # not in order of time
        rows.append((None, VALUES[offset % 6], "raw-data", 0, offset, at, 0, None))
        minute = want[at.replace(second=0)]
        minute[:] = [a + b for a, b in zip(minute, COUNTS[offset % 6])]
    spark.createDataFrame(rows, TOPIC_RECORD).repartition(3).write.parquet(f"{folder}/raw_records.parquet")
    found = stream_jobs.ingest_quality_by_minute(spark, folder).collect()
    columns = ("records", "null_lines", "blank_lines", "valid_lines", "empty_normalized", "total_characters")
    assert {r.minute: [r[c] for c in columns] for r in found} == dict(want)
