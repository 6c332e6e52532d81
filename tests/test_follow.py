"""Silver and gold after files were dropped again, in any order and over several starts of the job."""

from __future__ import annotations

import random
from datetime import datetime

from lineforge.plans import stream_jobs
from lineforge.schemas import INBOX_FILE
from lineforge.sources.workspace import new_run_dir

at = lambda hour: datetime(2026, 6, 1, hour)

DROPS = [
    ("a.txt", b"One\nTwo\nTwo\nThree", 1), ("a.txt", b"One\n\nNew", 2), ("A.txt", b"Other file", 1), ("gone.txt", b"x\ny", 1), ("gone.txt", b"", 3),
    ("blank.txt", b"x", 1), ("blank.txt", b"  \n", 2), ("b.txt", b"last\nlast", 5), ("b.txt", b"first", 4), ("c.csv", b"no", 1),
]


def test_newer_drops_replace_older_ones(spark):
    drops = [(path, content, len(content), at(hour)) for path, content, hour in DROPS]
    want = [("A.txt", 1, 1, "Other file"), ("a.txt", 2, 1, "One"), ("a.txt", 2, 3, "New"), ("b.txt", 5, 1, "last"), ("b.txt", 5, 2, "last")]
    run_dir = new_run_dir(spark, "follow")
    arrivals = drops + drops[:2]  # two drops are taken again
    random.Random(2).shuffle(arrivals)
    for start in (0, 5, 10):
        spark.createDataFrame(arrivals[start : start + 5], INBOX_FILE).repartition(2).write.mode("append").parquet(f"{run_dir}/drops")
        silver = stream_jobs.follow_drops(spark, f"{run_dir}/drops", run_dir, max_files_per_trigger=1)
    assert sorted((r.path, r.modified_at.hour, r.line_no, r.original_line) for r in silver.collect()) == want
    gold = spark.read.parquet(f"{run_dir}/latest/gold").where("line_no > 0")
    assert sorted((r.path, r.line_no, r.normalized_line) for r in gold.collect()) == [(path, n, line.lower()) for path, _, n, line in want]
    assert "original_line" not in gold.columns
    assert spark.table(f"{stream_jobs.database_of(run_dir)}.bronze_lines").where("path = 'gone.txt'").count() == 2
