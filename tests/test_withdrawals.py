"""Rows of withdrawn source files leave all layer tables, and no other row does."""

from __future__ import annotations

from datetime import datetime

from lineforge.plans import stream_jobs
from lineforge.schemas import TOPIC_RECORD
from lineforge.sinks import tables
from lineforge.sources.workspace import new_run_dir

AT = datetime(2026, 6, 1)
as_bytes = lambda text: None if text is None else bytearray(text.encode())
LINES = [  # key and value of the raw records of each batch
    [("mail/a.txt", "Same"), ("notes/a.txt", "Same"), (None, "Same"), ("Mail/a.txt", "Kept"), ("mail", "Kept")],
    [("mail/b.txt", "Gone"), ("mail/", " "), ("mail/a.txt", "Same")],
    [("notes/mail/a.txt", "Kept"), ("", None)],
]


def test_only_touched_batches_are_written_again(spark):
    run_dir = new_run_dir(spark, "withdraw")
    all_records, kept = [], {"bronze": [], "silver": []}
    for batch, rows in enumerate(LINES):
        records = [(as_bytes(key), as_bytes(value), "raw-data", batch, offset, AT, 0, None) for offset, (key, value) in enumerate(rows)]
        all_records += records
        spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(f"{run_dir}/topic")
        for offset, (key, value) in enumerate(rows):
            if not (key or "").startswith("mail/"):
                kept["bronze"].append((batch, offset, value))
                kept["silver"] += [(batch, offset, value)] if value and value.strip(" ") else []
    stream = stream_jobs.read_topic_stream(spark, f"{run_dir}/topic", max_files_per_trigger=1)
    outputs = stream_jobs.run_layers(spark, stream, run_dir)
    records = spark.createDataFrame(all_records, TOPIC_RECORD)
    files = lambda: set(tables.current(spark, outputs.bronze_table).where("partition = 2").selectExpr("input_file_name() as f").toPandas().f)
    untouched = files()
    assert stream_jobs.withdraw_files(spark, records, outputs, "mail/", f"{run_dir}/first") == 6
    assert files() == untouched
    listed = spark.read.parquet(f"{run_dir}/first")  # names of records only; rows that stay are written once, to their table
    assert sorted(map(tuple, listed.collect())) == [(0, 0), (1, 0), (1, 1), (1, 2)]
    for again in (False, True):
        found = {name: tables.current(spark, name) for name in (outputs.bronze_table, outputs.silver_table, outputs.gold_table)}
        assert sorted(found[outputs.bronze_table].select("partition", "offset", "line").collect()) == kept["bronze"]
        assert sorted(found[outputs.silver_table].select("partition", "offset", "original_line").collect()) == kept["silver"]
        assert sorted(found[outputs.gold_table].select("partition", "offset", "normalized_line").collect()) == [(p, o, v.lower()) for p, o, v in kept["silver"]]
        if not again:
            assert stream_jobs.withdraw_files(spark, records, outputs, "mail/", f"{run_dir}/second") == 0


def test_the_job_withdraws_mail(spark, odd_dir):
    found = stream_jobs.withdraw_source_files(spark, odd_dir)
    records = spark.read.parquet(f"{odd_dir}/raw_records.parquet")
    stay = records.where("key is null or not startswith(key, cast('mail/' as binary))")
    assert 0 < stay.count() < records.count()
    bronze = found.where("layer = 'bronze'").select("partition", "offset")
    assert bronze.exceptAll(stay.select("partition", "offset")).count() == 0 and bronze.count() == stay.count()
    counts = {r.layer: r["count"] for r in found.groupBy("layer").count().collect()}
    assert counts["silver"] == counts["gold"] < counts["bronze"]
