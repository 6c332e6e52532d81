"""Publishing the files of an inbox to the raw topic, and clearing the inbox only afterwards.

Files are taken in rounds of bounded size, oldest first. A round publishes the lines of its files, then
records the files, and then hands them over for removal. Whatever stops the job, the next start
completes the last round:

* Stopped before the record was written: the files are still there and are published again under the
  same batch number, which replaces what the stopped round had written.
* Stopped after it: files of the last round that still lie in the inbox are handed over, not published.

So a file leaves the inbox only after all its lines are in the topic, and no line is there twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.sinks import topic
from lineforge.sources.tables import read_or_empty
from lineforge.sources.text_tree import TextFile, is_text_file, list_files, with_line_numbers
from lineforge.streaming.layers import stream_id_for

# Intake of one round: as many files, or as many bytes, whichever is reached first.
MAX_FILES = 10_000
MAX_BYTES = 1 << 30

RECORD_SCHEMA = "path string, size long, modified_us long"
LINE_HEADERS = ("path", "modified_at", "line_no")

TakeOut = Callable[[Sequence[str]], None]


def drop_line_messages(lines: DataFrame) -> DataFrame:
    """One unkeyed message per non-empty line, its bytes unchanged; headers name the drop and the line."""
    headers = [topic.header("path", F.col("path")), topic.header("modified_at", F.unix_micros("modified_at")), topic.header("line_no", F.col("line_no"))]
    return lines.where(F.octet_length("value") > 0).select(*topic.message(F.col("value"), headers=headers))


def published_lines(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The topic read back: path, modified_at and line_no from the headers, key and value."""
    value = lambda name, kind: topic.header_value("headers", name).cast(kind)
    return topic.read_messages(spark, topic_dir).select(
        value("path", "string").alias("path"),
        F.timestamp_micros(value("modified_at", "bigint")).alias("modified_at"),
        value("line_no", "int").alias("line_no"),
        "key",
        "value",
    )


def last_round(spark: SparkSession, record_dir: str) -> tuple[int, set[TextFile]]:
    """The number of the last recorded round and its files; -1 and none before the first."""
    record = read_or_empty(spark, record_dir, f"{RECORD_SCHEMA}, round int")
    number = record.agg(F.max("round")).first()[0]
    if number is None:
        return -1, set()
    return number, {TextFile(r.path, r.size, r.modified_us) for r in record.where(F.col("round") == number).collect()}


def next_files(files: Sequence[TextFile], max_files: int, max_bytes: int) -> list[TextFile]:
    """The oldest files within both limits; one that is too large by itself makes a round of its own."""
    taken, total = [], 0
    for file in sorted(files, key=lambda f: (f.modified_us, f.path)):
        total += file.size
        if taken and (len(taken) == max_files or total > max_bytes):
            break
        taken.append(file)
    return taken


def ingest_and_clear(
    spark: SparkSession,
    inbox_dir: str,
    topic_dir: str,
    record_dir: str,
    take_out: TakeOut,
    max_files: int = MAX_FILES,
    max_bytes: int = MAX_BYTES,
) -> int:
    """Publish every text file under ``inbox_dir``, hand it over for removal, and return how many there were.

    ``take_out`` gets the relative paths of published files and deletes or archives them; this library
    removes nothing from an inbox by itself. If a file is still there afterwards, the job fails, because
    it would be published again. ``record_dir`` belongs to one inbox and one topic. Other files stay
    untouched.
    """
    stream_id, count = stream_id_for(record_dir), 0
    number, recorded = last_round(spark, record_dir)
    while True:
        there = [file for file in list_files(inbox_dir) if is_text_file(file.path)]
        left = [file.path for file in there if file in recorded]
        if left:
            take_out(left)
            there = [file for file in list_files(inbox_dir) if is_text_file(file.path)]
            if kept := [file.path for file in there if file in recorded]:
                raise RuntimeError(f"{len(kept)} published files are still in the inbox, such as {kept[0]}")
        taken = next_files([file for file in there if file not in recorded], max_files, max_bytes)
        if not taken:
            return count
        number += 1
        topic.publish_batch(drop_line_messages(with_line_numbers(spark, inbox_dir, taken)), topic_dir, stream_id, number)
        # One small file, so the record is there as a whole or not at all.
        spark.createDataFrame(taken, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{record_dir}/round={number}")
        recorded, count = set(taken), count + len(taken)
