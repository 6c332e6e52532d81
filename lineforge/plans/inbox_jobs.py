"""Jobs over the inbox's file drops: what the ingest takes, how the files look, and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.functions.stamps import processing_stamp
from lineforge.operators import deliveries, inbox
from lineforge.plans.common import table
from lineforge.sources.tables import read_or_empty
from lineforge.sources.workspace import new_run_dir
from lineforge.streaming.inbox import drop_line_messages, published_lines

SEND_SCHEMA = "path string, modified_at timestamp, line_no int, attempt int, sent_at timestamp, outcome string"

# Reference SQL (DuckDB) of the selection report: the last path segment decides.
FILE_SELECTION_SQL = """
SELECT path, modified_at, reason IS NULL AS selected, reason
FROM (SELECT path, modified_at,
             CASE WHEN starts_with(regexp_extract(path, '[^/]*$'), '.') THEN 'hidden'
                  WHEN NOT ends_with(regexp_extract(path, '[^/]*$'), '.txt') THEN 'extension' END AS reason
      FROM inbox_files)
"""


def _drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "inbox_files", ["path", "content", "size", "modified_at"], heavy=True)


def inbox_file_selection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drop, whether the ingest takes it, and why not."""
    return inbox.selection_report(table(spark, tables_dir, "inbox_files", ["path", "modified_at"]))


def inbox_file_decoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per selected drop: byte-order mark, invalid bytes, terminators, empty and blank lines."""
    return inbox.decoding_report(_drops(spark, tables_dir))


def ingest_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every selected text file, empty lines included, with 1-based line numbers."""
    return inbox.text_file_lines(_drops(spark, tables_dir))


def inbox_redrop_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file dropped more than once, the lines each new drop adds, removes or changes."""
    return inbox.redrop_changes(_drops(spark, tables_dir))


def check_inbox_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wanted file drop, whether all its lines were acknowledged and whether it left the inbox."""
    return deliveries.removal_report(_drops(spark, tables_dir), table(spark, tables_dir, "inbox_events"), table(spark, tables_dir, "send_log"))


def republish_lost_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the lines whose file left the inbox before any send of them was acknowledged."""
    folder = new_run_dir(spark, "lost-lines")
    return republish_lost(spark, _drops(spark, tables_dir), table(spark, tables_dir, "inbox_events"), table(spark, tables_dir, "send_log"), f"{folder}/raw_topic", f"{folder}/send_log")


def republish_lost(spark: SparkSession, drops: DataFrame, events: DataFrame, log: DataFrame, topic_dir: str, log_dir: str) -> DataFrame:
    """Publish each lost line once and log its acknowledged send; the lines published to ``topic_dir``.

    Columns: path, modified_at, line_no, value, and ``sends``, the attempts that ``log`` holds. Lines that
    are in ``topic_dir`` already are not lost, so a second run publishes nothing, and a run that stopped
    half-way is completed by the next.
    """
    lost = deliveries.lost_lines(drops, events, log)
    missing = lost.join(published_lines(spark, topic_dir), list(deliveries.LINE_KEY), "left_anti")
    drop_line_messages(missing).write.mode("append").parquet(topic_dir)
    there = published_lines(spark, topic_dir).join(lost.select(*deliveries.LINE_KEY, "sends"), list(deliveries.LINE_KEY))
    unlogged = there.join(read_or_empty(spark, log_dir, SEND_SCHEMA), list(deliveries.LINE_KEY), "left_anti")
    sent = unlogged.select(*deliveries.LINE_KEY, (F.col("sends") + 1).cast("int").alias("attempt"), processing_stamp().alias("sent_at"), F.lit(deliveries.ACKNOWLEDGED).alias("outcome"))
    sent.write.mode("append").parquet(log_dir)
    return there.select(*deliveries.LINE_KEY, "value", "sends")
