"""Reports over the raw topic's records and its consumer groups' commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineforge.operators import quality, refined_lag, topic_stats
from lineforge.plans.common import records, table
from lineforge.sources.topic import RAW_TOPIC

# Reference SQL (DuckDB) over the stored tables registered as views; the tests compare each job with it.

PARTITION_SUMMARY_SQL = """
SELECT partition,
       count(*) AS records,
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       (max("offset") - min("offset") + 1) - count(*) AS offset_gaps,
       min("timestamp") AS min_ts,
       max("timestamp") AS max_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0) AS bytes
FROM raw_records
GROUP BY partition
"""

CONSUMER_LAG_SQL = """
WITH in_force AS (
  SELECT group_id, partition, committed_offset, committed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY group_id, partition ORDER BY committed_at DESC) AS rn
        FROM consumer_offsets WHERE topic = 'raw-data')
  WHERE rn = 1
), log_ends AS (
  SELECT partition, max("offset") + 1 AS log_end FROM raw_records GROUP BY partition
)
SELECT c.group_id, c.partition, c.committed_offset, c.committed_at, e.log_end,
       (SELECT count(*) FROM raw_records r
        WHERE r.partition = c.partition
          AND (c.committed_offset IS NULL OR r."offset" >= c.committed_offset)) AS lag
FROM in_force c LEFT JOIN log_ends e ON c.partition = e.partition
"""

LATE_RECORDS_SQL = """
SELECT partition, "offset", "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM (SELECT partition, "offset", "timestamp",
             max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM raw_records)
WHERE "timestamp" < prior_max
"""

REPEATED_RECORDS_SQL = """
SELECT arg_min(partition, "offset") AS partition,
       min("offset") AS first_offset,
       decode(key) AS source_file,
       count(*) AS copies,
       max("offset") AS last_offset
FROM raw_records
WHERE key IS NOT NULL
GROUP BY key, value, headers
HAVING count(*) > 1
"""


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: records, offset range and gaps, time range, null keys and values, bytes."""
    recs = records(spark, tables_dir, ["partition", "offset", "timestamp", "key", "value"])
    return topic_stats.partition_summary(recs)


def consumer_group_lag(spark: SparkSession, tables_dir: str, topic: str = RAW_TOPIC) -> DataFrame:
    """Per group and partition: the commit in force, the log end and the records still to read."""
    commits = table(spark, tables_dir, "consumer_offsets")
    recs = records(spark, tables_dir, ["topic", "partition", "offset"])
    return topic_stats.consumer_lag(commits, recs, topic=topic)


def late_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records older than an earlier record of their partition, and by how many milliseconds."""
    return topic_stats.late_records(records(spark, tables_dir, ["partition", "offset", "timestamp"]))


def repeated_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records the producer sent more than once."""
    recs = records(spark, tables_dir, ["key", "value", "headers", "partition", "offset"])
    return topic_stats.repeated_records(recs)


def line_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid line traced to its source file, line number, partition and offset."""
    recs = records(spark, tables_dir, ["partition", "offset", "key", "headers", "timestamp", "value"], heavy=True)
    return topic_stats.lineage(recs)


def ingest_loss_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files with lines missing, re-sent or numbered outside their announced count."""
    recs = records(spark, tables_dir, ["partition", "offset", "key", "headers", "timestamp", "value"])
    return topic_stats.loss_by_file(recs)


def per_file_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: records, line numbers, line kinds, normalized characters and time range."""
    recs = records(spark, tables_dir, ["partition", "offset", "key", "headers", "timestamp", "value"], heavy=True)
    summary = quality.file_line_summary(topic_stats.record_origin(recs))
    return summary.select(
        "source_file",
        "records",
        "distinct_line_nos",
        "null_lines",
        "blank_lines",
        "valid_lines",
        "empty_normalized",
        "total_characters",
        "first_ts",
        "last_ts",
    )


def refined_topic_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each partition of the refined topic trails the raw records it was made from."""
    return refined_lag.lag_by_partition(table(spark, tables_dir, "refined_messages"), records(spark, tables_dir, ["partition", "offset", "timestamp", "value"]))
