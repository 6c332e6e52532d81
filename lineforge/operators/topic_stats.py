"""Jobs over the raw topic's records: partition health, consumer lag, late and re-sent records.

A topic partition can hold a third of all records, so no job here gives one
task a whole partition. Where a result depends on order within a partition
(late records, records after a commit), offsets are cut into fixed blocks:
the work inside a block runs in parallel across blocks, and only a small
per-block summary is ordered along the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineforge.functions.records import decode_utf8, header_number, to_millis
from lineforge.functions.text import normalize
from lineforge.operators.layers import valid_lines

# Offsets per block for order-dependent jobs; blocks bound the rows one task orders.
OFFSETS_PER_BLOCK = 1 << 20


def _block(offset_col: str = "offset", block_size: int = OFFSETS_PER_BLOCK):
    return F.floor(F.col(offset_col) / F.lit(block_size)).cast("bigint")


def partition_summary(records: DataFrame) -> DataFrame:
    """One row per partition: counts, offset range and gaps, time range, nulls and value bytes."""
    summary = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return summary.select(
        "partition",
        "records",
        "min_offset",
        "max_offset",
        ((F.col("max_offset") - F.col("min_offset") + 1) - F.col("records")).alias("offset_gaps"),
        "min_ts",
        "max_ts",
        "null_keys",
        "null_values",
        "bytes",
    )


def commits_in_force(commits: DataFrame, group_id: str | None = None, topic: str | None = None) -> DataFrame:
    """The latest commit per (group_id, partition): committed_offset and committed_at."""
    if group_id is not None:
        commits = commits.where(F.col("group_id") == F.lit(group_id))
    if topic is not None:
        commits = commits.where(F.col("topic") == F.lit(topic))
    latest = commits.groupBy("group_id", "partition").agg(
        F.max_by(F.struct("committed_offset", "committed_at"), "committed_at").alias("c")
    )
    return latest.select("group_id", "partition", "c.committed_offset", "c.committed_at")


def consumer_lag(
    commits: DataFrame,
    records: DataFrame,
    topic: str | None = None,
    block_size: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Per group and partition: the commit in force, the log end and the records at or after it.

    Records are counted per offset block first. The records of whole blocks above
    a commit come from a running sum over the block counts; only the records of
    the block holding the commit offset are compared one by one.
    """
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    force = commits_in_force(commits, topic=topic)
    recs = records.select("partition", "offset", _block("offset", block_size).alias("block"))

    block_counts = recs.groupBy("partition", "block").agg(F.count(F.lit(1)).alias("n"))
    ends = block_counts.groupBy("partition").agg(F.sum("n").alias("records"))
    log_end = recs.groupBy("partition").agg((F.max("offset") + 1).alias("log_end"))

    # Commit markers ride along the block counts; at equal block the marker sorts
    # first, so the running sum from the top counts only blocks strictly above it.
    positioned = force.where(F.col("committed_offset").isNotNull()).select(
        "group_id",
        "partition",
        "committed_offset",
        F.floor(F.col("committed_offset") / F.lit(block_size)).cast("bigint").alias("block"),
    )
    markers = positioned.select(
        "partition", "block", F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("kind"), "group_id", "committed_offset"
    )
    counts = block_counts.select(
        "partition",
        "block",
        "n",
        F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("group_id"),
        F.lit(None).cast("bigint").alias("committed_offset"),
    )
    down = Window.partitionBy("partition").orderBy(F.desc("block"), F.asc("kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    above = (
        markers.unionByName(counts)
        .withColumn("above", F.sum("n").over(down))
        .where(F.col("kind") == 0)
        .select("group_id", "partition", "committed_offset", "block", "above")
    )
    boundary = (
        recs.join(positioned, ["partition", "block"])
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", "partition")
        .agg(F.count(F.lit(1)).alias("at_block"))
    )
    lag_rows = above.join(boundary, ["group_id", "partition"], "left").select(
        "group_id", "partition", (F.col("above") + F.coalesce("at_block", F.lit(0))).alias("lag_after")
    )
    return (
        force.join(lag_rows, ["group_id", "partition"], "left")
        .join(ends, "partition", "left")
        .join(log_end, "partition", "left")
        .select(
            "group_id",
            "partition",
            "committed_offset",
            "committed_at",
            "log_end",
            F.when(F.col("committed_offset").isNull(), F.coalesce("records", F.lit(0)))
            .otherwise(F.coalesce("lag_after", F.lit(0)))
            .cast("bigint")
            .alias("lag"),
        )
    )


def late_records(records: DataFrame, block_size: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Records whose timestamp is below the largest timestamp of earlier offsets in the partition.

    prior_max combines the running maximum inside the record's offset block with
    the maximum of all earlier blocks, taken from a small per-block summary.
    """
    recs = records.select("partition", "offset", "timestamp", _block("offset", block_size).alias("block"))
    in_block = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = recs.withColumn("local_max", F.max("timestamp").over(in_block))

    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_max = (
        recs.groupBy("partition", "block")
        .agg(F.max("timestamp").alias("block_max"))
        .withColumn("before_block", F.max("block_max").over(earlier))
        .select("partition", "block", "before_block")
    )
    joined = local.join(block_max, ["partition", "block"], "left").withColumn(
        "prior_max", F.greatest("local_max", "before_block")
    )
    return joined.where(F.col("timestamp") < F.col("prior_max")).select(
        "partition",
        "offset",
        "timestamp",
        "prior_max",
        (F.unix_millis("prior_max") - F.unix_millis("timestamp")).alias("lateness_ms"),
    )


def repeated_records(records: DataFrame) -> DataFrame:
    """Keyed records sent more than once: equal key, value (nulls equal) and headers list."""
    keyed = records.where(F.col("key").isNotNull())
    groups = keyed.groupBy("key", "value", "headers").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("offset", "partition")).alias("first"),
        F.max("offset").alias("last_offset"),
    )
    return groups.where(F.col("copies") > 1).select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("first_offset"),
        decode_utf8("key").alias("source_file"),
        "copies",
        "last_offset",
    )


def record_origin(records: DataFrame) -> DataFrame:
    """Per record: partition, offset, source file (the decoded key), header line numbers, line."""
    return records.select(
        "partition",
        "offset",
        decode_utf8("key").alias("source_file"),
        header_number("headers", "line_no").alias("line_no"),
        header_number("headers", "line_count").alias("line_count"),
        to_millis("timestamp").alias("ingest_time"),
        "timestamp",
        decode_utf8("value").alias("line"),
    )


def lineage(records: DataFrame) -> DataFrame:
    """Each valid line with its source file, line number, announced line count, partition and offset."""
    origin = valid_lines(record_origin(records))
    return origin.select(
        "partition",
        "offset",
        "source_file",
        "line_no",
        "line_count",
        "ingest_time",
        normalize("line").alias("normalized_line"),
    )


# Line numbers of a file are counted in blocks of this many, so that no task gets a whole file.
LINE_BLOCK = 10_000


def loss_by_file(records: DataFrame) -> DataFrame:
    """Files whose announced line count disagrees with the line numbers received.

    Records are reduced to one row per (file, line number), then to one per block of line numbers. A
    block is wholly within the announced count or beyond it, but for the one that holds its end; only
    that block's lines are looked at one by one.
    """
    origin = record_origin(records.where(F.col("key").isNotNull()))
    per_line = origin.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("n"), F.max("line_count").alias("max_count"))
    per_line = per_line.withColumn("block", F.when(F.col("line_no") >= 1, F.floor((F.col("line_no") - 1) / LINE_BLOCK)))
    blocks = per_line.groupBy("source_file", "block").agg(F.count(F.lit(1)).alias("lines"), F.sum("n").alias("n"), F.max("max_count").alias("max_count"))
    expected = blocks.groupBy("source_file").agg(F.max("max_count").alias("expected")).where(F.col("expected").isNotNull())
    end = F.when(F.col("expected") % LINE_BLOCK != 0, F.floor(F.col("expected") / LINE_BLOCK))
    inside = F.coalesce((F.col("block") + 1) * LINE_BLOCK <= F.col("expected"), F.lit(False))
    whole = blocks.join(expected, "source_file").where(~F.coalesce(F.col("block") == end, F.lit(False)))
    last = per_line.join(expected.withColumn("block", end), ["source_file", "block"])
    within = F.col("line_no") <= F.col("expected")
    counted = whole.select("source_file", "expected", "lines", "n", inside.alias("inside")).unionByName(
        last.select("source_file", "expected", F.lit(1).cast("long").alias("lines"), "n", within.alias("inside"))
    )
    per_file = counted.groupBy("source_file", "expected").agg(
        F.coalesce(F.sum(F.when(F.col("inside"), F.col("lines"))), F.lit(0)).alias("received"),
        F.coalesce(F.sum(F.when(F.col("inside"), F.col("n"))), F.lit(0)).alias("in_range_records"),
        F.coalesce(F.sum(F.when(~F.col("inside"), F.col("n"))), F.lit(0)).alias("out_of_range"),
    )
    result = per_file.select(
        "source_file",
        F.col("expected").cast("bigint").alias("expected"),
        F.col("received").cast("bigint").alias("received"),
        (F.col("expected") - F.col("received")).cast("bigint").alias("missing"),
        (F.col("in_range_records") - F.col("received")).cast("bigint").alias("resent"),
        F.col("out_of_range").cast("bigint").alias("out_of_range"),
    )
    return result.where((F.col("missing") > 0) | (F.col("resent") > 0) | (F.col("out_of_range") > 0))
