"""Working off a stored topic in batches of bounded size, from where a consumer group left off.

Spark's file source bounds a micro-batch by whole files, so one large file makes one large batch. Here
the waiting records are cut into ranges of offsets, and no batch holds more than a given number of
records. (Kafka's own source does this with ``maxOffsetsPerTrigger``.)

The waiting records are read once and laid out by batch, and then the ranges are recorded, before the
first of them runs. So a batch reads only its own records, however the topic is stored. A batch is
written to all sinks, and then the group's offsets are committed. If the job stops in between, the next
start repeats exactly that range under the same batch number, which replaces what was written. Ranges
follow each other in every partition, so a commit never passes a record that is not yet in the layers.

Under ``state_dir``, which belongs to one group and topic: ``waiting``, the raw lines by batch; ``plans``
(batch, partition, start, stop); and ``commits``, in the shape of the consumer offsets. The owner may remove
the lines of batches that are committed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.functions.stamps import processing_stamp
from lineforge.functions.text import is_valid_line
from lineforge.sinks.tables import current, read_layer
from lineforge.sources.tables import read_or_empty
from lineforge.sources.topic import RAW_TOPIC, raw_lines, read_topic
from lineforge.streaming.layers import STAMP, LayerOutputs, SinkHook, layer_writer, stream_id_for

MAX_RECORDS = 10_000
# A backlog is worked off in about this many batches if that makes them larger than MAX_RECORDS.
BATCHES = 20
# Waiting lines are stored in row groups of this many bytes, so that all tasks share the few files of a batch.
ROW_GROUP_BYTES = 4 << 20

PLAN_SCHEMA = "batch long, partition int, start long, stop long"
COMMIT_SCHEMA = "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string, batch long, run int, run_start long"


class Block(NamedTuple):
    """Neighbouring records of a partition: how many there are, and the offset after the last."""

    partition: int
    stop: int
    records: int


def default_batch_size(records: int) -> int:
    return max(MAX_RECORDS, math.ceil(records / BATCHES))


def blocks(records: DataFrame, width: int) -> list[Block]:
    """The records counted by ranges of ``width`` offsets, in order of offset; one row each comes to the driver."""
    counted = records.groupBy("partition", F.floor(F.col("offset") / width).alias("block")).agg((F.max("offset") + 1).alias("stop"), F.count("*").alias("records"))
    return [Block(r.partition, r.stop, r.records) for r in counted.select("partition", "stop", "records").orderBy("partition", "stop").collect()]


def plan(waiting: Iterable[Block], starts: dict[int, int], max_records: int, first_batch: int) -> list[tuple[int, int, int, int]]:
    """Deal blocks to batches of at most ``max_records``: rows of batch, partition, start and stop.

    All partitions advance at about the same pace. A partition without a start begins at 0.
    """
    by_partition = defaultdict(list)
    for block in waiting:
        by_partition[block.partition].append(block)
    paced = sorted((i / len(own), block) for own in by_partition.values() for i, block in enumerate(own))
    ranges: dict[tuple[int, int], tuple[int, int]] = {}
    batch, filled, at = first_batch, 0, dict(starts)
    for _, (partition, stop, records) in paced:
        if filled and filled + records > max_records:
            batch, filled = batch + 1, 0
        start, _ = ranges.get((batch, partition), (at.get(partition, 0), 0))
        ranges[batch, partition] = (start, stop)
        at[partition], filled = stop, filled + records
    return [(batch, partition, start, stop) for (batch, partition), (start, stop) in sorted(ranges.items())]


def lay_out(records: DataFrame, ranges: list[tuple[int, int, int, int]], keep: Sequence[str], waiting_dir: str) -> None:
    """Write the raw lines of the records to a folder per batch, by the ranges of ``plan``.

    A layout that a stopped run left unfinished is replaced, since its batches were never recorded.
    """
    batches = F.broadcast(records.sparkSession.createDataFrame(ranges, PLAN_SCHEMA).withColumnRenamed("partition", "of"))
    inside = (F.col("partition") == F.col("of")) & (F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("stop"))
    lines = raw_lines(records.join(batches, inside), keep=("batch", *keep))
    rows = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", str(ROW_GROUP_BYTES))
    rows.partitionBy("batch").parquet(waiting_dir)


def _append(spark: SparkSession, rows: list[tuple], path: str, schema: str) -> None:
    """Add rows as one small file, which is there as a whole or not at all."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def commits(spark: SparkSession, state_dir: str) -> DataFrame:
    """All commits made under ``state_dir``, with the batch and the run that made them."""
    return read_or_empty(spark, f"{state_dir}/commits", COMMIT_SCHEMA)


def work_off(
    spark: SparkSession,
    topic_path: str,
    outputs: LayerOutputs,
    state_dir: str,
    group_id: str,
    starts: dict[int, int] | None = None,
    max_records: int | None = None,
    on_sink_written: SinkHook | None = None,
) -> int:
    """Write all waiting records of a stored topic to the layers and return the number of batches.

    ``starts`` holds the group's offsets from before its first run here; later runs go on from their own
    commits. ``max_records`` bounds each batch; by default it is ``MAX_RECORDS``, or a twentieth of the
    waiting records if that is more. Offsets are unique within a partition.
    """
    write = layer_writer(outputs, stream_id_for(state_dir), on_sink_written)
    done = commits(spark, state_dir).groupBy("partition").agg(F.max("committed_offset").alias("at"), F.max("batch").alias("batch"), F.max("run").alias("run")).collect()
    at = dict(starts or {}) | {row.partition: row.at for row in done}
    run, last, run_starts, count = max((row.run for row in done), default=0) + 1, max((row.batch for row in done), default=-1), dict(at), 0
    pending = sorted(map(tuple, read_or_empty(spark, f"{state_dir}/plans", PLAN_SCHEMA).where(F.col("batch") > last).collect()))
    while True:
        records = read_topic(spark, topic_path)
        if not pending:
            ahead = records.select("partition", "offset")
            for partition, offset in at.items():
                ahead = ahead.where((F.col("partition") != partition) | (F.col("offset") >= offset))
            waiting, partitions = ahead.agg(F.count("*"), F.countDistinct("partition")).first()
            if not waiting:
                return count
            most = max_records or default_batch_size(waiting)
            pending = plan(blocks(ahead, max(1, most // (4 * partitions))), at, most, last + 1)
            lay_out(records, pending, outputs.keep, f"{state_dir}/waiting")
            _append(spark, pending, f"{state_dir}/plans", PLAN_SCHEMA)
        last = pending[0][0]
        ranges, pending = [r[1:] for r in pending if r[0] == last], [r for r in pending if r[0] != last]
        write(spark.read.parquet(f"{state_dir}/waiting/batch={last}").withColumn(STAMP, processing_stamp()), last)
        at |= {partition: stop for partition, _, stop in ranges}
        now = spark.range(1).select(processing_stamp()).first()[0]
        _append(spark, [(group_id, RAW_TOPIC, p, stop, now, f"batch {last}", last, run, run_starts.get(p)) for p, _, stop in ranges], f"{state_dir}/commits", COMMIT_SCHEMA)
        count += 1


def rows_read(spark: SparkSession, outputs: LayerOutputs) -> DataFrame:
    """Every record in bronze with the batch that took it, whether it is valid, and its normalized form."""
    silver = read_layer(spark, outputs.silver_table).select("partition", "offset", "normalized_line", "character_count")
    bronze = current(spark, outputs.bronze_table).select("partition", "offset", F.col("batch_id").alias("batch"), "line")
    valid = F.coalesce(is_valid_line("line"), F.lit(False)).alias("valid")
    return bronze.join(silver, ["partition", "offset"], "left").select("partition", "offset", "batch", "line", valid, "normalized_line", "character_count")
