"""Streaming and publishing jobs over the stored input tables.

Each job runs its streams with ``availableNow`` over a table of the input
folder read as a stream, writes under a fresh folder of the session's shared
folder (``spark.checkpoint.dir``), and returns what its sinks hold. Run with a
processing-time trigger instead, the same streams keep running as new files
arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from lineforge.functions.records import decode_utf8
from lineforge.functions.stamps import processing_stamp
from lineforge.operators import inbox, layers
from lineforge.operators.reconcile import reconcile_layers
from lineforge.operators.skipped import skipped_records
from lineforge.plans.bronze_jobs import bronze_window, read_silver, replace_window, reprocessed_silver, write_layers
from lineforge.plans.common import lines, table
from lineforge.sinks import tables, topic, withdrawals
from lineforge.sources.inbox import MAX_BYTES_PER_TRIGGER, read_drop_stream
from lineforge.sources.tables import read_or_empty, spread, table_glob, table_path
from lineforge.sources.topic import LAYER_CONSUMER_GROUP, RAW_TOPIC, kafka_source_options, raw_lines, read_kafka_stream, read_topic_stream
from lineforge.sources.workspace import new_run_dir
from lineforge.streaming import layers as layer_stream
from lineforge.streaming import backlog, follow, resends, resume, stages

RECORD_KEY_SCHEMA = StructType([StructField("partition", IntegerType()), StructField("offset", LongType())])
DROP_LINE_KEY_SCHEMA = StructType(
    [StructField("path", StringType()), StructField("modified_at", TimestampType()), StructField("line_no", IntegerType())]
)


def database_of(run_dir: str) -> str:
    return "lineforge_" + run_dir.rstrip("/").split("-")[-1]


def now_millis() -> datetime:
    """The current instant cut to the millisecond, as a fixed value for a whole job."""
    now = datetime.now(timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def raw_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic table of the input folder as a stream from its earliest record."""
    return read_topic_stream(spark, table_glob(tables_dir, "raw_records"), max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER)


def start_layers(spark: SparkSession, records_stream: DataFrame, run_dir: str, whole_batches: bool = False, **how):
    """Create the layer tables and start the fan-out over a stream of topic records; the query and its outputs.

    It runs one batch per interval until it is stopped. ``how`` is passed on to ``start_layer_stream``.
    """
    outputs = layer_stream.create_outputs(spark, f"{run_dir}/tables", database_of(run_dir), keep=RECORD_KEY_SCHEMA, whole_batches=whole_batches)
    records = raw_lines(records_stream, keep=("partition", "offset"))
    return layer_stream.start_layer_stream(records, outputs, f"{run_dir}/checkpoints/layers", **how), outputs


def run_layers(spark: SparkSession, records_stream: DataFrame, run_dir: str, on_sink_written=None, whole_batches: bool = False):
    """Create the layer tables and run the fan-out over a stream of topic records until drained."""
    query, outputs = start_layers(spark, records_stream, run_dir, whole_batches, available_now=True, on_sink_written=on_sink_written)
    stages.run_to_end(query)
    return outputs


def layers_from_raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver, gold and refined rows written by the streaming layer job, tagged by sink."""
    run_dir = new_run_dir(spark, "layers")
    outputs = run_layers(spark, raw_topic_stream(spark, tables_dir), run_dir)
    return layer_stream.layer_rows(spark, outputs)


def start_layers_from_kafka(spark: SparkSession, bootstrap_servers: str, run_dir: str, max_offsets_per_trigger: int = 1_000_000):
    """Start the layer job on the raw Kafka topic, one bounded batch per interval, until it is stopped.

    Tables and checkpoint lie under ``run_dir``; a later start with the same folder goes on where this one ended.
    """
    records = read_kafka_stream(spark, kafka_source_options(bootstrap_servers, max_offsets_per_trigger=max_offsets_per_trigger))
    return start_layers(spark, records, run_dir)[0]


def layer_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the layer job, then check each sink's row count and content against the input."""
    run_dir = new_run_dir(spark, "reconcile")
    outputs = run_layers(spark, raw_topic_stream(spark, tables_dir), run_dir)
    return reconcile_layers(lines(spark, tables_dir, heavy=False), layer_stream.layer_rows(spark, outputs))


def drop_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The inbox's file drops as a stream, bounded to about 1 GB of input per micro-batch."""
    budget = None if max_files_per_trigger is not None else MAX_BYTES_PER_TRIGGER
    return read_drop_stream(
        spark, table_glob(tables_dir, "inbox_files"), max_files_per_trigger=max_files_per_trigger, max_bytes_per_trigger=budget
    )


def layers_from_inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layer job fed straight from inbox drops: selected text files split into non-empty lines.

    ingest_time is the micro-batch clock; path, modified_at and line_no name each line.
    """
    run_dir = new_run_dir(spark, "inbox-layers")
    records = inbox.raw_topic_records(drop_stream(spark, tables_dir))
    line_rows = records.select(
        "path", "modified_at", "line_no", decode_utf8("value").alias("line"), processing_stamp().alias("ingest_time")
    )
    outputs = layer_stream.create_outputs(spark, f"{run_dir}/tables", database_of(run_dir), keep=DROP_LINE_KEY_SCHEMA)
    query = layer_stream.start_layer_stream(line_rows, outputs, f"{run_dir}/checkpoints/layers", available_now=True)
    stages.run_to_end(query)
    return layer_stream.layer_rows(spark, outputs)


def follow_drops(spark: SparkSession, drops_path: str, run_dir: str, **intake) -> DataFrame:
    """Keep the lines of all drops in bronze and those of each path's latest drop in silver and gold; the silver rows.

    A later run with the same folder goes on where this one ended. ``intake`` bounds each micro-batch,
    as in ``read_drop_stream``.
    """
    bronze = layer_stream.create_outputs(spark, f"{run_dir}/tables", database_of(run_dir), keep=DROP_LINE_KEY_SCHEMA)
    published = inbox.raw_topic_records(read_drop_stream(spark, drops_path, **intake))
    every_line = published.select("path", "modified_at", "line_no", decode_utf8("value").alias("line"), processing_stamp().alias("ingest_time"))
    stages.run_to_end(layer_stream.start_layer_stream(every_line, bronze, f"{run_dir}/checkpoints/bronze", available_now=True, sinks=["bronze"]))
    stages.run_to_end(follow.start_following(read_drop_stream(spark, drops_path, **intake), f"{run_dir}/latest", f"{run_dir}/checkpoints/latest", available_now=True))
    silver = read_or_empty(spark, f"{run_dir}/latest/silver", follow.SILVER)
    return silver.where("line_no > 0").select("path", "modified_at", "line_no", "original_line", "normalized_line", "character_count")


def layers_follow_redropped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver lines of each source file as it was last dropped."""
    return follow_drops(spark, table_glob(tables_dir, "inbox_files"), new_run_dir(spark, "follow"), max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER)


def withdraw_files(spark: SparkSession, records: DataFrame, outputs: layer_stream.LayerOutputs, start: str, run_dir: str) -> int:
    """Remove every row made from a file under ``start`` from the three layer tables; the number of batches written again.

    The withdrawn records are listed once, in the new folder ``run_dir``.
    """
    listed = records.where(withdrawals.from_files(start)).select("partition", "offset").distinct()
    listed.write.parquet(run_dir)
    withdrawn = spark.read.schema(listed.schema).parquet(run_dir)
    return sum(withdrawals.withdraw(spark, name, withdrawn) for name in (outputs.bronze_table, outputs.silver_table, outputs.gold_table))


def withdraw_source_files(spark: SparkSession, tables_dir: str, start: str = "mail/") -> DataFrame:
    """Fill the layer tables, withdraw the files whose path begins with ``start``, and show what the tables still hold."""
    run_dir = new_run_dir(spark, "withdraw")
    outputs = run_layers(spark, raw_topic_stream(spark, tables_dir), run_dir)
    withdraw_files(spark, table(spark, tables_dir, "raw_records", ["partition", "offset", "key"]), outputs, start, f"{run_dir}/withdrawn")
    return layer_stream.layer_rows(spark, outputs).where("sink != 'refined'").select(
        F.col("sink").alias("layer"), "partition", "offset", F.coalesce("line", "original_line").alias("line"), "normalized_line", "character_count"
    )


def publish_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish every raw record unchanged as an unkeyed message; the target topic read back."""
    run_dir = new_run_dir(spark, "publish-raw")
    messages = stages.raw_messages(raw_topic_stream(spark, tables_dir))
    topic_dir = f"{run_dir}/raw_topic"
    stages.run_to_end(stages.write_messages(messages, f"{run_dir}/checkpoints/publish", path=topic_dir, available_now=True))
    return topic.read_messages(spark, topic_dir).select("key", "value")


def _refined_back(spark: SparkSession, topic_dir: str) -> DataFrame:
    back = topic.read_messages(spark, topic_dir)
    return back.select(
        topic.header_value("headers", "partition").cast("int").alias("partition"),
        topic.header_value("headers", "offset").cast("bigint").alias("offset"),
        F.col("value").cast("string").alias("value_text"),
    )


def publish_refined_json(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Publish each valid raw line in the silver shape as one JSON message; the topic read back."""
    run_dir = new_run_dir(spark, "publish-refined")
    lines_stream = raw_lines(raw_topic_stream(spark, tables_dir), keep=("partition", "offset"))
    messages = stages.refined_messages(lines_stream, processed_at)
    topic_dir = f"{run_dir}/refined_topic"
    stages.run_to_end(stages.write_messages(messages, f"{run_dir}/checkpoints/publish", path=topic_dir, available_now=True))
    return _refined_back(spark, topic_dir)


def republish_skipped(spark: SparkSession, records: DataFrame, messages: DataFrame, topic_dir: str) -> DataFrame:
    """Publish the refined message of every raw record that the refined topic skipped; the new messages.

    ``messages`` lists what was published before. Messages in ``topic_dir`` count as well, so a second
    run publishes nothing, and a run that stopped half-way is completed by the next. Columns: the source
    record's partition and offset, and the silver columns parsed from the message.
    """
    earlier = republished(spark, topic_dir)
    known = messages.select("source_partition", "source_offset").unionByName(earlier.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset")))
    found = skipped_records(records, known).withColumn("ingest_time", F.col("timestamp"))
    stages.refined_messages(found, now_millis()).write.mode("append").parquet(topic_dir)
    return republished(spark, topic_dir)


def republished(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The messages of a refined topic with the partition and offset of their source, parsed."""
    value = lambda name, kind: topic.header_value("headers", name).cast(kind).alias(name)
    return stages.parse_refined(topic.read_messages(spark, topic_dir), value("partition", "int"), value("offset", "bigint"))


def republish_skipped_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the refined messages that are missing before the newest one of each raw partition."""
    records = table(spark, tables_dir, "raw_records", ["partition", "offset", "value", "timestamp"])
    return republish_skipped(spark, records, table(spark, tables_dir, "refined_messages"), f"{new_run_dir(spark, 'republish')}/refined_topic")


def refined_topic_to_table(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Consume the refined topic as the next stage and land its messages in a typed table."""
    run_dir = new_run_dir(spark, "refined-table")
    stamp = processed_at if processed_at is not None else now_millis()
    topic_dir = f"{run_dir}/refined_topic"
    lines_stream = raw_lines(raw_topic_stream(spark, tables_dir), keep=("partition", "offset"))
    publish = stages.write_messages(
        stages.refined_messages(lines_stream, stamp), f"{run_dir}/checkpoints/publish", path=topic_dir, available_now=True
    )
    stages.run_to_end(publish)
    table_dir = f"{run_dir}/refined_lines"
    parsed = stages.parse_refined(stages.read_messages_stream(spark, topic_dir))
    land = (
        parsed.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", f"{run_dir}/checkpoints/land")
        .trigger(availableNow=True)
        .start()
    )
    stages.run_to_end(land)
    return spark.read.parquet(table_dir)


def export_refined_json_files(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Write the refined records as JSON Lines files and return the lines read back."""
    run_dir = new_run_dir(spark, "export-json")
    silver = layers.silver(lines(spark, tables_dir), processed_at if processed_at is not None else now_millis())
    out = f"{run_dir}/refined_json"
    layers.refined(silver).write.option("compression", "none").text(out)
    return spark.read.text(out).select(F.col("value").alias("json"))


def chained_topic_stages(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Clean in three chained streams, each with its own topic and checkpoint; every topic also lands in a table."""
    run_dir = new_run_dir(spark, "chained")
    level1, level2, refined = (f"{run_dir}/topics/{n}" for n in ("valid_lines", "normalized_lines", "refined"))
    stamp = processed_at if processed_at is not None else now_millis()

    s1 = stages.valid_line_messages(raw_topic_stream(spark, tables_dir))
    stages.run_to_end(stages.write_messages(s1, f"{run_dir}/checkpoints/stage1", path=level1, available_now=True))
    s2 = stages.normalized_messages(stages.read_messages_stream(spark, level1))
    stages.run_to_end(stages.write_messages(s2, f"{run_dir}/checkpoints/stage2", path=level2, available_now=True))
    s3 = stages.refined_from_normalized(stages.read_messages_stream(spark, level2), stamp)
    stages.run_to_end(stages.write_messages(s3, f"{run_dir}/checkpoints/stage3", path=refined, available_now=True))

    line = decode_utf8("value").alias("line")
    as_json = lambda fields: F.from_json(F.col("value").cast("string"), fields)
    _store_stage(spark, level1, line, f"{run_dir}/tables/valid_lines")
    _store_stage(spark, level2, F.inline(F.array(as_json("original_line string, normalized_line string"))), f"{run_dir}/tables/normalized_lines")
    fields = "original_line string, normalized_line string, character_count int"
    return _store_stage(spark, refined, F.inline(F.array(as_json(fields))), f"{run_dir}/tables/refined_lines")


def _store_stage(spark: SparkSession, topic_dir: str, values, path: str) -> DataFrame:
    """Write a stage's messages as a table keyed by the raw record they came from, and read it back."""
    number = lambda name, kind: topic.header_value("headers", name).cast(kind).alias(name)
    rows = topic.read_messages(spark, topic_dir).select(number("partition", "int"), number("offset", "bigint"), values)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


QUALITY_SCHEMA = StructType(
    [
        StructField("minute", TimestampType()),
        StructField("records", LongType()),
        StructField("null_lines", LongType()),
        StructField("blank_lines", LongType()),
        StructField("valid_lines", LongType()),
        StructField("empty_normalized", LongType()),
        StructField("total_characters", LongType()),
    ]
)


def ingest_quality_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line quality per minute of record time, kept up to date by a stateful stream."""
    run_dir = new_run_dir(spark, "quality")
    db = database_of(run_dir)
    tables.create_database(spark, db, f"{run_dir}/tables")
    name = tables.create_table(spark, db, "quality_by_minute", QUALITY_SCHEMA, f"{run_dir}/tables/quality_by_minute", replayable=True)
    checkpoint = f"{run_dir}/checkpoints/quality"
    stream_id = layer_stream.stream_id_for(checkpoint)
    query = stages.quality_by_minute_stream(raw_topic_stream(spark, tables_dir), checkpoint, name, stream_id, available_now=True)
    stages.run_to_end(query)
    return stages.latest_minutes(spark, name, stream_id)


def layers_drop_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the layer job when a line that the producer sent again is kept only once."""
    return drop_resends(spark, table_glob(tables_dir, "raw_records"), new_run_dir(spark, "resends"), max_bytes_per_trigger=MAX_BYTES_PER_TRIGGER)


def drop_resends(spark: SparkSession, topic_path: str, run_dir: str, **intake) -> DataFrame:
    """Keep all records of a stored topic in bronze and each line once in silver and gold; the silver rows.

    A later run with the same folder goes on where this one ended. ``intake`` bounds each micro-batch,
    as in ``read_topic_stream``.
    """
    database = database_of(run_dir)
    bronze = layer_stream.create_outputs(spark, f"{run_dir}/tables", database, keep=RECORD_KEY_SCHEMA)
    silver, gold = resends.create_tables(spark, f"{run_dir}/tables", database)
    lines_stream = raw_lines(read_topic_stream(spark, topic_path, **intake), keep=bronze.keep)
    stages.run_to_end(layer_stream.start_layer_stream(lines_stream, bronze, f"{run_dir}/checkpoints/bronze", available_now=True, sinks=["bronze"]))
    records = read_topic_stream(spark, topic_path, **intake)
    stages.run_to_end(resends.start_layers_without_resends(records, topic_path, silver, gold, f"{run_dir}/checkpoints/resends", available_now=True))
    return resends.kept_rows(spark, silver).select("partition", "offset", "original_line", "normalized_line", "character_count")


def layers_bounded_topic_backlog(spark: SparkSession, tables_dir: str, max_records: int | None = None) -> DataFrame:
    """Work off the whole raw topic in batches of at most ``max_records``; every record with its batch."""
    run_dir = new_run_dir(spark, "backlog")
    outputs = layer_stream.create_outputs(spark, f"{run_dir}/tables", database_of(run_dir), keep=RECORD_KEY_SCHEMA)
    backlog.work_off(spark, table_path(tables_dir, "raw_records"), outputs, f"{run_dir}/state", LAYER_CONSUMER_GROUP, max_records=max_records)
    return backlog.rows_read(spark, outputs)


def resume_from_committed_offsets(spark: SparkSession, tables_dir: str, group_id: str = resume.DEFAULT_GROUP) -> DataFrame:
    """Process only records at or after the group's commit in force per partition, committing as it goes."""
    run_dir = new_run_dir(spark, "resume")
    outputs = layer_stream.create_outputs(spark, f"{run_dir}/tables", database_of(run_dir), keep=RECORD_KEY_SCHEMA)
    starts = resume.known_starts(table(spark, tables_dir, "consumer_offsets"), group_id, RAW_TOPIC)
    backlog.work_off(spark, table_path(tables_dir, "raw_records"), outputs, f"{run_dir}/state", group_id, starts)
    return backlog.rows_read(spark, outputs).drop("batch")


# Default window of bronze storage time to reprocess: one week of June 2026.
WINDOW_START = "2026-06-08 00:00:00"
WINDOW_END = "2026-06-15 00:00:00"
# Processing time of the layers that the window is replaced in.
EARLIER_RUN = datetime(2026, 7, 1, tzinfo=timezone.utc)


def reprocess_bronze_window(
    spark: SparkSession, tables_dir: str, start: str = WINDOW_START, end: str = WINDOW_END, processed_at=None
) -> DataFrame:
    """Rebuild the silver and gold rows of the bronze rows stored in [start, end); return the silver ones.

    The layers are built from the whole store first, as an earlier run would have left them. Then the
    window's rows are replaced in both, and all others stay.
    """
    folder = new_run_dir(spark, "reprocess-window")
    bronze = table(spark, tables_dir, "bronze_store", ["line", "ingest_time", "stored_at"])
    write_layers(reprocessed_silver(spread(bronze), EARLIER_RUN), folder)
    window = spread(bronze_window(bronze, start, end))
    replace_window(reprocessed_silver(window, processed_at if processed_at is not None else now_millis()), folder, start, end)
    return bronze_window(read_silver(spark, folder), start, end)


__all__ = [
    "chained_topic_stages",
    "export_refined_json_files",
    "ingest_quality_by_minute",
    "layer_row_reconciliation",
    "layers_bounded_topic_backlog",
    "layers_drop_resends",
    "layers_from_inbox_files",
    "layers_from_raw_topic",
    "publish_raw_lines",
    "publish_refined_json",
    "refined_topic_to_table",
    "reprocess_bronze_window",
    "republish_skipped_refined",
    "resume_from_committed_offsets",
    "withdraw_source_files",
]


def ingest_drop_lines(
    spark: SparkSession,
    drops: DataFrame,
    out_dir: str,
    checkpoint: str,
    run: int | None = None,
) -> None:
    """Append every line of every selected drop in a drop stream to a Parquet table, once.

    ``run`` tags the rows of this run. The file sink and the source's checkpoint
    together take each drop file exactly once across reruns on the same checkpoint.
    """
    rows = inbox.text_file_lines(drops)
    if run is not None:
        rows = rows.select(F.lit(run).cast("int").alias("run"), *rows.columns)
    query = (
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    stages.run_to_end(query)


def ingest_drop_batches(lanes: Sequence[DataFrame], lines_dir: str, checkpoint: str) -> None:
    """Write the lines of each micro-batch of one or more drop streams with the batch's number in ``batch``.

    Used with a bounded intake (``max_files_per_trigger``), a backlog drains in many small batches; each
    batch replaces its own rows if it is replayed. A small batch takes longer to start than to run, so
    a long backlog is dealt to several streams that run at the same time. Their batches are numbered in turn.
    """

    def start(lane: int, drops: DataFrame) -> StreamingQuery:
        stream_id = layer_stream.stream_id_for(f"{checkpoint}/{lane}")

        def write(batch: DataFrame, batch_id: int) -> None:
            number = F.lit(batch_id * len(lanes) + lane).cast("bigint")
            topic.publish_batch(batch.withColumn("batch", number), lines_dir, stream_id, batch_id)

        return inbox.text_file_lines(drops).writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/{lane}").trigger(availableNow=True).start()

    running = [start(lane, drops) for lane, drops in enumerate(lanes)]
    try:
        for query in running:
            stages.run_to_end(query)
    finally:
        for query in running:
            query.stop()


BATCH_LINES_SCHEMA = StructType([StructField("batch", LongType())] + list(DROP_LINE_KEY_SCHEMA.fields) + [StructField("line", StringType())])
