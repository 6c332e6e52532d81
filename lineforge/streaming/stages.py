"""Streaming stages between topics: publish raw lines, publish refined JSON, chain cleaning stages,
land refined messages in a typed table, and monitor line quality per minute.

A stage reads one topic (or table) as a stream and writes the next with
Spark's file sink or Kafka sink. The file sink commits each micro-batch in its
own log, so a stage restarted on its checkpoint neither loses nor repeats a
record; each stage has a checkpoint of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from lineforge.functions.records import decode_utf8
from lineforge.functions.stamps import refined_json, stamp_or_now, to_json_object
from lineforge.functions.text import character_count, normalize
from lineforge.operators import layers, quality
from lineforge.schemas import MESSAGE, SILVER_LINES
from lineforge.sinks import tables, topic
from lineforge.streaming.layers import trigger_options

# Columns of a level-2 message: the line and its normalized form.
NORMALIZED_FIELDS = ("original_line", "normalized_line")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise its failure as ``RuntimeError``."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}") from error
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def write_messages(
    messages: DataFrame,
    checkpoint: str,
    path: str | None = None,
    kafka: dict[str, str] | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish a stream of messages to a Parquet topic folder or, given options, to Kafka."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger_options(available_now))
    if kafka is not None:
        return writer.format("kafka").options(**kafka).start()
    return writer.format("parquet").option("path", path).start()


def read_messages_stream(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet topic folder written by ``write_messages``, read as a stream from its start."""
    return spark.readStream.schema(MESSAGE).parquet(path)


def source_headers(keep: Sequence[str]) -> list:
    """Headers that name the source record of a message, one per ``keep`` column."""
    return [topic.header(c, F.col(c)) for c in keep]


def from_source_headers(headers: str, names_types: Sequence[tuple[str, str]]) -> list:
    return [topic.header_value(headers, n).cast(t).alias(n) for n, t in names_types]


def raw_messages(records: DataFrame) -> DataFrame:
    """Raw records republished unchanged: no key, the value's bytes as they are."""
    return records.select(*topic.message(F.col("value")))


def refined_messages(lines: DataFrame, processed_at=None, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One unkeyed JSON message per valid raw line, in the silver shape; ``keep`` rides in headers."""
    silver = layers.silver(lines, processed_at, keep=keep)
    return silver.select(*topic.message(refined_json(), headers=source_headers(keep)))


def parse_refined(messages: DataFrame, *keep: Column) -> DataFrame:
    """Refined messages parsed back into the typed silver columns, after the columns to ``keep``."""
    parsed = F.from_json(F.col("value").cast("string"), SILVER_LINES, {"timeZone": "UTC"})
    return messages.select(*keep, parsed.alias("r")).select("*", "r.*").drop("r")


# Chained stages: raw -> valid lines -> normalized lines -> refined.


def valid_line_messages(records: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Stage 1: the raw value of each record whose decoded line is valid, source in headers."""
    decoded = records.select(*keep, "value", decode_utf8("value").alias("line"))
    return layers.valid_lines(decoded).select(*topic.message(F.col("value"), headers=source_headers(keep)))


def normalized_messages(level1: DataFrame) -> DataFrame:
    """Stage 2: each valid line with its normalized form, as a JSON message; headers carried."""
    lines = level1.select("headers", decode_utf8("value").alias("original_line"))
    shaped = lines.select("headers", "original_line", normalize("original_line").alias("normalized_line"))
    return shaped.select(F.lit(None).cast("binary").alias("key"), to_json_object(*NORMALIZED_FIELDS).cast("binary").alias("value"), "headers")


def refined_from_normalized(level2: DataFrame, processed_at=None) -> DataFrame:
    """Stage 3: the refined JSON message of each level-2 message; headers carried."""
    schema = "original_line string, normalized_line string"
    parsed = level2.select("headers", F.from_json(F.col("value").cast("string"), schema).alias("m"))
    silver = parsed.select(
        "headers",
        "m.original_line",
        "m.normalized_line",
        character_count("m.normalized_line").alias("character_count"),
        stamp_or_now(processed_at).alias("processed_at"),
    )
    return silver.select(F.lit(None).cast("binary").alias("key"), refined_json().cast("binary").alias("value"), "headers")


# Quality monitoring.


def quality_by_minute_stream(records: DataFrame, checkpoint: str, table: str, stream_id: str, available_now: bool = False) -> StreamingQuery:
    """Keep per-minute line-quality counts up to date as records arrive, late ones included.

    The aggregation keeps one state row per minute of record time with no
    watermark, since a record counts in its own minute however late it comes.
    Each micro-batch writes only the minutes it changed; the current value of a
    minute is its row from the latest batch (see ``latest_minutes``).
    """
    counts = quality.quality_by_minute(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.overwrite_batch(batch, table, stream_id, batch_id)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now))
        .start()
    )


def latest_minutes(spark: SparkSession, table: str, stream_id: str) -> DataFrame:
    """The current counts per minute of one stream: for each minute, the row of the latest batch that changed it.

    Batch ids begin anew with every checkpoint, so those of different streams can't be compared.
    """
    rows = spark.table(table).where(F.col("stream_id") == stream_id)
    value_cols = [c for c in rows.columns if c not in ("minute", *tables.REPLAY_COLUMNS)]
    latest = rows.groupBy("minute").agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("v"))
    return latest.select("minute", *[F.col(f"v.{c}").alias(c) for c in value_cols])
