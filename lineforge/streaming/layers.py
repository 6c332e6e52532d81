"""The continuous layer job: one stream of raw lines fanned out to bronze, silver, gold and refined.

Each micro-batch is read once and persisted; bronze, silver, gold and the
refined topic are written from that one copy, and the normalizer runs once per
valid line, on valid lines only. A batch that arrives in fewer splits than the
cluster has cores is spread first, so the Python step runs on every core. Every
write replaces the rows of its own micro-batch (see ``sinks.tables``), so a batch
that is replayed after a failure, even one that stopped between two sink writes,
ends with each row exactly once per sink.

Outputs created with ``whole_batches`` also have a table of finished batches. A
batch is entered there after its last sink, and ``layer_rows`` leaves out the rows
of batches that aren't. So readers see each batch in all sinks or in none, even
while the job is stopped between two of them.

The processing stamp is taken from the micro-batch clock, which the stream
records in its checkpoint, so a replayed batch gets the same stamp again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from lineforge.functions.stamps import processing_stamp, refined_json
from lineforge.functions.text import character_count, is_valid_line, normalize
from lineforge.schemas import SILVER_LINES
from lineforge.sinks import tables, topic
from lineforge.sources.tables import spread

SINKS = ("bronze", "silver", "gold", "refined")

# Default pacing of a long-running layer job: one micro-batch every 15 seconds.
CHECKPOINT_INTERVAL = "15 seconds"

STAMP = "_stamp"

FINISHED_TABLE = "finished_batches"
FINISHED = StructType([StructField("finished_at", TimestampType())])

SinkHook = Callable[[str, int], None]


@dataclass
class LayerOutputs:
    """Where the layer job writes: three catalog tables and the refined topic."""

    bronze_table: str
    silver_table: str
    gold_table: str
    refined_path: str | None = None
    refined_kafka: dict[str, str] | None = None
    keep: tuple[str, ...] = field(default_factory=tuple)
    finished_table: str | None = None


def stream_id_for(checkpoint: str) -> str:
    """A stable id of a checkpoint location: the same after every restart on it."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


def create_outputs(
    spark: SparkSession,
    location: str,
    database: str = tables.LAYER_DATABASE,
    keep: StructType | None = None,
    provider: str = "parquet",
    refined_kafka: dict[str, str] | None = None,
    whole_batches: bool = False,
) -> LayerOutputs:
    """Create the database and three layer tables if absent, under ``location``."""
    names = tables.create_layer_tables(spark, database, location, keep, provider, replayable=True)
    finished = None
    if whole_batches:
        finished = tables.create_table(spark, database, FINISHED_TABLE, FINISHED, f"{location}/{FINISHED_TABLE}", provider, replayable=True)
    return LayerOutputs(
        bronze_table=names[tables.BRONZE_TABLE],
        silver_table=names[tables.SILVER_TABLE],
        gold_table=names[tables.GOLD_TABLE],
        refined_path=None if refined_kafka else f"{location}/refined_topic",
        refined_kafka=refined_kafka,
        keep=tuple(keep.fieldNames()) if keep else (),
        finished_table=finished,
    )


def bronze_rows(batch: DataFrame, keep: Sequence[str]) -> DataFrame:
    return batch.select(*keep, "line", "ingest_time", F.col(STAMP).alias("stored_at"))


def silver_rows(batch: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Valid lines only, so the normalizer never sees a rejected line."""
    return (
        batch.where(is_valid_line("line"))
        .select(
            *keep,
            F.col("line").alias("original_line"),
            normalize("line").alias("normalized_line"),
            F.col(STAMP).alias("processed_at"),
        )
        .select(*keep, "original_line", "normalized_line", character_count("normalized_line").alias("character_count"), "processed_at")
    )


def gold_rows(silver: DataFrame, keep: Sequence[str]) -> DataFrame:
    return silver.select(*keep, "normalized_line", "character_count", "processed_at")


def refined_messages(silver: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One unkeyed JSON message per silver row; ``keep`` columns ride along as headers."""
    types = dict(silver.dtypes)
    headers = [topic.header(c, _header_text(c, types[c])) for c in keep]
    return silver.select(*topic.message(refined_json(), headers=headers))


def _header_text(name: str, type_: str) -> Column:
    # Instants travel as microseconds since the epoch, independent of any time zone.
    return F.unix_micros(name) if type_ == "timestamp" else F.col(name)


def _from_header(headers: str, name: str, type_) -> Column:
    text = topic.header_value(headers, name)
    if type_.simpleString() == "timestamp":
        return F.timestamp_micros(text.cast("bigint")).alias(name)
    return text.cast(type_).alias(name)


def layer_writer(outputs: LayerOutputs, stream_id: str, on_sink_written: SinkHook | None = None, sinks: Sequence[str] = SINKS):
    """The ``foreachBatch`` function that writes one micro-batch to all four sinks, or to some of them."""
    keep = outputs.keep

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is read once and the normalizer runs once per valid line: both are
        # persisted, and the four writes below reuse them.
        rows = spread(batch).persist(StorageLevel.MEMORY_AND_DISK)
        silver = silver_rows(rows, keep).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            steps: list[tuple[str, Callable[[], None]]] = [
                ("bronze", lambda: tables.overwrite_batch(bronze_rows(rows, keep), outputs.bronze_table, stream_id, batch_id)),
                ("silver", lambda: tables.overwrite_batch(silver, outputs.silver_table, stream_id, batch_id)),
                ("gold", lambda: tables.overwrite_batch(gold_rows(silver, keep), outputs.gold_table, stream_id, batch_id)),
                ("refined", lambda: _publish_refined(silver, outputs, stream_id, batch_id)),
            ]
            for sink, step in steps:
                if sink in sinks:
                    step()
                    if on_sink_written is not None:
                        on_sink_written(sink, batch_id)
            if outputs.finished_table is not None:
                marker = batch.sparkSession.range(1).select(processing_stamp().alias("finished_at"))
                tables.overwrite_batch(marker, outputs.finished_table, stream_id, batch_id)
        finally:
            silver.unpersist()
            rows.unpersist()

    return write


def _publish_refined(silver: DataFrame, outputs: LayerOutputs, stream_id: str, batch_id: int) -> None:
    messages = refined_messages(silver, outputs.keep)
    if outputs.refined_kafka is not None:
        topic.publish_kafka(messages, outputs.refined_kafka)
    else:
        topic.publish_batch(messages, outputs.refined_path, stream_id, batch_id)


def trigger_options(available_now: bool = False, interval: str = CHECKPOINT_INTERVAL) -> dict:
    """``availableNow`` drains what is there and stops; otherwise one batch per ``interval``."""
    return {"availableNow": True} if available_now else {"processingTime": interval}


def start_layer_stream(
    lines: DataFrame,
    outputs: LayerOutputs,
    checkpoint: str,
    available_now: bool = False,
    interval: str = CHECKPOINT_INTERVAL,
    on_sink_written: SinkHook | None = None,
    query_name: str | None = None,
    sinks: Sequence[str] = SINKS,
) -> StreamingQuery:
    """Start the fan-out over a stream of raw lines (``keep`` columns, line, ingest_time)."""
    stamped = lines.withColumn(STAMP, processing_stamp())
    writer = (
        stamped.writeStream.foreachBatch(layer_writer(outputs, stream_id_for(checkpoint), on_sink_written, sinks))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def _null(name: str, type_: str) -> Column:
    return F.lit(None).cast(type_).alias(name)


def layer_rows(spark: SparkSession, outputs: LayerOutputs, batch: str | None = None) -> DataFrame:
    """The content of all four sinks as one row set tagged by ``sink``.

    Columns: sink, the ``keep`` columns, line, ingest_time, stored_at,
    original_line, normalized_line, character_count, processed_at, json, and the
    number of the batch that wrote the row if a name for it is given in ``batch``;
    columns a sink lacks are null. If the outputs keep track of finished batches,
    rows of other batches are left out.
    """
    stored = {"bronze": outputs.bronze_table, "silver": outputs.silver_table, "gold": outputs.gold_table}
    rows = {sink: tables.current(spark, name) for sink, name in stored.items()} | {"refined": refined_rows(spark, outputs)}
    columns = {"line": "string", "ingest_time": "timestamp", "stored_at": "timestamp", "original_line": "string", "normalized_line": "string", "character_count": "int", "processed_at": "timestamp", "json": "string"}
    number = [] if batch is None else [F.col("batch_id").alias(batch)]
    found = []
    for sink, content in rows.items():
        if outputs.finished_table is not None:
            content = content.join(tables.current(spark, outputs.finished_table), list(tables.REPLAY_COLUMNS), "left_semi")
        there = [F.col(c) if c in content.columns else _null(c, type_) for c, type_ in columns.items()]
        found.append(content.select(F.lit(sink).alias("sink"), *outputs.keep, *there, *number))
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])


def refined_rows(spark: SparkSession, outputs: LayerOutputs) -> DataFrame:
    """The refined topic read back: ``keep`` columns from the headers, silver columns from the JSON, batch."""
    messages = topic.read_messages(spark, outputs.refined_path, with_batch=True)
    types = {f.name: f.dataType for f in spark.table(outputs.silver_table).schema.fields}
    text = F.col("value").cast("string")
    kept = [_from_header("headers", c, types[c]) for c in outputs.keep]
    return messages.select(*kept, F.from_json(text, SILVER_LINES, {"timeZone": "UTC"}).alias("r"), text.alias("json"), *tables.REPLAY_COLUMNS).select("*", "r.*").drop("r")
