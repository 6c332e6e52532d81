"""The raw line topic as a source: Kafka where a broker is reachable, a Parquet folder otherwise.

A Parquet folder holding rows of the Kafka record shape (key, value, topic,
partition, offset, timestamp, timestampType, headers) stands in for a topic,
in batch and in streaming, so the same jobs run with and without a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.functions.records import decode_utf8, to_millis
from lineforge.schemas import TOPIC_RECORD

RAW_TOPIC = "raw-data"
REFINED_TOPIC = "refined-data"
LAYER_CONSUMER_GROUP = "lineforge-layers"


def kafka_source_options(
    bootstrap_servers: str,
    topic: str = RAW_TOPIC,
    group_id: str = LAYER_CONSUMER_GROUP,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``format('kafka')``: one topic, from its earliest offset, under a fixed group."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "kafka.group.id": group_id,
        "failOnDataLoss": "true",
        "includeHeaders": "true",
    }
    if max_offsets_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a Parquet topic: one file, or a folder of part files at any depth."""
    return spark.read.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a Parquet topic folder: every file is taken once, in arrival order."""
    reader = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Streaming read of a Kafka topic; needs the Kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**options).load()


def raw_lines(records: DataFrame, keep: list[str] | tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Topic records as raw lines: the value decoded as UTF-8, the record time cut to milliseconds.

    ``keep`` carries record columns such as partition and offset through, so each
    line can be traced back to its record. Keys and headers are otherwise ignored.
    """
    kept: list[Column] = [F.col(c) for c in keep]
    return records.select(
        *kept,
        decode_utf8("value").alias("line"),
        to_millis("timestamp").alias("ingest_time"),
    )
