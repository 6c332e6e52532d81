"""Publishing records to a topic: Kafka where a broker is reachable, a Parquet folder otherwise.

Rows to publish have the Kafka sink's shape: ``key`` and ``value`` as bytes
and optional ``headers`` (array of key/value structs). Publishing asks for
acknowledgement from all in-sync replicas. A Parquet folder of the same shape
stands in for a topic locally; it can be read back in batch or as a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lineforge.functions.records import header_bytes
from lineforge.schemas import MESSAGE
from lineforge.sinks.tables import REPLAY_COLUMNS
from lineforge.sources.tables import read_or_empty

# Full acknowledgement: the leader waits for every in-sync replica.
KAFKA_ACKS = "all"


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for ``format('kafka')`` writes to one topic with full acknowledgement."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": KAFKA_ACKS}


def header(name: str, value: Column) -> Column:
    """One record header: ``name`` and the value's text as UTF-8 bytes."""
    return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))


def message(value: Column, key: Column | None = None, headers: Sequence[Column] = ()) -> list[Column]:
    """The columns of one outgoing record: key (null unless given), value bytes and headers."""
    cols = [
        (key if key is not None else F.lit(None)).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    ]
    if headers:
        cols.append(F.array(*headers).alias("headers"))
    return cols


def publish_kafka(df: DataFrame, options: dict[str, str]) -> None:
    """Batch publish to Kafka; needs the Kafka connector on the classpath."""
    df.write.format("kafka").options(**options).save()


def publish_batch(df: DataFrame, path: str, stream_id: str, batch_id: int) -> None:
    """Write one micro-batch to a Parquet topic folder, replacing that batch's earlier attempt."""
    (
        df.withColumn("stream_id", F.lit(stream_id))
        .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*REPLAY_COLUMNS)
        .parquet(path)
    )


def read_messages(spark: SparkSession, path: str, with_batch: bool = False) -> DataFrame:
    """The messages of a Parquet topic folder, in batch; none if nothing was ever published there.

    ``with_batch`` adds the columns that name the batch a message was published in.
    """
    schema = StructType([*MESSAGE, StructField("stream_id", StringType()), StructField("batch_id", LongType())]) if with_batch else MESSAGE
    return read_or_empty(spark, path, schema)


def header_value(headers: Column | str, name: str) -> Column:
    """The text of the first header called ``name``; null when absent."""
    col = F.col(headers) if isinstance(headers, str) else headers
    return header_bytes(col, name).cast("string")
