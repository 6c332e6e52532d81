"""Fixed schemas of the layer tables and of the record shapes the jobs exchange.

Schemas are declared, never inferred, so that an empty input, a stream and a
batch all produce the same columns.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A line and the time the record carrying it was created.
RAW_LINES = StructType(
    [
        StructField("line", StringType()),
        StructField("ingest_time", TimestampType()),
    ]
)

BRONZE_LINES = StructType(
    [
        StructField("line", StringType()),
        StructField("ingest_time", TimestampType()),
        StructField("stored_at", TimestampType()),
    ]
)

SILVER_LINES = StructType(
    [
        StructField("original_line", StringType()),
        StructField("normalized_line", StringType()),
        StructField("character_count", IntegerType()),
        StructField("processed_at", TimestampType()),
    ]
)

GOLD_AI_READY = StructType(
    [
        StructField("normalized_line", StringType()),
        StructField("character_count", IntegerType()),
        StructField("processed_at", TimestampType()),
    ]
)

# The refined topic carries the silver columns, serialized as one JSON object.
REFINED_LINES = SILVER_LINES

HEADER = StructType([StructField("key", StringType()), StructField("value", BinaryType())])

# A record as the Kafka source delivers it; a Parquet folder of this shape
# stands in for a topic where no broker is reachable.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
        StructField("headers", ArrayType(HEADER)),
    ]
)

# One file drop in an inbox tree: relative path, bytes, size, arrival time.
INBOX_FILE = StructType(
    [
        StructField("path", StringType()),
        StructField("content", BinaryType()),
        StructField("size", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

# A commit of a consumer group on one partition of a topic.
CONSUMER_OFFSET = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

# A message as it is published to a topic (the Kafka sink's columns).
MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("headers", ArrayType(HEADER)),
    ]
)
