"""Silver and gold without the lines that a producer sent again.

Records are copies when they share a partition and their key, value and headers are equal; records
without a key have no copies. Of each set of copies, the one with the smallest offset is kept, however
late and in whatever order the others arrive.

A stream remembers a digest and two offsets per line in its state store, never the text, and the state
lives on in the checkpoint across restarts. For each micro-batch it says which records are new. Only
those are read from the topic, normalized and appended. Should a copy with a smaller offset arrive
later, it is appended too and carries the offset of the row that it replaces; ``kept_rows`` then leaves
the replaced row out. For a state larger than the executors' memory, set the session's state store to
RocksDB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lineforge.functions.records import decode_utf8
from lineforge.functions.stamps import processing_stamp
from lineforge.functions.text import is_valid_line
from lineforge.schemas import GOLD_AI_READY, SILVER_LINES
from lineforge.sinks import tables
from lineforge.sources.topic import raw_lines, read_topic
from lineforge.streaming.layers import STAMP, gold_rows, silver_rows, stream_id_for, trigger_options

# The offset of the first row that was kept of a set of copies.
ORIGIN = "first_offset"
KEEP = ("partition", "offset", ORIGIN)
KEEP_SCHEMA = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()), StructField(ORIGIN, LongType())])


def create_tables(spark: SparkSession, location: str, database: str) -> tuple[str, str]:
    """Create the silver and gold tables without copies if absent, and return their names."""
    tables.create_database(spark, database, location)
    schemas = {"silver_without_resends": SILVER_LINES, "gold_without_resends": GOLD_AI_READY}
    silver, gold = (tables.create_table(spark, database, t, StructType([*KEEP_SCHEMA, *schema]), f"{location}/{t}", replayable=True) for t, schema in schemas.items())
    return silver, gold


def copy_digest() -> Column:
    """Equal for copies within a partition, and for nothing else: an unkeyed record's offset is part of it."""
    own = F.when(F.col("key").isNull(), F.col("offset")).alias("own")
    content = F.to_json(F.struct("key", "value", "headers", own), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(content, 256))


def copies(records: DataFrame) -> DataFrame:
    """Per set of copies of a valid record: the smallest offset, the first that was kept, and when the last came."""
    valid = records.where(is_valid_line(decode_utf8("value")))
    seen = valid.select("partition", "offset", copy_digest().alias("digest"), processing_stamp().alias("at"))
    return seen.groupBy("partition", "digest").agg(
        F.min(F.struct("offset", "at")).alias("kept"), F.min(F.struct("at", "offset")).alias("first"), F.max("at").alias("newest")
    )


def start_layers_without_resends(
    stream: DataFrame, topic_path: str, silver_table: str, gold_table: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append each line once to the silver and gold tables, which ``create_tables`` makes.

    ``stream`` reads the stored topic at ``topic_path``. Bronze has a stream of its own
    (``streaming.layers`` with ``sinks=["bronze"]``), because it keeps copies.
    """
    spark, stream_id = stream.sparkSession, stream_id_for(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch holds the lines that had a record in it. Their smallest offset is news if it came with it.
        news = batch.where("kept.at = newest").select("partition", "kept.offset", F.col("first.offset").alias(ORIGIN)).persist()
        try:
            ends = news.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
            # One range of offsets per partition, so that the scan skips files outside them.
            near = F.lit(False)
            for row in ends:
                near |= (F.col("partition") == row.partition) & F.col("offset").between(row.low, row.high)
            lines = raw_lines(read_topic(spark, topic_path).where(near), keep=("partition", "offset")).join(news, ["partition", "offset"])
            silver = silver_rows(lines.withColumn(STAMP, processing_stamp()), KEEP).persist()
            try:
                tables.overwrite_batch(silver, silver_table, stream_id, batch_id)
                tables.overwrite_batch(gold_rows(silver, KEEP), gold_table, stream_id, batch_id)
            finally:
                silver.unpersist()
        finally:
            news.unpersist()

    writer = copies(stream).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger_options(available_now)).start()


def kept_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a silver or gold table without those that an earlier copy has replaced."""
    rows = tables.read_layer(spark, table)
    replaced = rows.where(F.col("offset") != F.col(ORIGIN)).groupBy("partition", ORIGIN).agg(F.min("offset").alias("kept"))
    return rows.join(replaced, ["partition", ORIGIN], "left").where("kept is null or offset = kept").drop("kept", ORIGIN)
