"""How far a refined topic trails the raw topic that feeds it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.functions.records import decode_utf8
from lineforge.functions.text import is_valid_line


def lag_by_partition(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Per partition of ``messages``: their number, the valid raw records still to come, and the delays.

    A message names its raw record by ``source_partition`` and ``source_offset``. Valid records beyond
    the furthest message of their raw partition are behind, and count for the refined partition that
    holds this message (the lowest on a tie). Delays are in whole milliseconds and null where no
    message has a raw record.
    """
    furthest = (
        messages.where("source_partition is not null and source_offset is not null")
        .groupBy("source_partition")
        .agg(F.max(F.struct("source_offset", (-F.col("partition")).alias("low"))).alias("m"))
        .select(F.col("source_partition").alias("partition"), F.col("m.source_offset").alias("reached"), (-F.col("m.low")).alias("holder"))
    )
    later = records.join(F.broadcast(furthest), "partition").where(F.col("offset") > F.col("reached"))  # one row per raw partition
    behind = later.where(is_valid_line(decode_utf8("value"))).groupBy(F.col("holder").alias("partition")).agg(F.count(F.lit(1)).alias("behind"))

    origin = records.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), F.unix_millis("timestamp").alias("sent"))
    delays = messages.join(origin, ["source_partition", "source_offset"], "left").select("partition", (F.unix_millis("timestamp") - F.col("sent")).alias("delay"))
    # Equal delays are counted before the median is taken, so a partition's state grows with its distinct delays.
    per_partition = delays.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("bigint").alias("median_delay_ms"),
        F.max("delay").alias("max_delay_ms"),
    )
    return per_partition.join(behind, "partition", "left").select(
        "partition", "messages", F.coalesce("behind", F.lit(0)).cast("bigint").alias("records_behind"), "median_delay_ms", "max_delay_ms"
    )
