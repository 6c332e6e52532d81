"""Raw records that the refined topic skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.functions.records import decode_utf8
from lineforge.operators.layers import valid_lines

SOURCE = ("partition", "offset")


def skipped_records(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Valid raw records without a refined message, although a later record of their partition has one.

    ``messages`` names the source of each refined message in ``source_partition`` and
    ``source_offset``; rows that lack either prove nothing. Valid records after a partition's newest
    message are not skipped: the running job has yet to publish them. The records keep their columns and
    get their decoded ``line``.

    Only offsets are shuffled to find the gaps. The furthest message per partition is one small row.
    """
    made = messages.select(F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset")).dropna()
    furthest = made.groupBy("partition").agg(F.max("offset").alias("furthest"))
    behind = records.join(F.broadcast(furthest), "partition").where(F.col("offset") < F.col("furthest")).drop("furthest")
    return valid_lines(behind.withColumn("line", decode_utf8("value"))).join(made, list(SOURCE), "left_anti")
