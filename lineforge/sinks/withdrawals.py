"""Taking withdrawn records out of layer tables that a stream has filled.

Only the batches that hold a withdrawn record are written again, without it. A run that stopped half-way
is completed by the next one, and a run without anything left to remove writes nothing. The stream must
not replay such a batch meanwhile, so run this between two starts of the layer job. Days folded into one
part are not searched; withdraw before they are folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators.joins import join_in_place
from lineforge.sinks.tables import REPLAY_COLUMNS, current, overwrite_batch, rewrite_batches

GONE = "_withdrawn"


def from_files(start: str) -> Column:
    """Whether the key of a raw record names a source file whose path begins with ``start``, byte for byte."""
    return F.startswith("key", F.lit(bytearray(start.encode("utf-8"))))


def withdraw(spark: SparkSession, table: str, withdrawn: DataFrame) -> int:
    """Remove the rows of ``table`` whose record is in ``withdrawn``; the number of batches written again.

    The columns of ``withdrawn`` name a record and are columns of the table too; no record is listed twice.
    Rows that stay are written once and never shuffled.
    """
    key, batch, numbers = withdrawn.columns, list(REPLAY_COLUMNS), withdrawn.count() * len(withdrawn.columns)
    marked = lambda rows: join_in_place(rows, withdrawn.withColumn(GONE, F.lit(True)), key, numbers, "left")
    stored = current(spark, table)
    batches = marked(stored.select(*key, *batch)).groupBy(*batch).agg(F.count(GONE).alias("gone"), F.count("*").alias("rows")).where("gone > 0").collect()
    if any(b.gone < b.rows for b in batches):
        touched = spark.createDataFrame([b[:2] for b in batches], stored.select(*batch).schema)
        rewrite_batches(marked(stored.join(F.broadcast(touched), batch, "left_semi")).where(F.col(GONE).isNull()), table)
    for b in batches:
        if b.gone == b.rows:
            overwrite_batch(spark.createDataFrame([], stored.schema), table, b.stream_id, b.batch_id)
    return len(batches)
