"""Undoing batches that a replay appended to the bronze layer more than once.

A batch is all rows stored at one instant. Appended k times, it holds every distinct row a multiple of
k times, so the greatest common divisor of its row counts says how often it was appended. Lines that
truly repeat within a batch keep their share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one generator call repeats; a row that occurs more often is repeated in blocks.
REPEAT_BLOCK = 10_000

# Euclid's algorithm; 64-bit numbers take fewer than 93 steps.
GCD = """aggregate(counts, 0L, (g, n) -> aggregate(sequence(1, 93), struct(n AS a, g AS b),
    (s, _) -> if(s.b = 0, s, struct(s.b AS a, s.a % if(s.b = 0, 1L, s.b) AS b)), s -> s.a))"""


def counted_rows(bronze: DataFrame) -> DataFrame:
    """Each distinct row of each batch with its count ``n``."""
    return bronze.groupBy("stored_at", "ingest_time", "line").agg(F.count(F.lit(1)).alias("n"))


def batch_copies(counted: DataFrame) -> DataFrame:
    """Per batch: its ``rows`` and how many ``copies`` of it were appended."""
    batches = counted.groupBy("stored_at").agg(F.sum("n").alias("rows"), F.collect_set("n").alias("counts"))
    return batches.select("stored_at", "rows", F.expr(GCD).alias("copies"))


def removed_rows(copies: DataFrame) -> DataFrame:
    """The repaired batches, with the rows that the repair takes out."""
    replayed = copies.where("copies > 1")
    return replayed.select("stored_at", "copies", (F.col("rows") - F.expr("rows div copies")).alias("rows_removed"))


def without_replays(counted: DataFrame, copies: DataFrame) -> DataFrame:
    """The bronze rows, each as often as one copy of its batch holds it."""
    replayed = copies.where("copies > 1").select("stored_at", "copies")
    kept = counted.join(replayed, "stored_at", "left").withColumn("times", F.expr("n div coalesce(copies, 1)"))
    blocks = kept.withColumn("first", F.explode(F.expr(f"sequence(0L, times - 1, {REPEAT_BLOCK}L)")))
    repeated = blocks.withColumn("_", F.explode(F.expr(f"sequence(1L, least({REPEAT_BLOCK}L, times - first))")))
    return repeated.select("line", "ingest_time", "stored_at")
