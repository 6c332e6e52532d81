"""Folding the many small batches of a layer table into one part per day.

A stream adds a partition to its tables every few seconds, so that it can replace a batch. Once a day is
over, its batches are final, and readers are better served by one part of well-sized files. ``fold``
writes the finished days of a table to a second table beside it, partitioned by day. ``read`` gives the
content of both. The newest day stays as it is, so its batches can still be written again.

Every row keeps the name of its batch, and ``read`` takes a batch's rows for a day from the folded part
if they are there. So nothing is lost, doubled or half-seen, wherever folding stops. Folding again takes
up what is missing, including batches that came late for a day that was folded before.

Folded batches leave the catalog, but their files are left for the table's owner to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lineforge.sinks.tables import REPLAY_COLUMNS, current
from lineforge.sources.tables import read_or_empty

DAY = "day"
BATCH_OF_DAY = [DAY, *REPLAY_COLUMNS]
# Partitions that one statement drops from the catalog.
DROPPED_AT_ONCE = 1000


def utc_day(stamp: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(stamp) / 86_400).cast("int"))


def folder_of(spark: SparkSession, table: str) -> str:
    """Where the folded days of a table lie: beside its own folder."""
    details = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return details["Location"].rstrip("/") + "_days"


def _folded(spark: SparkSession, table: str) -> DataFrame:
    schema = StructType([*spark.table(table).schema, StructField(DAY, DateType())])
    return read_or_empty(spark, folder_of(spark, table), schema)


def _recent(spark: SparkSession, table: str, stamp: str) -> DataFrame:
    """Rows that no folded part holds."""
    batches = _folded(spark, table).select(*BATCH_OF_DAY).distinct()
    return current(spark, table).withColumn(DAY, utc_day(stamp)).join(batches, BATCH_OF_DAY, "left_anti")


def read(spark: SparkSession, table: str, stamp: str) -> DataFrame:
    """The table's rows with their ``day``, the UTC date of the column ``stamp``, whether folded or not."""
    both = _folded(spark, table).unionByName(_recent(spark, table, stamp))
    return both.drop(*REPLAY_COLUMNS)


def fold(spark: SparkSession, table: str, stamp: str) -> list:
    """Write each finished day as one part, and return the days that were written.

    The newest day is that of the latest ``stamp`` in the table. A day's rows go to as many files as
    their size asks for. Each day appears as a whole. Without new rows nothing is written.
    """
    stored = current(spark, table).withColumn(DAY, utc_day(stamp))
    newest = stored.agg(F.max(DAY)).first()[0]
    fresh = _recent(spark, table, stamp).where(F.col(DAY) < F.lit(newest))
    days = sorted(row[0] for row in fresh.select(DAY).distinct().collect())
    if days:
        earlier = _folded(spark, table).where(F.col(DAY).isin(days))
        parts = earlier.unionByName(fresh).hint("rebalance", F.col(DAY))
        parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(folder_of(spark, table))
    _forget(spark, table, stored.groupBy(*REPLAY_COLUMNS).agg(F.max(DAY).alias(DAY)).where(F.col(DAY) < F.lit(newest)))
    return days


def _forget(spark: SparkSession, table: str, batches: DataFrame) -> None:
    """Drop batches from the catalog. The tables are external, so this removes no files."""
    names = [f"PARTITION (stream_id = '{row.stream_id}', batch_id = {row.batch_id})" for row in batches.collect()]
    for start in range(0, len(names), DROPPED_AT_ONCE):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(names[start : start + DROPPED_AT_ONCE])}")
