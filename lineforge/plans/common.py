"""Shared input loaders for the jobs: each reads a stored table and projects it early."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineforge.sources.tables import read_table, spread
from lineforge.sources.topic import raw_lines

RECORD_KEY = ("partition", "offset")


def records(spark: SparkSession, tables_dir: str, columns: list[str] | None = None, heavy: bool = False) -> DataFrame:
    """The raw topic's records; ``heavy`` spreads them first for per-row normalization."""
    df = read_table(spark, tables_dir, "raw_records", columns)
    return spread(df) if heavy else df


def lines(spark: SparkSession, tables_dir: str, heavy: bool = True) -> DataFrame:
    """Decoded raw lines keyed by partition and offset."""
    df = records(spark, tables_dir, ["partition", "offset", "value", "timestamp"], heavy=heavy)
    return raw_lines(df, keep=RECORD_KEY)


def table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None, heavy: bool = False) -> DataFrame:
    """Stored table ``name``, projected to ``columns``; ``heavy`` spreads it for per-row work."""
    df = read_table(spark, tables_dir, name, columns)
    return spread(df) if heavy else df
