"""Per-record text transforms over the raw topic, one job per normalization step.

Each job returns partition, offset and the transformed line for every record,
null lines included; null stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lineforge.functions.stamps import processing_stamp
from lineforge.functions.text import (
    character_count,
    collapse_whitespace,
    edge_trim,
    lowercase,
    nfkc,
    normalize,
)
from lineforge.plans.common import RECORD_KEY, lines, records


def text_nfkc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unicode NFKC of each raw line."""
    return lines(spark, tables_dir).select(*RECORD_KEY, nfkc("line").alias("nfkc"))


def text_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line with U+0000..U+0020 stripped from both ends."""
    return lines(spark, tables_dir, heavy=False).select(*RECORD_KEY, edge_trim("line").alias("trimmed"))


def text_collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line with every run of ASCII whitespace replaced by one space."""
    return lines(spark, tables_dir, heavy=False).select(*RECORD_KEY, collapse_whitespace("line").alias("collapsed"))


def text_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line under the full Unicode lowercase mapping."""
    return lines(spark, tables_dir, heavy=False).select(*RECORD_KEY, lowercase("line").alias("lower"))


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line normalized: NFKC, edge trim, whitespace collapse, lowercase."""
    return lines(spark, tables_dir).select(*RECORD_KEY, normalize("line").alias("normalized"))


def text_character_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points of each normalized line."""
    normalized = lines(spark, tables_dir).select(*RECORD_KEY, normalize("line").alias("_n"))
    return normalized.select(*RECORD_KEY, character_count("_n").alias("character_count"))


def stamp_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record stamped with the current instant at millisecond precision."""
    recs = records(spark, tables_dir, ["partition", "offset"])
    return recs.select(*RECORD_KEY, processing_stamp().alias("processed_at"))
