"""Quality and repetition reports over the raw topic and its layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.functions.text import normalize_once
from lineforge.operators import layers, quality, sketches
from lineforge.plans.common import lines, records
from lineforge.sources.topic import raw_lines

# Reference SQL (DuckDB) of the rejected-lines report. It reads bytes, not text: a decoded
# line is '' or spaces only exactly when its bytes are none or 0x20 only.
REJECTED_LINES_SQL = """
SELECT partition, "offset",
       CASE WHEN value IS NULL THEN 'null'
            WHEN octet_length(value) = 0 THEN 'empty'
            ELSE 'spaces' END AS reason
FROM raw_records
WHERE value IS NULL OR octet_length(value) = 0 OR regexp_full_match(hex(value), '(20)+')
"""


def rejected_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the validity filter drops, with the reason."""
    return quality.rejected_lines(lines(spark, tables_dir, heavy=False))


def empty_after_normalize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines that normalize to '', with their code points."""
    return quality.empty_after_normalize(lines(spark, tables_dir, heavy=False))


def normalization_step_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines changed and code points added by each normalization step."""
    return quality.normalization_step_effects(lines(spark, tables_dir))


def unstable_normalization_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines whose normalized form changes under a second pass."""
    return quality.unstable_normalization(lines(spark, tables_dir))


def invalid_utf8_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose bytes are not well-formed UTF-8, with the repaired line."""
    return quality.invalid_utf8_records(records(spark, tables_dir, ["partition", "offset", "value"]))


def distinct_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct raw and normalized lines, and the share of repeated valid lines."""
    return quality.distinct_line_counts(lines(spark, tables_dir))


def _gold_with_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = records(spark, tables_dir, ["key", "value", "timestamp"], heavy=True)
    base = raw_lines(recs.withColumn("source_key", F.col("key")), keep=("source_key",))
    return layers.valid_lines(base).select("source_key", normalize_once("line").alias("normalized_line"))


def top_repeated_normalized_lines(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The 100 most repeated non-empty normalized lines, with how many source files carry them."""
    return quality.top_repeated_lines(_gold_with_keys(spark, tables_dir), key="source_key", top=top)


def layer_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, nulls, blanks, distinct lines and character-count spread of bronze and silver."""
    return quality.layer_quality_profile(lines(spark, tables_dir))


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.normalized(lines(spark, tables_dir))


def character_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold line lengths in power-of-two buckets."""
    return quality.character_count_histogram(_gold(spark, tables_dir))


def approx_character_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and upper percentiles of gold line length, from a mergeable quantile sketch."""
    return sketches.approx_quantiles(_gold(spark, tables_dir))


def approx_distinct_normalized_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records (exact) and a HyperLogLog estimate of their distinct normalized lines."""
    est = sketches.approx_distinct(_gold(spark, tables_dir), "normalized_line")
    return est.select(F.col("rows").alias("valid_records"), F.col("distinct_estimate").cast("bigint"))


def approx_top_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized gold lines making up at least 0.5% of gold rows, from a sketch of frequent items."""
    return sketches.heavy_hitters(_gold(spark, tables_dir), "normalized_line", support=0.005, error=0.001)
