"""Bounded-memory estimates over normalized lines: quantiles, distinct counts, heavy hitters.

All three are Spark's built-in sketches, which merge partial results per task: a summary of quantiles,
HyperLogLog++, and a sketch of frequent items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_quantiles(
    gold_rows: DataFrame, column: str = "character_count", probabilities=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """One row per probability p: an element of the column whose rank is within n/accuracy of p*n."""
    probs = [float(p) for p in probabilities]
    est = gold_rows.agg(F.percentile_approx(column, probs, accuracy).alias("values"))
    return est.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values").alias("value"))
        )
    ).select(F.col("p").cast("double"), F.col("value").cast("int"))


def approx_distinct(values: DataFrame, column: str, relative_sd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of the distinct values of ``column``."""
    return values.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(column, relative_sd).alias("distinct_estimate"),
    )


# Values the frequent-items sketch keeps count of. Its estimates are off by less than 4 / FREQUENT_ITEMS of all rows.
FREQUENT_ITEMS = 10_000


def heavy_hitters(items: DataFrame, column: str, support: float = 0.005, error: float = 0.001) -> DataFrame:
    """Every value making up at least ``support`` of the rows, with an estimate within ``error`` * n, in one pass.

    A value is reported when its estimate reaches (support - error / 2) * n: values at the support
    level are always reported, and values below support - error never are.
    """
    least = support - error / 2
    found = items.agg(F.expr(f"approx_top_k(`{column}`, {int(1 / least) + 1}, {FREQUENT_ITEMS})").alias("top"), F.count(F.lit(1)).alias("n"))
    top = found.select("n", F.inline("top"))
    return top.where(F.col("count") >= F.lit(least) * F.col("n")).select(F.col("item").alias(column), F.col("count").alias("estimate"))
