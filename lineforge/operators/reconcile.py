"""Layer invariants after a run: bronze holds every record; silver, gold and refined the valid ones.

Multisets are compared by counting each distinct value with a sign per side
(+1 silver, -1 the other sink) and keeping the values whose balance is not 0,
a single aggregation that combines map-side, so a line repeated millions of
times is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.functions.text import is_valid_line
from lineforge.operators.quality import multiset_difference_rows

CONTENT = ("normalized_line", "character_count")


def reconcile_layers(raw: DataFrame, sink_rows: DataFrame) -> DataFrame:
    """One row per sink: rows, expected rows, and whether the sink matches.

    ``raw`` holds the decoded input lines; ``sink_rows`` the four sinks tagged by ``sink``.
    """
    expected = raw.agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.coalesce(is_valid_line("line"), F.lit(False))).alias("valid")
    )
    counts = sink_rows.groupBy("sink").agg(F.count(F.lit(1)).alias("rows"))
    silver = sink_rows.where(F.col("sink") == "silver")
    mismatches = []
    for sink in ("gold", "refined"):
        other = sink_rows.where(F.col("sink") == sink)
        diff = multiset_difference_rows(silver, other, CONTENT)
        mismatches.append(diff.agg(F.count(F.lit(1)).alias("n")).select(F.lit(sink).alias("sink"), "n"))
    differing = mismatches[0].unionByName(mismatches[1])
    sinks = raw.sparkSession.createDataFrame([(s,) for s in ("bronze", "silver", "gold", "refined")], "sink string")
    joined = sinks.join(counts, "sink", "left").join(differing, "sink", "left").crossJoin(expected)
    want = F.when(F.col("sink") == "bronze", F.col("records")).otherwise(F.col("valid"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "sink",
        rows.alias("rows"),
        want.cast("bigint").alias("expected"),
        ((rows == want) & (F.coalesce(F.col("n"), F.lit(0)) == 0)).alias("matches"),
    )
