"""Quality checks over raw lines and layers: what the filter drops, what normalization does,
how lines repeat and how long they are.

All are declarative aggregations with map-side combining, so a line or file
that holds a large share of the rows is reduced inside each task before any
shuffle. The NFKC step is kept off rows whose result is already known: pure
ASCII text is its own NFKC form, and only a fixed set of characters can
normalize to nothing.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineforge.functions.records import decode_utf8, is_well_formed_utf8, utc_hour, utc_minute
from lineforge.functions.text import (
    character_count,
    code_points,
    collapse_whitespace,
    edge_trim,
    is_blank_line,
    is_valid_line,
    lowercase,
    nfkc,
    normalize,
    normalize_once,
    rejection_reason,
)
from lineforge.operators.layers import valid_lines

NON_ASCII = r"[^\x00-\x7F]"


def _class_of(code_points_: list[int]) -> str:
    parts = []
    for cp in code_points_:
        ch = chr(cp)
        parts.append("\\\\" if ch == "\\" else ("\\]" if ch == "]" else ("\\^" if ch == "^" else ("\\-" if ch == "-" else ch))))
    return "".join(parts)


def _characters_normalizing_to_edges() -> list[int]:
    """Code points whose NFKC form lies entirely in U+0000..U+0020 (derived, not listed)."""
    out = []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        form = unicodedata.normalize("NFKC", chr(cp))
        if form and all(ord(ch) <= 0x20 for ch in form):
            out.append(cp)
    return out


# A line can normalize to '' only if all of its characters are in this set, because
# NFKC decomposes character by character and nothing composes into U+0000..U+0020.
_EDGE_ONLY = None


def could_normalize_to_empty(c):
    """A necessary condition for ``normalize(c) == ''``, checked in the JVM."""
    global _EDGE_ONLY
    if _EDGE_ONLY is None:
        cps = _characters_normalizing_to_edges()
        _EDGE_ONLY = "^[" + "".join(
            ("\\x%02x" % cp) if cp < 0x21 else _class_of([cp]) for cp in cps
        ) + "]*$"
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(_EDGE_ONLY)


def rejected_lines(lines: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Records the validity filter drops, with the reason: 'null', 'empty' or 'spaces'."""
    return lines.where(~F.coalesce(is_valid_line("line"), F.lit(False))).select(
        *keep, rejection_reason("line").alias("reason")
    )


def empty_after_normalize(lines: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Valid lines whose normalized form is '', with their code points."""
    candidates = valid_lines(lines).where(could_normalize_to_empty("line"))
    return (
        candidates.withColumn("_norm", normalize("line"))
        .where(F.col("_norm") == F.lit(""))
        .select(*keep, "line", code_points("line").alias("code_points"))
    )


STEPS = ("nfkc", "trim", "collapse", "lowercase")


def normalization_step_effects(lines: DataFrame) -> DataFrame:
    """Per normalization step: valid lines it changes and the code points it adds (or removes)."""
    s = valid_lines(lines).select(F.col("line").alias("s0"), nfkc("line").alias("s1"))
    s = s.withColumn("s2", edge_trim("s1")).withColumn("s3", collapse_whitespace("s2")).withColumn("s4", lowercase("s3"))
    aggs = []
    for i, step in enumerate(STEPS, start=1):
        before, after = F.col(f"s{i - 1}"), F.col(f"s{i}")
        aggs.append(F.count_if(after != before).alias(f"{step}_changed"))
        aggs.append(F.sum(F.char_length(after) - F.char_length(before)).alias(f"{step}_delta"))
    totals = s.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(step).alias("step"),
                F.col(f"{step}_changed").cast("bigint").alias("lines_changed"),
                F.coalesce(F.col(f"{step}_delta"), F.lit(0)).cast("bigint").alias("characters_delta"),
            )
            for step in STEPS
        ]
    )
    return totals.select(F.inline(rows))


def unstable_normalization(lines: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Valid lines whose normalized form changes when normalized again.

    A normalized ASCII line is stable, so only non-ASCII results take the second pass.
    """
    once = valid_lines(lines).select(*keep, normalize_once("line").alias("once"))
    twice = once.where(F.col("once").rlike(NON_ASCII)).withColumn("twice", normalize_once("once"))
    return twice.where(F.col("twice") != F.col("once")).select(*keep, "once", "twice")


def invalid_utf8_records(records: DataFrame) -> DataFrame:
    """Records whose non-null value is not well-formed UTF-8, with the repaired line."""
    bad = records.where(F.col("value").isNotNull() & ~is_well_formed_utf8("value"))
    return bad.select(
        "partition",
        "offset",
        F.octet_length("value").cast("int").alias("byte_length"),
        decode_utf8("value").alias("line"),
    )


def distinct_line_counts(lines: DataFrame) -> DataFrame:
    """Exact counts of records, distinct raw lines, valid records and distinct normalized lines."""
    valid = is_valid_line("line")
    counted = lines.select(
        "line",
        valid.alias("_valid"),
        F.when(valid, normalize("line")).alias("_norm"),
    )
    totals = counted.agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("line").alias("distinct_raw"),
        F.count_if("_valid").alias("valid_records"),
        F.countDistinct("_norm").alias("distinct_normalized"),
    )
    return totals.select(
        "records",
        "distinct_raw",
        "valid_records",
        "distinct_normalized",
        F.when(F.col("valid_records") == 0, F.lit(0.0))
        .otherwise(F.lit(1.0) - F.col("distinct_normalized") / F.col("valid_records"))
        .cast("double")
        .alias("duplicate_share"),
    )


def top_repeated_lines(gold_rows: DataFrame, key: str = "source_key", top: int = 100) -> DataFrame:
    """The ``top`` most repeated non-empty normalized lines, with the distinct keys they came from."""
    counts = (
        gold_rows.where(F.col("normalized_line") != F.lit(""))
        .groupBy("normalized_line")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct(key).alias("source_files"))
    )
    order = [F.desc("occurrences"), F.asc("normalized_line")]
    head = counts.orderBy(*order).limit(top)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "normalized_line",
        "occurrences",
        "source_files",
    )


def layer_quality_profile(lines: DataFrame) -> DataFrame:
    """Bronze and silver statistics from one pass over the raw lines."""
    valid = is_valid_line("line")
    prepared = lines.select("line", valid.alias("_valid"), F.when(valid, normalize("line")).alias("_norm"))
    prepared = prepared.withColumn("_count", character_count("_norm"))
    t = prepared.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("line").isNull()).alias("null_lines"),
        F.count_if(is_blank_line("line")).alias("blank_lines"),
        F.countDistinct("line").alias("distinct_lines"),
        F.count_if("_valid").alias("silver_rows"),
        F.countDistinct("_norm").alias("silver_distinct"),
        F.count_if(F.col("_count") == 0).alias("zero_count"),
        F.min("_count").alias("min_count"),
        F.max("_count").alias("max_count"),
        F.sum("_count").alias("sum_count"),
        F.avg("_count").alias("avg_count"),
    )
    null_long = F.lit(None).cast("bigint")
    rows = F.array(
        F.struct(
            F.lit("bronze").alias("layer"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("null_lines").cast("bigint").alias("null_lines"),
            F.col("blank_lines").cast("bigint").alias("blank_lines"),
            F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
            null_long.alias("zero_count"),
            F.lit(None).cast("int").alias("min_count"),
            F.lit(None).cast("int").alias("max_count"),
            null_long.alias("sum_count"),
            F.lit(None).cast("double").alias("avg_count"),
        ),
        F.struct(
            F.lit("silver").alias("layer"),
            F.col("silver_rows").cast("bigint").alias("rows"),
            F.lit(0).cast("bigint").alias("null_lines"),
            F.lit(0).cast("bigint").alias("blank_lines"),
            F.col("silver_distinct").cast("bigint").alias("distinct_lines"),
            F.col("zero_count").cast("bigint").alias("zero_count"),
            F.col("min_count").cast("int").alias("min_count"),
            F.col("max_count").cast("int").alias("max_count"),
            F.col("sum_count").cast("bigint").alias("sum_count"),
            F.col("avg_count").cast("double").alias("avg_count"),
        ),
    )
    return t.select(F.inline(rows))


def count_bucket(c):
    """0 for a count of 0, else floor(log2(count)) + 1, computed exactly from the binary digits."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == 0, F.lit(0)).otherwise(F.length(F.bin(col))).cast("int")


def character_count_histogram(gold_rows: DataFrame) -> DataFrame:
    """Normalized line lengths in power-of-two buckets, with each bucket's share of all rows."""
    buckets = gold_rows.select(count_bucket("character_count").alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("lines")
    )
    b = F.col("bucket")
    total = F.sum("lines").over(Window.partitionBy())
    return buckets.select(
        "bucket",
        F.when(b == 0, F.lit(0)).otherwise(F.pow(F.lit(2), b - 1)).cast("bigint").alias("lower"),
        F.when(b == 0, F.lit(0)).otherwise(F.pow(F.lit(2), b) - 1).cast("bigint").alias("upper"),
        "lines",
        (F.col("lines") / total).cast("double").alias("share"),
    )


def latency_by_hour(bronze_rows: DataFrame) -> DataFrame:
    """Ingest-to-storage latency per hour of storage (UTC), in seconds at millisecond resolution."""
    latency = (F.unix_millis("stored_at") - F.unix_millis("ingest_time")) / F.lit(1000.0)
    return (
        bronze_rows.select(utc_hour("stored_at").alias("hour"), "stored_at", latency.alias("latency"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("stored_at").alias("batches"),
            F.min("latency").cast("double").alias("min_latency_s"),
            F.avg("latency").cast("double").alias("avg_latency_s"),
            F.max("latency").cast("double").alias("max_latency_s"),
        )
    )


def line_kinds(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Per line: null, blank, valid, empty after normalization, and normalized length (valid only)."""
    valid = is_valid_line("line")
    out = lines.select(
        *keep,
        F.col("line").isNull().alias("_null"),
        is_blank_line("line").alias("_blank"),
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        F.when(valid, normalize("line")).alias("_norm"),
    )
    return out.withColumn("_count", character_count("_norm"))


def line_kind_totals():
    """Aggregates over ``line_kinds`` rows."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if("_null").alias("null_lines"),
        F.count_if("_blank").alias("blank_lines"),
        F.count_if("_valid").alias("valid_lines"),
        F.count_if(F.col("_count") == 0).alias("empty_normalized"),
        F.coalesce(F.sum("_count"), F.lit(0)).cast("bigint").alias("total_characters"),
    ]


def quality_by_minute(records: DataFrame) -> DataFrame:
    """Per minute of record time (UTC): records and their line kinds. Works on a stream too."""
    lines = records.select(utc_minute("timestamp").alias("minute"), decode_utf8("value").alias("line"))
    return line_kinds(lines, ["minute"]).groupBy("minute").agg(*line_kind_totals())


def file_line_summary(origin: DataFrame) -> DataFrame:
    """Per source file (null for unkeyed records): records, line kinds, characters, time range."""
    kinds = line_kinds(origin, ["source_file", "line_no", "timestamp"])
    return kinds.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("line_no").alias("distinct_line_nos"),
        *line_kind_totals()[1:],
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def multiset_difference_rows(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of (cols, balance) where the two multisets differ; empty when they are equal."""
    tagged = left.select(*cols, F.lit(1).alias("_w")).unionByName(right.select(*cols, F.lit(-1).alias("_w")))
    return tagged.groupBy(*cols).agg(F.sum("_w").alias("balance")).where(F.col("balance") != 0)
