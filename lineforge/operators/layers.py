"""The layer transforms: bronze, silver, gold and refined.

Each takes a DataFrame of raw lines and returns a DataFrame; none does I/O, so
the same code serves batch jobs, streams and ``foreachBatch`` writers. The
default output columns are exactly the layer schemas; ``keep`` carries extra
columns (partition and offset, path and line number, ids) in front of them.

The normalizer runs once per valid line: the NFKC step is the only Python
boundary, and the validity filter is applied before it, on the raw line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.functions.stamps import REFINED_FIELDS, refined_json, stamp_or_now
from lineforge.functions.text import character_count, is_valid_line, normalize


def _keep(keep: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in keep]


def valid_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose raw line is not null and holds a character other than U+0020."""
    return lines.where(is_valid_line(line))


def bronze(lines: DataFrame, stored_at=None, keep: Sequence[str] = (), line: str = "line") -> DataFrame:
    """Every record, null and blank included, stamped with its storage time."""
    return lines.select(
        *_keep(keep),
        F.col(line).alias("line"),
        F.col("ingest_time"),
        stamp_or_now(stored_at).alias("stored_at"),
    )


def normalized(lines: DataFrame, line: str = "line", keep: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Valid lines with their normalized form and its code-point count; no stamp."""
    return (
        valid_lines(lines, line)
        .select(*_keep(keep), F.col(line).alias("original_line"), *_keep(extra), normalize(line).alias("normalized_line"))
        .withColumn("character_count", character_count("normalized_line"))
    )


def silver(
    lines: DataFrame,
    processed_at=None,
    keep: Sequence[str] = (),
    line: str = "line",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Valid lines: the original, its normalized form, its length and a processing stamp.

    ``extra`` columns are placed between the original line and its normalized form.
    """
    return normalized(lines, line, keep, extra).withColumn("processed_at", stamp_or_now(processed_at))


def gold(silver_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver without the original line; no deduplication and no aggregation."""
    return silver_rows.select(*_keep(keep), "normalized_line", "character_count", "processed_at")


def refined(silver_rows: DataFrame, keep: Sequence[str] = (), json: str = "json") -> DataFrame:
    """The refined message of each silver row: one compact JSON object."""
    return silver_rows.select(*_keep(keep), refined_json().alias(json))


def refined_with_columns(silver_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver columns plus their JSON message."""
    return silver_rows.select(*_keep(keep), *[F.col(c) for c in REFINED_FIELDS], refined_json().alias("json"))
