"""Processing stamps and the JSON shape of refined records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 in UTC with exactly three fraction digits, e.g. 2026-06-02T03:04:05.006Z.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": JSON_TIMESTAMP_FORMAT,
    "ignoreNullFields": "false",
}

REFINED_FIELDS = ("original_line", "normalized_line", "character_count", "processed_at")


def processing_stamp() -> Column:
    """The current instant at millisecond precision; one value per query or micro-batch."""
    return F.date_trunc("millisecond", F.current_timestamp())


def fixed_stamp(value) -> Column:
    """A given processing time (datetime or ISO string) cut to the millisecond."""
    return F.date_trunc("millisecond", F.lit(value).cast("timestamp"))


def stamp_or_now(value=None) -> Column:
    """``processing_stamp()`` when ``value`` is None, else the given time as a stamp."""
    if value is None:
        return processing_stamp()
    if isinstance(value, Column):
        return F.date_trunc("millisecond", value)
    return fixed_stamp(value)


def to_json_object(*fields: str) -> Column:
    """One compact JSON object per row, keys in the given order, nulls kept, times in UTC."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), JSON_OPTIONS)


def refined_json() -> Column:
    """The refined message: the four silver columns as one JSON object."""
    return to_json_object(*REFINED_FIELDS)
