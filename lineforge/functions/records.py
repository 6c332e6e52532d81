"""Column functions over topic records: decoding, header lookup, time cuts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8; each maximal ill-formed subsequence becomes one U+FFFD.

    Null stays null and empty bytes give ''.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_well_formed_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, surrogates or stray bytes)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def to_millis(c: Column | str) -> Column:
    """Cut a timestamp to whole milliseconds."""
    return F.date_trunc("millisecond", _col(c))


def header_bytes(headers: Column | str, name: str) -> Column:
    """The value bytes of the first header entry called ``name``; null when absent.

    Looks the name up in the array of header keys and takes the value at that
    position, which whole-stage code generation compiles (a lambda filter would
    be evaluated row by row).
    """
    entries = _col(headers)
    position = F.array_position(entries["key"], F.lit(name))
    return F.when(position > 0, F.element_at(entries["value"], position.cast("int")))


def header_text(headers: Column | str, name: str) -> Column:
    """The value of the first header entry called ``name``, decoded; null when absent."""
    return decode_utf8(header_bytes(headers, name))


def header_number(headers: Column | str, name: str) -> Column:
    """A header value read as a BIGINT; null when missing or not all ASCII digits."""
    text = header_text(headers, name)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def floor_to_seconds(c: Column | str, seconds: int) -> Column:
    """Truncate an instant to a multiple of ``seconds`` since the epoch, independent of the
    session time zone (hours and minutes in UTC)."""
    epoch = F.unix_seconds(_col(c))
    return F.timestamp_seconds(F.floor(epoch / F.lit(seconds)) * F.lit(seconds))


def utc_hour(c: Column | str) -> Column:
    return floor_to_seconds(c, 3600)


def utc_minute(c: Column | str) -> Column:
    return floor_to_seconds(c, 60)


def ntz_as_utc(c: Column | str) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as an instant in UTC."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))
    return F.timestamp_micros(micros)
