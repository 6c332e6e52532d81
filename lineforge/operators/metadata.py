"""Metadata extracted from cleaned lines, as an extra silver step.

All measures are JVM built-ins over the normalized line: sizes, word and
digit counts, URLs and e-mail addresses, and the script most letters belong to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

URL_PATTERN = r"(?:https?|ftp)://[^\s]+|www\.[^\s]+"
# A match starts only where a run of name characters does, and the run is never taken apart again; otherwise
# a long line without an '@' would cost the square of its length.
EMAIL_PATTERN = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}.-]+\.[\p{L}]{2,}"

# Scripts counted per line, as Java regex script names.
SCRIPTS = ("Latin", "Greek", "Cyrillic", "Han", "Arabic", "Hebrew", "Hangul", "Hiragana", "Katakana", "Thai")


def _characters(c, kind: str):
    """How many characters of a class the line has. Whole runs are cut out, which is much faster than to count match by match."""
    return (F.char_length(c) - F.char_length(F.regexp_replace(c, rf"\p{{{kind}}}++", ""))).cast("int")


def _matches(c, pattern: str, *marks: str):
    """How often ``pattern`` matches; only lines that hold one of the ``marks``, without which it can't, are searched."""
    marked = F.contains(c, F.lit(marks[0]))
    for mark in marks[1:]:
        marked |= F.contains(c, F.lit(mark))
    return F.when(marked, F.regexp_count(c, F.lit(pattern))).otherwise(F.when(c.isNotNull(), F.lit(0))).cast("int")


def _upper_case(c):
    """True when the line has a letter and no lowercase letter."""
    return c.rlike(r"\p{L}") & ~c.rlike(r"\p{Ll}")


def with_line_metadata(normalized: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add to silver rows (original_line, normalized_line, character_count) byte length, word, letter, digit, URL and e-mail counts and the dominant script."""
    line = F.col("normalized_line")
    # The letters of ASCII are all Latin, so one count is enough for lines that hold nothing else.
    ascii_only, latin = F.octet_length(line) == F.char_length(line), F.col("latin_letters")
    other = [F.struct(_characters(line, f"Is{s}").alias("n"), F.lit(s.lower()).alias("script")) for s in SCRIPTS if s != "Latin"]
    as_latin = F.struct(latin.alias("n"), F.lit("latin").alias("script"))
    top = F.col("top_script")
    counted = normalized.withColumn("latin_letters", _characters(line, "IsLatin"))
    return counted.withColumn("top_script", F.when(ascii_only, as_latin).otherwise(F.array_max(F.array(as_latin, *other)))).select(
        *keep,
        "normalized_line",
        "character_count",
        F.octet_length(line).cast("int").alias("byte_length"),
        F.when(line == F.lit(""), F.lit(0)).otherwise(F.char_length(line) - F.char_length(F.replace(line, F.lit(" "))) + 1).cast("int").alias("word_count"),
        F.when(ascii_only, latin).otherwise(_characters(line, "L")).alias("letter_count"),
        _characters(line, "Nd").alias("digit_count"),
        _matches(line, URL_PATTERN, "://", "www.").alias("url_count"),
        _matches(line, EMAIL_PATTERN, "@").alias("email_count"),
        F.when(top["n"] > 0, top["script"]).otherwise(F.lit("none")).alias("script"),
        _upper_case(F.col("original_line")).alias("upper_case_source"),
    )
