"""Make the normalizer callable from SQL as ``normalize_line(text)``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lineforge.functions.text import ASCII_WHITESPACE_RUN, EDGE_CHARACTERS, _nfkc_udf

NFKC_FUNCTION = "lineforge_nfkc"
NORMALIZE_FUNCTION = "normalize_line"


def _sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text`` using \\uXXXX escapes for non-printing characters."""
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x21 or ord(ch) == 0x7F:
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def register_normalize_line(spark: SparkSession, name: str = NORMALIZE_FUNCTION) -> str:
    """Register ``name(STRING) RETURNS STRING`` in the session and return its name.

    NFKC is the registered Arrow UDF; trim, collapse and lowercase are SQL
    built-ins inside the function body, so they run in the JVM.
    """
    spark.udf.register(NFKC_FUNCTION, _nfkc_udf)
    body = "lower(regexp_replace(btrim({nfkc}(x), {edge}), {ws}, ' '))".format(
        nfkc=NFKC_FUNCTION,
        edge=_sql_literal(EDGE_CHARACTERS),
        ws=_sql_literal(ASCII_WHITESPACE_RUN),
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x STRING) RETURNS STRING RETURN {body}"
    )
    return name
