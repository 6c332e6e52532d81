"""Record decoding and header lookup on built records with odd headers."""

from __future__ import annotations

from pyspark.sql import functions as F

from lineforge.functions.records import decode_utf8, header_number, header_text
from lineforge.sinks.topic import header_value

HEADERS = "array<struct<key:string,value:binary>>"

ROWS = [
    (1, [("line_no", b"7"), ("line_count", b"9")]),
    (2, [("line_count", b"9"), ("line_no", b"3"), ("line_no", b"4")]),  # repeated name: the first counts
    (3, None),
    (4, []),
    (5, [("line_no", None)]),
    (6, [("line_no", b"12a")]),
    (7, [(None, b"1"), ("line_no", b"0042")]),
    (8, [("line_no", "٣".encode())]),  # a non-ASCII digit is not a number here
]


def _expected_text(headers, name):
    if headers is None:
        return None
    for key, value in headers:
        if key == name:
            return None if value is None else value.decode("utf-8")
    return None


def test_header_lookup(spark):
    df = spark.createDataFrame(ROWS, f"id int, headers {HEADERS}")
    got = {
        r["id"]: (r["text"], r["number"], r["plain"])
        for r in df.select(
            "id",
            header_text("headers", "line_no").alias("text"),
            header_number("headers", "line_no").alias("number"),
            header_value("headers", "line_no").alias("plain"),
        ).collect()
    }
    for row_id, headers in ROWS:
        text = _expected_text(headers, "line_no")
        number = int(text) if text is not None and text.isascii() and text.isdigit() else None
        assert got[row_id] == (text, number, text), row_id


def test_header_lookup_is_compiled(spark):
    df = spark.createDataFrame(ROWS, f"id int, headers {HEADERS}").select(header_number("headers", "line_no"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "lambdafunction" not in plan


def test_decode_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(b"a\xffb",), (None,), (b"",), (b"\xef\xbb\xbfbom",)], "v binary")
    assert [r[0] for r in df.select(decode_utf8("v")).collect()] == ["a�b", None, "", "﻿bom"]
