"""The normalizer, the validity filter and the character count on literal vectors."""

from __future__ import annotations

import json
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lineforge.functions.sql import register_normalize_line
from lineforge.functions.stamps import refined_json
from lineforge.functions.text import (
    character_count,
    collapse_whitespace,
    edge_trim,
    is_valid_line,
    lowercase,
    nfkc,
    normalize,
)
from lineforge.operators import layers

# (input, normalized, count, valid). Characters outside ASCII are built with chr().
VECTORS = [
    ("  DU   LIEU\tAI  ", "du lieu ai", 10, True),
    ("".join(chr(c) for c in (0xFF21, 0xFF22, 0xFF23)) + " " + "".join(chr(c) for c in (0xFF11, 0xFF12, 0xFF13)), "abc 123", 7, True),
    (None, None, None, False),
    ("  HELLO    AI DATA PIPELINE", "hello ai data pipeline", 22, True),
    ("Apache NIFI to KAFKA", "apache nifi to kafka", 20, True),
    ("FLINK writes ICEBERG on MINIO", "flink writes iceberg on minio", 29, True),
    ("DU LIEU AI CAN DUOC LAM SACH", "du lieu ai can duoc lam sach", 28, True),
    ("  Dong thu hai co nhieu    khoang trang", "dong thu hai co nhieu khoang trang", 34, True),
    ("", "", 0, False),
    ("KAFKA FLINK ICEBERG MINIO", "kafka flink iceberg minio", 25, True),
    ("   ", "", 0, False),
    ("\t", "", 0, True),
    (chr(0xA0), "", 0, True),
    (chr(0x3000) + "A" + chr(0x3000) * 2 + "B", "a b", 3, True),
    ("A\x0bB", "a b", 3, True),
    ("\x01A\x01B\x1f", "a\x01b", 3, True),
    ("A\x1cB", "a\x1cb", 3, True),
    ("A" + chr(0x2028) + "B" + chr(0x85), "a" + chr(0x2028) + "b" + chr(0x85), 4, True),
    ("A " + chr(0x2028), "a " + chr(0x2028), 3, True),
    (chr(0xFEFF) + "A" + chr(0x200B) + "B", chr(0xFEFF) + "a" + chr(0x200B) + "b", 4, True),
    (chr(0xFB01) + " " + chr(0x2122), "fi tm", 5, True),
    ("E" + chr(0x323) + chr(0x302), chr(0x1EC7), 1, True),
    (chr(0xA8), chr(0x308), 1, True),
    (chr(0x130), "i" + chr(0x307), 2, True),
    (chr(0x39F) + chr(0x3A3), chr(0x3BF) + chr(0x3C2), 2, True),
    ("Stra" + chr(0xDF) + "e", "stra" + chr(0xDF) + "e", 6, True),
    (chr(0x1F600) + " A", chr(0x1F600) + " a", 3, True),
    ("J" + chr(0x30C), "j" + chr(0x30C), 2, True),
    ("j" + chr(0x30C), chr(0x1F0), 1, True),
]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i, line) for i, (line, _, _, _) in enumerate(VECTORS)]
    return spark.createDataFrame(rows, "id int, line string")


def test_normalize_count_and_validity(vectors):
    got = {
        r["id"]: (r["n"], r["c"], r["v"])
        for r in vectors.select(
            "id",
            normalize("line").alias("n"),
            character_count(normalize("line")).alias("c"),
            F.coalesce(is_valid_line("line"), F.lit(False)).alias("v"),
        ).collect()
    }
    for i, (line, want_norm, want_count, want_valid) in enumerate(VECTORS):
        assert got[i] == (want_norm, want_count, want_valid), repr(line)


def test_single_steps_keep_null(spark):
    df = spark.createDataFrame([(None,)], "line string")
    row = df.select(
        nfkc("line").alias("a"), edge_trim("line").alias("b"), collapse_whitespace("line").alias("c"), lowercase("line").alias("d")
    ).first()
    assert tuple(row) == (None, None, None, None)


def test_steps_apply_in_order(spark):
    line = chr(0x3000) + " X\t\tY " + chr(0xFB01) + "\x01"
    row = spark.createDataFrame([(line,)], "line string").select(
        nfkc("line").alias("nfkc"), edge_trim(nfkc("line")).alias("trimmed"), normalize("line").alias("all")
    ).first()
    assert row["nfkc"] == "  X\t\tY fi\x01"
    assert row["trimmed"] == "X\t\tY fi"
    assert row["all"] == "x y fi"


def test_sql_function_matches_column_function(spark, vectors):
    name = register_normalize_line(spark)
    vectors.createOrReplaceTempView("normalizer_vectors")
    got = {r["id"]: r["n"] for r in spark.sql(f"SELECT id, {name}(line) AS n FROM normalizer_vectors").collect()}
    for i, (_, want, _, _) in enumerate(VECTORS):
        assert got[i] == want


def test_refined_message_shape(spark):
    lines = spark.createDataFrame([("  HELLO    AI DATA PIPELINE",)], "line string")
    silver = layers.silver(lines, "2026-07-16 01:04:16.844")
    message = silver.select(refined_json().alias("json")).first()["json"]
    assert message == (
        '{"original_line":"  HELLO    AI DATA PIPELINE","normalized_line":"hello ai data pipeline",'
        '"character_count":22,"processed_at":"2026-07-16T01:04:16.844Z"}'
    )
    assert list(json.loads(message)) == ["original_line", "normalized_line", "character_count", "processed_at"]


def test_refined_message_keeps_null_fields_and_escapes(spark):
    silver = spark.createDataFrame([('a"\\' + chr(0x2028), None, None, None)], "original_line string, normalized_line string, character_count int, processed_at timestamp")
    parsed = json.loads(silver.select(refined_json().alias("j")).first()["j"])
    assert parsed == {"original_line": 'a"\\' + chr(0x2028), "normalized_line": None, "character_count": None, "processed_at": None}


def _worker_megabytes() -> float:
    """Memory of all Python workers on this machine."""
    total = 0
    for process in Path("/proc").glob("[0-9]*"):
        try:
            if b"pyspark.daemon" in (process / "cmdline").read_bytes():
                total += int(re.search(r"RssAnon:\s+(\d+)", (process / "status").read_text())[1]) / 1024
        except OSError:
            pass  # the process has ended
    return total


def test_memory_does_not_grow_with_the_lines_seen(spark):
    lines = lambda n: spark.range(0, n, 1, 2).select(normalize(F.concat(F.repeat(F.lit("Some words "), 14), F.col("id"))).alias("line"))
    lines(20_000).write.format("noop").mode("overwrite").save()
    before = _worker_megabytes()
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(lines(2_000_000).write.format("noop").mode("overwrite").save)
        most = before
        while not job.done():
            most = max(most, _worker_megabytes())
            time.sleep(0.2)
        job.result()
    assert most - before < 250
