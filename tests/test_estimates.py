"""Estimates against exact counts, and line metadata on lines that are hard to match."""

from __future__ import annotations

import random
import time
from collections import Counter

from pyspark.sql import functions as F

from lineforge.functions.records import header_number
from lineforge.operators import layers, metadata, sketches


def test_frequent_lines_are_found_in_one_scan(spark):
    chance = random.Random(3)
    lines = [f"often {i}" for i in range(20) for _ in range(60 * (i + 1))] + [f"rare {i}" for i in range(40_000)] + [""] * 900 + ["twice"] * 2
    chance.shuffle(lines)
    frame = spark.createDataFrame([(x,) for x in lines], "line string").repartition(7)
    exact, n = Counter(lines), len(lines)
    result = sketches.heavy_hitters(frame, "line")
    found = {r.line: r.estimate for r in result.collect()}
    assert {x for x, count in exact.items() if count >= 0.005 * n} <= set(found)
    assert all(exact[x] >= 0.004 * n and abs(estimate - exact[x]) <= 0.001 * n for x, estimate in found.items())
    assert result._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_mail_addresses_are_counted_in_linear_time(spark):
    lines = ["write to a.b+c@site.org, or x@y.zz!", "no@", "@no.org", "a@b@c.de", "(me@here.com)", "x" * 200_000]
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    began = time.time()
    found = metadata.with_line_metadata(layers.normalized(frame), keep=["original_line"]).collect()
    assert {r.original_line: r.email_count for r in found} == dict(zip(lines, [2, 0, 0, 1, 1, 0])) and time.time() - began < 20


def test_letters_are_counted_by_script(spark):
    lines = ["Abc 12 www.a.b", "ΑΒΓ a", "ab бв", "漢字かな カナ 漢", "12 ٣", "é", "ftp://x y://z http://q", "NO LOWER 1", ""]
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    found = {r.original_line: r for r in metadata.with_line_metadata(layers.normalized(frame), keep=["original_line"]).collect()}
    assert [found[x].script for x in lines[:-1]] == ["latin", "greek", "latin", "han", "arabic", "latin", "latin", "latin"]
    assert [(found[x].letter_count, found[x].digit_count, found[x].url_count, found[x].word_count) for x in lines[:-1]] == [
        (8, 2, 1, 3), (4, 0, 0, 2), (4, 0, 0, 2), (7, 0, 0, 3), (0, 3, 0, 2), (1, 0, 0, 1), (11, 0, 2, 3), (7, 1, 0, 3)
    ]
    assert [x for x in lines[:-1] if found[x].upper_case_source] == ["漢字かな カナ 漢", "NO LOWER 1"]


def test_metadata_costs_little_more_than_counting_letters(spark):
    lines = spark.range(100_000).select(F.concat(F.repeat(F.lit("Some more words "), 12), F.col("id")).alias("line")).repartition(4).persist()
    lines.count()
    silver = lines.select(F.col("line").alias("original_line"), F.lower("line").alias("normalized_line"), F.char_length("line").alias("character_count"))

    def seconds(df) -> float:
        times = []
        for _ in range(2):
            began = time.time()
            df.write.format("noop").mode("overwrite").save()
            times.append(time.time() - began)
        return min(times)

    assert seconds(metadata.with_line_metadata(silver)) < 4 * seconds(silver.select(F.regexp_count("normalized_line", F.lit(r"\p{L}"))))
    lines.unpersist()


def test_numbers_in_headers_are_digits_only(spark):
    values = [b"12", b"12\n", b"", b" 1", "٣".encode(), b"007", b"99999999999999999999", None]
    frame = spark.createDataFrame([([("line_no", v)],) for v in values], "headers array<struct<key string, value binary>>")
    assert [r[0] for r in frame.select(header_number("headers", "line_no")).collect()] == [12, None, None, None, None, 7, None, None]
