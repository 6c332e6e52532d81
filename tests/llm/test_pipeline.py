"""The whole way from documents to packed sequences, over small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, rows) -> str:
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def article(chance: random.Random, lines: int = 12) -> list[str]:
    words = "the river town market people of and in old stone bridge was built by many workers who came from north with their tools".split()
    return [" ".join(chance.choices(words, k=14)) for _ in range(lines)]


def test_one_of_each_group_of_copies_is_packed(spark, tmp_path):
    chance, rows = random.Random(5), []
    for number in range(0, 300, 10):
        lines = article(chance)
        near = [" ".join(["changed", *line.split()[1:4], "twice", *line.split()[5:]]) if k in (3, 8) else line for k, line in enumerate(lines)]
        for k, text in enumerate(["\n".join(lines), "\n".join(lines), "\n".join(near), " ".join(lines)]):  # original, exact copy, near copy, other line breaks
            rows.append((number + k, text, "en", "made up", len(text)))
    rows += [(1000, None, "en", None, None), (1001, "", None, None, 0), (1002, " \n\t", "en", "made up", 3)]
    packed = corpus_pipeline.run(spark, tables(spark, tmp_path, rows)).collect()
    assert {r.doc_id for r in packed} == set(range(0, 300, 10))


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).count() == 0
