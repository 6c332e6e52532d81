"""Operators that return all columns keep those whose names they might use themselves."""

from __future__ import annotations

from lineforge.llm import language, licenses, line_dedup


def test_columns_with_helper_names_stay(spark):
    names = ["gone_id", "gone_lines", "by_line", "has_letter", "Has_Letter_", "_gone", "_doc_id"]
    rows = [(i, text, *range(len(names))) for i, text in enumerate(["One two three four five six.", "One two three four five six.\nMore.", None])]
    df = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{name}` long" for name in names))
    model = language.fit(df.selectExpr("text", "'en' lang"))
    for found in (line_dedup.dedup_lines(df), licenses.scan(df), language.identify(df, model)):
        assert found.columns[: len(df.columns)] == df.columns
        assert all(tuple(r)[2 : 2 + len(names)] == tuple(range(len(names))) for r in found.collect())
