"""From raw documents to packed training sequences, in four stages.

``run(spark, tables_dir)`` applies the stages to the table ``documents``. Each stage writes its result
as Parquet to the shared folder, and the next one reads it, so a failed stage repeats only itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.components import broadcast_if_small, stored
from lineforge.llm.language import fit, identify
from lineforge.llm.line_dedup import dedup_lines
from lineforge.llm.packing import TOKENIZER_FILE, pack
from lineforge.llm.shingle_join import similar_documents
from lineforge.sources.tables import read_table
from lineforge.sources.workspace import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language that the labelled ones show."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return identify(rows, fit(docs)).where(~F.col("rejected")).select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line, and drop documents of which nothing is left."""
    rows = dedup_lines(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    left = rows.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.when(F.col("removed_lines") == 0, F.col("doc.n_chars")).otherwise(F.length("text")))
    return left.select(doc.alias("doc")).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates.

    Documents are compared by what is left of them and by their whole texts in ``documents``: a near copy
    that lost the lines it shares with its original no longer resembles it, but goes all the same.
    """
    ids = docs.select("doc_id")
    whole = read_table(spark, tables_dir, "documents", ["doc_id", "text"]).join(broadcast_if_small(ids, ids.count()), "doc_id", "left_semi")
    later = [similar_documents(texts).where("doc_id != component_id").select("doc_id") for texts in (docs, whole)]
    copies = stored(later[0].union(later[1]).distinct())
    return docs.join(broadcast_if_small(copies, copies.count()), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate documents", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
