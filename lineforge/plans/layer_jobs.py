"""Batch layer jobs: raw topic scan, validity filter, bronze, silver, gold and refined JSON,
and the same layers over documents, conversation turns and events.

``processed_at`` and ``stored_at`` take a fixed time (datetime, ISO string or
Column); by default they are the current instant at millisecond precision,
one value per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.functions.records import ntz_as_utc
from lineforge.functions.sql import register_normalize_line
from lineforge.functions.stamps import refined_json, stamp_or_now
from lineforge.functions.text import character_count, is_valid_line, normalize
from lineforge.operators import layers, metadata
from lineforge.operators.lines import split_text
from lineforge.plans.common import RECORD_KEY, lines, table


def scan_raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic from its earliest offset as partition, offset, line and ingest time."""
    return lines(spark, tables_dir, heavy=False)


def filter_valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose raw line holds a character other than a space."""
    return layers.valid_lines(lines(spark, tables_dir, heavy=False)).select(*RECORD_KEY, "line")


def bronze_lines(spark: SparkSession, tables_dir: str, stored_at=None) -> DataFrame:
    """Every record with its line, ingest time and storage stamp."""
    return layers.bronze(lines(spark, tables_dir, heavy=False), stored_at, keep=RECORD_KEY)


def silver_lines(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Valid records: original line, normalized line, its code points and a processing stamp."""
    return layers.silver(lines(spark, tables_dir), processed_at, keep=RECORD_KEY)


def gold_ai_ready(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Silver without the original line; repeated lines stay."""
    return layers.gold(silver_lines(spark, tables_dir, processed_at), keep=RECORD_KEY)


def export_json(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Silver rows as compact JSON objects, keys in column order, times in ISO-8601 UTC."""
    return layers.refined(silver_lines(spark, tables_dir, processed_at), keep=RECORD_KEY)


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents split into non-empty lines with 0-based line numbers."""
    docs = table(spark, tables_dir, "documents", ["doc_id", "text"], heavy=True)
    return split_text(docs, "text", keep=("doc_id",))


def documents_ai_ready_lines(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Each document's valid lines, normalized and counted: the gold layer of a corpus."""
    docs = table(spark, tables_dir, "documents", ["doc_id", "text"], heavy=True)
    doc_lines = split_text(docs, "text", keep=("doc_id",))
    silver = layers.silver(doc_lines, processed_at, keep=("doc_id", "line_no"))
    return layers.gold(silver, keep=("doc_id", "line_no"))


def conversation_turns_normalized(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Conversation turns with valid text in the silver shape, keeping conversation, turn and role."""
    turns = table(spark, tables_dir, "conversations", ["conv_id", "turn", "role", "text"], heavy=True)
    return layers.silver(turns, processed_at, keep=("conv_id", "turn", "role"), line="text")


def events_props_layers(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Events read as a topic (props as the line, ts as ingest time), tagged bronze and silver rows.

    One scan feeds both layers: each event yields its bronze row and, when its
    line is valid, its silver row.
    """
    events = table(spark, tables_dir, "events", ["event_id", "ts", "props"], heavy=True)
    valid = is_valid_line("props")
    prepared = events.select(
        "event_id",
        F.col("props").alias("line"),
        F.date_trunc("millisecond", ntz_as_utc("ts")).alias("ingest_time"),
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        F.when(valid, normalize("props")).alias("_norm"),
    )
    stamp = stamp_or_now(processed_at)
    null_str, null_int, null_ts = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("timestamp")
    both = F.array(
        F.struct(
            F.lit("bronze").alias("layer"),
            F.lit(True).alias("_keep"),
            null_str.alias("normalized_line"),
            null_int.alias("character_count"),
            null_ts.alias("processed_at"),
        ),
        F.struct(
            F.lit("silver").alias("layer"),
            F.col("_valid").alias("_keep"),
            F.col("_norm").alias("normalized_line"),
            character_count("_norm").alias("character_count"),
            stamp.alias("processed_at"),
        ),
    )
    exploded = prepared.select("event_id", "line", "ingest_time", F.inline(both)).where("_keep")
    return exploded.select(
        "layer", "event_id", "line", "ingest_time", "normalized_line", "character_count", "processed_at"
    )


CONVERSATION_TURNS_SQL = """
SELECT conv_id, turn, normalized, CAST(char_length(normalized) AS INT) AS character_count
FROM (SELECT conv_id, turn, {fn}(text) AS normalized FROM {view})
"""


def sql_normalize_line(spark: SparkSession, tables_dir: str, view: str = "conversations") -> DataFrame:
    """Register ``normalize_line`` in the session and apply it in SQL to every conversation turn."""
    fn = register_normalize_line(spark)
    table(spark, tables_dir, "conversations", ["conv_id", "turn", "text"], heavy=True).createOrReplaceTempView(view)
    return spark.sql(CONVERSATION_TURNS_SQL.format(fn=fn, view=view))


def refined_rows(spark: SparkSession, tables_dir: str, processed_at=None) -> DataFrame:
    """Silver rows with their JSON message, keyed by partition and offset."""
    silver = silver_lines(spark, tables_dir, processed_at)
    return silver.select(*RECORD_KEY, "original_line", "normalized_line", "character_count", "processed_at",
                         refined_json().alias("json"))


def extract_line_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with metadata of each cleaned line: sizes, words, digits, URLs, e-mails, script."""
    silver = layers.normalized(lines(spark, tables_dir), keep=RECORD_KEY)
    return metadata.with_line_metadata(silver, keep=RECORD_KEY)
