"""Layer tables in a catalog: created when absent, appended to, and written idempotently by streams.

A stream's writer may run the same micro-batch twice (after a failure between
two sink writes, or on restart). Stream-fed tables are therefore partitioned by
``stream_id`` (fixed per checkpoint) and ``batch_id``, and each batch overwrites
exactly its own partition, so a replay replaces rows instead of doubling them.
A new checkpoint has a new ``stream_id``, so its batch ids never collide with
those of an earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lineforge import schemas

LAYER_DATABASE = "medallion"
BRONZE_TABLE = "bronze_lines"
SILVER_TABLE = "silver_lines"
GOLD_TABLE = "gold_ai_ready"

LAYER_SCHEMAS = {
    BRONZE_TABLE: schemas.BRONZE_LINES,
    SILVER_TABLE: schemas.SILVER_LINES,
    GOLD_TABLE: schemas.GOLD_AI_READY,
}

# Columns that make each micro-batch's rows replaceable.
REPLAY_COLUMNS = ("stream_id", "batch_id")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_database(spark: SparkSession, database: str = LAYER_DATABASE, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    location: str | None = None,
    provider: str = "parquet",
    replayable: bool = False,
) -> str:
    """Create the table if it is absent; an existing table keeps its schema and rows."""
    columns = _ddl(schema)
    partitioning = ""
    if replayable:
        columns += ", `stream_id` string, `batch_id` bigint"
        partitioning = " PARTITIONED BY (stream_id, batch_id)"
    where = f" LOCATION '{location}'" if location else ""
    name = qualified(database, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {provider}{partitioning}{where}")
    return name


def create_layer_tables(
    spark: SparkSession,
    database: str = LAYER_DATABASE,
    location: str | None = None,
    keep: StructType | None = None,
    provider: str = "parquet",
    replayable: bool = True,
) -> dict[str, str]:
    """Create the database and the three layer tables if absent; return their qualified names.

    ``keep`` holds extra leading columns (such as partition and offset) that the
    tables carry in front of the layer columns.
    """
    create_database(spark, database, location)
    names = {}
    for table, schema in LAYER_SCHEMAS.items():
        full = StructType(list(keep.fields if keep else []) + list(schema.fields))
        where = f"{location}/{table}" if location else None
        names[table] = create_table(spark, database, table, full, where, provider, replayable)
    return names


def append(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching its columns by name."""
    columns = df.sparkSession.table(table).columns
    df.select(*columns).write.mode("append").insertInto(table)


def overwrite_batch(df: DataFrame, table: str, stream_id: str, batch_id: int) -> None:
    """Replace the rows of one micro-batch of a replayable table; other batches stay as they are."""
    spark = df.sparkSession
    columns = [c for c in spark.table(table).columns if c not in REPLAY_COLUMNS]
    view = f"lineforge_batch_{abs(hash((table, stream_id, batch_id)))}"
    # When a view is dropped, Spark also drops persisted rows that equal it. With a column of its own, it equals none.
    df.select(*columns, F.lit(view).alias("_view")).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (stream_id = '{stream_id}', batch_id = {int(batch_id)}) "
            f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def rewrite_batches(df: DataFrame, table: str) -> None:
    """Replace every batch that ``df`` has rows of; other batches stay as they are.

    ``df`` may read the table itself: the new files are written beside the old ones and take their place at the end.
    """
    spark = df.sparkSession
    details = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    rows = df.select(*spark.table(table).columns).write.format(details["Provider"]).mode("overwrite")
    rows.option("partitionOverwriteMode", "dynamic").partitionBy(*REPLAY_COLUMNS).save(details["Location"])


def current(spark: SparkSession, table: str) -> DataFrame:
    """The table as it is now: files that a stream has replaced since an earlier read are forgotten."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def read_layer(spark: SparkSession, table: str, drop: Sequence[str] = REPLAY_COLUMNS) -> DataFrame:
    df = current(spark, table)
    return df.drop(*[c for c in drop if c in df.columns])


def ensure_bronze_table(spark: SparkSession, database: str = LAYER_DATABASE, location: str | None = None) -> str:
    """Create the layer database and an unpartitioned bronze table if absent; return its name."""
    create_database(spark, database, location)
    where = f"{location}/{BRONZE_TABLE}" if location else None
    return create_table(spark, database, BRONZE_TABLE, schemas.BRONZE_LINES, where)
