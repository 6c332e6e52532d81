"""Silver and gold that follow their source files: a newer drop of a path replaces the lines of older ones.

Both tables are cut into buckets by path. A micro-batch rewrites the buckets of its paths and leaves the
others alone. What a bucket holds depends only on which drops have been taken, not on their order or on
how they were batched, so a batch may also be written again.

Besides its lines, every file has a row with line number 0. It keeps the time of the latest drop, also of
one without a valid line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineforge.functions.stamps import processing_stamp
from lineforge.operators import layers
from lineforge.operators.inbox import DROP_KEY, selected_drops, text_file_lines
from lineforge.sources.tables import read_or_empty
from lineforge.streaming.layers import trigger_options

BUCKETS = 256
LINE_KEY = (*DROP_KEY, "line_no")
SILVER = "path string, modified_at timestamp, line_no int, original_line string, normalized_line string, character_count int, processed_at timestamp"


def with_files(drops: DataFrame) -> DataFrame:
    """The silver rows of the selected drops, and a row with line number 0 for each drop."""
    files = selected_drops(drops).select(*DROP_KEY, F.lit(0).alias("line_no"))
    silver = layers.silver(text_file_lines(drops), processing_stamp(), keep=LINE_KEY)
    return silver.unionByName(files, allowMissingColumns=True)


def latest(rows: DataFrame) -> DataFrame:
    """The rows of each path's latest drop, each once however often the drop was taken."""
    newest = rows.where("line_no = 0").groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    return rows.join(newest, list(DROP_KEY), "left_semi").dropDuplicates(["path", "line_no"])


def start_following(drops: DataFrame, tables_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the tables ``silver`` and ``gold`` under ``tables_dir`` in step with a stream of drops."""
    silver_dir, gold_dir = f"{tables_dir}/silver", f"{tables_dir}/gold"

    def replace(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)

    def write(batch: DataFrame, _: int) -> None:
        spark, bucket = batch.sparkSession, F.pmod(F.xxhash64("path"), F.lit(BUCKETS)).cast("int")
        touched = [row[0] for row in selected_drops(batch).select(bucket).distinct().collect()]
        if touched:
            stored = lambda: read_or_empty(spark, silver_dir, f"{SILVER}, bucket int").where(F.col("bucket").isin(touched))
            replace(latest(stored().unionByName(with_files(batch).withColumn("bucket", bucket))), silver_dir)
            replace(stored().drop("original_line"), gold_dir)

    writer = drops.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger_options(available_now)).start()
