"""Exact search for the vectors with the highest inner product, over all rows.

Vectors are stored in blocks with one row per dimension. A block of queries adds up its scores a few
dimensions at a time. After each step, the part of a score that is still missing is at most the
product of the remaining lengths of both vectors; candidates that can't reach the current k-th score
of any query leave the block, and the columns that stay are moved together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineforge.sources.tables import read_table

BLOCK_ROWS = 8192
QUERY_ROWS = 512
STEP_DIMENSIONS = 16


def best_of_block(queries: np.ndarray, columns: np.ndarray, k: int, same: np.ndarray, step: int = STEP_DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """Scores of the candidates that can be among a query's ``k`` best, and their columns.

    ``queries`` has a row per query, ``columns`` a row per dimension; both hold integers. ``same``
    marks pairs that don't count. Scores of such pairs come back as the lowest value.
    """
    dimensions, n = columns.shape
    lowest = np.iinfo(np.int64).min // 2
    exact_in_float = float(np.abs(queries).max(initial=0)) * float(np.abs(columns).max(initial=0)) * dimensions < 2**52
    work = np.float64 if exact_in_float else np.int64
    queries, columns = queries.astype(work), columns.astype(work)
    left_q = np.sqrt(np.cumsum(queries[:, ::-1].astype(float) ** 2, axis=1))[:, ::-1]
    left_c = np.sqrt(np.cumsum(columns[::-1].astype(float) ** 2, axis=0))[::-1]
    scores, alive = np.zeros((len(queries), n), work), np.arange(n)
    for start in range(0, dimensions, step):
        stop = min(start + step, dimensions)
        scores += queries[:, start:stop] @ columns[start:stop, alive]
        if stop < dimensions and len(alive) > k + 1:
            missing = np.outer(left_q[:, stop], left_c[stop, alive]) * (1 + 1e-9) + 1e-6
            surely = np.where(same[:, alive], -np.inf, scores - missing)
            needed = np.partition(surely, len(alive) - k, axis=1)[:, [len(alive) - k]]
            stay = (scores + missing >= needed).any(axis=0)
            if stay.sum() < 0.8 * len(alive):
                scores, alive = scores[:, stay], alive[stay]
    return np.where(same[:, alive], lowest, scores).astype(np.int64), alive


def in_blocks(vectors: DataFrame, blocks: int, dimensions: int, name: str) -> DataFrame:
    """Vectors as ``blocks`` rows of packed ids and packed components, one row per dimension."""

    def run(table: pa.Table) -> pa.Table:
        vector = table["vector"].combine_chunks()
        lengths = vector.value_lengths().to_numpy(zero_copy_only=False)
        packed = np.zeros((dimensions, len(lengths)), np.int64)
        packed[np.concatenate([np.arange(x) for x in lengths]), np.repeat(np.arange(len(lengths)), lengths)] = vector.flatten().to_numpy()
        return pa.table({"block": table["block"][:1].cast(pa.int32()), f"{name}_ids": [table["id"].to_numpy().tobytes()], name: [packed.tobytes()]})

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    return vectors.select(block, "id", "vector").groupBy("block").applyInArrow(run, f"block int, {name}_ids binary, {name} binary")


def top_k(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` highest scores of each query against every other vector.

    ``vectors`` has ``id`` (long, unique) and ``vector`` (array of long); rows with a null id, a null
    vector or a null component take no part. Missing components at the end of a shorter vector count
    as zero. ``is_query`` is a condition on ``id``. Ties go to the smaller id. Columns: query_id,
    rank from 1, id, score. A query that is alone has no rows; an empty table gives none.

    Every block of queries meets every block of vectors in a task of its own. Each task returns at
    most ``k`` rows for a query, and these partial lists are merged per query.
    """
    usable = vectors.select("id", "vector").where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    n, dimensions, n_queries = usable.agg(F.count("*"), F.max(F.size("vector")), F.count_if(is_query)).first()
    dimensions = max(dimensions or 0, 1)
    slots = max(1, math.ceil(n_queries / QUERY_ROWS))
    stored = in_blocks(usable, max(1, math.ceil(n / BLOCK_ROWS)), dimensions, "columns").drop("block")
    asked = in_blocks(usable.where(is_query), slots, dimensions, "queries").withColumnRenamed("block", "slot")
    pairs = stored.select("*", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot")).join(asked, "slot")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, queries = (np.frombuffer(batch.column(f"{c}_ids")[row].as_buffer(), np.int64) for c in ("columns", "queries"))
                columns, rows = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int64).reshape(dimensions, -1) for c in ("columns", "queries"))
                for a in range(0, len(queries), 64):
                    mine = queries[a : a + 64]
                    scores, alive = best_of_block(rows[:, a : a + 64].T, columns, k, mine[:, None] == ids)
                    found = []
                    for q, line in zip(mine.tolist(), scores):
                        near = np.flatnonzero(line >= np.partition(line, len(line) - k)[len(line) - k]) if len(line) > k else np.arange(len(line))
                        best = near[np.lexsort((ids[alive[near]], -line[near]))][:k]
                        best = best[ids[alive[best]] != q]
                        found.append((np.full(len(best), q), ids[alive[best]], line[best]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "id", "score"])

    partial = pairs.repartition("slot", F.xxhash64("columns_ids")).mapInArrow(run, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest integer inner product.

    Components become ``floor(64 * x)``. Vectors with null or non-finite components take no part.
    """
    stored = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    finite = stored.where("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = finite.select(F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> cast(floor(64 * double(x)) as long))").alias("vector"))
    found = top_k(vectors, F.col("id") % 20 == 0, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
