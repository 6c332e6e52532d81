"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The search prunes by length and by coordinates. Vectors arrive from the longest to the shortest and are
cut into buckets of similar length. In a bucket, the values of every coordinate are sorted. A query that
needs some least score can only be met by vectors whose direction is near its own, so each of its largest
coordinates leaves a range of feasible values. Only the rows that lie in all these ranges are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineforge.llm.arrays import ragged_index
from lineforge.llm.components import stored

#: Vectors in a bucket, and queries that one task keeps in memory.
BUCKET_ROWS = 8192
TASK_QUERIES = 8192
#: The coordinates of a query, largest first, whose ranges are intersected.
FOCUS = 3
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """One row per vector; components that a shorter vector lacks are zero."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros(len(vectors) * dimensions, np.int64)
    out[ragged_index(np.arange(len(vectors)) * dimensions, lengths)] = vectors.flatten().to_numpy()
    return out.reshape(-1, dimensions)


class Bucket:
    """Vectors of similar length with a sorted list of values for every coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.labels, self.rows = ids, labels, rows
        lengths = np.sqrt(np.einsum("ij,ij->i", rows, rows, dtype=float))
        self.longest = lengths.max()
        self.directions = (rows / np.maximum(lengths, 1e-300)[:, None]).T
        self.order = self.directions.argsort(axis=1)
        self.values = np.take_along_axis(self.directions, self.order, axis=1)

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """The rows whose inner product with ``query`` may be ``least`` or more, and perhaps others."""
        length = math.sqrt(float(query @ query.astype(float)))
        if least <= 0:
            return np.arange(len(self.ids))
        if length * self.longest * (1 + 1e-9) < least:
            return np.zeros(0, np.int64)
        widest = math.acos(min(1.0, least / (length * self.longest)))
        found = None
        for axis in np.argsort(-np.abs(query), kind="stable")[:FOCUS]:
            angle = math.acos(max(-1.0, min(1.0, query[axis] / length)))
            low, high = math.cos(min(math.pi, angle + widest)) - 1e-7, math.cos(max(0.0, angle - widest)) + 1e-7
            if found is None:
                found = self.order[axis, slice(*np.searchsorted(self.values[axis], (low, high)))]
            else:
                value = self.directions[axis, found]
                found = found[(value >= low) & (value <= high)]
        return found


def search(vectors: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each range of scores of each query, the ``k`` highest-scoring vectors within it.

    ``vectors`` has ``id``, ``label`` and ``vector``; ``queries`` also has ``lows`` and ``highs``, arrays
    with the inclusive ends of its ranges. Only vectors of the query's label count, or only those of
    other labels. The query's own id never counts. Ties go to the smaller id. Columns: ``query_id``,
    ``part`` (the range, from 0), ``id``, ``score``, ``rank`` from 1.

    Every task gets up to about ``TASK_QUERIES`` queries and a share of the vectors, which stream past
    in order of length. Its best rows so far raise the score that later buckets must reach.
    """
    n, dimensions = queries.count(), vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    slots = max(1, math.ceil(n / TASK_QUERIES))
    shares = max(1, math.ceil(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) / slots))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    asked = queries.select("id", "label", "vector", "lows", "highs", F.lit(math.inf).alias("length"), own(slots).alias("slot"), every(shares).alias("share"))
    none = F.lit(None).cast("array<long>")
    there = vectors.select("id", "label", "vector", none.alias("lows"), none.alias("highs"), length.alias("length"), every(slots).alias("slot"), own(shares).alias("share"))
    task = (F.col("slot") * shares + F.col("share")).cast("int")
    dealt = asked.unionByName(there).withColumn("task", task).repartitionById(slots * shares, F.col("task"))
    # Queries come first, as if they were the longest vectors.
    dealt = dealt.sortWithinPartitions("task", F.desc("length"), F.col("lows").isNull(), "id").select("task", "id", "label", "vector", "lows", "highs")
    schema = pa.schema([("query_id", pa.int64()), ("part", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: list[list] = []  # id, label, vector, and per range: low, high, best scores, their ids
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        now = None

        def compare() -> None:
            if waiting and asked:
                bucket = Bucket(*(np.concatenate(c) for c in zip(*waiting)))
                for query_id, label, vector, ranges in asked:
                    rows = bucket.candidates(vector, min(low for low, *_ in ranges))
                    rows = rows[((bucket.labels[rows] == label) == same_label) & (bucket.ids[rows] != query_id)]
                    scores = bucket.rows[rows] @ vector
                    for r in ranges:
                        fits = (scores >= r[0]) & (scores <= r[1])
                        if fits.any():
                            score, ids = np.r_[r[2], scores[fits]], np.r_[r[3], bucket.ids[rows[fits]]]
                            best = np.lexsort((ids, -score))[:k]
                            r[2:] = score[best], ids[best]
                            r[0] = max(r[0], int(r[2][-1])) if len(best) == k else r[0]
            waiting.clear()

        def results() -> Iterator[pa.RecordBatch]:
            compare()
            for query_id, _, _, ranges in asked:
                for part, (_, _, score, ids) in enumerate(ranges):
                    if len(ids):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), pa.array(np.full(len(ids), part, np.int32)), pa.array(ids), pa.array(score)], schema=schema)
            asked.clear()

        for batch in batches:
            tasks = batch.column("task").to_numpy()
            is_query = batch.column("lows").is_valid().to_numpy(zero_copy_only=False)
            ids, labels, rows = batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("vector"), dimensions)
            cuts = np.flatnonzero((np.diff(tasks) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tasks)]):
                if stop > start and tasks[start] != now:
                    yield from results()
                    now = tasks[start]
                if stop > start and is_query[start]:
                    for i in range(start, stop):
                        ends = zip(batch.column("lows")[i].as_py(), batch.column("highs")[i].as_py())
                        asked.append([int(ids[i]), labels[i], rows[i].copy(), [[low, high, np.zeros(0, np.int64), np.zeros(0, np.int64)] for low, high in ends]])
                    continue
                for a in range(start, stop, BUCKET_ROWS):
                    b = min(stop, a + BUCKET_ROWS)
                    if sum(len(w[0]) for w in waiting) + b - a > BUCKET_ROWS:
                        compare()
                    waiting.append((ids[a:b], labels[a:b], rows[a:b]))
        yield from results()

    partial = dealt.mapInArrow(run, "query_id long, part int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``vectors`` has ``id`` (long), ``label`` (a whole number) and ``vector`` (array of long); other
    columns are ignored. Rows with a null in any of these, or in a component, take no part. Of rows
    with the same id, the one with the smallest label and vector counts. ``is_anchor`` is a condition
    on ``id``. Missing components at the end of a shorter vector count as zero.

    An anchor's positives are the ``positives`` rows of its label with the highest inner product. The
    negatives of a positive are the ``negatives`` highest-scoring rows of other labels that score no
    more than the positive and at least ``least_percent`` of it. Ties go to the smaller id. There may
    be fewer, or none, as for a positive with a negative score. Columns: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    usable = vectors.select("id", F.col("label").cast("long").alias("label"), "vector").where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    usable = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector"))
    anchors = usable.where(is_anchor)
    whole = anchors.withColumns({"lows": F.array(F.lit(LOWEST)), "highs": F.array(F.lit(HIGHEST))})
    near = stored(search(usable, whole, positives, True).select(F.col("query_id").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("part")))
    # The lowest whole score that is at least the given share of the positive's; no score fits a negative one.
    least = F.expr(f"(positive_score * {least_percent} + 99) div 100")
    ranges = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("part", least.alias("low"), F.col("positive_score").alias("high")))).alias("r"))
    asked = anchors.join(ranges, anchors["id"] == ranges["anchor_id"]).select("id", "label", "vector", F.col("r.low").alias("lows"), F.col("r.high").alias("highs"))
    found = search(usable, asked, negatives, False).select(F.col("query_id").alias("anchor_id"), "part", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(near, ["anchor_id", "part"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
