"""Linking documents whose shingle sets overlap, exactly, by trees of signatures.

Documents with equal sets are one class. Classes that could be similar meet in a task: each class has
groups of minimum hashes, and two classes with a Jaccard similarity of 0.75 share none of the 50
groups with a chance of 6 in a billion. Within a task the join is exact. The classes become the
leaves of a tree whose nodes hold the union of the token bitmaps below them and the range of set
sizes. Two copies of the tree are walked together, and a pair of nodes is dropped when their bitmaps
and sizes leave no room for the overlap that a link needs, or when all below them is linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.arrays import mix, text_slices
from lineforge.llm.components import broadcast_if_small, components, stored, tasks_of
from lineforge.llm.shingles import WORDS, Sets, set_hashes, shingle_sets
from lineforge.sources.tables import read_table

#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Text that a task describes at a time.
SLICE_BYTES = 1 << 20
GROUPS, GROUP_HASHES = 50, 4
FAN_OUT = 8
#: Pairs of nodes that are tested at a time.
PAIRS = 4096


def hash_groups(sets: Sets) -> np.ndarray:
    """For each non-empty set one key per group of minimum hashes; sets with equal minima share the key."""
    starts = sets.offsets[:-1][np.diff(sets.offsets) > 0]
    values = (sets.hashes >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, GROUPS * GROUP_HASHES + 1, dtype=np.uint64))
    keys = np.zeros((len(starts), GROUPS), np.uint64)
    for k, seed in enumerate(seeds if len(starts) else []):
        salt, factor = np.uint32(int(seed) >> 32), np.uint32(int(seed) & 0xFFFFFFFF | 1)
        least = np.minimum.reduceat((values ^ salt) * factor, starts)
        keys[:, k // GROUP_HASHES] = mix(keys[:, k // GROUP_HASHES] * np.uint64(0x9E3779B97F4A7C15) + least + np.uint64(k + 1))
    return keys.view(np.int64)


class SignatureTree:
    """Levels of nodes over sets in a given order, each with a bitmap, size range and bitmap collisions."""

    def __init__(self, sets: Sets):
        self.sets, sizes = sets, np.diff(sets.offsets)
        self.width = int(np.clip(1 << int(2 * np.median(sizes)).bit_length(), 256, 16384))
        bits = np.zeros((len(sizes), self.width // 64), np.uint64)
        owner, bit = np.repeat(np.arange(len(sizes)), sizes), (sets.hashes % np.uint64(self.width)).astype(np.int64)
        np.bitwise_or.at(bits, (owner, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
        hidden = sizes - np.bitwise_count(bits).sum(axis=1).astype(np.int64)  # members that share a bit with another
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > FAN_OUT:
            bits, low, high, hidden = self.levels[-1]
            cuts = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.maximum.reduceat(hidden, cuts)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether some set under node ``a`` and some set under ``b`` could link."""
        bits, low, high, hidden = self.levels[level]
        fits = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        at = np.flatnonzero(fits)
        overlap = np.bitwise_count(bits[a[at]] & bits[b[at]]).sum(axis=1).astype(np.int64) + np.minimum(hidden[a[at]], hidden[b[at]])
        fits[at] = (100 + percent) * overlap >= percent * (low[a[at]] + low[b[at]])
        return fits


def links(sets: Sets, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between non-empty sets that connect all that similarity connects; no more than one per set."""
    tree, found = SignatureTree(sets), []
    label = np.arange(len(sets.offsets) - 1)
    members = [sets.hashes[a:b] for a, b in zip(sets.offsets[:-1].tolist(), sets.offsets[1:].tolist())]
    top = len(tree.levels) - 1
    a, b = np.triu_indices(len(tree.levels[top][1]))
    waiting = [(top, a, b)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS:
            waiting += [(level, a[PAIRS:], b[PAIRS:]), (level, a[:PAIRS], b[:PAIRS])]
            continue
        span = FAN_OUT**level
        cuts = np.arange(0, len(label), span)
        low, high = np.minimum.reduceat(label, cuts), np.maximum.reduceat(label, cuts)
        apart = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        a, b = a[apart], b[apart]
        fits = tree.possible(level, a, b, percent)
        a, b = a[fits], b[fits]
        if not len(a):
            continue
        if level:
            below = len(tree.levels[level - 1][1])
            step = np.arange(FAN_OUT)
            left = np.repeat(a * FAN_OUT, FAN_OUT**2) + np.tile(np.repeat(step, FAN_OUT), len(a))
            right = np.repeat(b * FAN_OUT, FAN_OUT**2) + np.tile(np.tile(step, FAN_OUT), len(a))
            real = (left <= right) & (right < below)
            waiting.append((level - 1, left[real], right[real]))
            continue
        for i, j in zip(a.tolist(), b.tolist()):
            if label[i] == label[j]:
                continue
            shared = len(np.intersect1d(members[i], members[j], assume_unique=True))
            if 100 * shared >= percent * (len(members[i]) + len(members[j]) - shared):
                found.append((i, j))
                label[label == max(label[i], label[j])] = min(label[i], label[j])
    return found


def similar_documents(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The class of near duplicates of every document.

    Columns: ``doc_id``; ``n_shingles``, the size of its set; ``component_id``, the smallest id that
    links lead to from it, itself included. Ids are whole numbers, unique and not null. A null text,
    or one without words, has an empty set and is alone. Other columns are left out, and an empty
    table gives no rows.
    """
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), words)
            sizes = np.diff(sets.offsets)
            keys = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum((sizes > 0) * GROUPS)].astype(np.int32)), pa.array(hash_groups(sets).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *map(pa.array, set_hashes(sets)), keys], names=["doc_id", "n_shingles", "h1", "h2", "keys"])

    described = stored(docs.mapInArrow(describe, "doc_id long, n_shingles long, h1 long, h2 long, keys array<long>"))
    filled = described.where("n_shingles > 0")
    classes = filled.groupBy("h1", "h2").agg(F.min("doc_id").alias("node"))
    keyed = filled.join(classes.select("node"), filled["doc_id"] == classes["node"], "left_semi").select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    centres = keyed.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1").select("key", "centre")
    families = stored(components(keyed.join(centres, "key").where("node != centre").select("node", "centre").distinct()))
    tasks = stored(tasks_of(families))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("n_bytes", "ascending"), ("node", "ascending")])
        ids = table["node"].to_numpy()
        found = np.array(links(shingle_sets(table["text"].combine_chunks(), words), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    texts = docs.join(broadcast_if_small(tasks, 3 * tasks.count()), docs["doc_id"] == tasks["node"]).select("task", "component", "node", F.octet_length("text").alias("n_bytes"), "text")
    near = components(texts.groupBy("task").applyInArrow(compare, "a long, b long"))
    named = classes.join(near, "node", "left").select("h1", "h2", F.coalesce("component", "node").alias("component_id"))
    return described.drop("keys").join(named, ["h1", "h2"], "left").select("doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents by five-word shingles at a Jaccard similarity of 0.75."""
    return similar_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
