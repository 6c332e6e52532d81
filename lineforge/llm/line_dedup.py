"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

A line is a set of five-word shingles; a line of fewer words is one shingle, so it repeats only a line
of the same words. A line goes when an earlier line, by document id and position, has a Jaccard
similarity of 0.75 or more with it. This is a set-similarity join that loses no match:

1. Shingles are ordered by how rare they are in the corpus. Two sets that similar share shingles in
   their prefixes, the rarest quarter of each and a few more. Lines that share enough of their prefix
   form families.
2. Each family is joined in a task. Prefix, position and length filters choose which earlier lines to
   compare, and the full sets decide.

Lines that are equal as sets are found by a hash of the set. Sets too small to be similar to any other
than an equal one take no part in the join.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.arrays import mix, offsets_of, ragged_index, release_memory, text_bytes, text_slices
from lineforge.llm.components import components, divided, stored, tasks_of, unused_name
from lineforge.llm.shingles import WORDS, Sets, distinct, set_hashes, word_hashes, word_runs
from lineforge.operators.joins import join_in_place
from lineforge.sources.tables import read_table

#: A line matches when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Text that a task describes at a time.
SLICE_BYTES = 1 << 20
#: Shingles are counted in this many buckets, by the lowest 16 bits of their hash. Any order of shingles gives right results; a good one is fast.
RARITY_BUCKETS = 1 << 16
#: A line is compared only if it shares so many of its prefix shingles with other lines; prefixes are longer by as many.
SHARED = 4
#: Ranges of shingles per shuffle partition, by a power of two; a task holds one range at a time.
RANGE_BITS = 2
PREFIX = np.dtype([("shingle", "<u8"), ("node", "<i8"), ("need", "u1")])


def line_sets(texts: pa.Array, ranks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, Sets]:
    """Text row, line number and shingle set of each line that has a word.

    With ``ranks``, the rank of each bucket by frequency, shingles are recoded one to one so that
    their numeric order is from rare to frequent.
    """
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    counts = lines.value_lengths().to_numpy(zero_copy_only=False)
    row, number = np.repeat(np.arange(len(texts)), counts), ragged_index(np.zeros(len(texts)), counts)
    words = word_hashes(*text_bytes(lines.flatten()))
    lengths = np.diff(words.offsets)
    kept = np.flatnonzero(lengths)
    words = Sets(words.hashes[ragged_index(words.offsets[kept], lengths[kept])], offsets_of(lengths[kept]))
    runs = word_runs(words, WORDS)
    if ranks is not None:
        runs = Sets(ranks[runs.hashes & np.uint64(0xFFFF)] << np.uint64(48) | runs.hashes >> np.uint64(16), runs.offsets)
    return row[kept], number[kept], distinct(runs)


def without_ranks(sets: Sets, ranks: np.ndarray) -> Sets:
    """The hashes that the recoded shingles stand for."""
    buckets = np.argsort(ranks).astype(np.uint64)
    return Sets(sets.hashes << np.uint64(16) | buckets[(sets.hashes >> np.uint64(48)).astype(np.int64)], sets.offsets)


def repeats_earlier(sets: Sets, percent: int) -> np.ndarray:
    """Whether each set is similar to one before it. Members are in numeric order, rare ones first."""
    sizes, found = np.diff(sets.offsets), np.zeros(len(sets.offsets) - 1, bool)
    prefix = sizes - -(-percent * sizes // 100) + 1
    prefix[sizes == 0] = 0
    _, shingle, holders = np.unique(sets.hashes[ragged_index(sets.offsets[:-1], prefix)], return_inverse=True, return_counts=True)
    common = np.flatnonzero(holders[shingle] > 1)
    lines, places = np.repeat(np.arange(len(sizes)), prefix)[common], ragged_index(np.zeros(len(sizes)), prefix)[common]
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    last, seen = -1, set()
    for line, place, key in zip(lines.tolist(), places.tolist(), shingle[common].tolist()):
        if line != last:
            last, seen = line, set()
            size, own = int(sizes[line]), sets.hashes[sets.offsets[line] : sets.offsets[line + 1]]
        for other, other_place in index[key] if not found[line] else ():
            other_size = int(sizes[other])
            if other in seen or 100 * other_size < percent * size or 100 * size < percent * other_size:
                continue
            seen.add(other)
            room = min(size - place, other_size - other_place)  # no member before this one is shared
            if (100 + percent) * room < percent * (size + other_size):
                continue
            theirs = sets.hashes[sets.offsets[other] : sets.offsets[other + 1]]
            shared = int((theirs[np.minimum(theirs.searchsorted(own), other_size - 1)] == own).sum())
            if 100 * shared >= percent * (size + other_size - shared):
                found[line] = True
                break
        index[key].append((line, place))
    return found


def describe_lines(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Place and set hashes of every line, and the rank of each shingle bucket by its count in all lines."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            row, number, sets = line_sets(batch.column("text"))
            total += np.bincount((sets.hashes & np.uint64(0xFFFF)).astype(np.int64), minlength=RARITY_BUCKETS)
            nothing = pa.nulls(len(row), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(number), *map(pa.array, set_hashes(sets)), nothing, nothing], names=names)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([*[pa.nulls(len(some), pa.int64())] * 4, pa.array(some), pa.array(total[some])], names=names)

    names = ["doc_id", "line", "node", "check", "bucket", "n"]
    both = stored(docs.mapInArrow(describe, ", ".join(f"{name} long" for name in names)))
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    for bucket, n in both.where("bucket is not null").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return both.where("bucket is null").drop("bucket", "n"), np.argsort(np.argsort(counts, kind="stable")).astype(np.uint64)


def families(docs: DataFrame, ranks, percent: int) -> DataFrame:
    """Families of lines, one of which holds any two similar lines: ``node`` and ``component``.

    The prefix shingles are split by ranges of their hash, and a task finds the lines that share one
    within its range.
    """
    bits = max(1, math.ceil(math.log2(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))) + RANGE_BITS

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            sets = line_sets(batch.column("text"), ranks.value)[2]
            node, first = np.unique(set_hashes(without_ranks(sets, ranks.value))[0], return_index=True)
            sizes = np.diff(sets.offsets)[first]
            joined = 100 * sizes >= percent * (sizes + 1)  # the most similar of all other sets has one member more
            node, first, sizes = node[joined], first[joined], sizes[joined]
            overlap = -(-percent * sizes // 100)
            need = np.minimum(overlap, SHARED)
            length = sizes - overlap + need
            rows = np.zeros(int(length.sum()), PREFIX)
            rows["shingle"] = sets.hashes[ragged_index(sets.offsets[first], length)]
            rows["node"], rows["need"] = np.repeat(node, length), np.repeat(need, length)
            part = (mix(rows["shingle"]) >> np.uint64(64 - bits)).astype(np.int64)
            rows, cuts = rows[np.argsort(part, kind="stable")], offsets_of(np.bincount(part, minlength=1 << bits))
            some = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([rows[a:b].tobytes() for a, b in zip(cuts[some], cuts[some + 1])], pa.binary())], names=["range", "rows"])

    def share(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(value.as_buffer() for value in table["rows"]), PREFIX)
        rows = rows[np.lexsort((rows["node"], rows["shingle"]))]
        fresh = np.r_[True, rows["shingle"][1:] != rows["shingle"][:-1]][: len(rows)]
        rows = rows[fresh | np.r_[True, rows["node"][1:] != rows["node"][:-1]][: len(rows)]]
        starts = np.flatnonzero(np.r_[True, rows["shingle"][1:] != rows["shingle"][:-1]][: len(rows)])
        sizes = np.diff(np.r_[starts, len(rows)])
        shared, centre = np.repeat(sizes > 1, sizes), np.repeat(rows["node"][starts], sizes)
        found = pa.table({"node": rows["node"][shared], "centre": centre[shared], "need": rows["need"][shared].astype(np.int32)})
        del rows, fresh, starts, sizes, shared, centre
        release_memory()
        return found

    shared = docs.select("text").mapInArrow(prefixes, "range long, rows binary").groupBy("range").applyInArrow(share, "node long, centre long, need int")
    close = shared.groupBy("node").agg(F.count("*").alias("n"), F.max("need").alias("need"), F.collect_set("centre").alias("centres")).where("n >= need")
    links = stored(close.select("node", F.explode("centres").alias("centre")))
    return divided(stored(components(links)), links)


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The lines of ``docs`` (``doc_id``, ``text``) that repeat an earlier one: ``doc_id`` and ``line``, from 0."""
    lines, by_bucket = describe_lines(docs)
    ranks = docs.sparkSession.sparkContext.broadcast(by_bucket)

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("line", "ascending")])
        table = table.take(pa.array(np.sort(np.unique(table["node"].to_numpy(), return_index=True)[1])))  # repeated rows of a document count once
        lone_lines = pc.replace_substring(pc.fill_null(table["text"].combine_chunks(), ""), "\n", " ")
        row, _, sets = line_sets(lone_lines, ranks.value)
        return table.select(["node"]).take(pa.array(row[repeats_earlier(sets, percent)]))

    firsts = lines.groupBy("node", "check").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    tasks = tasks_of(stored(families(docs, ranks, percent))).select("node", "task").distinct()
    compared = stored(tasks.join(firsts, "node").select("first.doc_id", "task", "node", "first.line"))
    wanted = compared.groupBy("doc_id").agg(F.collect_list(F.struct("task", "node", "line")).alias("wanted"))
    texts = join_in_place(docs, wanted, "doc_id", 3 * compared.count()).select("doc_id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    lone_lines = texts.select("w.task", "w.node", "doc_id", "w.line", F.try_element_at("lines", (F.col("w.line") + 1).cast("int")).alias("text"))
    near = lone_lines.groupBy("task").applyInArrow(join, "node long").distinct().withColumn("near", F.lit(True))
    judged = lines.join(firsts.join(near, "node", "left"), ["node", "check"])
    return judged.where("near or first.doc_id != doc_id or first.line != line").select("doc_id", "line")


def dedup_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``df`` without the lines that repeat an earlier one, and with ``removed_lines``, how many went.

    The first of several equal or similar lines stays. Lines without words always stay, and so do all
    rows and other columns; a document can end up with an empty text. A null text stays null. Document ids are whole numbers and unique; rows without one are left as they are.
    """
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    repeated = stored(repeated_lines(docs, percent))
    id_name, gone_name = unused_name(df, "gone_id"), unused_name(df, "gone_lines")
    gone = repeated.groupBy(F.col("doc_id").alias(id_name)).agg(F.collect_list("line").alias(gone_name))
    joined = join_in_place(df.drop("removed_lines").withColumn(id_name, F.col(doc_id).cast("long")), gone, id_name, repeated.count(), "left").drop(id_name)
    schema = df.drop("removed_lines").select("*", F.lit(0).cast("long").alias("removed_lines")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            gone, texts = batch.column(gone_name).to_pylist(), batch.column(text)
            if any(gone):
                texts = texts.to_pylist()
                for row, numbers in enumerate(gone):
                    if numbers:
                        drop = set(numbers)
                        texts[row] = "\n".join(line for k, line in enumerate(texts[row].split("\n")) if k not in drop)
                texts = pa.array(texts, pa.string())
            columns = [texts if name == text else batch.column(name) for name in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([len(x or ()) for x in gone], pa.int64())], names=schema.names)

    return joined.mapInArrow(cut, schema)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the lines removed that repeat an earlier line of the corpus."""
    return dedup_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
