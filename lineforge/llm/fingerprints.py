"""Short digests of texts whose difference grows with the share of the text that was changed.

A digest counts hashed byte triplets in 128 buckets and notes for each bucket the quartile that its
count falls in, and a code of the text's length. Two digests are compared by the distance between
their quartile codes and lengths, on a scale from 0 (as different as unrelated texts, or more) to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.arrays import text_bytes, text_slices
from lineforge.sources.tables import read_table

BUCKETS = 128
#: Offsets of the second and third byte of a triplet from its first: neighbours, and pairs with a gap.
TRIPLETS = ((1, 2), (1, 3), (2, 3))
#: Added distance of two quartile codes by how far apart they are; opposite quartiles count double.
QUARTILE_DISTANCE = np.array([0, 1, 2, 6])
#: Distance from which two digests count as wholly different. Unrelated digests differ by about 1.6 a bucket.
MAX_DISTANCE = 1.6 * BUCKETS
#: Length codes count steps of this factor.
LENGTH_STEP = 1.1


def digests(texts: pa.Array) -> np.ndarray:
    """One row of 129 codes per text: a length code from 0 to 255, then a quartile code per bucket.

    A null text has the digest of the empty text.
    """
    flat, offsets = text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    counts = np.zeros(n * BUCKETS, np.int64)
    owner = np.repeat(np.arange(n), sizes) * BUCKETS
    codes = flat.astype(np.uint32)
    for kind, (second, third) in enumerate(TRIPLETS):
        if len(flat) <= third:
            continue
        triplet = codes[:-third] | codes[second : len(codes) - third + second] << np.uint32(8) | codes[third:] << np.uint32(16)
        bucket = ((triplet + np.uint32(kind << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(25)
        own = owner[:-third] == owner[third:]
        counts += np.bincount((owner[:-third] + bucket)[own], minlength=len(counts))
    counts = counts.reshape(n, BUCKETS)
    ordered = np.sort(counts, axis=1)
    quartiles = sum((counts > ordered[:, [BUCKETS * q // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))
    length = np.minimum(np.round(np.log(sizes + 1) / np.log(LENGTH_STEP)), 255).astype(np.uint8)
    return np.column_stack([length, quartiles])


def as_text(codes: np.ndarray) -> list[str]:
    """Digests in hexadecimal: two digits of length, then two buckets per digit."""
    pairs = codes[:, 1:].reshape(len(codes), -1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    return [row.tobytes().hex() for row in np.column_stack([codes[:, :1], pairs.astype(np.uint8)])]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness of digests row by row, from 0 to 1; 1 for equal digests."""
    a, b = a.astype(np.int16), b.astype(np.int16)
    distance = QUARTILE_DISTANCE[np.abs(a[:, 1:] - b[:, 1:])].sum(axis=1) + np.abs(a[:, 0] - b[:, 0])
    return np.maximum(0.0, 1.0 - distance / MAX_DISTANCE)


def fingerprint(df: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the digest of column ``text``; an existing column ``out`` is replaced. Null reads as empty."""
    keep = df.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            column = pa.array(as_text(digests(batch.column(text))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, out])

    return keep.mapInArrow(run, keep.select("*", F.lit("").alias(out)).schema)


def in_order_with_next(df: DataFrame, order: str, slices: int | None = None) -> DataFrame:
    """Deal rows to tasks so that each task can walk neighbours in the order of ``order``.

    Ranges of the order become slices, and the first row of each slice is also given to the slice
    before it (that of the first slice to the last), marked in column ``borrowed``. Within a
    partition, rows are sorted by slice, ``borrowed`` and order, so every row that isn't borrowed is
    followed by its successor. Rows where ``order`` is null have no place and are left out.
    """
    spark = df.sparkSession
    slices = slices or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.where(F.col(order).isNotNull())
    cuts = df.agg(F.percentile_approx(order, [i / slices for i in range(1, slices)] or [0.5], 20 * slices)).first()[0] or []
    cuts = np.unique(np.array(cuts))

    @F.pandas_udf("int")
    def slice_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), side="right").astype(np.int32))

    firsts = sorted((r[0], r[1]) for r in df.select(slice_of(order).alias("slice"), order).groupBy("slice").agg(F.min(order)).collect())
    first_ids = np.array([first for _, first in firsts])
    before = np.array([firsts[i - 1][0] for i in range(len(firsts))], np.int32)

    @F.pandas_udf("array<int>")
    def slices_of(key: pd.Series) -> pd.Series:
        keys = key.to_numpy()
        own = np.searchsorted(cuts, keys, side="right").astype(np.int32)
        at = np.minimum(np.searchsorted(first_ids, keys), len(first_ids) - 1)
        return pd.Series([[o, b] if first else [o] for o, b, first in zip(own, before[at], first_ids[at] == keys)])

    dealt = df.select("*", F.posexplode(slices_of(order)).alias("borrowed", "slice"))
    return dealt.repartition("slice").sortWithinPartitions("slice", "borrowed", order)


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Compare each text with an edited copy of itself and with the next document.

    ``docs`` has ``doc_id`` and ``text``. In the edited text, the last half of the code points is
    replaced by as many from the beginning of the next document in the order of ``doc_id``; the
    first document follows the last. Null texts read as empty.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        last = None
        for batch in text_slices(batches):
            rows = pa.Table.from_batches([batch.select(["doc_id", "text", "borrowed"])])
            rows = rows if last is None else pa.concat_tables([last, rows])
            last = rows.slice(rows.num_rows - 1).take([0])
            texts = [t or "" for t in rows["text"].to_pylist()]
            edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts, texts[1:])]
            if not edited:
                continue
            own, changed = digests(pa.array(texts, pa.large_string())), digests(pa.array(edited, pa.large_string()))
            out = {
                "doc_id": rows["doc_id"].combine_chunks()[:-1],
                "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
                "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
                "fingerprint": as_text(own[:-1]),
                "edited_fingerprint": as_text(changed),
                "near_edited": likeness(own[:-1], changed),
                "near_next": likeness(own[:-1], own[1:]),
            }
            yield from pa.table(out).filter(pa.array(rows["borrowed"].to_numpy()[:-1] == 0)).to_batches()

    ordered = in_order_with_next(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id")
    return ordered.select("doc_id", "text", "borrowed").mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document, of its edited text, and their likeness."""
    return edit_likeness(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
