"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte n-grams weighted by TF-IDF. Each language is described by the
centroids of a few clusters of its labelled texts, because texts of one language differ in kind
(prose, tables, lists). A text gets the language of the centroid with the highest cosine. It is
rejected when that cosine is far below what nearly all training texts of the language reach. A very
short text has few n-grams and so a low cosine in any language; it must only not be far below them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.arrays import offsets_of, release_memory, text_bytes, text_slices
from lineforge.llm.components import unused_name
from lineforge.sources.tables import read_table

UNDETERMINED = "und"
FEATURES = 4096
SIZES = (1, 2, 3)
#: The model is fitted on about this many labelled texts per language, or on all if there are fewer.
SAMPLE_PER_LANGUAGE = 2000
CLUSTERS = 4
ROUNDS = 10
#: A text is rejected below this share of the cosine that all but ``ODD_SHARE`` of its language's training texts reach.
REJECT_BELOW = 0.3
ODD_SHARE = 0.05
#: Texts of fewer bytes are held against the lowest cosine instead.
SHORT_BYTES = 64
SLICE_BYTES = 1 << 20
#: Counted for every text besides its bytes, so that many short texts don't share a slice.
ROW_BYTES = FEATURES
#: A non-zero entry of a stored vector.
TERM = np.dtype([("feature", "<u2"), ("value", "<f4")])

#: A-Z become a-z; digits, white space and ASCII punctuation become one separator.
_FOLD = np.array([b | 0x20 if chr(b).isalpha() and b < 128 else b if b > 127 else 0x20 for b in range(256)], np.uint32)


class Model(NamedTuple):
    """Centroids with their languages, the cosines below which each rejects a longer and a short text, and the n-gram weights."""

    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray
    weights: np.ndarray


def counts(texts: pa.Array) -> np.ndarray:
    """Hashed n-gram counts of whole texts, damped by a logarithm; one row per text."""
    flat, offsets = text_bytes(texts)
    folded, owner = _FOLD[flat], np.repeat(np.arange(len(texts)), np.diff(offsets))
    out = np.zeros(len(texts) * FEATURES, np.int64)
    gram = np.zeros(len(flat), np.uint32)
    for size in range(1, max(SIZES) + 1):
        if len(flat) < size:
            break
        gram = (gram[: len(flat) - size + 1] << np.uint32(8)) | folded[size - 1 :]
        if size in SIZES:
            first, last = owner[: len(gram)], owner[size - 1 :]
            feature = ((gram + np.uint32(size << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(20)
            out += np.bincount((first * FEATURES + feature)[first == last], minlength=len(out))
    return np.log1p(out.reshape(len(texts), FEATURES)).astype(np.float32)


def packed_vectors(rows: np.ndarray) -> pa.Array:
    """The non-zero entries of every row, as bytes."""
    row, feature = np.nonzero(rows)
    terms = np.empty(len(row), TERM)
    terms["feature"], terms["value"] = feature, rows[row, feature]
    ends = offsets_of(np.bincount(row, minlength=len(rows)) * TERM.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(terms)])


def is_short(texts: pa.Array) -> pa.Array:
    return pc.less(pc.fill_null(pc.binary_length(texts), 0), SHORT_BYTES)


def unit(rows: np.ndarray) -> np.ndarray:
    """Scale every row to length 1, in place."""
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-12)[:, None]
    return rows


def cluster(vectors: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means of unit vectors; the centroids, and the cosine of every vector with its nearest."""
    chosen = [0]
    near = vectors @ vectors[0]
    for _ in range(min(clusters, len(vectors)) - 1):  # begin with texts that are far from one another
        chosen.append(int(near.argmin()))
        near = np.maximum(near, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(ROUNDS):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit(np.stack([(own == c).astype(np.float32) @ vectors if (own == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids, (vectors @ centroids.T).max(axis=1)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE_PER_LANGUAGE, clusters: int = CLUSTERS) -> Model:
    """Fit a model on the rows of ``labelled`` that have a text and a language.

    A language with more than ``sample`` rows is sampled by a hash of the text down to about that
    number, so the fit is bounded by the number of languages. Each language is clustered in its own
    task. Repeated fits on the same rows give the same model.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = rows.join(F.broadcast(sizes), "lang").where(chance * F.col("count") < sample).select("text", "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES, row_bytes=ROW_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("lang"), packed_vectors(counts(batch.column("text"))), is_short(batch.column("text"))], names=["lang", "vector", "short"])

    def spread(group: pd.DataFrame) -> pd.DataFrame:
        texts = np.zeros(FEATURES, np.int64)
        for vector in group["vector"]:
            texts[np.frombuffer(vector, TERM)["feature"]] += 1
        return pd.DataFrame({"n": [len(group)], "texts": [texts.tobytes()]})

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        weighted = np.zeros((len(group), FEATURES), np.float32)
        group = group.sort_values(["vector", "short"])
        for row, vector in zip(weighted, group["vector"]):
            terms = np.frombuffer(vector, TERM)
            row[terms["feature"]] = terms["value"] * weights[terms["feature"]]
        found, cosines = cluster(unit(weighted), clusters)
        longer = cosines[~group["short"].to_numpy(bool)]
        usual = np.quantile(longer if len(longer) else cosines, ODD_SHARE)
        release_memory()
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in found], "floor": usual * REJECT_BELOW, "short_floor": cosines.min() * REJECT_BELOW})

    features = chosen.mapInArrow(vectors, "lang string, vector binary, short boolean").persist()
    try:
        totals = features.groupBy("lang").applyInPandas(spread, "n long, texts binary").collect()
        n = sum(row.n for row in totals)
        texts = sum((np.frombuffer(row.texts, np.int64) for row in totals), np.zeros(FEATURES, np.int64))
        weights = np.log((1 + n) / (1 + texts)).astype(np.float32) + np.float32(0.1)
        found = sorted(features.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, floor double, short_floor double").collect())
    finally:
        features.unpersist()
    stacked = np.stack([np.frombuffer(row.centroid, np.float32) for row in found]) if found else np.zeros((0, FEATURES), np.float32)
    return Model([row.lang for row in found], stacked, np.array([(row.floor, row.short_floor) for row in found]).reshape(-1, 2), weights)


def identify(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``; columns of these names are replaced.

    A text that is null or has no letter gets ``und`` with score 0 and is rejected. Under a model
    without languages, every text gets ``und`` and those with letters aren't rejected. Equal cosines
    go to the language that sorts first.
    """
    keep = df.drop("lang_pred", "score", "rejected")
    lettered = unused_name(df, "has_letter")
    schema = keep.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("rejected")).schema
    shared = df.sparkSession.sparkContext.broadcast(model)  # bounded by languages x clusters x features

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, centroids, floors, weights = shared.value
        names = np.array([*languages, UNDETERMINED], object)
        for batch in text_slices(batches, text, SLICE_BYTES, ROW_BYTES):
            known = batch.column(lettered).to_numpy(zero_copy_only=False).astype(bool)
            short = is_short(batch.column(text)).to_numpy(zero_copy_only=False).astype(int)
            best, score = np.full(len(known), len(languages)), np.zeros(len(known))
            if len(languages):
                cosine = unit(counts(batch.column(text)) * weights) @ centroids.T
                best = np.where(known, cosine.argmax(axis=1), len(languages))
                score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0.0)
            rejected = ~known | (score < np.vstack([floors, (0.0, 0.0)])[best, short])
            added = [pa.array(names[best], pa.string()), pa.array(score.astype(float)), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([lettered]).columns, *added], names=schema.names)

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return keep.withColumn(lettered, has_letter).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in four, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document by a model that has not seen the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    model = fit(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
