"""Document quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages, and its label doesn't say which of them is good or bad. Every passage is
encoded by what its characters look like and how much it repeats. A small network turns these features
into a vector and a gated attention weight. The weighted mean of a document's passages gives its score, so
the network learns by itself which passages decide a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.arrays import offsets_of, release_memory, run_hashes, text_bytes, text_slices
from lineforge.llm.language import held_out
from lineforge.sources.tables import read_table

PASSAGE_BYTES = 512
#: The model is fitted on about this many documents per label, or on all if there are fewer.
SAMPLE_PER_LABEL = 2000
#: Longer documents are scored, but not learned from, so that the fit is bounded.
LEARN_BYTES = 1 << 16
HIDDEN, ATTENTION = 24, 12
EPOCHS, BATCH_DOCUMENTS, STEP = 30, 64, 0.01
GOOD_FROM = 0.7
SLICE_BYTES = 1 << 20

#: The kind of every byte: letters by case, digits, white space, other scripts, and groups of punctuation.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r\v\f", ".,", "!?", ":;'\"-()"]
OTHER_MARK, OTHER_SCRIPT = len(KINDS), len(KINDS) + 1
N_KINDS = len(KINDS) + 2
KIND = np.array([next((k for k, letters in enumerate(KINDS) if chr(b) in letters), OTHER_MARK if b < 128 else OTHER_SCRIPT) for b in range(256)], np.uint8)
SPACES = (KINDS.index(" \t"), KINDS.index("\n\r\v\f"))
FEATURES = N_KINDS * N_KINDS + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage of whole texts, and the number of passages of each text.

    A passage is a run of ``PASSAGE_BYTES`` bytes; the last one may be shorter. An empty or null text
    has one empty passage.
    """
    flat, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    numbers = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = offsets_of(numbers)
    total = int(first[-1])
    owner = np.repeat(first[:-1], sizes) + (np.arange(len(flat)) - np.repeat(offsets[:-1], sizes)) // PASSAGE_BYTES
    length = np.bincount(owner, minlength=total)
    kind = KIND[flat].astype(np.int64)
    out = np.zeros((total, FEATURES), np.float32)
    if len(flat) > 1:
        inside = owner[1:] == owner[:-1]
        pair = (owner[1:] * N_KINDS + kind[:-1]) * N_KINDS + kind[1:]
        pairs = np.bincount(pair[inside], minlength=total * N_KINDS**2).reshape(total, -1)
        out[:, : N_KINDS**2] = np.sqrt(pairs / np.maximum(length, 1)[:, None])
    blank = np.isin(kind, SPACES)
    edge = np.r_[True, blank[:-1] | (owner[1:] != owner[:-1])] if len(flat) else np.zeros(0, bool)
    starts = np.flatnonzero(edge & ~blank)
    ends = np.flatnonzero(~blank & np.r_[edge[1:] | blank[1:], True]) + 1 if len(flat) else starts
    if len(starts):
        word = run_hashes(flat.astype(np.uint64) + np.uint64(1), starts, ends)
        own = owner[starts]
        words = np.bincount(own, minlength=total)
        document = np.searchsorted(first, own, side="right")
        new_here = _first_seen(own, word)
        new_in_document = _first_seen(document, word)
        share = lambda chosen: np.bincount(own[chosen], minlength=total) / np.maximum(words, 1)
        out[:, -4] = share(new_here)
        out[:, -3] = share(new_in_document)
        out[:, -2] = np.log1p(words) / 4
    out[:, -1] = np.log1p(length) / 6
    return out, numbers


def _first_seen(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Marks the first occurrence of every value in its group."""
    order = np.lexsort((value, group))
    repeated = (group[order][1:] == group[order][:-1]) & (value[order][1:] == value[order][:-1])
    out = np.ones(len(group), bool)
    out[order[1:][repeated]] = False
    return out


class Model(NamedTuple):
    """The scale of the features and the weights of the network."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
    """Encode passages, weigh them by gated attention within their document, and score the weighted mean."""
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    energy = (content * gate) @ w["attention"]
    energy = np.exp(energy - np.maximum.reduceat(energy, starts)[owner])
    attention = energy / np.add.reduceat(energy, starts)[owner]
    document = np.add.reduceat(attention[:, None] * h, starts)
    score = 1 / (1 + np.exp(-np.clip(document @ w["score"] + w["score_bias"], -30, 30)))
    return {"h": h, "content": content, "gate": gate, "attention": attention, "document": document, "score": score}


def gradients(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray, owner: np.ndarray, error: np.ndarray, f: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The slope of the log loss for every weight; ``error`` is each document's score minus its label, weighted."""
    h, content, gate, attention = f["h"], f["content"], f["gate"], f["attention"]
    to_document = (error[:, None] * w["score"])[owner]
    to_attention = np.einsum("ij,ij->i", to_document, h)
    to_energy = attention * (to_attention - np.add.reduceat(attention * to_attention, starts)[owner])
    gated = to_energy[:, None] * w["attention"]
    to_content, to_gate = gated * gate * (1 - content**2), gated * content * gate * (1 - gate)
    to_h = attention[:, None] * to_document + to_content @ w["content"].T + to_gate @ w["gate"].T
    to_input = to_h * (1 - h**2)
    return {
        "encode": x.T @ to_input, "encode_bias": to_input.sum(axis=0), "content": h.T @ to_content, "gate": h.T @ to_gate,
        "attention": (content * gate).T @ to_energy, "score": f["document"].T @ error, "score_bias": error.sum(keepdims=True),
    }


def train(bags: list[np.ndarray], labels: np.ndarray, shares: np.ndarray) -> Model:
    """Fit the network by Adam; ``shares`` weighs each document. The same input gives the same model."""
    every = np.concatenate(bags)
    mean, scale = every.mean(axis=0), every.std(axis=0) + 0.05
    chance = np.random.default_rng(1)
    shape = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "attention": (ATTENTION,), "score": (HIDDEN,), "score_bias": (1,)}
    w = {k: chance.normal(0, s[0] ** -0.5, s) * (not k.endswith("bias")) for k, s in shape.items()}
    slope, square, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for _ in range(EPOCHS):
        order = chance.permutation(len(bags))
        for a in range(0, len(order), BATCH_DOCUMENTS):
            chosen = order[a : a + BATCH_DOCUMENTS]
            sizes = np.array([len(bags[i]) for i in chosen])
            x, owner, starts = (np.concatenate([bags[i] for i in chosen]) - mean) / scale, np.repeat(np.arange(len(chosen)), sizes), offsets_of(sizes)[:-1]
            f = forward(w, x, starts, owner)
            found = gradients(w, x, starts, owner, (f["score"] - labels[chosen]) * shares[chosen] / shares[chosen].sum(), f)
            step += 1
            for k, g in found.items():
                g = g + 1e-4 * w[k]
                slope[k], square[k] = 0.9 * slope[k] + 0.1 * g, 0.999 * square[k] + 0.001 * g**2
                w[k] = w[k] - STEP * (slope[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, scale, w)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> Model | None:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    A label with more than ``sample`` rows is sampled by a hash of the id down to about that number,
    and its rows count for those left out. Null texts and texts of more than ``LEARN_BYTES`` aren't
    used. Only the sampled texts leave the scan, and the fit runs on them in one task. Repeated rows
    count each time. Without rows of both labels there is no model.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    sizes = known.groupBy("label").count()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = known.join(F.broadcast(sizes), "label").where(chance * F.col("count") < sample)
    chosen = chosen.select("doc_id", "label", F.greatest(F.lit(1.0), F.col("count") / sample).alias("share"))
    # Bounded by the sample of both labels.
    chosen = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(f"octet_length(text) <= {LEARN_BYTES}").select("text", "label", "share")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=SLICE_BYTES, row_bytes=PASSAGE_BYTES):
            features, numbers = passages(batch.column("text"))
            bags = [bag.tobytes() for bag in np.split(features, np.cumsum(numbers)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(bags, pa.binary()), batch.column("label"), batch.column("share")], names=["bag", "label", "share"])

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["bag", "label"])
        if group["label"].nunique() < 2:
            return pd.DataFrame({"name": [], "value": []}, dtype=object)
        bags = [np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for bag in group["bag"]]
        model = train(bags, group["label"].to_numpy(float), group["share"].to_numpy(float))
        release_memory()
        parts = {"mean": model.mean, "scale": model.scale, **model.weights}
        return pd.DataFrame({"name": list(parts), "value": [part.astype(float).ravel().tolist() for part in parts.values()]})

    bags = chosen.mapInArrow(encode, "bag binary, label int, share double")
    parts = {row.name: np.array(row.value) for row in bags.withColumn("model", F.lit(1)).groupBy("model").applyInPandas(learn, "name string, value array<double>").collect()}
    if not parts:
        return None
    for name, width in (("encode", HIDDEN), ("content", ATTENTION), ("gate", ATTENTION)):
        parts[name] = parts[name].reshape(-1, width)
    return Model(parts.pop("mean"), parts.pop("scale"), parts)


def score(df: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``score``, the chance of label 1, to every row; a column of that name is replaced.

    All passages of a text count. A null text scores like an empty one. Without a model every score is
    0.5.
    """
    keep = df.drop("score")
    if model is None:
        return keep.withColumn("score", F.lit(0.5))
    schema = keep.withColumn("score", F.lit(0.0)).schema
    shared = df.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, scale, weights = shared.value
        for batch in text_slices(batches, text, SLICE_BYTES, PASSAGE_BYTES):
            if batch.num_rows:
                features, numbers = passages(batch.column(text))
                found = forward(weights, (features - mean) / scale, offsets_of(numbers)[:-1], np.repeat(np.arange(len(numbers)), numbers))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found["score"])], names=schema.names)

    return keep.mapInArrow(run, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model that has not seen the labels of the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where(~held_out()).withColumnRenamed("quality", "label")
    scored = score(docs.withColumn("held_out", held_out()), fit(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
