"""Byte-level BPE encoding and decoding of a whole corpus.

Encoding replays the merges over all distinct pieces of a slice of the corpus together. An
inverted index maps each possible merge to the positions where its pair stands. Merges are taken in
rank order; each one is applied at all its positions at once, and only the pairs with the touched
neighbours are looked up again and entered in the index.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.arrays import offsets_of, ragged_index, slices, text_slices
from lineforge.llm.pretokens import PieceTable, Tokens, encode_texts
from lineforge.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Ids decoded at a time; bounds a task's memory.
DECODE_IDS = 1 << 19


class Vocabulary:
    """Tokens by rank, and for each pair of tokens the token that they merge into."""

    def __init__(self, tokens: list[bytes]):
        ranks = {t: i for i, t in enumerate(tokens)}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.merged = np.fromiter(pairs.values(), np.int64, len(pairs))[order]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = offsets_of(self.lengths)[:-1]

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or -1."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)

    def encode_pieces(self, pieces: list[str]) -> Tokens:
        """Token ids of each piece, by replaying the merges over all pieces in rank order."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        ends = offsets_of(np.fromiter(map(len, raw), np.int64, len(raw)))
        n = int(ends[-1])
        token = np.r_[self.of_byte[np.frombuffer(b"".join(raw), np.uint8)], -1]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends[1:][ends[1:] > 0] - 1] = n  # position n stands for the end of every piece
        before[ends[:-1][ends[:-1] < n]] = n
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Enter the pairs that begin at these positions in the index."""
            merge = self.merge_of(token[at], token[after[at]])
            at, merge = at[merge >= 0], merge[merge >= 0]
            order = np.argsort(merge, kind="stable")
            at, merge = at[order], merge[order]
            cuts = np.flatnonzero(merge[1:] != merge[:-1]) + 1
            for key, a, b in zip(merge[np.r_[0, cuts]].tolist() if len(merge) else [], [0, *cuts.tolist()], [*cuts.tolist(), len(merge)]):
                if key not in places:
                    places[key] = []
                    heapq.heappush(waiting, key)
                places[key].append(at[a:b])

        enter(np.flatnonzero(after[:n] < n))
        while waiting:
            merge = heapq.heappop(waiting)
            found = places.pop(merge)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[(token[at] >= 0) & (after[at] < n)]
            at = at[self.merge_of(token[at], token[after[at]]) == merge]  # earlier merges may have changed the pair
            if len(at) > 1 and (after[at[:-1]] == at[1:]).any():
                at = leftmost(at, after)
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = merge, -1
            after[at] = after[gone]
            before[after[gone]] = at
            left = before[at]
            left = left[left < n]
            touched = np.concatenate([left, at[after[at] < n]])
            if len(touched):
                enter(np.unique(touched) if len(left) else touched)
        kept = token[:n] >= 0
        return Tokens(token[:n][kept].astype(np.int32), offsets_of(kept)[ends])

    def decode(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in one array, and the offset of each text."""
        lengths = self.lengths[tokens.ids]
        return self.bytes[ragged_index(self.starts[tokens.ids], lengths)], offsets_of(lengths)[tokens.offsets]


def leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of positions whose pairs overlap in chains, every second one from the left."""
    linked = np.r_[False, after[at[:-1]] == at[1:]]
    index = np.arange(len(at))
    head = np.maximum.accumulate(np.where(linked, 0, index))
    return at[(index - head) % 2 == 0]


def parse_ranks(content: bytes) -> Vocabulary:
    """Read a rank file: per line a token in base64 and its rank, ranks from 0 without gaps."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, content.splitlines()))
    return Vocabulary([token for _, token in ranked])


@cache
def load_vocabulary(path: str) -> tuple[Vocabulary, PieceTable]:
    """The vocabulary of a rank file that every executor can open at ``path``, and its encoded pieces."""
    with open(path, "rb") as file:
        vocabulary = parse_ranks(file.read())
    return vocabulary, PieceTable(vocabulary.encode_pieces)


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of column ``text`` as an array; a null or empty text gives an empty array.

    Works on whole texts in slices of bounded size, without a shuffle. A column that is already
    named like ``ids`` is replaced.
    """
    keep = df.drop(ids)
    schema = keep.select("*", F.lit(None).cast("array<int>").alias(ids)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, pieces = load_vocabulary(ranks_path)
        for batch in text_slices(batches, text):
            tokens = encode_texts(batch.column(text).to_pylist(), pieces)
            column = pa.ListArray.from_arrays(pa.array(tokens.offsets.astype(np.int32)), pa.array(tokens.ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, ids])

    return keep.mapInArrow(run, schema)


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give empty bytes."""
    keep = df.drop(decoded)
    schema = keep.select("*", F.lit(None).cast("binary").alias(decoded)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = load_vocabulary(ranks_path)
        for batch in (part for whole in batches for part in slices(whole, whole.column(ids).value_lengths(), DECODE_IDS)):
            column = batch.column(ids)
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat, offsets = vocabulary.decode(Tokens(column.flatten().to_numpy(zero_copy_only=False), offsets_of(lengths)))
            binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
            yield pa.RecordBatch.from_arrays([*batch.columns, binary.cast(pa.binary())], names=[*batch.schema.names, decoded])

    return keep.mapInArrow(run, schema)


def document_token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes show the round trip.

    ``ids_sha256`` is over the decimal ids joined by one space, ``decoded_sha256`` over the bytes
    that decoding the ids gives back.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    tokens = encode(docs, path).select("doc_id", "token_ids")
    return decode(tokens, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
