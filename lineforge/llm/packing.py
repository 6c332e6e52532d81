"""Packing documents into training sequences of a fixed length, with few cuts and almost no padding.

Documents are tokenized and closed with an end token. Full windows are cut from overlong documents
first. What remains of each document is placed by best-fit decreasing: longest first, each into the
open window whose remaining room is the tightest that still fits, found in a segment tree indexed by
remaining room. At the end the emptiest windows are taken apart to fill the gaps of the others, so
at most one window of a group is padded.

Every task packs the documents it reads, in groups of bounded size. Nothing is shuffled, a lost task
repeats its own windows only, and padding stays below one window per group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.arrays import offsets_of, ragged_index, release_memory, text_slices
from lineforge.llm.pretokens import PieceTable, Tokens, encode_texts
from lineforge.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
WINDOW = 1024
#: Remainders of documents that are placed together; bounds a task's memory.
GROUP_DOCS = 8192
#: Pieces that the tokenizer gets at a time.
ENCODED_PIECES = 8192
#: Pieces whose ids a worker remembers; frequent ones soon return after it starts anew.
KNOWN_PIECES = 500_000
#: Text that a task tokenizes at a time.
SLICE_BYTES = 1 << 19
#: Sequence ids of one task are consecutive from its partition number times this.
IDS_PER_TASK = 1 << 40


class RoomTree:
    """Open windows by remaining room; finds the smallest sufficient room in logarithmic time."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the tightest window with room for ``length``."""
        count, node = self.count, self.size + length
        while not count[node]:
            while node & 1:  # a right child has nothing further right under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.windows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.size + room
        while node:
            self.count[node] += by
            node >>= 1


def place(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (item, start within the item, length), each at most ``window`` long in all.

    Items are shorter than a window. All windows but one are full.
    """
    tree, windows = RoomTree(window), []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        if not lengths[item]:
            continue
        room, at = tree.take_tightest(lengths[item]) or (window, len(windows))
        if at == len(windows):
            windows.append([])
        windows[at].append((item, 0, lengths[item]))
        if room > lengths[item]:
            tree.add(room - lengths[item], at)
    gaps = [(room, at) for room, open_windows in enumerate(tree.windows) for at in open_windows]
    first, last = 0, len(gaps) - 1
    while first < last:  # take the emptiest window apart for the fullest
        room, at = gaps[first]
        source = windows[gaps[last][1]]
        while room and source:
            item, start, length = source.pop()
            moved = min(room, length)
            windows[at].append((item, start, moved))
            if moved < length:
                source.append((item, start + moved, length - moved))
            room -= moved
        gaps[first] = (room, at)
        first, last = first + (not room), last - (not source)
    return [w for w in windows if w]


@cache
def load_tokenizer(path: str) -> PieceTable:
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode_pieces(pieces: list[str]) -> Tokens:
        batches = (pieces[k : k + ENCODED_PIECES] for k in range(0, len(pieces), ENCODED_PIECES))
        ids = [e.ids for batch in batches for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
        offsets = offsets_of(np.fromiter(map(len, ids), np.int64, len(ids)))
        return Tokens(np.fromiter((i for x in ids for i in x), np.int32, int(offsets[-1])), offsets)

    return PieceTable(encode_pieces, KNOWN_PIECES)


def with_end(tokens: Tokens, end_id: int) -> Tokens:
    """The same texts, each closed with ``end_id``."""
    n = len(tokens.offsets) - 1
    ids = np.insert(tokens.ids, tokens.offsets[1:], end_id)
    return Tokens(ids, tokens.offsets + np.arange(n + 1))


def pack(df: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pack the texts of ``df`` into sequences of at most ``window`` tokens; one row per piece.

    Columns: ``doc_id``; ``start`` and ``length`` of the piece in the document's tokens;
    ``doc_tokens``, the document's length with its end token; ``sequence_id`` and ``offset``, where
    the piece stands; ``tokens``, its ids as little-endian unsigned 32-bit integers. A null or empty
    text is one end token. Repeated rows are packed as often as they occur; other columns are left
    out. An empty table gives no rows. ``tokenizer_path`` must be readable on every executor and
    name a byte-level BPE tokenizer with the split pattern of :mod:`lineforge.llm.pretokens`.
    """
    source = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_tokenizer(tokenizer_path)
        next_id = TaskContext.get().partitionId() * IDS_PER_TASK
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]

        def rows(doc_ids: pa.Array, at, start, length, doc_tokens, sequence, offset, first, ids) -> pa.RecordBatch:
            """``first``: where each piece begins in ``ids``."""
            data = ids[ragged_index(first, length)].astype("<u4")
            ends = (offsets_of(length) * 4).astype(np.int32)
            tokens = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            return pa.RecordBatch.from_arrays([doc_ids.take(pa.array(at)), *map(pa.array, (start, length, doc_tokens[at], sequence, offset)), tokens], names=names)

        def close(group: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            doc_ids = pa.concat_arrays([g[0] for g in group])
            doc_tokens, lengths, ids = (np.concatenate([g[k] for g in group]) for k in (1, 2, 3))
            placed = place(lengths.tolist(), window)
            if not placed:
                return
            item, start, length = np.array([piece for w in placed for piece in w], np.int64).T
            counts = np.fromiter(map(len, placed), np.int64, len(placed))
            sequence = np.repeat(np.arange(len(placed)), counts)
            filled = offsets_of(length)[:-1]
            offset = filled - np.repeat(filled[offsets_of(counts)[:-1]], counts)
            begin = doc_tokens - lengths  # of the remainder within its document
            for a in range(0, len(item), 2048):
                s = slice(a, a + 2048)
                yield rows(doc_ids, item[s], begin[item[s]] + start[s], length[s], doc_tokens, next_id + sequence[s], offset[s], offsets_of(lengths)[item[s]] + start[s], ids)
            next_id += len(placed)

        group, waiting = [], 0
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, offsets = with_end(encode_texts(batch.column("text").to_pylist(), pieces), end_id)
            doc_tokens = np.diff(offsets)
            full = doc_tokens // window
            if total := int(full.sum()):
                at = np.repeat(np.arange(len(full)), full)
                start = ragged_index(np.zeros(len(full)), full) * window
                for a in range(0, total, 1024):
                    s = slice(a, a + 1024)
                    n = len(at[s])
                    yield rows(batch.column("doc_id"), at[s], start[s], np.full(n, window), doc_tokens, next_id + np.arange(n), np.zeros(n, np.int64), offsets[at[s]] + start[s], ids)
                    next_id += n
            rest = doc_tokens % window
            own = batch.column("doc_id").take(pa.array(np.arange(len(rest))))  # a copy, so that the texts can go
            group.append((own, doc_tokens, rest, ids[ragged_index(offsets[1:] - rest, rest)]))
            waiting += len(rest)
            if waiting >= GROUP_DOCS:
                yield from close(group)
                group, waiting = [], 0
        if group:
            yield from close(group)
        group = []
        release_memory()

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, with a checksum of each piece's ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), path)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
