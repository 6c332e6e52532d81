"""Small numpy helpers shared by the operators: ragged gathers, bounded slices of Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2 << 20


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start of each run in a flat array, and the total length at the end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(np.asarray(starts, np.int64) - (ends - lengths), lengths) + np.arange(total, dtype=np.int64)


def release_memory() -> None:
    """Give free memory back to the system.

    Spark reuses Python workers, and the allocators would keep what one stage has freed while the next
    stage runs.
    """
    _POWERS.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, sizes: pa.Array, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the sizes of a slice's rows add up to at most ``most``; a larger row stands alone."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = MAX_SLICE_BYTES, row_bytes: int = 0) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold at most ``max_bytes``; a longer text stands alone.

    ``row_bytes`` counts for every text besides its own bytes, null or not.
    """
    for batch in batches:
        yield from slices(batch, pc.add(pc.fill_null(pc.binary_length(batch.column(column)), 0), row_bytes), max_bytes)
    batch = None
    release_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the offset of each text; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_POWERS: list[np.ndarray] = []


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run ``values[start:end]``; ``values`` are 64-bit codes of the symbols.

    A polynomial in an odd base modulo 2^64: one running sum over the whole array, and a
    multiplication by the inverse power to make the hash independent of where the run stands.
    """
    base, inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    if not _POWERS or len(_POWERS[0]) <= len(values):
        size = len(values) + (1 << 19)
        _POWERS[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (base, inverse)]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _POWERS[0][: len(values)], out=sums[1:])
    out = (sums[ends] - sums[starts]) * _POWERS[1][starts]
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
