"""Sets of word shingles: five consecutive words, hashed to 64 bits.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text with fewer words
than a shingle has its whole word sequence as its only shingle; a text without words has none.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lineforge.llm.arrays import mix, offsets_of, ragged_index, run_hashes, text_bytes

WORDS = 5
HASHED_BYTES = 1 << 20
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_MULTIPLIERS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_IS_WORD = ~np.isin(np.arange(256), list(WHITE_SPACE))
_CODES = mix(np.array([b | 0x20 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint64) + np.uint64(0x5851F42D4C957F2D))


class Sets(NamedTuple):
    """Sorted distinct hashes of several sets; set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def word_hashes(flat: np.ndarray, offsets: np.ndarray) -> Sets:
    """Hash of every word in order, and the offset of each text's first word.

    Many texts are hashed in parts, because hashing takes some fifty bytes of memory per byte of text.
    """
    if len(flat) > HASHED_BYTES and len(offsets) > 2:
        half = int(np.clip(np.searchsorted(offsets, len(flat) // 2), 1, len(offsets) - 2))
        left, right = word_hashes(flat[: offsets[half]], offsets[: half + 1]), word_hashes(flat[offsets[half] :], offsets[half:] - offsets[half])
        return Sets(np.concatenate([left.hashes, right.hashes]), np.concatenate([left.offsets, right.offsets[1:] + left.offsets[-1]]))
    word = _IS_WORD[flat]
    first = np.zeros(len(flat) + 1, bool)
    first[offsets] = True
    start = word.copy()
    start[1:] &= ~word[:-1] | first[1:-1]
    end = word.copy()
    end[:-1] &= ~word[1:] | first[1:-1]
    starts = np.flatnonzero(start)
    return Sets(run_hashes(_CODES[flat], starts, np.flatnonzero(end) + 1), np.searchsorted(starts, offsets))


def word_runs(words: Sets, size: int) -> Sets:
    """Hash of every run of ``size`` words in order; a shorter text gives one run of all its words."""
    lengths = np.diff(words.offsets)
    runs = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    first = ragged_index(words.offsets[:-1], runs)
    left = np.repeat(words.offsets[1:], runs) - first
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = np.minimum(left, size).astype(np.uint64)
    for k in range(size):
        total += np.where(left > k, padded[first + k] * _MULTIPLIERS[k], np.uint64(0))
    return Sets(mix(total), offsets_of(runs))


def distinct(runs: Sets) -> Sets:
    hashes = runs.hashes.copy()
    for a, b in zip(runs.offsets[:-1].tolist(), runs.offsets[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[runs.offsets[:-1][runs.offsets[:-1] < len(hashes)]] = True
    return Sets(hashes[new], offsets_of(new)[runs.offsets])


def shingle_sets(texts: pa.Array, size: int = WORDS) -> Sets:
    """The shingle set of every text. Null reads as empty."""
    return distinct(word_runs(word_hashes(*text_bytes(texts)), size))


def set_hashes(sets: Sets) -> np.ndarray:
    """Two 64-bit hashes per set that don't depend on the order of its members; zeros for an empty set."""
    out = np.zeros((2, len(sets.offsets) - 1), np.uint64)
    some = np.flatnonzero(np.diff(sets.offsets))
    if len(some):
        for k, salt in enumerate((0x243F6A8885A308D3, 0x13198A2E03707344)):
            out[k, some] = np.add.reduceat(mix(sets.hashes ^ np.uint64(salt)), sets.offsets[some])
    return out.view(np.int64)
