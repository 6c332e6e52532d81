"""Splitting texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found for many texts at once from the classes of neighbouring characters. A corpus repeats its
pieces, so each distinct piece is encoded once and the ids are then gathered per text.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from lineforge.llm.arrays import mix, offsets_of, ragged_index, run_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Unicode White_Space, as ranges of code points.
WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))


class Tokens(NamedTuple):
    """Token ids of several texts in one array; text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray


class PieceTable:
    """The token ids of the pieces met so far, for reuse by later slices of the same worker.

    ``encode_pieces`` gets only pieces that the table lacks. A table that outgrows ``max_pieces``
    starts anew, which costs time but changes no result.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Tokens], max_pieces: int = 1_500_000):
        self.encode_pieces, self.max_pieces = encode_pieces, max_pieces
        self.clear()

    def clear(self) -> None:
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.tokens = Tokens(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def rows_of(self, hashes: np.ndarray, piece: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """The row in ``tokens`` of each distinct piece; ``piece`` gives the strings at some indexes."""
        if len(self.hashes) > self.max_pieces:
            self.clear()
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        rows, new = np.empty(len(hashes), np.int64), np.flatnonzero(~known)
        rows[known] = self.rows[at[known]]
        if len(new):
            more, size = self.encode_pieces(piece(new)), len(self.tokens.offsets) - 1
            rows[new] = np.arange(size, size + len(new))
            self.tokens = Tokens(np.concatenate([self.tokens.ids, more.ids]), np.concatenate([self.tokens.offsets, more.offsets[1:] + self.tokens.offsets[-1]]))
            new = new[np.argsort(hashes[new])]
            at = np.searchsorted(self.hashes, hashes[new])
            self.hashes, self.rows = np.insert(self.hashes, at, hashes[new]), np.insert(self.rows, at, rows[new])
        return rows


@cache
def character_classes() -> np.ndarray:
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    classes[:] = [kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(len(classes))]
    for first, last in WHITE_SPACE:
        classes[first : last + 1] = SPACE
    return classes


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions in ``points`` (code points of all texts) where a piece begins."""
    n = len(points)
    kind = character_classes()[points]
    first = np.zeros(n + 1, bool)  # of a text; the end counts as one
    first[text_starts[text_starts < n]] = True
    first[n] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white-space character before other text stands alone, or leads the next piece if it is U+0020.
    leads = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n])
    start[leads] = True
    start[leads[points[leads] == 0x20] + 1] = False
    # An apostrophe that begins a piece takes s, t, m, d, re, ve or ll with it.
    marks = np.flatnonzero((points[:-1] == 0x27) & start[:-1] & ~first[1:n] & (kind[1:] == LETTER))
    if len(marks):
        one = points[marks + 1]
        after = np.minimum(marks + 2, n - 1)
        two = np.where((marks + 2 < n) & ~first[marks + 2], points[after], 0)
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[marks[single | double] + 1] = False
        rest = np.r_[marks[single] + 2, marks[double] + 3]
        rest = rest[rest < n]
        start[rest[~first[rest] & (kind[rest] == LETTER)]] = True
    return np.flatnonzero(start)


def encode_texts(texts: list[str | None], table: PieceTable) -> Tokens:
    """Token ids of every text. None reads as empty."""
    texts = [t or "" for t in texts]
    joined = "".join(texts)
    text_starts = offsets_of(np.fromiter(map(len, texts), np.int64, len(texts)))
    if not joined:
        return Tokens(np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64))
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = piece_starts(points, text_starts[:-1])
    ends = np.r_[starts[1:], len(points)]
    codes, distinct = pd.factorize(run_hashes(mix(points.astype(np.uint64) + np.uint64(1)), starts, ends))
    where = np.zeros(len(distinct), np.int64)
    where[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)  # the first place of each distinct piece
    rows = table.rows_of(distinct, lambda new: [joined[a:b] for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist())])[codes]
    lengths = np.diff(table.tokens.offsets)[rows]
    ids = table.tokens.ids[ragged_index(table.tokens.offsets[rows], lengths)]
    return Tokens(ids, offsets_of(lengths)[np.searchsorted(starts, text_starts)])


def texts_of(tokens: Tokens) -> Iterator[np.ndarray]:
    for a, b in zip(tokens.offsets[:-1].tolist(), tokens.offsets[1:].tolist()):
        yield tokens.ids[a:b]
