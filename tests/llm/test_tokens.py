"""Encoding and packing against the public tokenizer library, text by text."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest

from lineforge.llm import bpe, packing
from tests.llm.samples import EMPTY, SCHEMA, texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up strings around contractions, runs of spaces and characters outside the basic plane.
ODD = ["it's we'll 'tis I'ved x'r 'l", " 's '' 's", "a  b\n\n c \t", "aaaaaaaaaa bbb", " x　y\u0085z", "1½٣ a²b", "👩‍👩‍👧 é́", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def reference(ranks_path):
    tiktoken = pytest.importorskip("tiktoken")
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_reference_and_decode_to_the_text(spark, ranks_path, reference):
    rows = texts() + [(10_000 + i, text) for i, text in enumerate(ODD)]
    df = spark.createDataFrame([(i, t, "mine") for i, t in rows], SCHEMA + ", decoded string")
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(df, ranks_path), ranks_path).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        assert found[doc_id].token_ids == reference.encode_ordinary(text or "")
        assert bytes(found[doc_id].decoded) == (text or "").encode()


def test_packing_keeps_every_token_once_and_fills_windows(spark, reference):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rows = texts()
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    pieces = packing.pack(df, path, window=64).collect()
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist() == reference.encode_ordinary(text or "") + [0]
    filled: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sum(filled.setdefault(p.sequence_id, []))
        filled[p.sequence_id].append(p.length)
    assert max(map(sum, filled.values())) == 64
    assert sum(sum(lengths) < 64 for lengths in filled.values()) <= 1


def test_placing_takes_the_tightest_window():
    assert sorted(sorted(length for _, _, length in w) for w in packing.place([6, 7, 3, 4], 10)) == [[3, 7], [4, 6]]
    assert packing.place([], 10) == []


def test_empty_table(spark, ranks_path):
    empty = spark.createDataFrame(EMPTY, SCHEMA)
    assert bpe.encode(empty, ranks_path).count() == 0
    assert packing.pack(empty, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)).count() == 0
