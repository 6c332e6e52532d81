"""Scoring documents by an n-gram language model of the corpus, with stupid backoff.

The probability of a word after its context is the share of the context's occurrences that the word
follows. If the n-gram never occurs, the next shorter one counts, times 0.4. A document is scored by
the rest of the corpus: its own n-grams are subtracted from every count, so a text can't vouch for
itself.

Documents are dealt to blocks. Each block counts its distinct n-grams, splits them by ranges of their
hash, and sends every range to the task that holds that part of the count table. The task adds up the
counts of all blocks and sends each block the totals it asked for. A frequent n-gram is thus one entry
per block, and no task holds more than its range. Numbers travel compressed, hashes as the steps between
them, because the n-grams of a text take far more room than the text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.arrays import mix, offsets_of, text_bytes, text_slices
from lineforge.llm.shingles import Sets, word_hashes
from lineforge.sources.tables import read_table

ORDER = 3
BACKOFF = 0.4
#: Width of an n-gram's hash. Of 10^12 different n-grams, one in 70,000 would share its hash with another.
HASH_BITS = 56
#: Text that one block holds, about.
BLOCK_BYTES = 8 << 20


def grams(words: Sets, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each word; 0 where the text is too short."""
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
    narrow = lambda hashes: np.maximum(mix(hashes) >> np.uint64(64 - HASH_BITS), np.uint64(1))
    out = [narrow(words.hashes ^ np.uint64(0x452821E638D01377))]
    for length in range(2, order + 1):
        before = np.r_[np.zeros(min(1, len(place)), np.uint64), out[-1][:-1]]
        joined = narrow(before * np.uint64(0x9E3779B97F4A7C15) + words.hashes)
        out.append(np.where(place >= length - 1, joined, np.uint64(0)))
    return out


def words_of(table: pa.Table) -> Sets:
    """The words of a block's texts, hashed in slices to save memory."""
    parts = [word_hashes(*text_bytes(batch.column("text"))) for batch in text_slices(table.select(["text"]).to_batches())]
    return Sets(np.concatenate([p.hashes for p in parts]), offsets_of(np.concatenate([np.diff(p.offsets) for p in parts])))


def distinct_counts(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = np.unique(np.concatenate(values), return_counts=True)
    return hashes[hashes > 0], counts[hashes > 0]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed by their lowest bytes, then the next ones, and so on."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def log_scores(words: Sets, order: int, total: int, counts: np.ndarray) -> np.ndarray:
    """Natural logarithm of every word's score.

    ``counts`` holds how often each distinct n-gram of these texts occurs in the whole corpus, in order of
    hash. One sort finds the n-grams and, because it keeps the order of documents, their occurrences in
    each of these.
    """
    document = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    rest = total - np.diff(words.offsets)[document]
    every = np.concatenate(grams(words, order))
    by_hash = np.argsort(every, kind="stable")
    every, owner = every[by_hash], document[by_hash % len(document)]
    fresh = np.append(True, every[1:] != every[:-1])
    own = np.flatnonzero(fresh | np.append(True, owner[1:] != owner[:-1]))
    own = np.diff(np.append(own, len(every)))
    known = np.append(0, counts) if every[0] == 0 else counts  # the hash 0 is that of no n-gram
    elsewhere = np.empty(len(every), np.int64)
    elsewhere[by_hash] = np.where(every > 0, known[np.cumsum(fresh) - 1] - np.repeat(own, own), 0)
    elsewhere = elsewhere.reshape(order, -1)
    place = np.arange(len(document)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
    # A word that occurs nowhere else counts as if it had been seen half a time.
    score = np.maximum(elsewhere[0], 0.5) / np.maximum(rest, 1)
    for length in range(2, order + 1):
        before = np.r_[1, elsewhere[length - 2][:-1]]
        seen = elsewhere[length - 1] > 0
        score = np.where(seen, elsewhere[length - 1] / np.maximum(before, 1), np.where(place >= length - 1, BACKOFF, 1.0) * score)
    return np.log(score)


def score_documents(df: DataFrame, doc_id: str = "doc_id", text: str = "text", order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every document by the n-grams of all others.

    Columns: ``doc_id``; ``n_words``; ``log_score``, the sum over its words; ``perplexity``, the
    exponential of the negative mean. A null text, or one without words, has 0 words, a sum of 0 and a
    null perplexity. Repeated rows are documents of their own. Other columns are left out; an empty
    table gives no rows.
    """
    id_type = df.schema[doc_id].dataType.simpleString()
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    total, size = docs.select(F.sum(F.size(F.expr(r"regexp_extract_all(text, '[^ \\t-\\r]+', 0)"))), F.sum(F.octet_length("text"))).first()
    total, blocks = max(total or 0, 0), max(1, math.ceil((size or 0) / block_bytes))
    bits = max(1, math.ceil(math.log2(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    shift = np.uint64(HASH_BITS - bits)
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text").groupBy("block")

    def ask(table: pa.Table) -> pa.Table:
        hashes, counts = distinct_counts(grams(words_of(table), order))
        cuts = np.searchsorted(hashes >> shift, np.arange((1 << bits) + 1, dtype=np.uint64))
        some = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[k], cuts[k + 1]) for k in some]
        return pa.table({
            "block": pa.array(np.full(len(some), table["block"][0].as_py()), pa.int32()), "range": pa.array(some, pa.int32()),
            "hashes": pa.array([packed(np.diff(hashes[p], prepend=np.uint64(0))) for p in parts], pa.binary()), "counts": pa.array([packed(counts[p]) for p in parts], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(h), dtype=np.uint64) for h in table["hashes"].to_pylist()]
        hashes, inverse = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.zeros(len(hashes), np.int64)
        np.add.at(totals, inverse, np.concatenate([unpacked(c) for c in table["counts"].to_pylist()]).view(np.int64))
        answers, ends = totals[inverse], offsets_of(np.array([len(a) for a in asked]))
        return table.select(["block", "range"]).append_column("totals", pa.array([packed(answers[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary()))

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        words = words_of(texts)
        lengths, sums = np.diff(words.offsets), np.zeros(texts.num_rows)
        if len(words.hashes):
            counts = np.concatenate([unpacked(t) for t in totals.sort_by("range")["totals"].to_pylist()]).view(np.int64)
            some = np.flatnonzero(lengths)
            sums[some] = np.add.reduceat(log_scores(words, order, total, counts), words.offsets[some])
        perplexity = np.exp(-sums / np.maximum(lengths, 1))
        return pa.table({"doc_id": texts["doc_id"], "n_words": lengths, "log_score": sums, "perplexity": pa.array(perplexity, mask=lengths == 0)})

    answers = dealt.applyInArrow(ask, "block int, range int, hashes binary, counts binary").groupBy("range").applyInArrow(answer, "block int, range int, totals binary")
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(score, f"doc_id {id_type}, n_words long, log_score double, perplexity double")


def document_lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by the words, bigrams and trigrams of the rest of the corpus."""
    return score_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
