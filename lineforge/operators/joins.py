"""Joins that leave a large table's rows where they are."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers up to which a table may be broadcast (32 MB).
BROADCAST_NUMBERS = 4_000_000
#: A table is broadcast in at most this many parts; for each of them the other side is read again.
BROADCAST_PARTS = 16


def join_in_place(df: DataFrame, other: DataFrame, key: str | Sequence[str], numbers: int, how: str = "inner") -> DataFrame:
    """Join ``df`` with ``other``, which holds so many ``numbers``, without moving the rows of ``df``.

    ``other`` is broadcast in parts that are small enough, split by the hash of ``key``. So long texts in ``df`` are
    not shuffled. Only a very large ``other`` makes Spark shuffle both. An inner or a left join.
    """
    key = [key] if isinstance(key, str) else list(key)
    parts = max(1, math.ceil(numbers / BROADCAST_NUMBERS))
    if parts > BROADCAST_PARTS:
        return df.join(other, key, how)
    part = F.pmod(F.xxhash64(*key), F.lit(parts))
    joined = [df.where(part == k).join(F.broadcast(other.where(part == k)), key, how) for k in range(parts)] if parts > 1 else [df.join(F.broadcast(other), key, how)]
    return reduce(DataFrame.unionByName, joined)
