"""lineforge: turn raw text lines into clean, AI-ready layer tables with Spark.

Text arrives as files in an inbox tree or as records on a raw topic. Every
record is kept in a bronze layer; records whose line holds a character other
than a space are normalized (Unicode NFKC, edge trim, whitespace collapse,
lowercase) into a silver layer; a slim gold layer keeps the normalized line
and its length; the silver shape is also published as compact JSON.

The same column and DataFrame functions serve batch jobs and Structured
Streaming jobs. See ``lineforge.plans`` for ready-made jobs over tables.
"""

from lineforge.functions.text import (
    character_count,
    collapse_whitespace,
    edge_trim,
    is_valid_line,
    lowercase,
    nfkc,
    normalize,
)
from lineforge.operators.layers import bronze, gold, refined, silver

__all__ = [
    "bronze",
    "character_count",
    "collapse_whitespace",
    "edge_trim",
    "gold",
    "is_valid_line",
    "lowercase",
    "nfkc",
    "normalize",
    "refined",
    "silver",
]
