"""Column functions that validate and normalize text lines.

Every function maps a string ``Column`` to a ``Column`` and maps null to null.
Only NFKC runs in Python (Spark has no Unicode normalization function); it is an
Arrow UDF. Trimming, whitespace collapsing, lowercasing and
counting stay in the JVM, inside whole-stage code generation.

Three notions of whitespace are in play, and each is kept as it is:

* validity looks for any character other than U+0020 in the raw line;
* the edge trim strips U+0000 to U+0020 after NFKC;
* the collapse step treats only space, tab, LF, VT, FF and CR as whitespace.

So a line holding only a tab is valid yet normalizes to ``''``.
"""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Functions of this module are shipped to Python workers by value, so the
# workers do not need this package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The characters the edge trim removes: U+0000 to U+0020, all C0 controls and the space.
EDGE_CHARACTERS = "".join(chr(code) for code in range(0x00, 0x21))

# A run of the six ASCII whitespace characters: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

SPACE = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nfkc_batch(lines: pa.Array) -> pa.Array:
    # NFKC leaves ASCII as it is. Those lines stay in Arrow's buffers, so a worker's memory doesn't grow with the rows it has seen.
    other = pc.invert(pc.fill_null(pc.string_is_ascii(lines), True))
    changed = [unicodedata.normalize("NFKC", line) for line in lines.filter(other).to_pylist()]
    return pc.replace_with_mask(lines, other, pa.array(changed, lines.type))


_nfkc_udf = F.arrow_udf(_nfkc_batch, StringType())
_nfkc_once_udf = F.arrow_udf(_nfkc_batch, StringType()).asNondeterministic()


def nfkc(c: Column | str) -> Column:
    """Unicode NFKC: folds full-width forms, ligatures and no-break spaces, composes accents."""
    return _nfkc_udf(_col(c))


def edge_trim(c: Column | str) -> Column:
    """Strip every leading and trailing character in U+0000 to U+0020."""
    return F.btrim(_col(c), F.lit(EDGE_CHARACTERS))


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of ASCII whitespace with one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), ASCII_WHITESPACE_RUN, SPACE)


def lowercase(c: Column | str) -> Column:
    """Full, locale-independent Unicode lowercase mapping; not case folding."""
    return F.lower(_col(c))


def normalize_after_nfkc(c: Column | str) -> Column:
    """The JVM part of ``normalize``, for a column that already went through NFKC."""
    return lowercase(collapse_whitespace(edge_trim(c)))


def normalize(c: Column | str) -> Column:
    """NFKC, then edge trim, then whitespace collapse, then lowercase.

    Not idempotent: lowercasing after composition can create new compositions,
    so always normalize the raw line, never a normalized one.
    """
    return normalize_after_nfkc(nfkc(c))


def normalize_once(c: Column | str) -> Column:
    """``normalize`` for a result that a later filter reads.

    Spark moves a filter below a deterministic expression and computes it there a second time. This
    one stays where it is, so filters above it aren't pushed to the scan either.
    """
    return normalize_after_nfkc(_nfkc_once_udf(_col(c)))


def character_count(c: Column | str) -> Column:
    """Number of Unicode code points, as INT."""
    return F.char_length(_col(c)).cast("int")


def is_valid_line(c: Column | str) -> Column:
    """True when the raw line is not null and holds a character other than U+0020."""
    line = _col(c)
    return line.isNotNull() & (F.btrim(line, F.lit(SPACE)) != F.lit(""))


def is_blank_line(c: Column | str) -> Column:
    """True for '' and for lines of U+0020 only; false for null."""
    line = _col(c)
    return line.isNotNull() & (F.btrim(line, F.lit(SPACE)) == F.lit(""))


def rejection_reason(c: Column | str) -> Column:
    """Why the validity test rejects a line: 'null', 'empty' or 'spaces'; null when valid."""
    line = _col(c)
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(line == F.lit(""), F.lit("empty"))
        .when(F.btrim(line, F.lit(SPACE)) == F.lit(""), F.lit("spaces"))
    )


def code_points(c: Column | str) -> Column:
    """The code points of a string as array<int>, in order."""
    line = _col(c)
    chars = F.split(line, "")
    return F.when(line == F.lit(""), F.array().cast("array<int>")).otherwise(
        F.transform(chars, lambda ch: F.ascii(ch))
    )
