"""Small made-up texts for the operator tests, and plain versions of the shared text rules."""

from __future__ import annotations

import random
import re

FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(FOLD))


def shingles(text: str | None) -> frozenset:
    found = words(text)
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def texts(seed: int = 1) -> list[tuple[int, str | None]]:
    """Prose with exact and near copies, shared lines, null, empty, blank, one-word and very long texts."""
    chance = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("al", "Be", "cor", "dé", "est") for b in ("an", "in", "our", "ut", "zo", "ß", "'s", "42")]
    line = lambda n: " ".join(chance.choices(vocabulary, k=n))
    common = line(12)
    out: list[str | None] = [None, "", "  \n\t ", "one", "one", "Two words", "two WORDS", line(30_000)]
    for _ in range(40):
        text = "\n".join([line(chance.randint(3, 40)), common, line(chance.randint(1, 60))])
        out += [text] * chance.choice((1, 1, 2, 4))
        changed = text.split(" ")
        for _ in range(chance.choice((0, 1, 2, 5))):
            changed[chance.randrange(len(changed))] = "changed"
        out.append(" ".join(changed))
    chance.shuffle(out)
    return [(7 * i - 50, text) for i, text in enumerate(out)]


SCHEMA = "doc_id long, text string"
EMPTY: list = []
