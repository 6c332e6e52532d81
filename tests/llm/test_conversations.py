"""Conversation repair against a search through all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from lineforge.llm.conversation_repair import Automaton, audits, repair_report, repaired_turns

SCHEMA = "text string, conv_id long, signature string, turn long, role string, letter int"
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list]:
    """Try all edits that cost no more than deleting everything; rows are (role, text, fault)."""
    best = (2 * len(rows), "D" * len(rows), [])

    def search(at: int, cost: int, audit: str, out: list) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
            best = min(best, (cost, audit, out))
        for role in ("user", "assistant"):
            search(at, cost + COSTS["I"], audit + "I", [*out, (role, "")])
        if at < len(rows):
            role, text, fault = rows[at]
            search(at + 1, cost + COSTS["D"], audit + "D", out)
            if fault not in ("blank", "duplicate"):
                stay = cost + 5 * (fault == "truncated")
                search(at + 1, stay, audit + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    search(at + 1, stay + COSTS["R"], audit + "R", [*out, (new, text)])

    search(0, 0, "", [])
    return best


def expected(turns: list[tuple]) -> dict:
    """The report of each conversation, worked out turn by turn; turns are (conv_id, turn, role, text)."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in turns:
        grouped[conv_id].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv_id, rows in grouped.items():
        rows.sort()
        seen, marked = set(), []
        for _, _, role, text in rows:
            last = re.findall(r"[^ \t-\r]", text)[-1:]
            fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last[0] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = {turn for known, turn, _, _ in rows if known}
        cost, audit, left = cheapest(marked)
        count = lambda fault: sum(f == fault for _, _, f in marked)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()
        out[conv_id] = (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, digest)
    return out


def made_up(conversations: int, seed: int = 3) -> list[tuple]:
    """Invented chat turns: nulls, repeats, cut-off and blank texts, unknown roles, equal and missing turns."""
    chance = random.Random(seed)
    texts = ["Hello.", "Why?", "Because!", "cut off", "", " \t", None, "é.\n", "yes. ", "two\nlines."]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None]
    turns = []
    for conv_id in [None, *range(conversations)]:
        for turn in range(chance.randint(1, 6)):
            turns.append((conv_id, chance.choice([turn] * 8 + [turn + 1, None]), chance.choice(roles), chance.choice(texts[:4] * 2 + texts)))
    return turns + [(5000, turn, role, text) for turn, (role, text) in enumerate([("system", "Be brief."), ("user", "Hi."), ("assistant", "Hi!")])]


def test_reports_equal_a_search_through_all_edits(spark):
    turns = made_up(300)
    rows = [(text, conv_id, "clash", turn, role, 7) for conv_id, turn, role, text in turns]
    found = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row[0]: tuple(row)[1:] for row in found} == expected(turns)
    assert len(found) == 302


def test_repaired_turns_are_in_order(spark):
    turns = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "user", "Still there?"), (2, 0, "assistant", "cut")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    audited = audits(frame)
    assert {r.conv_id: r.audit for r in audited.collect()} == {1: "KDR", 2: "D"}
    assert [tuple(r) for r in repaired_turns(frame, audited).collect()] == [(1, 1, "K", "user", "Hi."), (1, 2, "R", "assistant", "Still there?")]


def test_no_turns_give_no_rows(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation_shares_its_ending():
    automaton = Automaton()
    pairs = "CB" * 50_000  # from the end: assistant, user, ...
    assert automaton.read(pairs) == (0, "K" * 100_000)
    assert automaton.read(pairs + "A") == (0, "K" * 100_001)
    assert automaton.read(pairs[:4] + "I") == (2, "DKKKK")
