"""Cheapest repair of conversations whose turns are blank, repeated, cut off or in the wrong order.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Every conversation is reduced to a signature: one letter per turn for its role and its
first fault. Signatures with the same ending share the nodes of one automaton, built from the end. Each
node holds, for each state of the grammar, the lowest cost of repairing what follows and the edit that
begins the best repair. Conversations only look up the result of their signature.

Edits, with their letters and costs: K keeps a turn (0), R gives it the role user or assistant (1), D
deletes it (2), I inserts an empty turn (5). Blank and repeated turns must be deleted; a cut-off turn
that stays costs 5 more.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineforge.llm.arrays import text_slices
from lineforge.llm.components import stored

DELETE, INSERT, KEEP, REROLE, END = "DIKR "
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

#: First letters of the roles that the grammar knows; any other role has the number after them.
ROLES = "sua"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: Which roles may follow each other.
LEGAL = {"su", "ua", "au"}
#: The letter of a turn in a signature, by fault and role.
LETTERS = ["ABCD", "EFGH", "IJKL", "MNOP"]
#: Letters of turns that must go; what else they are makes no difference to the repair.
GONE = "IJKLMNOP"

#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The state after the only turn that may be inserted, or get a new role, in each state.
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
#: The state after a kept turn, by state and letter.
KEPT = {
    (state, fault[role]): after
    for fault in LETTERS[:2]
    for state, role, after in [(START, 0, AFTER_SYSTEM), *((s, a - 1, a) for s, a in enumerate(NEXT))]
}
EXTRA = dict.fromkeys(LETTERS[SOUND], 0) | dict.fromkeys(LETTERS[TRUNCATED], TRUNCATED_COST)

BLANK_CHARACTERS = r"\x20\x09-\x0D"
OUT_ROWS = 4096
SCHEMA = "conv_id long, position long, edit string, role string, text string"


def _in_order(turns: DataFrame) -> tuple[DataFrame, list]:
    """The turns without nulls in role and text, and the columns that put a conversation in order."""
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    digest = F.unhex(F.sha2(F.concat_ws("\0", "role", "text"), 256))
    rows = filled.withColumns({"lead": F.substring("text", 1, 64), "digest": digest})
    return rows, [F.asc_nulls_first("turn"), "role", "lead", "digest"]


def signatures(turns: DataFrame) -> DataFrame:
    """Per conversation: ``conv_id``, ``gaps``, ``illegal`` and ``signature``, a letter per turn in order.

    Only digests and the beginnings of texts are shuffled. The turns of a conversation stream through
    one task, which keeps a letter of each.
    """
    rows, order = _in_order(turns)
    last = F.regexp_extract("text", rf"([^{BLANK_CHARACTERS}])[{BLANK_CHARACTERS}]*\z", 1)
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    small = rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "role", "lead", "digest", fault.alias("fault"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    role = F.when(F.col("initial") == "", 0).otherwise(F.instr(F.lit(ROLES), F.col("initial")))
    number = F.when(seen & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")) * 4 + F.when(role == 0, len(ROLES)).otherwise(role - 1)
    letters = small.withColumn("letter", F.substring(F.lit("".join(LETTERS)), number + 1, F.lit(1)))
    # The first of equal turns is no duplicate, and its letter sorts before theirs.
    dealt = letters.repartition("conv_id").sortWithinPartitions("conv_id", *order, "letter").select("conv_id", "turn", "letter")
    legal = {a + b for x in LETTERS for y in LETTERS for r, a in enumerate(x) for s, b in enumerate(y) if (ROLES + "-")[r] + (ROLES + "-")[s] in LEGAL}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        signature, now, first, last, distinct, illegal = bytearray(), None, 0, None, 0, 0

        def close() -> None:
            if signature:
                done.append((now, last - first + 1 - distinct if distinct else 0, illegal, signature.decode()))

        for batch in batches:
            for conv_id, turn, letter in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != now or not signature:
                    close()
                    signature, now, last, distinct, illegal = bytearray(), conv_id, None, 0, 0
                elif chr(signature[-1]) + letter not in legal:
                    illegal += 1
                if turn is not None and turn != last:
                    first = first if distinct else turn
                    last, distinct = turn, distinct + 1
                signature += letter.encode()
            if len(done) >= OUT_ROWS:
                yield _batch(done, found)
                done.clear()
        close()
        yield _batch(done, found)

    found = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("illegal", pa.int64()), ("signature", pa.string())])
    return dealt.mapInArrow(run, "conv_id long, gaps long, illegal long, signature string")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


class Automaton:
    """The nodes along one signature, counted from its end; those shared with the next signature stay.

    Node ``n`` stands for the last ``n`` turns. For each state it holds the lowest cost from there on
    and the letter of the first edit. Of equal costs the letter that sorts first wins. This makes the
    whole audit the first in order, because different choices begin with different letters.
    """

    def __init__(self) -> None:
        self.letters = ""
        self.costs = [array("q", [c]) for c in (0, 2 * INSERT_COST, INSERT_COST, 0)]
        self.edits = [bytearray(e.encode()) for e in (END, INSERT, INSERT, END)]

    def read(self, backwards: str) -> tuple[int, str]:
        """The lowest cost and the audit of a signature that is given from its end."""
        shared = next((i for i, (a, b) in enumerate(zip(self.letters, backwards)) if a != b), min(len(self.letters), len(backwards)))
        for state in range(4):
            del self.costs[state][shared + 1 :]
            del self.edits[state][shared + 1 :]
        for letter in backwards[shared:]:
            self._extend(letter)
        self.letters = backwards
        return self.costs[START][-1], self._audit()

    def _extend(self, letter: str) -> None:
        after = [costs[-1] for costs in self.costs]
        best = [(DELETE_COST + cost, DELETE) for cost in after]
        if letter in EXTRA:
            for state in range(4):
                best[state] = min(best[state], (EXTRA[letter] + REROLE_COST + after[NEXT[state]], REROLE))
                if (state, letter) in KEPT:
                    best[state] = min(best[state], (EXTRA[letter] + after[KEPT[state, letter]], KEEP))
        for _ in range(2):  # an insertion stays at the node and changes the state; a third in a row never pays
            best = [min(best[state], (INSERT_COST + best[NEXT[state]][0], INSERT)) for state in range(4)]
        for state, (cost, edit) in enumerate(best):
            self.costs[state].append(cost)
            self.edits[state].append(ord(edit))

    def _audit(self) -> str:
        state, node, audit = START, len(self.letters), bytearray()
        while (edit := chr(self.edits[state][node])) != END:
            audit += edit.encode()
            if edit == KEEP:
                state = KEPT[state, self.letters[node - 1]]
            elif edit != DELETE:
                state = NEXT[state]
            node -= edit != INSERT
        return audit.decode()


def cheapest_edits(found: DataFrame) -> DataFrame:
    """``turns``, ``cost`` and ``audit`` of every distinct value in the string column ``turns``.

    Signatures are dealt out in the order of their endings, so those that share nodes meet in one
    task. It holds the nodes of one signature at a time.
    """
    schema = pa.schema([("turns", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton()
        for batch in batches:
            yield _batch([(backwards[::-1], *automaton.read(backwards)) for backwards in batch.column(0).to_pylist()], schema)

    backwards = found.select(F.reverse("turns").alias("backwards")).distinct()
    return backwards.repartitionByRange("backwards").sortWithinPartitions("backwards").mapInArrow(run, "turns string, cost long, audit string")


def audits(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id`` (long), ``turn`` (a whole number), ``role`` and ``text``; other columns
    are ignored. A null role or text counts as one space, a null ``turn`` comes first, and rows
    without a ``conv_id`` form a conversation of their own. Rows of the same turn are taken by role,
    then by the first 64 characters of their text, then by a digest. A repeated row is a duplicate
    turn. An empty table gives no rows.

    Columns: ``conv_id``; ``gaps``, the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated``, the turns with that as their first fault; ``illegal``,
    the neighbours whose roles can't follow each other; ``cost``; ``audit``, the letters of the edits
    in order, of equally cheap ones those that sort first.
    """
    found = stored(signatures(turns).withColumn("turns", F.translate("signature", GONE, GONE[0] * len(GONE))))
    faults = [F.regexp_count("signature", F.lit(f"[{LETTERS[fault]}]")).cast("long").alias(name) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))]
    return found.join(cheapest_edits(found), "turns").select("conv_id", "gaps", *faults, "illegal", "cost", "audit")


def repaired_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits in ``audited``, the result of ``audits``.

    Columns: ``conv_id``, ``position`` from 1, ``edit`` (K, R or I), ``role``, ``text``. The rows of a
    conversation are adjacent and in order. Its turns stream through one task behind their audit, so
    memory doesn't grow with their number. A conversation without turns left has no rows.
    """
    rows, order = _in_order(turns)
    lead = audited.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("lead"), F.lit(b"").alias("digest"))
    both = lead.unionByName(rows.withColumn("kind", F.lit(1)))
    dealt = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *order).select("conv_id", "kind", "role", "text")
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, position, expected = "", 0, 0, "user"

        def inserted(conv_id: int | None) -> Iterator[tuple]:
            """The turns to insert before the next one."""
            nonlocal at, position, expected
            while at < len(audit) and audit[at] == INSERT:
                at, position = at + 1, position + 1
                yield conv_id, position, INSERT, expected, ""
                expected = "assistant" if expected == "user" else "user"

        for batch in text_slices(batches):
            out: list[tuple] = []
            for conv_id, kind, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if kind == 0:
                    audit, at, position, expected = text, 0, 0, "user"
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        role = expected if edit == REROLE else role
                        position += 1
                        out.append((conv_id, position, edit, role, text))
                        expected = "assistant" if role[:1] == "u" else "user"
                out += inserted(conv_id)
            yield _batch(out, schema)

    return dealt.mapInArrow(run, SCHEMA)


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, joined by line feeds.

    ``repaired`` comes straight from ``repaired_turns``: the hash follows its order of rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 1:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = conv_id, hashlib.sha256()
                state.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
            yield _batch(done, schema)
        yield _batch([(now, state.hexdigest())] if state else [], schema)

    return repaired.mapInArrow(run, "conv_id long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """``audits`` with ``repaired_sha256``, the digest of each repaired conversation; see ``digests``."""
    audited = stored(audits(turns))
    hashed = digests(repaired_turns(turns, audited)).select(F.col("conv_id").alias("hashed_id"), "sha256")
    both = audited.join(hashed, F.col("conv_id").eqNullSafe(F.col("hashed_id")), "left")
    return both.select(*audited.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
