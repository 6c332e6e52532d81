"""Lines that never reached the topic, on a few made-up drops with events and sends."""

from __future__ import annotations

from datetime import datetime

import pytest

from lineforge.operators import deliveries
from lineforge.plans.inbox_jobs import republish_lost
from lineforge.sources.workspace import new_run_dir

at = lambda hour: datetime(2026, 6, 1, hour)

DROPS = [
    ("done.txt", b"a\n\nb\n", at(1)), ("lost.txt", b"a\nb\na\xff\n", at(1)), ("empty.txt", b"\n", at(1)), ("over.txt", b"a", at(1)),
    ("back.txt", b"a", at(1)), ("again.txt", b"old", at(1)), ("again.txt", b"new", at(2)), ("skip.csv", b"a", at(1)),
]
EVENTS = [("done.txt", 1, "picked up", 2), ("done.txt", 1, "removed", 3), ("lost.txt", 1, "archived", 2), ("empty.txt", 1, "removed", 2), ("back.txt", 1, "removed", 2), ("back.txt", 1, "put back", 3), ("again.txt", 9, "removed", 9), ("skip.csv", 1, "removed", 2)]
SENDS = [
    ("done.txt", 1, 1, "acknowledged"), ("done.txt", 1, 3, "failed"), ("done.txt", 1, 3, "acknowledged"), ("done.txt", 1, 3, "acknowledged"), ("done.txt", 1, 2, "failed"),
    ("lost.txt", 1, 1, "acknowledged"), ("lost.txt", 1, 2, "timed out"), ("lost.txt", 1, 2, None), ("lost.txt", 1, 7, "acknowledged"), ("over.txt", 1, 1, "acknowledged"), ("again.txt", 2, 1, "acknowledged"),
]


@pytest.fixture
def tables(spark):
    drops = spark.createDataFrame(DROPS, "path string, content binary, modified_at timestamp")
    events = spark.createDataFrame([(p, at(m), e, at(h)) for p, m, e, h in EVENTS], "path string, modified_at timestamp, event string, event_at timestamp")
    log = spark.createDataFrame([(p, at(m), n, k, at(5), o) for k, (p, m, n, o) in enumerate(SENDS)], "path string, modified_at timestamp, line_no long, attempt int, sent_at timestamp, outcome string")
    return drops, events, log


def test_states_of_drops(tables):
    found = {(r.path, r.modified_at.hour): (r.lines, r.acknowledged, r.in_inbox, r.state) for r in deliveries.removal_report(*tables).collect()}
    assert found == {
        ("done.txt", 1): (2, 2, False, "done"), ("lost.txt", 1): (3, 1, False, "lines lost"), ("empty.txt", 1): (0, 0, False, "done"), ("over.txt", 1): (1, 1, True, "left over"),
        ("back.txt", 1): (1, 0, True, "waiting"), ("again.txt", 1): (1, 0, False, "lines lost"), ("again.txt", 2): (1, 1, True, "left over"),
    }


def test_lost_lines_are_published_once(spark, tables):
    drops, events, log = tables
    folder = new_run_dir(spark, "lost")
    want = [("again.txt", 1, b"old", 0), ("lost.txt", 2, b"b", 2), ("lost.txt", 3, b"a\xff", 0)]
    for _ in range(2):
        found = republish_lost(spark, drops, events, log, f"{folder}/topic", f"{folder}/log")
        assert sorted((r.path, r.line_no, bytes(r.value), r.sends) for r in found.collect()) == want
    sent = spark.read.parquet(f"{folder}/log")
    assert {(r.path, r.line_no, r.attempt) for r in sent.collect()} == {(path, n, sends + 1) for path, n, _, sends in want}
    assert deliveries.lost_lines(drops, events, log.unionByName(sent)).count() == 0
