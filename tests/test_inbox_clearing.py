"""The inbox is cleared after publishing, also when the job stops at any point in between."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lineforge.streaming import inbox as job

FILES = {"a.txt": b"one\n\ntwo", "sub/_b.txt": b"\xff\r\n \r\n", "empty.txt": b"", "later.txt": b"x\ny\nz\n", "notes.csv": b"stay", ".hidden.txt": b"stay"}
LINES = [("a.txt", 1, b"one"), ("a.txt", 3, b"two"), ("later.txt", 1, b"x"), ("later.txt", 2, b"y"), ("later.txt", 3, b"z"), ("sub/_b.txt", 1, b"\xff"), ("sub/_b.txt", 2, b" ")]


@pytest.fixture
def folders(tmp_path):
    for number, (path, content) in enumerate(FILES.items()):
        file = tmp_path / "inbox" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (1000 + number, 1000 + number))
    return tmp_path / "inbox", f"file://{tmp_path}/topic", f"file://{tmp_path}/record"


def remover(inbox, seen):
    def take_out(paths):
        seen.extend(paths)
        for path in paths:
            (inbox / path).unlink(missing_ok=True)

    return take_out


def published(spark, topic_dir):
    return sorted((r.path, r.line_no, bytes(r.value)) for r in job.published_lines(spark, topic_dir).collect())


def names(inbox):
    return sorted(str(p.relative_to(inbox)) for p in inbox.rglob("*") if p.is_file())


def test_files_leave_after_their_lines_are_published(spark, folders):
    inbox, topic_dir, record_dir = folders
    seen = []

    def take_out(paths):
        there = published(spark, topic_dir)
        assert all(line in there for line in LINES if line[0] in paths)
        remover(inbox, seen)(paths)

    assert job.ingest_and_clear(spark, str(inbox), topic_dir, record_dir, take_out, max_files=3) == 4
    assert sorted(seen) == ["a.txt", "empty.txt", "later.txt", "sub/_b.txt"] and names(inbox) == [".hidden.txt", "notes.csv"]
    assert published(spark, topic_dir) == LINES
    assert job.ingest_and_clear(spark, str(inbox), topic_dir, record_dir, take_out) == 0
    (inbox / "a.txt").write_bytes(b"one")  # dropped again: a new drop, even with the same line
    assert job.ingest_and_clear(spark, str(inbox), topic_dir, record_dir, remover(inbox, seen)) == 1
    assert published(spark, topic_dir) == sorted([*LINES, ("a.txt", 1, b"one")])


@pytest.mark.parametrize("stop_at", ["publish", "record", "take out"])
def test_a_stopped_round_is_completed(spark, folders, monkeypatch, stop_at):
    inbox, topic_dir, record_dir = folders
    seen = []

    def stop(*_):
        raise InterruptedError(stop_at)

    def run(take_out):
        return job.ingest_and_clear(spark, str(inbox), topic_dir, record_dir, take_out, max_files=2)

    with monkeypatch.context() as patch:
        publish = job.topic.publish_batch
        if stop_at == "publish":  # half of the lines are there
            patch.setattr(job.topic, "publish_batch", lambda df, *to: (publish(df.where(F.octet_length("value") > 1), *to), stop()))
        if stop_at == "record":
            patch.setattr(job.topic, "publish_batch", lambda *to: (publish(*to), stop()))
        with pytest.raises(InterruptedError):
            run(stop if stop_at == "take out" else remover(inbox, seen))
    assert len(names(inbox)) == 6 and not seen
    run(remover(inbox, seen))
    assert published(spark, topic_dir) == LINES and names(inbox) == [".hidden.txt", "notes.csv"]


def test_intake_is_bounded():
    files = [job.TextFile(f"{i}", size, 9 - i) for i, size in enumerate([5, 1, 1, 50, 1])]
    assert [f.path for f in job.next_files(files, 3, 10)] == ["4"]
    assert [f.path for f in job.next_files(files[:4], 3, 10)] == ["3"]
    assert [f.path for f in job.next_files(files[:3], 2, 10)] == ["2", "1"]


def test_files_that_were_not_taken_out_are_not_published_again(spark, folders):
    inbox, topic_dir, record_dir = folders
    for _ in range(2):
        with pytest.raises(RuntimeError, match="still in the inbox"):
            job.ingest_and_clear(spark, str(inbox), topic_dir, record_dir, lambda paths: None)
    assert published(spark, topic_dir) == LINES
