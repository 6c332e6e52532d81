"""Near-duplicate documents and lines against plain comparisons of all pairs."""

from __future__ import annotations

from functools import partial

import numpy as np

from lineforge.llm import line_dedup
from lineforge.llm.components import components, divided, tasks_of, with_least
from lineforge.llm.line_dedup import dedup_lines
from lineforge.llm.shingle_join import links, similar_documents
from lineforge.llm.shingles import Sets
from lineforge.operators import joins
from tests.llm.samples import EMPTY, SCHEMA, shingles, similar, texts


def test_classes_equal_all_pairs(spark):
    rows = texts()
    found = {r.doc_id: r for r in similar_documents(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", component long")).collect()}
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    label = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sets:
            if label[a] != label[b] and similar(sets[a], sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    assert {k: (r.n_shingles, r.component_id) for k, r in found.items()} == {k: (len(sets[k]), label[k]) for k in sets}


def test_tree_links_what_all_pairs_link():
    chance = np.random.default_rng(3)
    base = [np.unique(chance.integers(0, 2**63, 40, dtype=np.uint64)) for _ in range(30)]
    members = [np.unique(np.r_[s[chance.random(len(s)) < keep], chance.integers(0, 2**63, 2, dtype=np.uint64)]) for s in base for keep in (1, 0.95, 0.8, 0.5)]
    sets = Sets(np.concatenate(members), np.r_[0, np.cumsum([len(m) for m in members])])

    def classes(pairs):
        label = list(range(len(members)))
        for a, b in pairs:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
        return label

    every = [(a, b) for a in range(len(members)) for b in range(a) if similar(frozenset(members[a].tolist()), frozenset(members[b].tolist()))]
    assert classes(links(sets)) == classes(every)


def test_lines_that_repeat_an_earlier_one_go(spark):
    rows = texts(2)
    df = spark.createDataFrame([(*r, "kept") for r in rows], SCHEMA + ", removed_lines string")
    found = {r.doc_id: r.text for r in dedup_lines(df).collect()}
    before: list[frozenset] = []
    for doc_id, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            own = shingles(line)
            if not any(similar(own, other) for other in before):
                kept.append(line)
            before.append(own)
        assert found[doc_id] == (None if text is None else "\n".join(kept))


def test_short_and_unspaced_lines_that_repeat_go(spark):
    unspaced = "本文档介绍如何安装和使用该软件，请先阅读全部说明。"
    page = "Contents\n\nA line that has more than five words\nRead more"
    rows = [(1, page), (2, page), (3, f"{unspaced}\nnew"), (4, f"READ  more\nRead more today\n{unspaced}")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (page, 0), 2: ("", 3), 3: (f"{unspaced}\nnew", 0), 4: ("Read more today", 2)}


def test_components_and_tasks(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 103), (103, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 100: 100, 101: 100, 103: 100}
    rows = tasks_of(spark.createDataFrame(list(found.items()), "node long, component long"), members=6).collect()
    together = {(a.node, b.node) for a in rows for b in rows if a.task == b.task}
    assert all((a, b) in together for a in range(21) for b in range(21))


def test_a_long_chain_is_dealt_out_once_per_link(spark):
    links = [(i, i) for i in range(200)] + [(i + 1, i) for i in range(199)]
    chain = spark.createDataFrame([(i, 0) for i in range(200)] + [(500, 500), (501, 500)], "node long, component long")
    parts = divided(chain, spark.createDataFrame(links, "node long, centre long"), members=10)
    rows = tasks_of(parts, members=10).collect()
    together = {(a.node, b.node) for a in rows for b in rows if a.task == b.task}
    assert all((i, i + 1) in together for i in [*range(199), 500])
    assert len(rows) <= len(links) + 2


def test_texts_stay_in_place_however_many_lines_repeat(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_NUMBERS", 40)
    left = spark.range(100).selectExpr("if(id = 3, null, id) as id", "'text' as text")
    joined = joins.join_in_place(left, spark.range(0, 200, 2).selectExpr("id", "id as n"), "id", 100, "left")
    joined.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert sorted((r.id, r.n) for r in joined.where("id is not null").collect()) == [(i, None if i % 2 else i) for i in range(100) if i != 3]
    assert joined.where("id is null").count() == 1


def test_small_limits_do_not_change_which_lines_go(spark, monkeypatch):
    df = spark.createDataFrame([(*r, 1) for r in texts(2)], SCHEMA + ", removed_lines int")
    expected = sorted((r.doc_id, r.text or "", r.removed_lines) for r in dedup_lines(df).collect())
    monkeypatch.setattr(line_dedup, "divided", partial(divided, members=1))
    monkeypatch.setattr(joins, "BROADCAST_NUMBERS", 300)
    assert sorted((r.doc_id, r.text or "", r.removed_lines) for r in dedup_lines(df).collect()) == expected


def test_a_frequent_node_stays_spread_over_tasks(spark):
    star = spark.range(1, 20_001, numPartitions=6).selectExpr("0L as node", "id as high")
    neighbours = star.selectExpr("node", "high as low").unionByName(star.selectExpr("high as node", "node as low"))
    found = with_least(star, neighbours, "node", 20_000).selectExpr("least", "spark_partition_id() as task").groupBy("task", "least").count().collect()
    assert {r.least for r in found} == {1} and sum(r["count"] for r in found) == 20_000
    assert len(found) > 1 and max(r["count"] for r in found) < 5_000
    one = components(star.selectExpr("high", "20001 - node as centre")).groupBy("component").count().collect()
    assert [(r.component, r["count"]) for r in one] == [(1, 20_001)]


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame(EMPTY, SCHEMA)
    assert similar_documents(empty).count() == 0
    assert dedup_lines(empty).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e f g")] * 2, SCHEMA)
    assert [r.component_id for r in similar_documents(twice).collect()] == [1, 1]
    assert [r.text for r in dedup_lines(twice).collect()] == ["a b c d e f g"] * 2
