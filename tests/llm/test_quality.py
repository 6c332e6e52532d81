"""The passage classifier on made-up texts: its slopes, its accuracy on unseen texts, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from lineforge.llm import quality


def made_up(good: bool, chance: random.Random, size: int) -> str:
    """Plain sentences; bad texts have one passage of symbols or of one repeated word somewhere in them."""
    word = lambda: "".join(chance.choices("aeinorst", k=chance.randint(2, 8)))
    sentence = lambda: " ".join(word() for _ in range(chance.randint(4, 12))).capitalize() + "."
    parts = [sentence() for _ in range(size)]
    if not good:
        parts.insert(chance.randrange(size), chance.choice([" ".join(f"{word()}###" for _ in range(60)), f"{word()} " * 120]))
    return " ".join(parts)


def test_slopes_equal_small_differences():
    chance = np.random.default_rng(2)
    x, sizes, labels = chance.normal(size=(9, 5)), np.array([4, 1, 4]), np.array([1.0, 0.0, 1.0])
    starts, owner = np.array([0, 4, 5]), np.repeat(np.arange(3), sizes)
    shape = {"encode": (5, 4), "encode_bias": (4,), "content": (4, 3), "gate": (4, 3), "attention": (3,), "score": (4,), "score_bias": (1,)}
    w = {k: chance.normal(size=s) for k, s in shape.items()}
    loss = lambda: -sum(np.log(np.where(labels == 1, s := quality.forward(w, x, starts, owner)["score"], 1 - s)))
    f = quality.forward(w, x, starts, owner)
    found = quality.gradients(w, x, starts, owner, f["score"] - labels, f)
    for name, values in w.items():
        for i in np.ndindex(values.shape):
            before = values[i]
            values[i] = before + 1e-6
            up = loss()
            values[i] = before - 1e-6
            down = loss()
            values[i] = before
            assert abs((up - down) / 2e-6 - found[name][i]) < 1e-5


def test_passages_cover_whole_texts():
    features, numbers = quality.passages(pa.array(["x" * 1300, None, "", "a a a b"]))
    assert numbers.tolist() == [3, 1, 1, 1] and features.shape == (6, quality.FEATURES)
    assert features[5, -4] == 0.5 and not features[3:5].any()
    alone, _ = quality.passages(pa.array(["a a a b"]))
    assert (alone[0] == features[5]).all()


def test_unseen_documents_are_told_apart(spark):
    chance = random.Random(8)
    rows = [(i, made_up(i % 3 > 0, chance, chance.randint(5, 60)), 9.0) for i in range(600)]
    rows += [(600, made_up(False, chance, 3000), 9.0), (601, made_up(True, chance, 3000), 9.0), (602, None, 9.0), (603, "", 9.0), (None, "No id.", 9.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(450)] + [(3, None), (None, 1), (602, 0)], "doc_id long, label int")
    model = quality.fit(docs, labels)
    found = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(found) == 605 and all(0 <= s <= 1 for s in found.values()) and found[602] == found[603]
    unseen = [(found[i] >= 0.5) == (i % 3 > 0) for i in range(450, 600)]
    assert sum(unseen) / len(unseen) > 0.95
    assert found[601] > 0.5


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "One.")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert quality.fit(docs, labels) is None
    assert [r.score for r in quality.score(docs, None).collect()] == [0.5]
    assert quality.fit(docs.limit(0), labels.limit(0)) is None
