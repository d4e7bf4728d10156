"""The random field against enumeration, and toxic documents that the model has not seen."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from gridstrip.llm import random_field as field
from gridstrip.llm.toxicity import learn, tag_toxic


def test_marginals_equal_enumeration(monkeypatch):
    monkeypatch.setattr(field, "LENGTH", 5)
    rng = np.random.default_rng(1)
    weights = field.Weights(rng.normal(size=(3, field.SYMBOLS + 1)), rng.normal(size=3))
    weights.symbols[:, field.FILL] = 0
    fill = field.FILL
    matrix = np.array([[1, 2, 0, 3, 4], [5, 0, 2, fill, fill], [1, fill, fill, fill, fill]], np.uint8)
    likely, steps = field.marginals(matrix, weights)
    for row, found, stepped in zip(matrix, likely, steps):
        around, n = [fill, *row, fill], int((row != fill).sum())
        total, marked, seen = 0.0, np.zeros(5), np.zeros(3)
        for labels in itertools.product([0, 1], repeat=n):
            labels = [*labels, *[0] * (5 - n)]
            pairs = list(zip([0, *labels], labels))
            count = np.array([pairs.count(x) for x in ((0, 1), (1, 0), (1, 1))])
            weight = np.exp(sum(weights.symbols[i][around[t + i]] for t in range(n) if labels[t] for i in range(3)) + count @ weights.steps)
            total, marked, seen = total + weight, marked + weight * np.array(labels), seen + weight * count
        assert np.allclose(found, marked / total) and np.allclose(stepped, seen / total)


def test_finds_toxic_documents_it_has_not_seen(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(400)]
    # Made-up insults, some of them inflected.
    insults = ["grumbolt", "Grumbolts", "été-snark", "snarkling", "snarkler"]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=rng.randint(5, 120))
        toxic = int(i % 4 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn(table.drop("toxic"), table.select("doc_id", "toxic"), F.col("doc_id") % 3 != 0)
    odd = spark.createDataFrame([(None, None), (-1, ""), (-2, "12 !?"), (-3, "ÉÉ grumbolty " + "pad " * 50_000), (-4, "ok"), (-4, "ok")], "doc_id long, text string")
    tagged = tag_toxic(table.drop("toxic").unionByName(odd).withColumn("score", F.lit("replaced")), model).collect()
    assert len(tagged) == 606
    labels = {i: toxic for i, _, toxic in rows}
    unseen = [r for r in tagged if r.doc_id is not None and r.doc_id >= 0 and r.doc_id % 3 == 0]
    assert sum((r.score >= 0.5) == labels[r.doc_id] for r in unseen) >= 0.97 * len(unseen)
    spans = {r.text[s.start : s.stop].lower() for r in unseen for s in r.toxic_spans if labels[r.doc_id]}
    assert spans & {"grumbolt", "snarkling"}
    rest = {r.doc_id: r for r in tagged if r.doc_id is None or r.doc_id < 0}
    assert all(0 <= r.score < 0.5 and not r.toxic_spans for i, r in rest.items() if i != -3)
    assert [rest[-3].text[s.start : s.stop] for s in rest[-3].toxic_spans] == ["grumbolty"]
    assert tag_toxic(odd.limit(0), model).count() == 0


def test_learns_from_nothing(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = tag_toxic(docs, learn(docs, labels, F.lit(True))).first()
    assert 0 <= row.score <= 1 and row.toxic_spans == []
