"""Strings that very many texts share."""

from __future__ import annotations

import random
from collections import Counter

from gridstrip.llm import suffix_dedup


def test_crowded_strings_are_split_before_they_are_merged(spark, monkeypatch):
    # Made-up texts around one passage; some share a few bytes next to it as well.
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choices("abcdefgh", k=n))
    passage, sides = letters(700), [letters(150) for _ in range(3)]
    texts = [letters(200) + draw.choice(["", *sides]) + passage[: draw.choice([450, 700])] + draw.choice(["", *sides]) + letters(200) for _ in range(60)]
    texts += [letters(300) + own + letters(300) for own in [letters(500)] * 2]
    texts += texts[:9]
    monkeypatch.setattr(suffix_dedup, "CROWD", 10)
    compare, crowds = suffix_dedup.compare_surroundings, []

    def counted(places):
        whole, few, crowded = compare(places)
        assert few.groupBy("key").count().filter("count > 10").isEmpty()
        crowds.append(crowded.count())
        return whole, few, crowded

    monkeypatch.setattr(suffix_dedup, "compare_surroundings", counted)
    seen = Counter(t[k : k + 400] for t in texts for k in range(len(t) - 399))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for r in suffix_dedup.cut_repeated_bytes(docs).collect():
        t = texts[r.doc_id]
        gone = {j for k in range(len(t) - 399) if seen[t[k : k + 400]] > 1 for j in range(k, k + 400)}
        assert bytes(r.kept).decode() == "".join(c for j, c in enumerate(t) if j not in gone)
    assert crowds[0] and not crowds[-1]
