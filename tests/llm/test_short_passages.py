"""Repeated passages little longer than the shortest that are cut."""

from __future__ import annotations

import random

from gridstrip.llm import chunk_dedup


def test_short_passages_are_cut_to_their_last_byte(spark):
    # Made-up passages of 55 words, each between two different pairs of texts.
    draw = random.Random(3)
    words = lambda n: " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randrange(2, 9))) for _ in range(n))
    passages = [words(55) for _ in range(100)]
    texts = [f"{words(40)}<{p}>{words(40)}" for p in passages] + [f"{words(40)}({p}){words(40)}" for p in passages]
    cut = {r.doc_id: r for r in chunk_dedup.cut_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert all(cut[i].text == texts[i] for i in range(100))
    # Found by a whole chunk inside, which a passage of this length rarely lacks.
    whole = [i for i in range(100, 200) if cut[i].text == texts[i].replace(passages[i - 100], "")]
    assert len(whole) >= 97
