"""Repetition counts follow a Poisson distribution at small and large means."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from gridstrip.llm.mixing import mix_sources


@pytest.mark.parametrize("rare", [500, 10_000])
def test_counts_are_poisson_numbers(spark, rare):
    # 4,000 short documents get half of the weight beside ``rare`` times their size.
    rows = [(i, "x", "small", 0.5) for i in range(4000)] + [(4000 + i, "y" * 400, "large", 0.5) for i in range(rare // 25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate double").repartition(4)
    mixed = mix_sources(docs, {"small": 1.0, "large": 1.0})
    assert set(mixed.columns) == {*docs.columns, "copy"}
    repeats = Counter(r.doc_id for r in mixed.filter("source = 'small'").select("doc_id").collect())
    mean = (4000 + 400 * (rare // 25)) / 2 / 4000
    counts = [repeats[i] for i in range(4000)]
    found = sum(counts) / 4000
    assert abs(found - mean) < 5 * math.sqrt(mean / 4000)
    assert sum((c - found) ** 2 for c in counts) / 4000 == pytest.approx(mean, rel=0.12)
    # The whole distribution, not only its first two moments.
    for k in (math.floor(mean) - 2, math.floor(mean), math.ceil(mean) + 2):
        if k >= 0:
            p = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            assert abs(counts.count(k) / 4000 - p) < 5 * math.sqrt(p / 4000)
