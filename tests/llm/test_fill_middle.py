"""Fill-in-the-middle texts against a plain version that lists all units."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from gridstrip.llm import wavelet
from gridstrip.llm.fill_middle import fill_in_middle, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plainly(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    pre, mid, suf = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(pre), len(mid), f"<S>{suf}<P>{pre}<M>{mid}"
    return n, "psm", len(pre), len(mid), f"<P>{pre}<S>{suf}<M>{mid}"


def test_equals_the_plain_version_and_restores_the_text(spark):
    rng = random.Random(5)
    parts = ["word", "Été", "naïve", " ", "\n", "7", "🙂", "<P", ">", "<", "S>", "a", "ß", "中文", "\t", "'"]
    texts = [None, "", "a", "é", "<M>", "x<S>y", "long " * 30_000, "<P", "<<S"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(3, "é", "again"), (None, "no id", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").withColumn("mark", F.lit(1))
    cut = fill_in_middle(docs)
    assert set(cut.columns) == {"doc_id", "text", "mark", "n", "form", "prefix_chars", "middle_chars", "output"}
    got = cut.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_ranks_equal_counts():
    values = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix = wavelet.WaveletMatrix(values, 2)
    at = np.arange(1001)
    for v in range(4):
        assert matrix.rank(v, at).tolist() == [int((values[:i] == v).sum()) for i in at]
