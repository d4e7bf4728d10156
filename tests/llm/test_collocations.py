"""Collocations against a version that lists every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from gridstrip.llm import text_bytes
from gridstrip.llm.collocations import collocations


def plainly(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, a in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= f[q[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -s))
    return sorted(out)


def test_equals_listing_all_phrases(spark):
    rng = random.Random(11)
    words = ["The", "of", "new", "york", "CITY", "Été", "été", "a-b", "x", "x", " ", "中"]
    fixed = ["new york city hall", "x x x x x x x", "of the"]

    def text():
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        return "".join(p + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "\r", "  "]) for p in parts)

    rows = [(text(), rng.choice(["en", "fr", None])) for _ in range(300)] + [(None, "en"), ("", None), ("rare words only", "es")]
    rows += rows[:20]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("text", "lang", "1 as n", "'x' as phrase")
    expected = plainly(rows, 20, 50)
    assert sorted(map(tuple, collocations(docs, least=20, top=50).collect())) == expected
    assert len(expected) > 60
    assert collocations(docs.limit(0), least=20).count() == 0


def test_slices_cover_all_texts(monkeypatch):
    monkeypatch.setattr(text_bytes, "SLICE_BYTES", 50)
    texts = pa.array(["a" * 30, None, "b" * 20, "c" * 200, "", "d"])
    assert list(text_bytes.slices(texts)) == [(0, 3), (3, 1), (4, 2)]
    assert list(text_bytes.slices(texts.slice(0, 0))) == []
