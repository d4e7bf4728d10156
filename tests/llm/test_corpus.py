"""Corpus operators against brute force on small tables made for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstrip.llm import chunk_dedup, exact_dedup, language_id, line_runs, mixing, near_dedup, packed_ints, quality_rules, suffix_dedup, suffix_merge, token_files, word_table

SCHEMA = "doc_id long, text string, source string, removed string, ids int, copy int, block int"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, shared passages, nulls, empty and long ones."""
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randrange(2, 8)))
    passage = " ".join(word() for _ in range(120))
    texts: list[str | None] = [None, "", " \t\n", "é", "Word", "word", "x" * 3000, "tick tock " * 400, "It's <|endoftext|>, 3.5 ΣΑΣ!"]
    for _ in range(12):
        own = [word() for _ in range(draw.randrange(5, 200))]
        texts += [" ".join(own), "  ".join(own), "\n".join([" ".join(own[:20]), passage, " ".join(own[20:])])]
        own[len(own) // 2] = "changed"
        texts.append(" ".join(own))
    return [*enumerate(texts), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None if i == 3 else f"s{(i or 0) % 3}", "own", 1, 2, 3) for i, t in rows], SCHEMA).cache()


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_exact_copies(docs, rows):
    for bucket_keys in (1, 1_000_000):
        groups: dict[str, list] = {}
        for i, t in rows:
            groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
        want = {i: (min(x for x in g if x is not None), len(g)) for g in groups.values() for i in g if any(x is not None for x in g) and i is not None}
        got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.find_copies(docs, bucket_keys=bucket_keys).collect() if r.doc_id is not None}
        assert got == want


def test_directory_splits_only_overfull_buckets():
    assert sorted(exact_dedup.split_directory({0: 9, 1: 1, 2: 1, 3: 1}, 2, 4)) == [(1, 1), (2, 0), (2, 1)]


def linked_groups(rows) -> dict[int, tuple[int, int]]:
    """The smallest id of each text's group and the size of its set of word pairs, by comparing all texts."""
    sets = {}
    for i, t in rows:
        if i is not None:
            w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
            sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (root[i], len(s)) for i, s in sets.items()}


def test_near_groups(docs, rows):
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in near_dedup.near_groups(docs, 2).collect() if r.doc_id is not None}
    assert got == linked_groups(rows)


def test_edited_copies_are_linked_past_their_hub(spark, monkeypatch):
    # Made-up copies around the threshold, some of which share edits or are cut short.
    draw = random.Random(5)
    texts = []
    for base in range(3):
        words = [f"w{base}x{i}" for i in range(60)]
        for _ in range(50):
            own = words[: 60 - draw.choice([0, 0, 3, 6, 9])]
            for _ in range(draw.randrange(7)):
                own[draw.choice([5, 15, 25, 35, draw.randrange(len(own))])] = draw.choice("ab")
            texts.append(" ".join(own))
    rows = [*enumerate(texts)]
    found = []
    search = near_dedup.crossing_pairs
    monkeypatch.setattr(near_dedup, "crossing_pairs", lambda *given: found.append(search(*given)) or found[0])
    groups = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in groups} == linked_groups(rows)
    assert not found[0].isEmpty()


def test_encoding_and_token_files(spark, docs, rows, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(tokenizer)
    want = {i: tok.encode(t or "", add_special_tokens=False).ids for i, t in rows if i is not None}
    coded = word_table.decode_ids(word_table.encode_texts(docs, tokenizer), tokenizer).filter("doc_id is not null").collect()
    assert {r.doc_id: r.ids for r in coded} == want
    assert {r.doc_id: r.decoded for r in coded} == {i: tok.decode(x, skip_special_tokens=False) for i, x in want.items()}
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(docs, folder, tokenizer, end_id=1)
    read = sorted((r for r in token_files.read_tokens(spark, folder).collect()), key=lambda r: r.start)
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read if r.doc_id is not None} == {i: [*x, 1] for i, x in want.items()}
    assert [r.start for r in read] == np.cumsum([0] + [r.n_tokens for r in read[:-1]]).tolist()


@pytest.mark.parametrize("top", [1, 2, 50_000, 1 << 32, 1 << 64])
def test_packed_integers_return(top):
    draw = random.Random(top)
    for n in (0, 1, 1023, 1024, 3000):
        values = np.array([draw.randrange(draw.choice([1, min(9, top), top])) for _ in range(n)], np.uint64)
        assert (packed_ints.unpack(*packed_ints.pack(values), n) == values).all()


def test_repeated_strings(docs, rows):
    texts = {i: (t or "").encode() for i, t in rows if i is not None}
    seen: dict[bytes, int] = {}
    for t in texts.values():
        for k in range(len(t) - 399):
            seen[t[k : k + 400]] = seen.get(t[k : k + 400], 0) + 1
    for r in suffix_dedup.cut_repeated_bytes(docs).collect():
        if r.doc_id is not None:
            t = texts[r.doc_id]
            gone = {j for k in range(len(t) - 399) if seen[t[k : k + 400]] > 1 for j in range(k, k + 400)}
            assert bytes(r.kept) == bytes(c for j, c in enumerate(t) if j not in gone)


def test_merge_keeps_order_and_prefixes():
    draw = random.Random(2)
    runs = [sorted(bytes(draw.choices(b"ab", k=draw.randrange(9))) for _ in range(10)) for _ in range(7)]
    out = list(suffix_merge.merge([suffix_merge.read_run(*suffix_merge.front_code(r)) for r in runs]))
    assert [s for _, s, _ in out] == sorted(s for r in runs for s in r)
    assert all(n == len(os.path.commonprefix([a, b])) for (_, a, _), (n, b, _) in zip(out, out[1:]))


def test_passages_and_line_runs_keep_the_first(docs, rows):
    cut = {r.doc_id: r for r in chunk_dedup.cut_repeats(docs).collect()}
    passages = [r for i, r in sorted((i, r) for i, r in cut.items() if i is not None) if "\n" in (rows[i][1] or "") and rows[i][1].strip()]
    assert not passages[0].removed or passages[0].text != rows[passages[0].doc_id][1]
    assert all(r.removed for r in passages[1:])
    assert cut[4].text == "Word" and cut[0].text is None
    lines = {r.doc_id: r.removed_lines for r in line_runs.drop_line_runs(docs).collect()}
    assert {i: x for i, x in lines.items() if i is not None} == repeated_lines([r for r in rows if r[0] is not None], 5)


def repeated_lines(rows, min_words: int) -> dict[int, list[int]]:
    """The lines in runs of ``min_words`` words that start earlier too, by trying all runs."""
    seen, removed = set(), {}
    for i, t in rows:
        own, gone = (t or "").split("\n"), set()
        for k in range(len(own)):
            for stop in range(k + 1, len(own) + 1):
                run = tuple(own[k:stop])
                if run in seen and sum(len(x.split()) for x in run) >= min_words:
                    gone |= {*range(k, stop)}
            seen |= {tuple(own[k:stop]) for stop in range(k + 1, len(own) + 1)}
        removed[i] = sorted(gone)
    return removed


def test_line_runs_count_by_their_words(spark):
    # Made-up lines, drawn from few so that runs of every length repeat.
    draw = random.Random(8)
    long_line = "one line of six words here"
    texts = [f"a\n{long_line}\nb", f"c\n{long_line}\nd", "a\n\nb", "a\n\nb"]
    texts += ["\n".join(draw.choices(["", "", " ", "a", "b c", "d e f"], k=draw.randrange(1, 25))) for _ in range(40)]
    made = [*enumerate(texts)]
    cut = {r.doc_id: r for r in line_runs.drop_line_runs(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert cut[1].text == "c\nd" and cut[3].text == texts[3]
    assert {i: r.removed_lines for i, r in cut.items()} == repeated_lines(made, 5)


def test_mixing_reaches_its_weights(spark):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 3 > 0, "large").otherwise("small").alias("source"))
    mixed = mixing.mix_sources(many, {"large": 1.0, "small": 3.0})
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(n["small"] / 4500 - 1) < 0.1 and abs(n["large"] / 1500 - 1) < 0.1
    assert mixed.select("doc_id").collect() == mixing.mix_sources(many, {"large": 1.0, "small": 3.0}).select("doc_id").collect()


def test_languages_on_held_out_texts(spark):
    draw = random.Random(4)
    parts = {"aa": ["the", "ing", "and"], "bb": ["und", "ich", "sch"]}
    made = [(i, "" if i == 7 else "12 !" if i == 9 else " ".join(draw.choice(parts[x]) + draw.choice(parts[x]) for _ in range(30)), x) for i in range(200) for x in [("aa", "bb")[i % 2]]]
    found = language_id.identify_languages(spark.createDataFrame(made, "doc_id long, text string, lang string"), F.col("doc_id") < 100).collect()
    assert all(r.lang_pred == ("und" if r.doc_id in (7, 9) else r.lang) and 0 <= r.score <= 1 for r in found)


def test_statistics_and_learned_rules(spark, docs):
    made = [(i, " ".join(f"w{i}x{j}" + ("#" if i % 4 == 0 else "") for j in range(30))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in made], "doc_id long, quality int")
    judged = quality_rules.judge_quality(spark.createDataFrame(made, "doc_id long, text string"), labels).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) and r.n_words == 30 for r in judged)
    by = {r.doc_id: r for r in quality_rules.text_statistics(docs).collect()}
    assert by[0].n_words == 0 and by[7].n_repeat_words == 800


def test_empty_tables(docs, tokenizer):
    none = docs.limit(0)
    for found in (exact_dedup.find_copies(none), near_dedup.near_groups(none), word_table.encode_texts(none, tokenizer), suffix_dedup.cut_repeated_bytes(none), chunk_dedup.cut_repeats(none), line_runs.drop_line_runs(none), mixing.mix_sources(none), language_id.identify_languages(none.withColumn("lang", F.lit("en")))):
        assert found.count() == 0
