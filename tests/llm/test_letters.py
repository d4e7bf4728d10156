"""Word-by-word encoding against the tokenizer itself, over letters that it takes apart."""

from __future__ import annotations

import os
import random
import sys
import unicodedata

import numpy as np

from gridstrip.llm.words import TextEncoder, load_tokenizer


def same_ids(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts, ids = TextEncoder(path).encode(texts)
    tok = load_tokenizer(path)
    expected = [e.ids for e in tok.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert np.array_equal(ids, np.array([i for e in expected for i in e], np.uint32))


def test_letters_that_normalise_to_a_letter_and_a_mark():
    same_ids(["গাড়ি বড়। ড়", "क़लम ख़ुश ड़ ढ़", "שׁ שׂ שׁלום", "İstanbul İ", "plain words", None, "ড় and more ড়, then x́ é"])


def test_random_characters():
    rng = random.Random(8)
    letters = [chr(i) for i in range(sys.maxunicode) if unicodedata.category(chr(i))[0] in "LMN"]
    every = [chr(i) for i in range(sys.maxunicode) if unicodedata.category(chr(i)) != "Cs"]
    texts = ["".join(rng.choice(letters if rng.random() < 0.8 else " .,'-") for _ in range(60)) for _ in range(1500)]
    same_ids(texts + ["".join(rng.choices(every, k=40)) for _ in range(500)])
