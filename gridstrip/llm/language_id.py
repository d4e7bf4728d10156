"""Language identification by the code length of a text under per-language models.

Each language has a context tree: for every context of up to DEPTH bytes, how
often each byte followed it in training texts.  A byte is coded in the longest
known context; a byte that is new there costs an escape and is tried in the
context one byte shorter, down to eight flat bits.  The statistics are frozen
after training, so the cost of every known byte sequence is a number in a
table, and the language that codes a text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DEPTH = 3
UNKNOWN = "und"
#: Bytes that are scored at once.
CHUNK = 1 << 18


class HashIndex:
    """Positions of distinct unsigned integers, found for whole arrays at once."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.append(keys, 0)
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        waiting, at = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(waiting):
            free = self.slots[at] < 0
            self.slots[at[free]] = waiting[free]
            lost = self.slots[at] != waiting
            waiting, at = waiting[lost], (at[lost] + 1) & (len(self.slots) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        at = self._slot(keys)
        out = self.slots[at]
        open_ = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        while len(open_):
            at[open_] = (at[open_] + 1) & (len(self.slots) - 1)
            out[open_] = self.slots[at[open_]]
            open_ = open_[(out[open_] >= 0) & (self.keys[out[open_]] != keys[open_])]
        return out


def sequences(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes that end at each position from size - 1 on, as one integer."""
    out = np.zeros(len(data) - size + 1, np.uint32)
    for i in range(size):
        out = (out << np.uint32(8)) | data[i : len(data) - size + 1 + i]
    return out


def padded(text: str) -> bytes:
    """The text's bytes after DEPTH line feeds, the context of its first byte."""
    return b"\n" * DEPTH + text.encode()


@dataclass
class Model:
    """Bits per known byte sequence and language; ``escapes`` has those of leaving a context."""

    languages: list[str]
    keys: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def index(self) -> None:
        self.at = [HashIndex(k) for k in self.keys]
        self.left = [HashIndex(k) for k in self.contexts]

    def bits(self, data: np.ndarray) -> np.ndarray:
        """Bits per language of each byte from DEPTH on."""
        out = np.zeros((len(data) - DEPTH, len(self.languages)), np.float32)
        open_ = np.arange(len(out))
        whole = sequences(data, DEPTH + 1)
        for depth in range(DEPTH, -1, -1):
            own = whole[open_] & np.uint32((1 << 8 * (depth + 1)) - 1)
            at = self.at[depth].find(own)
            known = at >= 0
            out[open_[known]] += self.costs[depth][at[known]]
            open_, own = open_[~known], own[~known]
            left = self.left[depth].find(own >> np.uint32(8))
            out[open_[left >= 0]] += self.escapes[depth][left[left >= 0]]
        out[open_] += 8
        return out


def build_model(counts: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Model:
    """A model from the sorted byte sequences of each length and their counts, per language.

    The escape has the weight of one more occurrence per distinct next byte.
    """
    languages = sorted(counts)
    model = Model(languages, [], [], [], [])
    for depth in range(DEPTH + 1):
        keys = np.unique(np.concatenate([counts[x][depth][0] for x in languages]))
        contexts = np.unique(keys >> np.uint32(8))
        costs, escapes = np.empty((len(keys), len(languages)), np.float32), np.zeros((len(contexts), len(languages)), np.float32)
        shorter = keys & np.uint32((1 << 8 * depth) - 1)
        for j, language in enumerate(languages):
            own, n = counts[language][depth]
            place = np.searchsorted(contexts, own >> np.uint32(8))
            total, kinds = np.bincount(place, n, len(contexts)), np.bincount(place, minlength=len(contexts))
            seen = kinds > 0
            escapes[seen, j] = np.log2((total[seen] + kinds[seen]) / kinds[seen])
            # A sequence that only other languages know escapes in this one.
            below = model.costs[depth - 1][np.searchsorted(model.keys[depth - 1], shorter), j] if depth else 8.0
            costs[:, j] = escapes[np.searchsorted(contexts, keys >> np.uint32(8)), j] + below
            costs[np.searchsorted(keys, own), j] = np.log2((total + kinds)[place] / n)
        for to, x in ((model.keys, keys), (model.costs, costs), (model.contexts, contexts), (model.escapes, escapes)):
            to.append(x)
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte sequences of each length per language."""
    for batch in batches:
        by: dict[str, list[bytes]] = {}
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by.setdefault(language, []).append(padded(text))
        for language, texts in by.items():
            data = np.frombuffer(b"".join(texts), np.uint8)
            starts = np.cumsum([0] + [len(t) for t in texts[:-1]])
            own = np.ones(len(data), bool)
            own[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
            for depth in range(DEPTH + 1):
                keys, n = np.unique(sequences(data, depth + 1)[own[depth:]], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [language] * len(keys), "depth": np.full(len(keys), depth, np.int32), "key": keys.astype(np.int64), "n": n})


def learn_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, train_rows: int) -> Model | None:
    """Learn from about ``train_rows`` whole texts per language, chosen by a hash of the id."""
    known = labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, train_rows / n)))), F.col("lang"))
    drawn = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    # Bounded by the bytes of the sample, whatever the size of the table.
    rows = drawn.mapInArrow(_count, "lang string, depth int, key long, n long").groupBy("lang", "depth", "key").agg(F.sum("n").alias("n")).toArrow()
    langs, depth, key, n = (rows.column(c).to_numpy() for c in ("lang", "depth", "key", "n"))
    counts = {}
    for language in sorted(set(langs)):
        counts[language] = []
        for d in range(DEPTH + 1):
            own = (langs == language) & (depth == d)
            order = np.argsort(key[own])
            counts[language].append((key[own][order].astype(np.uint32), n[own][order]))
    return build_model(counts) if counts else None


def score_texts(model: Model, texts: list[str]) -> tuple[list[str], list[float]]:
    """The best language of each non-empty text and its probability among all."""
    parts = [padded(t) for t in texts]
    ends = np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    bits = np.zeros((len(texts), len(model.languages)))
    for at in range(0, len(data) - DEPTH, CHUNK):
        own = model.bits(data[at : at + CHUNK + DEPTH]).astype(np.float64)
        sums = np.concatenate([np.zeros((1, own.shape[1])), np.cumsum(own, axis=0)])
        inside = lambda x: np.clip(x - at - DEPTH, 0, len(own))
        bits += sums[inside(ends)] - sums[inside(starts + DEPTH)]
    best = bits.argmin(axis=1)
    odds = np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
    return [model.languages[i] for i in best], (1 / odds).tolist()


def identify_languages(
    docs: DataFrame,
    learn_from: Column | None = None,
    train_rows: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, judged by its whole text.

    Learns from rows where ``learn_from`` holds and ``lang_col`` is set: about
    ``train_rows`` texts per language.  Texts that are null or have no letter
    are ``und`` with score 0, and so is everything when no row can be learned
    from.  Equal code lengths go to the first language in alphabetical order.
    Columns named ``lang_pred`` or ``score`` are replaced; all others are kept.
    """
    model = learn_languages(docs if learn_from is None else docs.filter(learn_from), id_col, text_col, lang_col, train_rows)
    kept = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")))
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        own.index()
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for at in np.array_split(np.array(lettered, int), 1 + sum(len(texts[i]) for i in lettered) // CHUNK):
                if len(at):
                    languages[at], scores[at] = score_texts(own, [texts[i] for i in at])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)], schema=arrow)

    return kept.mapInArrow(identify, schema)
