"""Toxic passages: a conditional random field tags words, and its marginals score documents.

1. Labelled documents show which beginnings of words occur in toxic documents
   far more often than in others.  A word's evidence is the surest of its own
   beginnings, so that inflected and disguised forms count too.
2. Words with evidence are labelled toxic in toxic documents, all others plain.
   The random field learns from these labels what evidence, neighbours and runs
   of toxic words are worth.
3. Its marginals say how many toxic words a document is expected to hold; a
   logistic curve turns that and the length into the score.

What a labelled document says about its own words is left out wherever the
model learns from it, so scores mean the same for new documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstrip.llm import random_field as field
from gridstrip.llm.storage import stored
from gridstrip.llm.text_bytes import Words, find_words, slices, utf8

#: The model learns from at most so many documents, taken by a hash of their id.
TRAIN_ROWS = 20_000
#: It keeps so many beginnings of words, the surest ones, and learns weights from so many different chains.
BEGINNINGS = 50_000
CHAINS = 50_000
#: Lengths of beginnings in characters; whole words count as well.
LENGTHS = range(3, 9)
#: Standard errors taken off the log odds.
ERRORS = 2.0
#: Least log odds of a toxic document for evidence, and what each further symbol adds.
LEAST, STEP = 0.5, 0.6

_KINDS = np.ones(256, np.uint8)
_KINDS[0x80:] = 0
_KINDS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def beginnings(word: bytes) -> list[str]:
    """What a word begins with, and the whole word."""
    letters = "".join(filter(str.isalpha, word.decode().lower()))
    return [letters[:n] for n in LENGTHS if len(letters) > n] + [letters + " "] if letters else []


class Evidence:
    """Log odds of toxic documents for words, some standard errors lower than observed."""

    def __init__(self, counts: dict[str, tuple[int, int]], plain: int, toxic: int) -> None:
        self.counts, self.documents = counts, (plain, toxic)

    def symbols(self, words: list[bytes], own: int | None = None) -> np.ndarray:
        """The symbol of each word; with ``own``, as if one document of that label were not known."""
        less = (int(own == 0), int(own == 1))
        plain, toxic = (max(0, n - x) for n, x in zip(self.documents, less))

        def odds(found: tuple[int, int]) -> float:
            a, b = (max(0, n - x) + 0.5 for n, x in zip(found, less))
            return math.log(b / (toxic + 1)) - math.log(a / (plain + 1)) - ERRORS * math.sqrt(1 / a + 1 / b)

        best = [max((odds(self.counts[b]) for b in beginnings(w) if b in self.counts), default=0.0) for w in words]
        return np.clip((np.array(best) - LEAST) / STEP + 1, 0, field.SYMBOLS - 1).astype(np.uint8)


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Words]]:
    for first, size in slices(batch.column("text")):
        yield first, size, find_words(*utf8(batch.column("text").slice(first, size)), _KINDS, _LOWER)


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many plain and toxic documents hold each beginning."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, size, words in _words(batch):
            numbers: dict[str, int] = {}
            lists = [[numbers.setdefault(b, len(numbers)) for b in beginnings(w)] for w in words.distinct]
            if not numbers:
                continue
            sizes = np.array([len(x) for x in lists])
            flat, starts = np.concatenate(lists).astype(np.int64), np.cumsum(sizes) - sizes
            pairs = np.unique(words.rows * len(lists) + words.codes)
            rows, codes = pairs // len(lists), pairs % len(lists)
            many = sizes[codes]
            at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(starts[codes], many)
            held = np.unique(np.repeat(rows, many) * len(numbers) + flat[at])
            marks = toxic[first + held // len(numbers)]
            counts = [np.bincount(held[marks == y] % len(numbers), minlength=len(numbers)) for y in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(list(numbers)), *(pa.array(c, pa.int64()) for c in counts)], ["beginning", "plain", "toxic"])


def _own_symbols(words: Words, toxic: np.ndarray, evidence: Evidence) -> np.ndarray:
    """Symbols of the words of labelled documents, each without what its document says."""
    both = np.stack([evidence.symbols(words.distinct, y) for y in (0, 1)])
    return both[toxic[words.rows], words.codes]


def _label_chains(batches: Iterator[pa.RecordBatch], evidence: Evidence) -> Iterator[pa.RecordBatch]:
    """The different chains of labelled documents: symbols, then labels."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, size, words in _words(batch):
            own = toxic[first : first + size]
            matrix, line, column = field.chains(_own_symbols(words, own, evidence), words.rows, size)
            labels = np.zeros_like(matrix)
            labels[line, column] = own[words.rows]
            labels[(matrix == 0) | (matrix == field.FILL)] = 0
            found, counts = np.unique(np.concatenate([matrix, labels], axis=1), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary()), pa.array(counts, pa.int64())], ["chain", "n"])


def expected(symbols: np.ndarray, rows: np.ndarray, texts: int, weights: field.Weights) -> tuple[np.ndarray, np.ndarray]:
    """How likely each word is toxic; and for each text what its score depends on."""
    matrix, line, column = field.chains(symbols, rows, texts)
    likely = field.marginals(matrix, weights)[0][line, column]
    found = np.bincount(rows, likely, texts)
    return likely, np.stack([np.ones(texts), np.log1p(10 * found), np.log1p(np.bincount(rows, minlength=texts))], axis=1)


def _label_signs(batches: Iterator[pa.RecordBatch], evidence: Evidence, weights: field.Weights) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, size, words in _words(batch):
            own = toxic[first : first + size]
            signs = expected(_own_symbols(words, own, evidence), words.rows, size, weights)[1]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *(pa.array(s) for s in signs.T[1:])], ["toxic", "found", "length"])


def _curve(signs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic curve, by Newton's method with a small penalty."""
    w = np.zeros(signs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(signs @ w, -30, 30)))
        bend = (signs * (p * (1 - p))[:, None]).T @ signs + 0.1 * np.eye(len(w))
        w = w + np.linalg.solve(bend, signs.T @ (toxic - p) - 0.1 * w)
    return w


class Model(NamedTuple):
    evidence: Evidence
    weights: field.Weights
    curve: np.ndarray


def learn(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn from the labelled documents for which ``learn_from``, a condition on the id column, holds."""
    labelled = labels.filter(learn_from & F.col("toxic").isin(0, 1)).groupBy(id_col).agg(F.max("toxic").cast("int").alias("toxic"))
    taken = labelled.orderBy(F.xxhash64(id_col), id_col).limit(TRAIN_ROWS)
    # No more than TRAIN_ROWS ids are sent to all tasks.
    train = stored(docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(taken), id_col).select("text", "toxic"), "toxic-labelled")
    plain, toxic = train.agg(*(F.count_if(F.col("toxic") == y) for y in (0, 1))).first()
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("plain") + 0.5) / (plain + 1))
    counted = train.mapInArrow(_count_beginnings, "beginning string, plain long, toxic long").groupBy("beginning").agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic"))
    surest = counted.withColumn("odds", odds - ERRORS * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("plain") + 0.5))).filter(F.col("odds") > LEAST)
    kept = surest.orderBy(F.desc("odds"), "beginning").limit(BEGINNINGS).collect()
    evidence = Evidence({r.beginning: (r.plain, r.toxic) for r in kept}, plain, toxic)

    seen = train.mapInArrow(lambda batches: _label_chains(batches, evidence), "chain binary, n long").groupBy("chain").agg(F.sum("n").alias("n"))
    rows = seen.orderBy(F.desc("n"), F.xxhash64("chain"), "chain").limit(CHAINS).collect()
    # One plain chain and one empty plain text are taken as seen, so that nothing is toxic where nothing is known.
    both = np.frombuffer(bytes(2 * field.LENGTH) + b"".join(bytes(r.chain) for r in rows), np.uint8).reshape(-1, 2 * field.LENGTH)
    weights = field.fit(both[:, : field.LENGTH], both[:, field.LENGTH :].astype(float), np.array([1, *(r.n for r in rows)], float))

    signs = train.mapInArrow(lambda batches: _label_signs(batches, evidence, weights), "toxic int, found double, length double").toPandas()
    known = np.stack([np.ones(len(signs) + 1), np.append(0, signs["found"]), np.append(0, signs["length"])], axis=1)
    return Model(evidence, weights, _curve(known, np.append(0.0, signs["toxic"])))


def _spans(data: np.ndarray, edges: np.ndarray, words: Words, likely: np.ndarray, texts: int) -> pa.Array:
    """Runs of words that are more likely toxic than not, as characters of their text."""
    at = np.flatnonzero(likely >= 0.5)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(words.rows[at]) > 0)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(at))[: len(firsts)] - 1
    row = words.rows[at[firsts]]
    later_bytes = np.flatnonzero((data & 0xC0) == 0x80)
    characters = lambda byte: byte - np.searchsorted(later_bytes, byte)
    base = characters(edges[row])
    start = characters(words.starts[at[firsts]]) - base
    stop = characters(words.starts[at[lasts]] + words.sizes[at[lasts]]) - base
    score = np.maximum.reduceat(likely[at], firsts) if len(at) else np.empty(0)
    spans = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(score, pa.float64())], ["start", "stop", "score"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=texts))]), pa.int32()), spans)


_SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()), T.StructField("score", T.DoubleType())])
_FOUND = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(_SPAN))])


def tag_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``toxic_spans``.

    A span has the characters ``start`` to ``stop`` (exclusive) of a run of
    toxic words and the marginal of its surest word.  Null and empty texts and
    those without words get the score of a text with nothing toxic, and no
    spans.  Repeated rows stay; other columns stay but for those named like the
    added ones; an empty table gives no rows.
    """

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        scores, spans = [np.empty(0)], []
        for first, size in slices(texts):
            data, edges = utf8(texts.slice(first, size))
            words = find_words(data, edges, _KINDS, _LOWER)
            symbols = model.evidence.symbols(words.distinct)[words.codes]
            likely, signs = expected(symbols, words.rows, size, model.weights)
            scores.append(1 / (1 + np.exp(-np.clip(signs @ model.curve, -30, 30))))
            spans.append(_spans(data, edges, words, likely, size))
        every = pa.concat_arrays(spans) if spans else _spans(*utf8(texts), find_words(*utf8(texts), _KINDS, _LOWER), np.empty(0), 0)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), every], ["score", "spans"])

    tagged = docs.withColumn("_found", found(F.col(text_col)))
    return tagged.withColumns({"score": F.col("_found.score"), "toxic_spans": F.col("_found.spans")}).drop("_found")
