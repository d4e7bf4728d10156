"""Word sequences that occur together far more often than their parts would by chance.

Counting starts from the longest windows only.  Every word of a text heads one
window of ``most_words`` words, padded where its piece of text ends.  A phrase
occurs as often as windows begin with it, so one ROLLUP over the window's
columns sums the counts of all shorter phrases; they are never listed apart.

Most windows hold a rare run of two or three words, and no phrase across such a
run can reach the least count.  So windows are padded from there on, which
changes no count that matters and leaves few different ones.  Runs of two words
are counted first, by a hash of 32 bits, then those of three whose pairs are
frequent.  Frequent runs set a bit in a table of fixed size that every task
gets; where two runs share a bit, windows stay longer than they need to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrip.llm.storage import stored
from gridstrip.llm.text_bytes import Words, find_words, slices, utf8

#: Bits of each table of frequent runs: 8 MB, whatever the size of the corpus.
TABLE_BITS = 1 << 26
#: Windows are padded where a run of so many words is rare, or a shorter one.
LONGEST_RUN = 3
#: Bytes that end a piece of text; phrases do not cross them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
PAD = ""
UNKNOWN = "und"
EXACT = "decimal(38,0)"

_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = 1
_KINDS[list(BREAKS)] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of the texts of each language, slice by slice."""
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            texts = batch.column("text").filter(pc.equal(langs, lang))
            for first, size in slices(texts):
                yield lang, find_words(*utf8(texts.slice(first, size)), _KINDS, _LOWER)


def _word_hashes(lang: str, words: Words) -> np.ndarray:
    """A hash of each word, the same in every task."""
    seed = xxhash.xxh32_intdigest(lang)
    return np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words.distinct], np.uint64)[words.codes]


def _run_hashes(own: np.ndarray, size: int) -> np.ndarray:
    """A hash of 32 bits for the run of ``size`` words that each word heads; runs past the end get any."""
    mixed = own
    for step in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.roll(own, -step)
    return (mixed * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)).astype(np.uint32)


def _frequent_runs(own: np.ndarray, breaks: np.ndarray, tables: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """For 2, 3, ... words, one size for each table, which words head a frequent run; and which may head one of the next size."""
    found, able = [], np.append(~breaks[1:], False)
    for size, table in enumerate(tables, 2):
        slot = _run_hashes(own, size) & np.uint32(TABLE_BITS - 1)
        found.append(able & ((table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1))
        able = found[-1] & np.append(found[-1][1:], False)
    return found, able


def _count_runs(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each run occurs that is one word longer than the last table's."""
    for lang, words in _words(batches):
        if len(words.codes):
            own = _word_hashes(lang, words)
            able = _frequent_runs(own, words.breaks, tables)[1]
            runs, counts = np.unique(_run_hashes(own, len(tables) + 2)[able], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int32)), pa.array(counts, pa.int64())], ["run", "n"])


def _codes(columns: list[np.ndarray]) -> np.ndarray:
    """One number for each row of small numbers; equal rows get equal ones."""
    out = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        _, out = np.unique(out * (int(column.max(initial=0)) + 1) + column, return_inverse=True)
    return out


def _windows(batches: Iterator[pa.RecordBatch], tables: list[np.ndarray], most: int) -> Iterator[pa.RecordBatch]:
    """Padded windows and their counts within a slice of texts."""
    names = [f"w{i}" for i in range(1, most + 1)]
    for lang, words in _words(batches):
        total = len(words.codes)
        if not total:
            continue
        runs, _ = _frequent_runs(_word_hashes(lang, words), words.breaks, tables)
        goes_on = runs[0]
        spelled = pa.array([*words.distinct, b""], pa.binary()).cast(pa.string())
        pad = len(words.distinct)
        single = np.bincount(words.codes[~goes_on], minlength=pad)
        alone = np.flatnonzero(single)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(alone), pa.string()), spelled.take(pa.array(alone)), *[pa.array([PAD] * len(alone), pa.string())] * (most - 1), pa.array(single[alone], pa.int64())],
            ["lang", *names, "n"],
        )
        at = np.flatnonzero(goes_on)
        if not len(at):
            continue
        columns, alive = [words.codes[at].astype(np.int64)], np.ones(len(at), bool)
        for step in range(1, most):
            # The longest run that ends with the next word must be frequent.
            size = min(step, len(runs))
            alive &= runs[size - 1][np.minimum(at + step - size, total - 1)]
            columns.append(np.where(alive, words.codes[np.minimum(at + step, total - 1)], pad))
        _, example, counts = np.unique(_codes(columns), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(example), pa.string()), *(spelled.take(pa.array(c[example])) for c in columns), pa.array(counts, pa.int64())],
            ["lang", *names, "n"],
        )


def frequent_runs(texts: DataFrame, least: int, tables: list[np.ndarray]) -> np.ndarray:
    """The table, TABLE_BITS bits as bytes, of runs that occur ``least`` times and are one word longer than the last table's."""
    counted = texts.mapInArrow(lambda batches: _count_runs(batches, tables), "run int, n long")
    often = counted.groupBy("run").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    # Bitmap positions count from 1.
    slot = F.col("run").cast("long").bitwiseAND(F.lit(TABLE_BITS - 1)) + 1
    parts = often.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    # At most TABLE_BITS bits come to the driver.
    for part, bits in parts.collect():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def phrase_counts(docs: DataFrame, least: int, most_words: int = 5, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each phrase of up to ``most_words`` words occurs: lang, phrase (array of words) and n.

    Holds all phrases with at least ``least`` occurrences.  One row per
    language has no word and counts all words.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    tables: list[np.ndarray] = []
    while len(tables) < min(LONGEST_RUN, most_words) - 1:
        tables.append(frequent_runs(texts, least, list(tables)))
    words = [f"w{i}" for i in range(1, most_words + 1)]
    schema = ", ".join(["lang string", *(f"{w} string" for w in words), "n long"])
    windows = texts.mapInArrow(lambda batches: _windows(batches, tables, most_words), schema)
    longest = windows.groupBy("lang", *words).agg(F.sum("n").alias("n"))
    summed = longest.rollup("lang", *words).agg(F.sum("n").alias("n")).filter("lang is not null")
    # A sum over windows that are padded within the phrase is none of a phrase.
    phrase = F.filter(F.array(*words), lambda w: w.isNotNull())
    counted = summed.select("lang", phrase.alias("phrase"), "n")
    return counted.filter(~F.array_contains("phrase", PAD) & ((F.col("n") >= least) | (F.size("phrase") == 0)))


def collocations(
    docs: DataFrame, least: int = 100, most_words: int = 5, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language by how much their words attract each other.

    Texts are lower-cased (A to Z) and parted at punctuation and line ends;
    blanks part words.  A phrase of two words or more that occurs ``least``
    times is cut in two at its weakest place: the score is 1000 times how often
    it occurs over how often it would if both parts were independent, rounded
    down.  A phrase is left out when a longer one holds it and occurs as often.

    Columns: lang, rank (from 1), phrase, a (its count), l and r (those of its
    parts), n (words of the language), score.  Ties go to the more frequent,
    then to the smaller phrase.  A null lang is ``und``; null and empty texts
    have no words, repeated rows count again, other columns are ignored, and
    without a phrase that occurs ``least`` times there are no rows.
    """
    counts = stored(phrase_counts(docs, least, most_words, text_col, lang_col), "phrase-counts")
    size = F.size("phrase")
    totals = counts.filter(size == 0).select("lang", F.col("n").cast(EXACT).alias("total"))
    found = counts.filter(size > 1).select("lang", "phrase", F.col("n").alias("a"))

    # What holds a phrase holds it with one word more too, at least as often.
    inner = F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1))
    longer = found.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = found.join(longer, ["lang", "phrase"], "left").filter("within is null or within < a").drop("within")

    part = lambda name: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(name[0]))
    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left_part": F.slice("phrase", 1, F.col("k")), "right_part": F.slice("phrase", F.col("k") + 1, size - F.col("k"))})
    scored = cuts.join(part("left_part"), ["lang", "left_part"]).join(part("right_part"), ["lang", "right_part"]).join(totals, "lang")
    score = F.expr(f"(cast(1000 as {EXACT}) * a * total) div (cast(l as {EXACT}) * r)")
    weakest = scored.withColumn("score", score).groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rows = weakest.select(
        "lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", F.col("total").cast("long").alias("n"), "cut.score"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
