"""Quality filter: text statistics, a fixed base rule and a learned decision list.

The list is learned by sequential covering.  A rule starts empty and grows by
the threshold condition that best separates poor texts from good ones; then it
is cut back to the prefix that does best on held-back rows, and the texts it
covers leave the table before the next rule grows.  Every step only needs
counts per statistic and interval, which one grouped query over all labelled
rows returns, so the labelled table may have any size.  The result is a chain
of ``CASE WHEN`` conditions that anyone can read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstrip.llm.storage import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
INTERVALS = 32
LEAST_PRECISION = 0.9


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per document: words, their code points, symbols, repeated lines and words in repeated windows.

    Words are runs without white space.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line; ``n_repeat_words`` counts words inside
    five-word windows that the text has twice or more.  Null texts have no
    words.  One row per input row; only the two named columns are read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(
        F.col(id_col),
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    hashed = base.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), (F.col("n_words") - WINDOW).cast("int"))).otherwise(F.array().cast("array<int>"))
    windows = hashed.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW))))).drop("hashes")
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("ordered", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    same = lambda x, i: F.get("ordered", i)["h"].eqNullSafe(x["h"])
    found = F.sort_array(F.transform(F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    covered = F.aggregate(
        found,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a["n"],
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("ordered")


def base_failed() -> Column:
    """Under ten words, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def features() -> dict[str, Column]:
    """The measures that learned conditions compare with thresholds."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or else at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self, measures: dict[str, Column]) -> Column:
        return measures[self.feature] > self.threshold if self.above else measures[self.feature] <= self.threshold


def all_of(rule: list[Condition], measures: dict[str, Column]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column(measures)
    return out


def gain(poor: int, good: int, all_poor: int, all_good: int) -> float:
    """Information gain of a narrower rule, weighted by the poor texts it still covers."""
    if not poor:
        return 0.0
    return poor * (math.log2(poor / (poor + good)) - math.log2(all_poor / (all_poor + all_good)))


def grow(rows: DataFrame, cuts: dict[str, list[float]], names: list[str], longest: int) -> list[Condition]:
    """Add the best condition until no good text is covered or nothing gains."""
    rule: list[Condition] = []
    own = {n: F.col(n) for n in names}
    while len(rule) < longest:
        interval = lambda n: F.size(F.filter(F.lit(cuts[n]), lambda c: c < own[n])) if cuts[n] else F.lit(0)
        long = rows.filter(all_of(rule, own)).select("poor", F.posexplode(F.array(*(interval(n) for n in names))))
        counts = {(r["pos"], r["col"]): (r["p"], r["g"]) for r in long.groupBy("pos", "col").agg(F.sum("poor").alias("p"), F.sum(1 - F.col("poor")).alias("g")).collect()}
        all_poor = sum(p for (k, _), (p, _g) in counts.items() if k == 0)
        all_good = sum(g for (k, _), (_p, g) in counts.items() if k == 0)
        if not all_poor or not all_good:
            break
        best, chosen = 1e-9, None
        for k, n in enumerate(names):
            poor = good = 0
            for i, cut in enumerate(cuts[n]):
                p, g = counts.get((k, i), (0, 0))
                poor, good = poor + p, good + g
                for above, x, y in ((False, poor, good), (True, all_poor - poor, all_good - good)):
                    if (worth := gain(x, y, all_poor, all_good)) > best:
                        best, chosen = worth, Condition(n, above, cut)
        if chosen is None:
            break
        rule.append(chosen)
    return rule


def prune(rows: DataFrame, rule: list[Condition], names: list[str]) -> tuple[list[Condition], float]:
    """The prefix of ``rule`` with the best (poor - good) / covered on held-back rows, and its precision there."""
    own = {n: F.col(n) for n in names}
    sums = [F.sum(F.when(all_of(rule[:k], own), y).otherwise(0)) for k in range(1, len(rule) + 1) for y in (F.col("poor"), 1 - F.col("poor"))]
    row = [x or 0 for x in rows.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()]
    best = max(range(len(rule)), key=lambda k: ((row[2 * k] - row[2 * k + 1]) / max(1, row[2 * k] + row[2 * k + 1]), row[2 * k]))
    return rule[: best + 1], row[2 * best] / max(1, row[2 * best] + row[2 * best + 1])


def learn_rules(labelled: DataFrame, id_col: str = "doc_id", most_rules: int = 8, longest: int = 4) -> list[list[Condition]]:
    """Learn an ordered list of rejecting rules from statistics with a ``quality`` column (0 poor, 1 good).

    A third of the rows, chosen by a hash of the id, is held back for pruning.
    A rule that is less than 90 % precise there ends the search.  Rows without
    a label are left out; without poor or without good rows the list is empty.
    """
    names = list(features())
    rows = stored(
        labelled.filter("quality is not null")
        .select(*(c.alias(n) for n, c in features().items()), (F.col("quality") == 0).cast("int").alias("poor"), (F.pmod(F.xxhash64(F.col(id_col)), F.lit(3)) == 0).alias("held")),
        "labelled-statistics",
    )
    shares = [i / INTERVALS for i in range(1, INTERVALS)]
    # Cut points of the poor texts too: they are few, so the overall ones may miss them.
    levels = rows.groupBy("poor").agg(*(F.percentile_approx(n, shares, 1000).alias(n) for n in names)).collect()
    cuts = {n: sorted({float(x) for r in levels for x in r[n] or ()}) for n in names}
    rules: list[list[Condition]] = []
    own = {n: F.col(n) for n in names}
    while len(rules) < most_rules:
        rule = grow(rows.filter("not held"), cuts, names, longest)
        if not rule:
            break
        rule, precision = prune(rows.filter("held"), rule, names)
        if precision < LEAST_PRECISION:
            break
        rules.append(rule)
        rows = rows.filter(~all_of(rule, own))
    return rules


def decision(rules: list[list[Condition]]) -> Column:
    """The list as one ordered conditional expression: false for rejected texts."""
    measures = features()
    out = None
    for rule in rules:
        out = F.when(all_of(rule, measures), False) if out is None else out.when(all_of(rule, measures), False)
    return F.lit(True) if out is None else out.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict per document; ``labels`` has ``id_col`` and ``quality``.

    ``base_failed`` marks texts under ten words or with over a fifth of
    repeated words; ``kept`` is false for them and otherwise the verdict of the
    rules learned from labelled texts that pass the base rule.  Null and empty
    texts fail the base rule.  An empty table gives no rows.
    """
    stats = stored(text_statistics(docs, id_col, text_col).withColumn("base_failed", base_failed()), "text-statistics")
    rules = learn_rules(stats.filter("not base_failed").join(labels.select(id_col, "quality"), id_col), id_col)
    return stats.withColumn("kept", ~F.col("base_failed") & decision(rules))
