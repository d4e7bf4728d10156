"""Mix sources to target weights by Poisson replication.

A document of a source with repetition rate r appears k times, where k is a
Poisson number with mean r, found by inverting the distribution at a uniform
number hashed from the seed and the document.  A large mean is parted into
equal ones whose draws are added up, which gives a Poisson number again.  No
draw depends on another document, so the result is the same for any
partitioning and after retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstrip.llm.storage import stored

#: The largest mean of a single draw.
LARGEST_MEAN = 16.0
#: P(k > 80) is below 2^-53 for means up to LARGEST_MEAN.
TERMS = 80


def uniform(seed: Column, *columns: str) -> Column:
    """A number in [0, 1) from 52 hashed bits."""
    return F.shiftrightunsigned(F.xxhash64(seed, *columns), 12) / F.lit(float(1 << 52))


def poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, ... TERMS - 1 as an array."""
    log_p = lambda k: F.exp(-mean + F.when(k > 0, k * F.log(mean)).otherwise(0.0) - F.element_at(F.lit([math.lgamma(i + 1) for i in range(TERMS)]), k + 1))
    grown = F.aggregate(
        F.sequence(F.lit(0), F.lit(TERMS - 1)),
        F.struct(F.lit(0.0).alias("p"), F.array().cast("array<double>").alias("steps")),
        lambda a, k: F.struct((a["p"] + log_p(k)).alias("p"), F.concat(a["steps"], F.array(a["p"] + log_p(k))).alias("steps")),
        lambda a: a["steps"],
    )
    return F.when(mean > 0, grown).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None, smoothing: float, source_col: str, size: Column) -> DataFrame:
    """Per source (``_source``): how many draws its documents get, and the cumulative probabilities of each draw.

    The means of the draws add up to the number of times that a document of the
    source appears on average.
    """
    sizes = docs.groupBy(F.col(source_col).alias("_source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "_name string, weight double")
        wanted = sizes.join(given, F.col("_source").cast("string").eqNullSafe(F.col("_name")), "left").fillna(0.0, ["weight"])
    wanted = stored(wanted, "source-weights")
    all_size, all_weight = wanted.agg(F.sum("size"), F.sum("weight")).first()
    scale = all_size / all_weight if all_weight else 0.0
    rates = wanted.select("_source", (F.col("weight") * scale / F.col("size")).alias("rate"))
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    return rates.select("_source", draws.alias("_draws"), poisson_steps(F.col("rate") / draws).alias("_steps"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares of characters.

    ``weights`` maps a source (None: documents without one) to its weight;
    sources that it lacks get none.  Without ``weights``, a source weighs its
    size to the power ``smoothing``, which lifts small sources.  The total size
    stays the same on average.  All columns are kept, ``copy`` (1, 2, ...) is
    added in place of any such column, and rows come out in a seeded global
    random order.  Null and empty texts have size one, so sources that hold
    nothing else still get a finite rate.  Repeated rows share one draw.  An
    empty table gives no rows.
    """
    size = F.greatest(F.coalesce(F.length(text_col), F.lit(0)), F.lit(1))
    rates = stored(source_rates(docs, weights, smoothing, source_col, size), "source-rates")
    draw = lambda i: F.size(F.filter("_steps", lambda p: p <= uniform(F.lit(seed) + i, id_col)))
    drawn = F.aggregate(F.sequence(F.lit(0), F.col("_draws") - 1), F.lit(0), lambda n, i: n + draw(i))
    kept = [c for c in docs.columns if c != "copy"]
    repeated = (
        docs.select(*kept)
        .join(rates, F.col(source_col).eqNullSafe(F.col("_source")))
        .withColumn("_n", drawn)
        .filter("_n > 0")
        .select(*kept, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("copy"))
        .withColumn("_order", F.xxhash64(F.lit(seed + 1), id_col, "copy"))
    )
    # A hash decides the partition and the place in it: a shuffle of the whole
    # table without the sampling pass of a global sort.
    return repeated.repartition("_order").sortWithinPartitions("_order").drop("_order")
