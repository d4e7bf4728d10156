"""Energy curves: current versions, the main curve read and round-the-clock prices.

A version is one publication (market, curvestart).  Within an operating day a
later version replaces the whole earlier snapshot, so the *current* versions
are the greatest curvestart per market and operating day.

The round-the-clock (7x24) price of a series is the hour-weighted mean of its
three block prices over the delivery month:

    round((p_5x16 * H_5x16 + p_2x16 * H_2x16 + p_7x8 * H_7x8) / H_7x24, 2)

A missing block contributes nothing while the divisor keeps every hour of the
month, and strips other than the two peak blocks take the off-peak weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstrip.functions.calendar import month_hours
from gridstrip.functions.columns import (
    CURVE_DECIMAL,
    open_end,
    operating_day,
    round_div_cents,
    strip_key,
)
from gridstrip.functions.labels import D8, D9, SERIES_NO_STRIP


def current_versions(rows: DataFrame, keys: Sequence[str] = ("market",)) -> DataFrame:
    """The greatest curvestart per ``keys`` and operating day.

    Partial aggregation happens before the shuffle, so only one row per
    version and map task moves.
    """
    return rows.groupBy(*keys, operating_day("curvestart").alias("operating_day")).agg(
        F.max("curvestart").alias("curvestart")
    )


def only_current(rows: DataFrame, keys: Sequence[str] = ("market",)) -> DataFrame:
    """Rows of ``rows`` that belong to a current version (semi-join)."""
    cur = current_versions(rows, keys).select(*keys, "curvestart")
    return rows.join(cur, on=[*keys, "curvestart"], how="left_semi")


def block_weight(skey: Column, month: Column) -> Column:
    """Hours weighting one block price: 5x16 and 2x16 by their peaks, the rest off-peak."""
    return (
        F.when(skey == "5x16", month_hours(month, "5x16"))
        .when(skey == "2x16", month_hours(month, "2x16"))
        .otherwise(month_hours(month, "7x8"))
    )


def weighted_round_the_clock(
    rows: DataFrame, keys: Sequence[str], value: str = "data"
) -> DataFrame:
    """Hour-weighted 7x24 value per ``keys`` from block rows.

    Per key and trimmed lower-cased strip the smallest non-null value counts,
    so repeated rows count once; stored 7x24 rows are left out and rows without
    a strip are off-peak.  Returns
    ``keys`` plus ``data`` (decimal(20,2)) and ``blocks`` (strips used).
    """
    blocks = (
        rows.where(F.coalesce(strip_key("strip") != "7x24", F.lit(True)))
        # One exchange on the series keys serves both aggregations below:
        # hash partitioning on a subset of the grouping keys satisfies each.
        .repartition(*keys)
        .groupBy(*keys, strip_key("strip").alias("_skey"))
        .agg(F.min(value).alias("_value"))
        .where(F.col("_value").isNotNull())
    )
    weighted = F.col("_value") * block_weight(F.col("_skey"), F.col("month"))
    return blocks.groupBy(*keys).agg(
        round_div_cents(F.sum(weighted), month_hours(F.col("month"), "7x24")).alias("data"),
        F.count(F.lit(1)).cast("int").alias("blocks"),
    )


ATC_KEYS = ["market", "curvestart", "cob", "month", *SERIES_NO_STRIP]


def around_the_clock(energy: DataFrame) -> DataFrame:
    """Derived 7x24 energy price per version, delivery month and series."""
    out = weighted_round_the_clock(energy, ATC_KEYS)
    return out.select(
        "market",
        "curvestart",
        "cob",
        "month",
        *[F.lit("7x24").alias(c) if c == "strip" else F.col(c) for c in D8],
        "sub_cost_component",
        "data",
        "blocks",
    )


def select_curves(
    energy: DataFrame,
    markets: Sequence[str],
    strips: Sequence[str],
    month_from: str,
    month_to: str,
    day_from: str,
    day_to: str,
    mode: str = "both",
    history: bool = False,
) -> DataFrame:
    """The main curve read, ordered for export.

    Market and operating-day filters commute with picking current versions,
    so they are applied first and reach the Parquet scan.  Strip, month and
    COB filters do not (a version is current whatever its strips), so they
    apply after the current versions are known.  ``mode`` is ``cobonly``,
    ``intradayonly`` or anything else for both.  With ``history`` superseded
    versions are kept with the curveend of their successor.
    """
    day = operating_day("curvestart")
    scoped = energy.where(
        F.col("market").isin(list(markets)) & day.between(F.lit(day_from).cast("date"), F.lit(day_to).cast("date"))
    )
    if history:
        versions = scoped.select("market", "curvestart").distinct()
        w = Window.partitionBy("market", operating_day("curvestart")).orderBy("curvestart")
        ends = versions.select(
            "market", "curvestart", F.coalesce(F.lead("curvestart").over(w), open_end()).alias("curveend")
        )
        rows = scoped.join(ends, on=["market", "curvestart"], how="inner")
    else:
        rows = only_current(scoped).withColumn("curveend", open_end())
    wanted = [s.strip().lower() for s in strips]
    rows = rows.where(
        strip_key("strip").isin(wanted)
        & F.col("month").between(F.lit(month_from).cast("date"), F.lit(month_to).cast("date"))
    )
    if mode == "cobonly":
        rows = rows.where(F.col("cob"))
    elif mode == "intradayonly":
        rows = rows.where(~F.col("cob"))
    return rows.select(
        "market",
        "curvestart",
        "curveend",
        operating_day("curvestart").alias("operating_day"),
        "cob",
        "month",
        *D9,
        "data",
    ).orderBy(F.col("curvestart").desc(), F.col("strip").asc(), F.col("month").asc())


def extract_curves(energy: DataFrame, family: str = "energy") -> DataFrame:
    """Stored rows of every current version plus their derived 7x24 rows.

    Stored rows are tagged ``Distributed``, derived ones ``Normalized``.
    Both halves read the same current rows; the derived half aggregates them.
    """
    cur = only_current(energy)
    stored = cur.select(
        F.lit(family).alias("family"),
        F.lit("Distributed").alias("origin"),
        "market",
        "curvestart",
        "cob",
        "month",
        *D9,
        F.col("data").cast(CURVE_DECIMAL).alias("data"),
    )
    derived = around_the_clock(cur).select(
        F.lit(family).alias("family"),
        F.lit("Normalized").alias("origin"),
        "market",
        "curvestart",
        "cob",
        "month",
        *D9,
        F.col("data").cast(CURVE_DECIMAL).alias("data"),
    )
    return stored.unionByName(derived)
