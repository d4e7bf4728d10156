"""The series catalog: distinct series, label drill-down values, name restoration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstrip.functions.columns import strip_key
from gridstrip.functions.labels import D8, D9

CATALOG_COLUMNS = ["family", "market", *D9]


def series_catalog(
    energy: DataFrame, charges: DataFrame, tariffs: DataFrame, offers: DataFrame, series_keys: DataFrame
) -> DataFrame:
    """Every distinct series across families and markets.

    Energy, charges and offers are listed at nine labels (level 9); tariffs
    and the hourly/line-loss catalog at eight (level 8, sub-component null).
    Each part is made distinct before the union, so partial aggregation
    shrinks it inside each scan task.
    """
    nulls = F.lit(None).cast("string").alias("sub_cost_component")
    parts = [
        energy.select(F.lit("energy").alias("family"), "market", *D9, F.lit(9).alias("level")),
        charges.select("family", "market", *D9, F.lit(9).alias("level")),
        offers.select(F.lit("matrix").alias("family"), "market", *D9, F.lit(9).alias("level")),
        tariffs.select(F.lit("ptc").alias("family"), "market", *D8, nulls, F.lit(8).alias("level")),
        series_keys.select(
            "family",
            F.when(F.col("family") == "lineloss", F.lit("all")).otherwise(F.col("control_area")).alias("market"),
            *D8,
            nulls,
            F.lit(8).alias("level"),
        ),
    ]
    out = None
    for p in parts:
        p = p.distinct()
        out = p if out is None else out.unionByName(p)
    return out.distinct()


def dimension_values(energy: DataFrame) -> DataFrame:
    """Distinct values at each of the nine label levels under each path above them.

    The energy rows are first reduced to distinct series (with a 5x16 flag),
    then each series contributes one row per level.
    """
    series = energy.groupBy("market", *D9).agg(F.bool_or(strip_key("strip") == "5x16").alias("_is5x16"))
    path = F.array(*[F.col(c) for c in D9])
    levels = series.select(
        "market",
        path.alias("_path"),
        F.coalesce(F.col("_is5x16"), F.lit(False)).alias("_is5x16"),
        F.explode(F.sequence(F.lit(1), F.lit(len(D9)))).alias("level"),
    )
    rows = levels.select(
        "market",
        F.col("level").cast("int").alias("level"),
        F.slice("_path", 1, F.col("level") - 1).alias("parents"),
        F.get("_path", F.col("level") - 1).alias("value"),
        "_is5x16",
    )
    return rows.groupBy("market", "level", "parents", "value").agg(F.bool_or("_is5x16").alias("has_5x16"))


def attach_series(hourly: DataFrame, factors: DataFrame, series_keys: DataFrame) -> DataFrame:
    """Hourly and factor facts with the catalog's labels restored.

    An inner equi-join on ``series_id``: the catalog side is a dimension of a
    few rows per zone, which adaptive execution broadcasts; facts whose series
    is not catalogued drop out.
    """
    facts = hourly.select(
        "family",
        "market",
        "curvestart",
        "series_id",
        "delivery_date",
        F.lit(None).cast("int").alias("month_of_year"),
        "he",
        "data",
    ).unionByName(
        factors.select(
            "family",
            "market",
            "curvestart",
            "series_id",
            F.lit(None).cast("date").alias("delivery_date"),
            "month_of_year",
            "he",
            "data",
        )
    )
    keys = series_keys.select(
        "series_id", F.col("family").alias("series_family"), *D8, "customer_type"
    )
    j = facts.join(keys, on="series_id", how="inner")
    return j.select(
        "family",
        "series_family",
        "market",
        "curvestart",
        "series_id",
        "delivery_date",
        "month_of_year",
        "he",
        "data",
        *D8,
        "customer_type",
    )
