"""Composite views: the full download, the pricing desk batch and the dashboards.

Each view chains operators into one plan and returns one DataFrame; sections
of a dashboard are unioned with a ``section`` column so that one result set
feeds the page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrip.functions.columns import CURVE_DECIMAL, operating_day
from gridstrip.functions.labels import D8, D9
from gridstrip.operators import alerts, charts, headroom, pricing
from gridstrip.operators import charges as charge_ops
from gridstrip.operators.energy import around_the_clock, only_current
from gridstrip.operators.entitlements import apply_entitlements
from gridstrip.operators.versions import resolve_query_dates
from gridstrip.session import materialize
from gridstrip.sources.exports import export_records


def _in_range(rows: DataFrame, dates: DataFrame, family: str, use_months: bool = True) -> DataFrame:
    """Rows whose operating day and (optionally) delivery month fall in the resolved ranges."""
    d = dates.where(F.col("family") == family).select("market", "first_day", "operating_day", "start_month", "end_month")
    j = rows.withColumn("_day", operating_day("curvestart")).join(d, "market")
    cond = F.col("_day").between(F.col("first_day"), F.col("operating_day"))
    if use_months:
        cond = cond & F.col("month").between(F.col("start_month"), F.col("end_month"))
    return j.where(cond).drop("_day", "first_day", "operating_day", "start_month", "end_month")


def download_rows(
    energy: DataFrame, charges: DataFrame, tariffs: DataFrame, offers: DataFrame, versions: DataFrame
) -> DataFrame:
    """Every family's current rows in its default date ranges, with derived 7x24 rows.

    Energy and non-energy add their derived round-the-clock rows; tariffs
    and offers are stored rows only (offers ignore the delivery range).
    """
    dates = resolve_query_dates(versions)
    e = _in_range(only_current(energy), dates, "energy")
    e_rows = e.select(F.lit("energy").alias("family"), F.lit("Distributed").alias("origin"), "market", "curvestart", "month", *D9, "data")
    e_atc = around_the_clock(e).select(
        F.lit("energy").alias("family"), F.lit("Normalized").alias("origin"), "market", "curvestart", "month", *D9,
        F.col("data").cast(CURVE_DECIMAL).alias("data"),
    )
    ne = _in_range(only_current(charge_ops.nonenergy_rows(charges)), dates, "nonenergy")
    ne_rows = charge_ops.convert_units(ne).select(
        F.lit("nonenergy").alias("family"), F.lit("Distributed").alias("origin"), "market", "curvestart", "month", *D9,
        F.col("data").cast(CURVE_DECIMAL).alias("data"),
    )
    ne_atc = charge_ops.normalize_nonenergy(ne).select(
        F.lit("nonenergy").alias("family"), F.lit("Normalized").alias("origin"), "market", "curvestart", "month", *D9,
        F.col("data").cast(CURVE_DECIMAL).alias("data"),
    )
    rec = _in_range(only_current(charges.where(F.col("family") == "rec")), dates, "rec").select(
        "family", F.lit("Distributed").alias("origin"), "market", "curvestart", "month", *D9, "data"
    )
    ptc = _in_range(only_current(tariffs), dates.where(F.col("family") == "ptc"), "ptc").select(
        F.lit("ptc").alias("family"), F.lit("Distributed").alias("origin"), "market", "curvestart", "month", *D8,
        F.lit(None).cast("string").alias("sub_cost_component"), "data",
    )
    mx = _in_range(only_current(offers), dates, "matrix", use_months=False).select(
        F.lit("matrix").alias("family"), F.lit("Distributed").alias("origin"), "market", "curvestart",
        F.lit(None).cast("date").alias("month"), *D9, "data",
    )
    out = e_rows
    for p in (e_atc, ne_rows, ne_atc, rec, ptc, mx):
        out = out.unionByName(p)
    return out


def download_curves(
    energy: DataFrame,
    charges: DataFrame,
    tariffs: DataFrame,
    offers: DataFrame,
    versions: DataFrame,
    accounts: DataFrame,
    grants: DataFrame,
    as_of: dt.date | str,
) -> DataFrame:
    """The full default download per user, as export records.

    Resolve dates, read every family and market, add derived 7x24 rows,
    keep what each user's grants allow, relabel non-energy units, and name
    columns for export.
    """
    visible = apply_entitlements(download_rows(energy, charges, tariffs, offers, versions), accounts, grants, as_of)
    ne = visible.where(F.col("family") == "nonenergy")
    relabelled = charge_ops.relabel_labels(ne).unionByName(visible.where(F.col("family") != "nonenergy"))
    return export_records(relabelled.withColumnRenamed("user_name", "user"))


def price_request_batch(
    raw: DataFrame,
    energy: DataFrame,
    charges: DataFrame,
    hourly: DataFrame,
    factors: DataFrame,
    series_keys: DataFrame,
) -> DataFrame:
    """The pricing desk job: one summary row per uploaded request row.

    Valid rows carry their contract price; rejected rows carry their reason.
    """
    prepared = pricing.prepare_requests(raw)
    req = pricing.valid_requests(prepared)
    hourly_prices = pricing.price_contracts_hourly(req, energy, charges, hourly, factors, series_keys)
    summary = pricing.contract_price(hourly_prices, req).drop("lookup_id4")
    return prepared.select(*pricing.REQUEST_KEYS, "market", "lookup_id4", "valid", "reason").join(
        summary, pricing.REQUEST_KEYS, "left"
    )


def headroom_heatmap(offers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """State means, spread points and top offers of the newest offer versions, as one result set."""
    latest = materialize(headroom.latest_headroom(headroom.compute_headroom(offers, tariffs)))
    by_state = headroom.headroom_by_state(latest)
    spread = headroom.state_spread(by_state)
    top = headroom.top_headroom(latest)
    return (
        by_state.withColumn("section", F.lit("state_means"))
        .unionByName(spread.withColumn("section", F.lit("spread")), allowMissingColumns=True)
        .unionByName(top.withColumn("section", F.lit("top_offers")), allowMissingColumns=True)
    )


def curve_comparison_view(energy: DataFrame) -> DataFrame:
    """Chart curves, their shared months, differences and the strip summary, as one result set."""
    curves = charts.comparison_curves(energy)
    series = curves.where(F.col("lag") == 0).drop("lag")
    return (
        series.withColumn("section", F.lit("curve"))
        .unionByName(charts.common_months(curves).withColumn("section", F.lit("common_months")), allowMissingColumns=True)
        .unionByName(charts.compare_curves(curves).withColumn("section", F.lit("differences")), allowMissingColumns=True)
        .unionByName(charts.strip_prices(series).withColumn("section", F.lit("strip_summary")), allowMissingColumns=True)
        .unionByName(charts.period_over_period(curves).withColumn("section", F.lit("period_changes")), allowMissingColumns=True)
    )


def home_dashboard(
    energy: DataFrame,
    offers: DataFrame,
    tariffs: DataFrame,
    accounts: DataFrame,
    grants: DataFrame,
    today: dt.date | str,
) -> DataFrame:
    """Per user: their largest alert's zone charted against its second-latest version,
    today's top movers, and the headroom map."""
    movers = materialize(alerts.top_movers(alerts.price_alerts(alerts.price_moves(energy)), accounts, grants, today))
    first = movers.where(F.col("rank") == 1).select("user_name", "market", F.col("location").alias("alert_location"))
    zones = energy.select("market", "load_zone", "control_area", "strip").distinct().select(
        "market", "load_zone", alerts.location_label().alias("alert_location")
    )
    user_zone = first.join(zones, ["market", "alert_location"])
    versions = energy.select("market", "curvestart").distinct()
    w = Window.partitionBy("market").orderBy(F.col("curvestart").desc())
    two = versions.withColumn("version_rank", F.row_number().over(w)).where(F.col("version_rank") <= 2)
    rows = energy.join(two, ["market", "curvestart"])
    atc = around_the_clock(rows).join(two, ["market", "curvestart"])
    chart = user_zone.join(atc, ["market", "load_zone"]).select(
        "user_name", "market", "load_zone", "curvestart", "version_rank", "month", "sub_cost_component",
        F.col("data").cast("double").alias("price"),
    )
    heat = headroom_heatmap(offers, tariffs)
    return (
        chart.withColumn("section", F.lit("chart"))
        .unionByName(movers.withColumn("section", F.lit("top_movers")), allowMissingColumns=True)
        .unionByName(heat.withColumnRenamed("section", "part").withColumn("section", F.lit("headroom_map")), allowMissingColumns=True)
    )
