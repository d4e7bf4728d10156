"""Wide sheets keep every series and key apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridstrip import jobs
from gridstrip.sources.tables import Store


def test_uplift_percents_keep_their_months(spark, sf001):
    facts = Store(spark, sf001).factor_curves.where(F.col("family") == "vlr")
    keys = facts.select("market", "curvestart", "month_of_year", "he").distinct().count()
    assert jobs.pivot_curves_job(spark, sf001).where(F.col("family") == "vlr").count() == keys


def test_energy_rows_keep_their_close_of_business_flag(spark, sf0001):
    curves = Store(spark, sf0001).energy_curves
    keys = curves.select("market", "curvestart", "cob", "month").distinct().count()
    assert jobs.pivot_curves_job(spark, sf0001).where(F.col("family") == "energy").count() == keys


def test_sheets_hold_every_family_and_fill_offers(spark, sf0001):
    store = Store(spark, sf0001)
    lines = jobs.export_sheets_job(spark, sf0001).collect()
    sheets = {}
    for r in sorted(lines, key=lambda r: (r.family, r.market, r.line_no)):
        sheets.setdefault((r.family, r.market), []).append(r.text)
    assert len(lines) == len({(r.family, r.market, r.line_no) for r in lines})
    families = {f for f, _ in sheets}
    assert {"energy", "matrix", "ptc"} <= families
    assert {r.family for r in store.hourly_curves.select("family").distinct().collect()} <= families
    assert all(text[0].split(",")[1 if f != "energy" else 2] in ("Control Area", "Lookup ID1") for (f, _), text in sheets.items() if f in ("energy", "ptc", "matrix"))


def test_records_keep_the_columns_of_their_family(spark, sf0001):
    store, records = Store(spark, sf0001), jobs.export_records_job(spark, sf0001)
    offers = records.where(F.col("`Curve Type`") == "matrix")
    assert offers.count() and offers.where("`Term (Months)` is null").count() <= store.matrix_offers.where("term is null").count()
    assert records.where("`Curve Type` = 'energy' and COB is null").isEmpty()
