"""One contract day priced by hand, and the same contract on newer curves."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridstrip.operators import versions
from tests_data import ENERGY

D8 = ["control_area", "state", "load_zone", "capacity_zone", "utility", "strip", "cost_group", "cost_component"]
CHARGES = ENERGY.replace("cob boolean", "family string")
KEYS = "series_id bigint, family string, " + ", ".join(f"{c} string" for c in D8) + ", customer_type string"
HOURLY = "family string, market string, curvestart timestamp_ntz, series_id bigint, delivery_date date, he int, data decimal(20,10)"
FACTORS = "family string, market string, curvestart timestamp_ntz, series_id bigint, month_of_year int, he int, data decimal(20,10)"
OLD, NEW = dt.datetime(2026, 6, 15, 9), dt.datetime(2026, 6, 30, 9)
MONDAY, MONTH = dt.date(2026, 8, 3), dt.date(2026, 8, 1)


def test_version_in_force_on_each_day(spark):
    days = [dt.date(2026, 6, d) for d in (1, 2, 3, 5, 5, 9)]
    listed = [("PJM", dt.datetime(2026, 6, d, h)) for d, h in ((2, 9), (2, 17), (5, 8), (7, 8))] + [("MISO", OLD)]
    asked = spark.createDataFrame([(m, d) for d in days for m in ("PJM", "NYISO")], "market string, day date")
    found = versions.latest_by_day(spark.createDataFrame(listed, "market string, curvestart timestamp_ntz"), asked, ["market"])
    expected = {(m, d): max((v for n, v in listed if n == m and v.date() <= d), default=None) for d in days for m in ("PJM", "NYISO")}
    got = found.select("market", "day", F.col("version")).collect()
    assert {(r.market, r.day): r.version for r in got} == expected and len(got) == len(expected)
