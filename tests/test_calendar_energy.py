"""Calendar hour counts and the round-the-clock energy price."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gridstrip.functions import calendar as cal
from gridstrip.operators.energy import around_the_clock, extract_curves, select_curves

ENERGY = (
    "market string, curvestart timestamp_ntz, cob boolean, month date, control_area string, state string, "
    "load_zone string, capacity_zone string, utility string, strip string, cost_group string, "
    "cost_component string, sub_cost_component string, data decimal(20,10)"
)

V1 = dt.datetime(2024, 1, 5, 9, 0)


def row(strip, data, month=dt.date(2024, 2, 1), market="ERCOT", zone="NORTH", version=V1, cob=False):
    return (market, version, cob, month, market, "TX", zone, zone, "ALL", strip, "Energy", "Energy", zone,
            None if data is None else Decimal(str(data)))


def atc(spark, rows):
    out = around_the_clock(spark.createDataFrame(rows, ENERGY)).orderBy("market", "month", "load_zone")
    return [(r["load_zone"], r["month"], r["data"], r["blocks"]) for r in out.collect()]


def test_month_hours_match_generated_calendar(spark):
    table = cal.block_hours(cal.hourly_calendar(spark, ["ERCOT", "PJM"], "2023-01-01", "2025-12-31"))
    check = table.select(
        "market", "month", "h_5x16", "h_2x16", "h_7x8", "h_7x24", "h_wd", "h_we",
        cal.month_hours(F.col("month"), "5x16").alias("e5"),
        cal.month_hours(F.col("month"), "2x16").alias("e2"),
        cal.month_hours(F.col("month"), "7x8").alias("e7"),
        cal.month_hours(F.col("month"), "7x24").alias("ea"),
        cal.month_hours(F.col("month"), "wd").alias("ewd"),
        cal.month_hours(F.col("month"), "we").alias("ewe"),
    ).collect()
    assert len(check) == 72
    for r in check:
        assert (r.h_5x16, r.h_2x16, r.h_7x8, r.h_7x24, r.h_wd, r.h_we) == (r.e5, r.e2, r.e7, r.ea, r.ewd, r.ewe)
        assert r.h_5x16 + r.h_2x16 + r.h_7x8 == r.h_7x24


def test_leap_february_and_clock_change_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 1),), (dt.date(2024, 3, 1),), (dt.date(2024, 11, 1),)], "m date")
    got = df.select(*[cal.month_hours(F.col("m"), k).alias(k) for k in ("7x24", "5x16", "2x16", "7x8")]).collect()
    assert [tuple(r) for r in got] == [(696, 336, 128, 232), (744, 336, 160, 248), (720, 336, 144, 240)]


def test_peak_hours_differ_between_ercot_and_others(spark):
    monday = dt.date(2024, 3, 4)
    df = spark.createDataFrame(
        [("ERCOT", monday, 7), ("PJM", monday, 7), ("ERCOT", monday, 23), ("PJM", monday, 23)], "m string, d date, he int"
    )
    got = [r[0] for r in df.select(cal.hour_block("m", "d", "he")).collect()]
    assert got == ["5x16", "7x8", "7x8", "5x16"]


def test_round_the_clock_example_and_missing_block(spark):
    rows = [row("7x8", 20), row("2x16", 30), row("5x16", "$40"[1:]), row("5x16", 40, zone="SOUTH")]
    got = atc(spark, rows)
    assert got == [
        ("NORTH", dt.date(2024, 2, 1), Decimal("31.49"), 3),
        ("SOUTH", dt.date(2024, 2, 1), Decimal("19.31"), 1),
    ]


def test_round_the_clock_published_values(spark):
    rows = [
        row("5x16", 95.54), row("2x16", 82.66), row("7x8", 69.74),
        row("5x16", 52.63, month=dt.date(2024, 3, 1)), row("2x16", 45.18, month=dt.date(2024, 3, 1)),
        row("7x8", 24.18, month=dt.date(2024, 3, 1)),
        row("5x16", 52.33, month=dt.date(2024, 5, 1)), row("2x16", 46.61, month=dt.date(2024, 5, 1)),
        row("7x8", 21.35, month=dt.date(2024, 5, 1)),
    ]
    assert [g[2] for g in atc(spark, rows)] == [Decimal("84.57"), Decimal("41.54"), Decimal("41.02")]


def test_strip_case_repeats_nulls_and_stored_round_the_clock(spark):
    rows = [
        row(" 5X16", 40), row("5x16", 40), row("5x16", 41),  # repeats: the smallest counts
        row("2x16", None),  # a strip with only nulls is missing
        row("7X24 ", 99),  # stored 7x24 rows are left out
        row("7x8", 20),
    ]
    assert atc(spark, rows) == [("NORTH", dt.date(2024, 2, 1), Decimal("25.98"), 2)]


def test_rows_without_a_strip_are_off_peak(spark):
    # 30 x 232 off-peak hours of 696.
    assert atc(spark, [row(None, 30)]) == [("NORTH", dt.date(2024, 2, 1), Decimal("10.00"), 1)]


def test_half_cent_rounds_up(spark):
    # 0.045 x 232 / 696 = 0.015 exactly, which rounds half up to 0.02.
    assert atc(spark, [row("7x8", "0.045")])[0][2] == Decimal("0.02")
    assert atc(spark, [row("7x8", "-0.045")])[0][2] == Decimal("-0.02")


def test_current_versions_and_cob_mode(spark):
    v_early = dt.datetime(2026, 6, 1, 9, 0)
    v_cob = dt.datetime(2026, 6, 1, 17, 0)
    v_next = dt.datetime(2026, 6, 2, 9, 0)
    m = dt.date(2026, 8, 1)
    rows = [
        row("5x16", 10, month=m, version=v_early),
        row("5x16", 11, month=m, version=v_cob, cob=True),
        row("5x16", 11, month=m, version=v_cob, cob=True),
        row("5x16", 12, month=m, version=v_next),
    ]
    df = spark.createDataFrame(rows, ENERGY)
    out = select_curves(df, ["ERCOT"], ["5X16"], "2026-08-01", "2026-08-01", "2026-06-01", "2026-06-30", "cobonly")
    got = [(r.curvestart, r.data) for r in out.collect()]
    assert got == [(v_cob, Decimal("11")), (v_cob, Decimal("11"))]
    both = extract_curves(df).where(F.col("origin") == "Distributed").select("curvestart").distinct().collect()
    assert sorted(r[0] for r in both) == [v_cob, v_next]
