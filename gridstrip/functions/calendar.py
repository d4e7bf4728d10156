"""Delivery calendar: hour blocks, peak hours, seasons and month hour counts.

The calendar has no holidays and no clock changes: every day has 24 hours
ending 1..24.  Peak hours are HE 7-22 in ERCOT and HE 8-23 elsewhere; weekdays
are Monday to Friday.  Blocks are ``5x16`` (weekday peak), ``2x16`` (weekend
peak) and ``7x8`` (every off-peak hour).

Month hour counts are needed on every curve row, so they are computed as
column expressions (days and weekdays of the month) instead of a join to a
calendar table; ``hourly_calendar`` and ``block_hours`` build the same numbers
as tables for download and for checking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Hour-ending range of the peak block per market; markets not listed use the default.
PEAK_HOURS = {"ERCOT": (7, 22)}
DEFAULT_PEAK_HOURS = (8, 23)

# Seasons by calendar month.
SEASONS = {
    "winter": [11, 12, 1, 2],
    "spring": [3, 4, 5, 6],
    "summer": [7, 8],
    "fall": [9, 10],
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_in_month(month: Column | str) -> Column:
    """Number of days in the month holding ``month``."""
    return F.dayofmonth(F.last_day(_col(month)))


def weekdays_in_month(month: Column | str) -> Column:
    """Number of Monday-to-Friday days in the month holding ``month``.

    Four whole weeks give 20 weekdays; the 0-3 remaining days are tested one
    by one from the weekday of the first of the month.
    """
    first = F.trunc(_col(month), "month")
    w0 = F.weekday(first)
    extra = days_in_month(first) - 28
    total = F.lit(20)
    for i in range(3):
        total = total + F.when((extra > i) & (((w0 + i) % 7) < 5), 1).otherwise(0)
    return total


def month_hours(month: Column | str, kind: str) -> Column:
    """Hours of one kind in the month of ``month``.

    ``kind`` is one of ``7x24`` (all), ``5x16`` (weekday peak), ``2x16``
    (weekend peak), ``7x8`` (off-peak), ``wd`` (weekday), ``we`` (weekend),
    ``onpeak`` (both peaks) or ``offpeak``.  Peak blocks have 16 hours in every
    market, so the counts do not depend on the market.
    """
    days = days_in_month(month)
    wdays = weekdays_in_month(month)
    counts = {
        "7x24": days * 24,
        "5x16": wdays * 16,
        "2x16": (days - wdays) * 16,
        "7x8": days * 8,
        "offpeak": days * 8,
        "onpeak": days * 16,
        "wd": wdays * 24,
        "we": (days - wdays) * 24,
    }
    return counts[kind]


def peak_bounds(market: Column | str) -> tuple[Column, Column]:
    """First and last peak hour ending for the row's market."""
    m = F.upper(F.trim(_col(market)))
    lo = F.lit(DEFAULT_PEAK_HOURS[0])
    hi = F.lit(DEFAULT_PEAK_HOURS[1])
    for name, (a, b) in PEAK_HOURS.items():
        lo = F.when(m == name, F.lit(a)).otherwise(lo)
        hi = F.when(m == name, F.lit(b)).otherwise(hi)
    return lo, hi


def is_peak_hour(market: Column | str, he: Column | str) -> Column:
    lo, hi = peak_bounds(market)
    h = _col(he)
    return (h >= lo) & (h <= hi)


def is_weekday(day: Column | str) -> Column:
    return F.weekday(_col(day)) < 5


def hour_block(market: Column | str, day: Column | str, he: Column | str) -> Column:
    """Block of one delivery hour: 5x16, 2x16 or 7x8."""
    peak = is_peak_hour(market, he)
    return (
        F.when(peak & is_weekday(day), F.lit("5x16"))
        .when(peak, F.lit("2x16"))
        .otherwise(F.lit("7x8"))
    )


def season(month: Column | str) -> Column:
    m = F.month(_col(month))
    out = None
    for name, months in SEASONS.items():
        out = F.when(m.isin(months), F.lit(name)) if out is None else out.when(m.isin(months), F.lit(name))
    return out


def is_leap_year(day: Column | str) -> Column:
    y = F.year(_col(day))
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def day_type(day: Column | str) -> Column:
    return F.when(is_weekday(day), F.lit("weekday")).otherwise(F.lit("weekend"))


def hourly_calendar(
    spark: SparkSession,
    markets: list[str],
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """One row per market, day and hour ending between ``start`` and ``end``.

    Built from generated sequences (no input data, no join): its size is
    fixed by the date range, 24 rows per market and day.
    """
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"), F.expr("interval 1 day"))
        ).alias("delivery_date")
    )
    return (
        days.select(
            F.explode(F.array(*[F.lit(m) for m in markets])).alias("market"),
            "delivery_date",
        )
        .select("market", "delivery_date", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("he"))
        .select(
            "market",
            "delivery_date",
            "he",
            F.trunc("delivery_date", "month").alias("month"),
            is_leap_year("delivery_date").alias("leap_year"),
            season("delivery_date").alias("season"),
            day_type("delivery_date").alias("day_type"),
            is_peak_hour("market", "he").alias("is_peak"),
            hour_block("market", "delivery_date", "he").alias("block"),
        )
    )


def block_hours(calendar: DataFrame) -> DataFrame:
    """Hours per market and month for every block and day split."""
    wd = F.col("day_type") == "weekday"
    return calendar.groupBy("market", "month").agg(
        F.count_if(F.col("block") == "5x16").cast("int").alias("h_5x16"),
        F.count_if(F.col("block") == "7x8").cast("int").alias("h_7x8"),
        F.count_if(F.col("block") == "2x16").cast("int").alias("h_2x16"),
        F.count(F.lit(1)).cast("int").alias("h_7x24"),
        F.count_if(~wd).cast("int").alias("h_we"),
        F.count_if(wd).cast("int").alias("h_wd"),
        F.count_if(F.col("is_peak")).cast("int").alias("h_onpeak"),
        F.count_if(~F.col("is_peak")).cast("int").alias("h_offpeak"),
    )
