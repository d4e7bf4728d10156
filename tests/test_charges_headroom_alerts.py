"""Non-energy conversion and normalisation, headroom, and price alerts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gridstrip.operators import alerts

CHARGES = (
    "family string, market string, curvestart timestamp_ntz, month date, control_area string, state string, "
    "load_zone string, capacity_zone string, utility string, strip string, cost_group string, "
    "cost_component string, sub_cost_component string, data decimal(20,10)"
)
V = dt.datetime(2024, 1, 8, 9, 0)
FEB = dt.date(2024, 2, 1)


def ne(component, data, strip="7x24", sub=None, zone="WEST", month=FEB):
    return ("nonenergy", "PJM", V, month, "PJM", "PA", zone, zone, "ALL", strip, "Cost", component, sub or component,
            None if data is None else Decimal(str(data)))


OFFERS = (
    "market string, curvestart timestamp_ntz, control_area string, state string, load_zone string, capacity_zone string, "
    "utility string, strip string, cost_group string, cost_component string, sub_cost_component string, term int, "
    "beginning_date date, load_profile string, matching_id string, lookup_id string, data decimal(20,10)"
)
TARIFFS = (
    "market string, curvestart timestamp_ntz, month date, control_area string, state string, load_zone string, "
    "capacity_zone string, utility string, strip string, cost_group string, cost_component string, utility_name string, "
    "profile_load string, matching_id string, lookup_id string, data decimal(20,10)"
)


def offer(lookup, price, version=dt.datetime(2026, 6, 10, 9)):
    return ("PJM", version, "PJM", "PA", "WEST", "WEST", "U1", "7x24", "Matrix", "RES", " Total Bundled Price ", 12,
            dt.date(2026, 7, 1), "RES", lookup, lookup, Decimal(str(price)))


def tariff(match, price, version, month):
    return ("PJM", version, month, "PJM", "PA", "WEST", "WEST", "U1", "7x24", "PTC", "RES", "Util", "RES", match, match,
            Decimal(str(price)))


ENERGY = (
    "market string, curvestart timestamp_ntz, cob boolean, month date, control_area string, state string, "
    "load_zone string, capacity_zone string, utility string, strip string, cost_group string, "
    "cost_component string, sub_cost_component string, data decimal(20,10)"
)


def e(version, zone, month, value, market="PJM", strip="5x16"):
    return (market, version, False, month, market, "PA", zone, zone, "ALL", strip, "Energy", "Energy", zone, Decimal(str(value)))


def test_alert_threshold_and_fallback(spark):
    d1, d2, d3 = dt.datetime(2026, 6, 1, 9), dt.datetime(2026, 6, 2, 9), dt.datetime(2026, 6, 3, 9)
    m1, m2 = dt.date(2026, 7, 1), dt.date(2026, 8, 1)
    rows = [
        e(d1, "WEST HUB", m1, 50), e(d1, "WEST HUB", m2, 60), e(d1, "EAST HUB", m1, 40), e(d1, "MISC", m1, 1),
        e(d2, "WEST HUB", m1, 52), e(d2, "WEST HUB", m2, 58), e(d2, "EAST HUB", m1, 41),  # +2 and -2 both alert
        e(d3, "WEST HUB", m1, 52.5), e(d3, "WEST HUB", m2, 58.1), e(d3, "EAST HUB", m1, 41.9),  # none reach 2
        e(d2, "ZONE X", m1, 99, market="MISO"),
    ]
    out = alerts.price_alerts(alerts.price_moves(spark.createDataFrame(rows, ENERGY)))
    got = sorted((r.curvestart.day, r.month.month, r.location, float(r.shift), r.direction, r.within_bounds) for r in out.collect())
    assert got == [
        (2, 7, "PJM, WEST HUB (5x16)", 2.0, "increase", False),
        (2, 8, "PJM, WEST HUB (5x16)", -2.0, "decrease", False),
        (3, 7, "PJM, EAST HUB (5x16)", 0.9, "increase", True),
    ]
    pct = {(r.curvestart.day, r.month.month): r.pct for r in out.collect()}
    assert pct[(2, 7)] == Decimal("3.85") and pct[(3, 7)] == Decimal("2.15")
