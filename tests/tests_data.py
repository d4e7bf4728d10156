"""Small tables built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

ENERGY = (
    "market string, curvestart timestamp_ntz, cob boolean, month date, control_area string, state string, "
    "load_zone string, capacity_zone string, utility string, strip string, cost_group string, "
    "cost_component string, sub_cost_component string, data decimal(20,10)"
)


def energy_rows(spark, versions, market="PJM", zone="WEST HUB", value="50"):
    rows = [
        (market, cs, cob, dt.date(2026, 8, 1), market, "PA", zone, zone, "ALL", "5x16", "Energy", "Energy", zone, Decimal(value))
        for cs, cob in versions
    ]
    return spark.createDataFrame(rows, ENERGY)
