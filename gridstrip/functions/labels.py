"""Names shared by every curve family: markets, families and label levels."""

# The five wholesale markets a curve can belong to.
MARKETS = ["ERCOT", "ISONE", "MISO", "NYISO", "PJM"]

# Curve families, in the order a file name is searched for them: the first
# family whose name occurs in the file's leading word wins, so "nonenergy" must
# be tested before "energy".
FAMILY_SEARCH_ORDER = [
    "nonenergy",
    "energy",
    "rec",
    "ptc",
    "matrix",
    "loadprofile",
    "shaping",
    "lineloss",
    "vlr",
]

# The eight labels that place a series in the hierarchy (D8).
D8 = [
    "control_area",
    "state",
    "load_zone",
    "capacity_zone",
    "utility",
    "strip",
    "cost_group",
    "cost_component",
]

# D8 plus the sub-component: one stored series (D9).
D9 = D8 + ["sub_cost_component"]

# A series without its delivery block; the blocks of one such series are
# combined into a round-the-clock price.
SERIES_NO_STRIP = [c for c in D9 if c != "strip"]

# Location labels shared by a capacity charge and its scaling factor.
LOCATION = ["control_area", "state", "load_zone", "capacity_zone", "utility"]

# Sheet header labels, in sheet order, and the column each one fills.
HEADER_LABELS = {
    "control area": "control_area",
    "state": "state",
    "load zone": "load_zone",
    "capacity zone": "capacity_zone",
    "utility": "utility",
    "block type": "strip",
    "cost group": "cost_group",
    "cost component": "cost_component",
}

# Timestamp standing for "still current" in type-2 history.
OPEN_END = "9999-12-31 23:59:59"
