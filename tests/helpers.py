"""Helpers for comparing Spark results with small expected tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def tuples(records, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in records), key=repr)


def _raw(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def same_rows(a, b, tol=1e-9) -> bool:
    """Multiset equality of rows, floats and decimals compared with a tolerance."""
    ra = sorted((tuple(_raw(v) for v in r) for r in a), key=_key)
    rb = sorted((tuple(_raw(v) for v in r) for r in b), key=_key)
    if len(ra) != len(rb):
        return False
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=tol, abs_tol=tol):
                    return False
            elif u != v:
                return False
    return True
