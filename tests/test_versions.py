"""Admission replay, type-2 history and file names."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from gridstrip.operators.versions import admission_verdicts, version_timeline
from tests_data import energy_rows

FILES = "file_id bigint, family string, market string, curvestart timestamp_ntz, cob boolean, arrived_at timestamp_ntz"
DAY = dt.datetime(2026, 6, 1)


def serial_replay(files, stored=()):
    """Brute-force admission: one file at a time, in arrival order."""
    state = {}
    for fam, mkt, cs, cob in stored:
        key = (fam, mkt, cs.date())
        cur, lock = state.get(key, (None, False))
        state[key] = (max(cur, cs) if cur else cs, lock or (cob and fam == "energy"))
    out = {}
    for fid, fam, mkt, cs, cob, arr in sorted(files, key=lambda f: (f[5], f[0])):
        key = (fam, mkt, cs.date())
        cur, lock = state.get(key, (None, False))
        if cur is not None and cs == cur:
            v = "duplicate"
        elif fam == "energy" and lock:
            v = "cob_locked"
        elif cur is not None and cur > cs:
            v = "stale"
        elif cur is None:
            v = "insert"
        else:
            v = "supersede"
        if v in ("insert", "supersede"):
            state[key] = (cs, lock or (cob and fam == "energy"))
        out[fid] = v
    return out


arrival = st.tuples(
    st.integers(min_value=0, max_value=5),  # stamp hour offset
    st.booleans(),  # cob
    st.integers(min_value=0, max_value=4),  # arrival minute (ties allowed)
    st.sampled_from(["energy", "nonenergy"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(arrival, min_size=1, max_size=8), st.lists(st.tuples(st.integers(0, 5), st.booleans()), max_size=2))
def test_admission_equals_serial_replay(spark, seq, stored_seq):
    files = [
        (i, fam, "PJM", DAY + dt.timedelta(hours=h), cob, DAY + dt.timedelta(hours=8, minutes=m))
        for i, (h, cob, m, fam) in enumerate(seq)
    ]
    stored = [("energy", "PJM", DAY + dt.timedelta(hours=h), cob) for h, cob in stored_seq]
    sdf = spark.createDataFrame(stored, "family string, market string, curvestart timestamp_ntz, cob boolean") if stored else None
    got = {r.file_id: r.verdict for r in admission_verdicts(spark.createDataFrame(files, FILES), sdf).collect()}
    assert got == serial_replay(files, stored)


def test_cob_lock_and_duplicate_after_lock(spark):
    files = [
        (1, "energy", "PJM", DAY.replace(hour=9), False, DAY.replace(hour=9, minute=5)),
        (2, "energy", "PJM", DAY.replace(hour=17), True, DAY.replace(hour=17, minute=5)),
        (3, "energy", "PJM", DAY.replace(hour=18), False, DAY.replace(hour=18, minute=5)),
        (4, "energy", "PJM", DAY.replace(hour=17), True, DAY.replace(hour=19)),
        (5, "energy", "PJM", DAY.replace(hour=8), False, DAY.replace(hour=20)),
    ]
    got = {r.file_id: r.verdict for r in admission_verdicts(spark.createDataFrame(files, FILES)).collect()}
    assert got == {1: "insert", 2: "supersede", 3: "cob_locked", 4: "duplicate", 5: "cob_locked"}


def test_timeline_flags_history(spark):
    rows = energy_rows(spark, [(DAY.replace(hour=9), False), (DAY.replace(hour=17), True), (DAY + dt.timedelta(days=1, hours=9), False)])
    got = [(r.curvestart.hour, r.cob, r.history) for r in version_timeline(rows).collect()]
    assert got == [(9, False, False), (17, True, False), (9, False, True)]
