"""Joins, reconciliation, lateness and alarms against row-by-row models."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tidemark.operators.joins import interval_join, reconcile
from tidemark.operators.lateness import lateness_audit

EPOCH = dt.datetime(1970, 1, 1)


def _ts(s):
    return EPOCH + dt.timedelta(seconds=s)


@settings(max_examples=10, deadline=None)
@given(left=st.lists(st.tuples(st.sampled_from("xy"), st.integers(0, 50)), max_size=12),
       right=st.lists(st.tuples(st.sampled_from("xyz"), st.integers(0, 50)), max_size=12),
       lo=st.integers(-10, 0), hi=st.integers(0, 10))
def test_interval_join_matches_brute_force(spark, left, right, lo, hi):
    lf = spark.createDataFrame([(k, i, _ts(t)) for i, (k, t) in enumerate(left)], "k string, li long, lt timestamp")
    rf = spark.createDataFrame([(k, i, _ts(t)) for i, (k, t) in enumerate(right)], "k string, ri long, rt timestamp")
    got = sorted((r.li, r.ri) for r in interval_join(lf, rf, ["k"], "lt", "rt", lo, hi).collect())
    exp = sorted((i, j) for i, (k, t) in enumerate(left) for j, (k2, t2) in enumerate(right)
                 if k == k2 and t + lo <= t2 <= t + hi)
    assert got == exp
    anti = sorted(r.li for r in interval_join(lf, rf, ["k"], "lt", "rt", lo, hi, "left_anti").collect())
    assert anti == sorted(set(range(len(left))) - {i for i, _ in exp})


def _slot_model(rows):
    """One waiting slot per key, rows in seq order."""
    waiting, pairs = {}, []
    for key, side, seq in sorted(rows, key=lambda r: r[2]):
        w = waiting.get(key)
        if w is not None and w[0] != side:
            pairs.append((key, w[1], seq))
            waiting[key] = None
        else:
            waiting[key] = (side, seq)
    return sorted(pairs)


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["t1", "t2"]), st.sampled_from(["order", "receipt"])),
                     max_size=25))
def test_reconcile_matches_slot_model(spark, rows):
    data = [(k, side, i * 3) for i, (k, side) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, side string, seq long")
    got = reconcile(df, "k", "side", "seq", [])
    got = sorted((r.k, r["prev"]["seq"], r.seq) for r in got.collect())
    assert got == _slot_model(data)


def test_lateness_audit_statuses(spark):
    # arrival order: 10, 20, 13 (late but inside lateness), 4 (dropped), 21
    rows = [(1, _ts(10)), (2, _ts(20)), (3, _ts(13)), (4, _ts(4)), (5, _ts(21))]
    df = spark.createDataFrame(rows, "seq long, ts timestamp")
    got = lateness_audit(df, window=5, delay=3, lateness=2).collect()
    st_ = {r.seq: (r.status, r.watermark) for r in got}
    assert st_[1] == ("on_time", None)
    assert st_[2] == ("on_time", _ts(7))
    # watermark 17 s; window [10, 15) last = 14.999 s; 17 < 16.999? no -> dropped
    assert st_[3][0] == "dropped"
    assert st_[4][0] == "dropped"
    assert st_[5] == ("on_time", _ts(17))
    accepted = lateness_audit(df, window=5, delay=3, lateness=3).collect()
    assert {r.seq: r.status for r in accepted}[3] == "late_accepted"


def _runs_model(readings, dur):
    readings = sorted(readings, key=lambda r: (r[1], r[0]))
    runs, prev = [], None
    for seq, t, lvl in readings:
        if prev is None or lvl <= prev:
            runs.append([seq, t, 0, 0])
        runs[-1][2] += 1
        runs[-1][3] += t <= runs[-1][1] + dur
        prev = lvl
    out = []
    for i, (seq, t, n, upto) in enumerate(runs):
        nxt = runs[i + 1][1] if i + 1 < len(runs) else None
        if nxt is None or nxt > t + dur:
            out.append((seq, n, upto))
    return sorted(out)
