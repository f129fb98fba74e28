"""Bucketed scans against plain row-by-row models, with buckets small enough
that every key spans many of them."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.scan import nearest, running

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 60),
                          st.one_of(st.none(), st.integers(-5, 9))), min_size=1, max_size=40)


def _frame(spark, rows):
    seen, out = set(), []
    for k, s, v in rows:
        if s not in seen:  # seq identifies a row
            seen.add(s)
            out.append((k, s, v))
    return spark.createDataFrame(out, "k string, seq long, v int"), out


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, width=st.sampled_from([1, 3, 7, 1000]), heavy=st.sampled_from([None, 2, 5]))
def test_running_matches_model(spark, rows, width, heavy):
    df, base = _frame(spark, rows)
    got = running(df, ["k"], ["seq"], {"n": ("count", None), "s": ("sum", F.col("v")),
                                        "m": ("max", F.col("v")), "f": ("first", F.col("v"))}, width=width,
                  rows_per_bucket=heavy)
    got = {r.seq: (r.n, r.s, r.m, r.f) for r in got.collect()}
    pdf = pd.DataFrame(base, columns=["k", "seq", "v"]).sort_values("seq")
    for k, g in pdf.groupby("k", dropna=False):
        n, s, m, f = 0, None, None, None
        for i, r in enumerate(g.itertuples()):
            v = None if pd.isna(r.v) else int(r.v)
            n += 1
            f = v if i == 0 else f
            if v is not None:
                s = v if s is None else s + v
                m = v if m is None else max(m, v)
            assert got[r.seq] == (n, s, m, f), (k, r.seq)


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, width=st.sampled_from([1, 4, 1000]), direction=st.sampled_from(["prev", "next"]),
       heavy=st.sampled_from([None, 3]))
def test_nearest_matches_model(spark, rows, width, direction, heavy):
    df, base = _frame(spark, rows)
    got = nearest(df, ["k"], ["seq"], F.col("v"), "near", direction=direction, width=width,
                  rows_per_bucket=heavy)
    got = {r.seq: r.near for r in got.collect()}
    pdf = pd.DataFrame(base, columns=["k", "seq", "v"]).sort_values("seq")
    for _, g in pdf.groupby("k", dropna=False):
        vals = list(g.itertuples())
        for i, r in enumerate(vals):
            others = vals[:i][::-1] if direction == "prev" else vals[i + 1:]
            exp = next((int(o.v) for o in others if not pd.isna(o.v)), None)
            assert got[r.seq] == exp


def test_running_drops_replays_and_keeps_null_keys(spark):
    rows = [("a", 1, 2), ("a", 1, 2), (None, 2, 5), (None, 9, 1), ("a", 5, 3)]
    df = spark.createDataFrame(rows, "k string, seq long, v int")
    got = running(df, ["k"], ["seq"], {"n": ("count", None), "s": ("sum", F.col("v"))}, width=2, dedup_on=["seq"])
    assert sorted((r.seq, r.n, r.s) for r in got.collect()) == [(1, 1, 2), (2, 1, 5), (5, 2, 5), (9, 2, 6)]


def test_global_running_max_is_exclusive(spark):
    random.seed(3)
    ts = [random.randint(0, 100) for _ in range(30)]
    df = spark.createDataFrame(list(enumerate(ts)), "seq long, t long")
    got = running(df, [], ["seq"], {"m": ("max", F.col("t"))}, width=4, include_current=False)
    got = {r.seq: r.m for r in got.collect()}
    for i in range(30):
        assert got[i] == (max(ts[:i]) if i else None)


def test_heavy_keys_get_narrow_buckets(spark):
    from tidemark.operators.scan import BUCKET, bucketed

    rows = [("hot", i) for i in range(0, 1000, 10)] + [("cold", 5)]
    df = spark.createDataFrame(rows, "k string, t long")
    out = bucketed(df, ["k"], F.col("t"), 1 << 30, rows_per_bucket=10)
    per = {r.k: r.n for r in out.groupBy("k").agg(F.countDistinct(BUCKET).alias("n")).collect()}
    assert per["cold"] == 1 and per["hot"] >= 9


def test_a_stray_time_does_not_widen_the_buckets_of_a_busy_key(spark):
    from tidemark.operators.scan import BUCKET, bucketed

    day = 86_400
    rows = [("hot", i) for i in range(1000)] + [("hot", day * 365 * 70)]
    out = bucketed(spark.createDataFrame(rows, "k string, t long"), ["k"], F.col("t"), day, rows_per_bucket=10)
    assert max(r["count"] for r in out.groupBy(BUCKET).count().collect()) <= 11
