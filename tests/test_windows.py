"""Event-time, arrival-time, count and session windows on rows built here."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.counting import count_sliding, count_tumbling, sessions
from tidemark.operators.windows import sliding_counts, sliding_sums, with_tumbling_window

EPOCH = dt.datetime(1970, 1, 1)


def _ts(s):
    return EPOCH + dt.timedelta(seconds=s)


@settings(max_examples=10, deadline=None)
@given(times=st.lists(st.integers(0, 400), min_size=1, max_size=30),
       shape=st.sampled_from([(60, 5), (30, 10), (3, 2), (10, 10), (7, 3)]))
def test_sliding_sums_match_brute_force(spark, times, shape):
    size, slide = shape
    df = spark.createDataFrame([("k", _ts(t), 1) for t in times], "k string, ts timestamp, one long")
    got = sliding_sums(df, "ts", size, slide, ["k"], {"n": F.col("one")}, bucket=size)
    got = {(r.window_start, r.window_end): r.n for r in got.collect()}
    counts = {(r.window_start, r.window_end): r.n for r in sliding_counts(df, "ts", size, slide, ["k"], name="n").collect()}
    exp = {}
    for t in times:
        s = (t // slide) * slide
        while s > t - size:
            exp[(_ts(s), _ts(s + size))] = exp.get((_ts(s), _ts(s + size)), 0) + 1
            s -= slide
    assert got == exp
    assert counts == exp


def test_sliding_counts_do_not_merge_expanded_windows(spark):
    df = spark.createDataFrame([("k", _ts(7))], "k string, ts timestamp")
    plan = sliding_counts(df, "ts", 3600, 5, ["k"])._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Generate explode") < plan.index("Aggregate")


def test_tumbling_window_bounds_are_epoch_aligned(spark):
    # 7 s windows: second 122 lies in [119, 126)
    df = with_tumbling_window(spark.createDataFrame([(_ts(122),)], "ts timestamp"), "ts", 7)
    r = df.first()
    assert (r.window_start, r.window_end) == (_ts(119), _ts(126))


def test_count_tumbling_keeps_full_groups_only(spark):
    rows = [("s", i, i) for i in range(1, 8)] + [("t", 10, None), ("t", 11, 4)]
    df = spark.createDataFrame(rows, "k string, seq long, v int")
    got = count_tumbling(df, ["k"], 3, {"total": F.coalesce(F.sum("v"), F.lit(0))})
    assert sorted((r.k, r.group_no, r.first_seq, r.last_seq, r.total) for r in got.collect()) == [
        ("s", 1, 1, 3, 6), ("s", 2, 4, 6, 15)]


def test_count_sliding_fires_every_second_row(spark):
    df = spark.createDataFrame([("s", i, i) for i in range(1, 8)], "k string, seq long, v int")
    got = count_sliding(df, ["k"], 3, 2, {"total": F.sum("v")})
    assert sorted((r.fire_no, r.last_seq, r.readings, r.total) for r in got.collect()) == [
        (1, 2, 2, 3), (2, 4, 3, 9), (3, 6, 3, 15)]


def test_sessions_merge_exactly_one_gap_apart(spark):
    # times 0, 5, 11 with a 5 s gap: [0, 10) and [11, 16)
    df = spark.createDataFrame([("s", 1, _ts(0), 1), ("s", 2, _ts(5), 7), ("s", 3, _ts(11), 2)],
                               "k string, seq long, ts timestamp, level int")
    got = sessions(df, ["k"], "ts", 5, {"top": F.max("level")})
    assert sorted((r.session_start, r.session_end, r.readings, r.top) for r in got.collect()) == [
        (_ts(0), _ts(10), 2, 7), (_ts(11), _ts(16), 1, 2)]
