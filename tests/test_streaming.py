"""Stream jobs over small file streams, with a stop and a restart."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.ranking import top_k
from tidemark.streaming import stateful
from tidemark.streaming.io import start_batches, start_files, stream_log
from tidemark.streaming.sliding import each_window, equal_runs, highest_in_windows, runs_to_emit, sliding_counts, windows_to_emit


def test_windows_to_emit_prefix_sums():
    panes = np.array([0, 5000, 20000], dtype="int64")
    counts = np.array([1, 2, 4], dtype="int64")
    ends, totals = windows_to_emit(panes, counts, None, 30000, 10000, 5000)
    assert ends.tolist() == [5000, 10000, 15000, 25000, 30000]
    assert totals.tolist() == [1, 3, 2, 4, 4]
    ends, totals = windows_to_emit(panes, counts, 15000, 30000, 10000, 5000)
    assert ends.tolist() == [25000, 30000]


def _deliver(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(folder)


def test_repeated_failures_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="tidemark-stream-")
    src, out, ck = (os.path.join(base, x) for x in ("in", "out", "ck"))
    first = [(1, 7, "ip", "fail", 100), (2, 7, "ip", "fail", 101), (3, 8, None, "fail", 50)]
    # a replay of seq 2 arrives after the restart, then a failure older than its predecessor
    second = [(2, 7, "ip", "fail", 101), (4, 7, "ip", "success", 102), (5, 7, None, "fail", 99)]
    for batch in (first, second):
        _deliver(spark, batch, src, "login_log")
        q = start_files(stateful.repeated_failures(stream_log(spark, src, "login_log")), out, ck)
        q.awaitTermination()
        q.stop()
    got = sorted((r.user_id, r.seq, r.prev_seq) for r in spark.read.parquet(out).collect())
    assert got == [(7, 2, 1), (7, 5, 2)]


def test_reconcile_stream_keeps_waiting_row_across_restart(spark):
    base = tempfile.mkdtemp(prefix="tidemark-stream-")
    o_src, r_src, out, ck = (os.path.join(base, x) for x in ("o", "r", "out", "ck"))
    t = 1_740_000_000
    _deliver(spark, [(10, 1, "pay", "tx", t)], o_src, "order_log")
    _deliver(spark, [(11, "other", "card", t)], r_src, "receipt_log")
    for step in range(2):
        rows = stateful.tagged_payments(stream_log(spark, o_src, "order_log"), stream_log(spark, r_src, "receipt_log"))
        q = start_files(stateful.reconcile_pairs(rows), out, ck)
        q.awaitTermination()
        q.stop()
        if step == 0:
            _deliver(spark, [(12, "tx", "card", t + 5)], r_src, "receipt_log")
    got = [(r.tx_id, r.order_seq, r.receipt_seq, r.pay_channel) for r in spark.read.parquet(out).collect()]
    assert got == [("tx", 10, 12, "card")]
    assert spark.read.parquet(out).first().receipt_ts == dt.datetime.fromtimestamp(t + 5, dt.timezone.utc).replace(tzinfo=None)


def test_order_deadlines_report_unpaid_then_correct(spark):
    base = tempfile.mkdtemp(prefix="tidemark-stream-")
    src, out, ck = (os.path.join(base, x) for x in ("in", "out", "ck"))
    t = 1_740_000_000
    first = [(1, 10, "create", "", t), (2, 11, "create", "", t), (3, 11, "pay", "x", t + 100),
             (4, 12, "pay", "y", t + 50)]
    # another order's event moves the watermark past order 10's deadline (t + 900);
    # then order 10's pay (time t + 1000, still ahead of the watermark) arrives
    second = [(5, 13, "create", "", t + 1030)]
    third = [(6, 10, "pay", "z", t + 1000), (7, 99, "create", "", t + 100_000)]
    for batch in (first, second, third):
        _deliver(spark, batch, src, "order_log")
        q = start_files(stateful.order_deadlines(stream_log(spark, src, "order_log"), retention_s=3600), out, ck)
        q.awaitTermination()
        q.stop()
    got = sorted((r.order_id, r.status) for r in spark.read.parquet(out).collect())
    assert (11, "paid") in got
    assert (10, "unpaid") in got and (10, "paid_late") in got
    assert (12, "orphan_pay") in got
    assert all(oid != 99 for oid, _ in got)


def test_neighbouring_windows_with_equal_counts_are_one_run():
    first, last, counts = equal_runs(np.array([5, 10, 15, 30, 35]), np.array([1, 1, 2, 2, 2]), 5)
    assert [first.tolist(), last.tolist(), counts.tolist()] == [[5, 15, 30], [10, 15, 35], [1, 2, 2]]


def test_runs_of_many_keys_equal_those_of_each_key():
    rng, size, slide = np.random.default_rng(5), 60, 5
    panes = [np.unique(rng.integers(0, 60, 12)) * slide for _ in range(20)]
    counts, emitted = [rng.integers(1, 3, len(x)) for x in panes], rng.integers(0, 30, 20) * slide
    keys = np.repeat(np.arange(20), [len(x) for x in panes])
    got = list(zip(*runs_to_emit(keys, np.concatenate(panes), np.concatenate(counts), emitted[keys], 250, size, slide)))
    each = [equal_runs(*windows_to_emit(p, c, e, 250, size, slide), slide) for p, c, e in zip(panes, counts, emitted)]
    assert got == [(k, *run) for k, runs in enumerate(each) for run in zip(*runs)]


def test_sliding_counts_of_many_keys_take_few_calls(spark, tmp_path):
    schema = "k string, j long, seq long, ts long"
    rows = [(f"k{i}" if i else None, 2**60 + i, i, 1_740_000_000 + i % 7) for i in range(3000)]
    got = []
    for batch in (rows, rows[:9] + [("end", 0, 9000, 1_750_000_000)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in").withColumn("ts", F.timestamp_seconds("ts"))
        query = start_batches(sliding_counts(stream, ["k", "j"], size_s=20, slide_s=10, delay_s=5), lambda df, _: got.extend(df.collect()), f"{tmp_path}/checkpoint")
        query.awaitTermination()
        states = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)
        assert states <= 1024
    assert sorted((r.j, r.window_end.minute * 60 + r.window_end.second, r["count"]) for r in got) == sorted((2**60 + i, 1200 + end, 1) for i in range(3000) for end in (10, 20))
    assert {r.k for r in got if r.j == 2**60} == {None}


def test_highest_in_windows_equal_the_ranking_of_every_window(spark):
    rng = np.random.default_rng(3)
    first = rng.integers(0, 2000, 3000)
    rows = [(f"/{i % 700}", int(n), int(a) * 5000, int(a + b) * 5000) for i, (n, a, b) in enumerate(zip(rng.integers(1, 9, 3000), first, rng.integers(0, 900, 3000)))]
    runs = spark.createDataFrame(rows, "url string, n long, first_end long, last_end long").dropDuplicates(["url"])
    every = top_k(each_window(runs, size_s=600), ["window_end"], [F.desc("n"), F.asc("url")], 3)
    found = highest_in_windows(runs, "url", "n", 3, size_s=600, slide_s=5)
    assert sorted(found.select(every.columns).collect()) == sorted(every.collect())
    # Only a few candidates of a window are sorted, not every URL requested in it.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode(sequence(first_end") < plan.index("FlatMapGroupsInArrow")
