"""Late and odd rows that parsers and streams must not lose or repeat. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tidemark.sources.access_log import _TIME_SHAPE, _ZONE_SHAPE
from tidemark.sources.bus import _DIGITS
from tidemark.streaming import sliding, stateful, windows
from tidemark.streaming.io import start_batches

DAY = 86_400
START = 1_740_960_000


@pytest.mark.parametrize("end", ["\r", "\n"])
def test_line_ends_are_no_part_of_a_number_or_zone(spark, end):
    row = spark.createDataFrame([("1" + end, "+0800" + end, "03/03/2025:00:00:00" + end)], "n string, zone string, time string")
    assert not any(row.select(F.col("n").rlike(_DIGITS), F.col("zone").rlike(_ZONE_SHAPE), F.col("time").rlike(_TIME_SHAPE)).first())


def deliver(spark, folder, schema, batches, start):
    """Run a query over files that arrive one by one; returns all it emitted."""
    seen = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in")
        start_batches(start(stream), lambda batch, _: seen.extend(batch.collect()), f"{folder}/checkpoint").awaitTermination()
    return seen


def test_late_row_of_a_new_key_repeats_no_window(spark, tmp_path):
    schema = "k string, seq long, ts long"
    batches = [[("a", 1, START)], [("a", 2, START + DAY)], [("a", 3, START + 2 * DAY)], [("b", 4, START + 10), ("a", 5, START + 2 * DAY)], [("a", 6, START + 3 * DAY)]]
    count = lambda s: sliding.sliding_counts(s.withColumn("ts", F.timestamp_seconds("ts")), ["k"], size_s=60, slide_s=20, delay_s=10)
    got = [(r.k, r.window_end) for r in deliver(spark, tmp_path, schema, batches, count)]
    assert len(got) == len(set(got)) and {k for k, _ in got} == {"a"}


def test_click_four_days_late_is_numbered(spark, tmp_path):
    schema = "seq long, user_id long, province string, ad_id long, ts long"
    batches = [[(1, 1, "p", 1, START)], [(2, 1, "p", 1, START + 4 * DAY)], [(3, 1, "p", 1, START + 1)]]
    got = {r.seq: r.click_no for r in deliver(spark, tmp_path, schema, batches, stateful.click_flags)}
    assert got == {1: 1, 2: 1, 3: 2}


def test_late_view_counts_in_the_serving_table(spark, tmp_path):
    schema = "seq long, user_id long, behavior string, ts long"
    for rows in ([(1, 1, "pv", START)], [(2, 2, "pv", START + DAY)], [(3, 3, "pv", START + 5), (4, 1, "pv", START + 6)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        windows.start_visitor_serving(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    assert sorted(r.visitors for r in windows.serving_visitor_counts(spark, f"{tmp_path}/table").collect()) == [1, 2]


def test_in_time_payment_delivered_late_ends_as_paid(spark, tmp_path):
    schema = "order_id long, event_type string, ts long"
    batches = [[(1, "create", START)], [(2, "create", START + 1500)], [(1, "pay", START + 899)], [(3, "create", START + DAY)]]
    got = [r.status for r in deliver(spark, tmp_path, schema, batches, stateful.order_deadlines) if r.order_id == 1]
    assert got[-1] == "paid"


def test_failures_of_many_accounts_pair_across_batches_in_few_calls(spark, tmp_path):
    schema = "user_id long, seq long, event_type string, ts long"
    first = [(i, 3 * i, "fail", START + 1) for i in range(2000)]
    # Every account fails again a second earlier, but its row arrives later; the first one also succeeds in between.
    second = [(i, 3 * i + 1, "fail", START) for i in range(2000)] + [(0, 7000, "success", START), (0, 0, "fail", START + 1)]
    batches = [first, second, [(-1, 8000, "success", START + DAY)], [(5, 8001, "fail", START + DAY)]]
    got = deliver(spark, tmp_path, schema, batches, stateful.fail_pairs_in_time)
    assert sorted((r.user_id, r.first_seq, r.second_seq) for r in got) == [(i, 3 * i + 1, 3 * i) for i in range(1, 2000)]
    plan = stateful.fail_pairs_in_time(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"))._jdf.queryExecution().analyzed().toString()
    assert "_group" in plan


def test_repeated_failures_of_many_accounts_take_few_calls(spark, tmp_path):
    schema = "user_id long, seq long, ip string, event_type string, ts long"
    first = [(i, i, "a", "fail", START) for i in range(2000)]
    # A replay, accounts and times that are missing, an account number that floating point can't hold, and a failure too late to count.
    second = [(i, 2000 + i, None, "fail", START + 2) for i in range(2000)] + [(7, 7, "a", "fail", START), (8, None, "a", "fail", START)]
    odd = [(None, 5001, None, "fail", START), (None, 5002, "b", "fail", START + 1), (2**53 + 1, 5003, "b", "fail", START), (2**53 + 1, 5004, "b", "fail", None), (2**53 + 1, 5005, "b", "fail", START)]
    last = [(None, 6001, "c", "fail", START - 9), (2**53 + 1, 6002, "c", "fail", START + 2), (1, 6003, "c", "fail", START + 5), (2, 6004, "c", "success", START)]
    got = deliver(spark, tmp_path, schema, [first, second, odd, last], stateful.repeated_failures)
    pairs = [(i, i, 2000 + i) for i in range(2000)] + [(None, 5001, 5002), (None, 5002, 6001), (2**53 + 1, 5005, 6002)]
    assert sorted((r.seq, r.prev_seq, r.user_id) for r in got) == sorted((seq, before, user) for user, before, seq in pairs)
    plan = stateful.repeated_failures(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"))._jdf.queryExecution().analyzed().toString()
    assert "_group" in plan
