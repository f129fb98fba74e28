"""Streams that correct themselves, on events made up for the tests: late, replayed and tied ones, cut anywhere."""

import random

import pytest

from tests.oracle import canon, duck
from tidemark import schemas
from tidemark.plans import sensors
from tidemark.session import work_dir
from tidemark.streaming import corrections, ingest, stateful
from tidemark.streaming.io import start_files, stream_log
from tidemark.streaming.merged import add_batch, newest, read_merged


def delivered(spark, name, batches, start):
    """Run ``start(stream, out, checkpoint)`` once for each batch, from where it stopped."""
    base = work_dir(spark, name)
    for batch in batches:
        spark.createDataFrame(batch, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(f"{base}/in")
        query = start(stream_log(spark, f"{base}/in", name), f"{base}/out", f"{base}/checkpoint")
        query.awaitTermination()
        query.stop()
    return base


@pytest.fixture(scope="module")
def events():
    rng = random.Random(6)
    times = [rng.choice([0, 10, 10, 899, 900, 3600, 90_000]) for _ in range(120)]
    rows = [(i, rng.randint(1, 25), rng.choice(["create", "pay", "pay", "other"]), rng.choice(["t1", "t2", "", None]), 1_740_000_000 + t) for i, t in enumerate(times)]
    return [rows[:50], rows[40:70], rows[70:71], rows[71:] + rows[:9]]


def test_unpaid_orders_count_from_their_deadline(spark):
    base = delivered(spark, "order_log", [[(1, 1, "create", "", 7200)]], corrections.start_order_counts)
    count = lambda now: [r.orders for r in corrections.read_order_counts(spark, f"{base}/out", now).collect()]
    assert (count(7200 + 899), count(7200 + 900)) == ([], [1])


def test_payments_meet_receipts_however_late(spark):
    base, t = work_dir(spark, "late"), 1_740_000_000
    steps = [([(1, 7, "pay", "x", t)], [(2, "y", "card", t)]), ([(1, 7, "pay", "x", t), (9, 8, "pay", "z", t + 900_000)], [(10, "z", None, t + 900_301)]), ([], [(11, "x", "card", t - 300), (11, "x", "card", t - 300)])]
    for pays, receipts in steps:
        for name, rows in (("order_log", pays), ("receipt_log", receipts)):
            spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
        rows = stateful.tagged_payments(*[stream_log(spark, f"{base}/{name}", name) for name in ("order_log", "receipt_log")])
        query = start_files(corrections.payments_with_receipts(rows), f"{base}/out", f"{base}/checkpoint")
        query.awaitTermination()
    assert [(r.order_id, r.order_seq, r.receipt_seq) for r in spark.read.parquet(f"{base}/out").collect()] == [(7, 1, 11)]


def test_merged_batches_and_repeated_ones(spark):
    table, combine = work_dir(spark, "merged"), newest("k")
    for batch_id in [0, 1, 2, 3, 3, 4]:
        add_batch(spark.createDataFrame([(batch_id % 3, batch_id, f"v{batch_id}")], "k long, version long, v string"), table, batch_id, combine, every=2)
    assert sorted(map(tuple, read_merged(spark, table, combine).collect())) == [(0, 3, "v3"), (1, 4, "v4"), (2, 2, "v2")]


def test_order_table_counts_replays_once(spark, events):
    base = delivered(spark, "order_log", events, ingest.start_order_upsert)
    rows = {seq: (order, kind) for batch in events for seq, order, kind, *_ in batch}
    got = {r.order_id: (r.events, r.last_seq) for r in ingest.read_order_table(spark, f"{base}/out").collect()}
    assert got == {o: (sum(x[0] == o for x in rows.values()), max(s for s, x in rows.items() if x[0] == o)) for o, _ in rows.values()}


def test_alarms_follow_late_readings(spark):
    rng = random.Random(15)
    rows = [(i, rng.choice("ab"), 1_740_000_000 + rng.randint(0, 500), rng.choice([None, *range(12)]), i) for i in range(150)]
    names = [f.name for f in schemas.TABLES["sensor_log"].fields]
    rows = [tuple(dict(zip(("seq", "sensor_id", "ts", "level", "ingest_ms"), r, strict=True))[n] for n in names) for r in rows]
    base = delivered(spark, "sensor_log", [rows[:60], rows[50:61], rows[61:100] + rows[:9], rows[100:]], corrections.start_rising_alarms)
    con = duck(base)
    con.execute(f"CREATE VIEW sensor_log AS SELECT * FROM read_parquet('{base}/in/*.parquet')")
    alarms = corrections.read_rising_alarms(spark, f"{base}/out")
    assert canon(alarms.collect()) == canon(con.execute(sensors.RISING_ALARM_SQL).fetchall())
    first = min(r.deadline for r in alarms.collect()).timestamp()
    assert corrections.read_rising_alarms(spark, f"{base}/out", int(first)).isEmpty()


def test_running_totals_are_exact_beyond_floating_point(spark):
    large = (1 << 53) + 1
    steps = [[(1, None), (2, 2), (3, None)], [(3, None), (4, 0), (5, 2)]]
    names = [f.name for f in schemas.TABLES["sensor_log"].fields]
    rows = [[tuple({"seq": seq, "sensor_id": "a", "ts": seq, "level": level, "ingest_ms": seq}[n] for n in names) for seq, level in step] for step in steps]
    base = delivered(spark, "sensor_log", rows, lambda s, o, c: start_files(stateful.running_totals(s.withColumn("level", s.level * (1 << 52) + 1), "sensor_id", "level"), o, c))
    got = [tuple(r) for r in spark.read.parquet(f"{base}/out").orderBy("seq").select("seq", "level", "sum_so_far", "max_so_far").collect()]
    assert got == [(1, None, None, None), (2, large, large, large), (3, None, large, large), (4, 1, large + 1, large), (5, large, 2 * large + 1, large)]
