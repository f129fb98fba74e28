"""Shop, ring and settlement jobs on rows made up for the tests: replays, ties, long chains and large baskets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tidemark import schemas
from tidemark.operators import baskets, components
from tidemark.operators.numbering import numbered
from tidemark.plans import logins, marketing, recommend, sensors, shop

DAY = 86400


def written(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def matches(job, spark, folder, sql):
    return assert_matches(job(spark, folder), folder, sql.replace("behavior_log", f"read_parquet('{folder}/behavior_log.parquet/*.parquet')")
                          .replace("login_log", f"read_parquet('{folder}/login_log.parquet/*.parquet')").replace("access_lines", f"read_parquet('{folder}/access_lines.parquet/*.parquet')")
                          .replace("sensor_log", f"read_parquet('{folder}/sensor_log.parquet/*.parquet')").replace("marketing_log", f"read_parquet('{folder}/marketing_log.parquet/*.parquet')")
                          .replace("order_log", f"read_parquet('{folder}/order_log.parquet/*.parquet')").replace("receipt_log", f"read_parquet('{folder}/receipt_log.parquet/*.parquet')"))


@pytest.fixture(scope="module")
def behavior(spark, tmp_path_factory):
    rng = random.Random(8)
    rows = [(i, rng.randint(1, 12), rng.randint(1, 25), None, rng.choice(["pv", "pv", "cart", "buy", "BUY", None]), rng.randint(0, 3 * DAY) // 9 * 9) for i in range(3000)]
    return written(spark, tmp_path_factory.mktemp("behavior"), behavior_log=rows + rows[:300])


def test_funnel_with_ties_and_replays(spark, behavior):
    matches(shop.item_funnel, spark, behavior, shop.ITEM_FUNNEL_SQL)


def test_items_bought_together(spark, behavior):
    matches(shop.also_bought, spark, behavior, shop.ALSO_BOUGHT_SQL)


def test_large_baskets_are_split_and_whole(spark):
    held = {1: range(900), 2: range(850, 1000), 3: [5], 4: [7, 8]}
    rows = spark.createDataFrame([(b, i) for b, items in held.items() for i in items], "b long, i long")
    got = {(r["first"], r.second): r.baskets for r in baskets.shared_baskets(rows, ["b"], "i", block=64).collect()}
    assert got == Counter(p for items in held.values() for p in combinations(items, 2))


def test_retention_of_devices_with_two_first_channels(spark, tmp_path):
    rng = random.Random(3)
    rows = [(f"d{rng.randint(1, 40)}", rng.choice(["BROWSE", "CLICK", "PURCHASE", "UNINSTALL", "browse"]), rng.choice(["b", "a", "É", None]), rng.randint(0, 40) * DAY * 250) for _ in range(600)]
    matches(marketing.channel_retention, spark, written(spark, tmp_path, marketing_log=rows + rows[:50]), marketing.CHANNEL_RETENTION_SQL)


def test_rings_of_long_chains_and_busy_addresses(spark, tmp_path):
    chain = [(i, 1000 + (i * 7919) % 500, f"c{k}", "fail", i) for i in range(500) for k in (i, i + 1)]
    busy = [(9000 + i, i, "office", "fail", i) for i in range(300)]
    apart = [(9990, 5000, "alone", "fail", 0), (9991, 5001, "office", "success", 0), (9992, 5002, None, "fail", 0), (9993, 5003, None, "fail", 0)]
    folder = written(spark, tmp_path, login_log=[(s, u, ip, kind, t) for s, u, ip, kind, t in chain + busy + apart + busy[:9]])
    got = {r.user_id: (r.ring_id, r.accounts, r.addresses) for r in logins.account_rings(spark, folder).collect()}
    assert got == {1000 + i: (1000, 500, 501) for i in range(500)} | {i: (0, 300, 1) for i in range(300)}


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    edges = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(170)] + [(7, 7), (400, 400)]
    label = {x: x for e in edges for x in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == label and len(got) == len(label)


def test_numbers_are_consecutive(spark):
    rows = numbered(spark.createDataFrame([(x % 5000 * 3,) for x in range(9000)], "k long"), "k", "n").collect()
    assert sorted(r.n for r in rows) == list(range(5000)) and len({r.k for r in rows}) == 5000


def test_best_unknown_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USERS", 16)
    monkeypatch.setattr(recommend, "ITEMS", 8)
    rng = np.random.default_rng(1)
    users, items = rng.integers(0, 4, (50, 3)).astype(float), rng.integers(0, 4, (30, 3)).astype(float)
    known = {(u, i) for u in range(50) for i in range(30) if u == 0 or (u * i) % 3 == 1}
    frame = lambda m: spark.createDataFrame([(i, row.tolist(), 100 - i) for i, row in enumerate(m)], "id int, features array<double>, tie long")
    got = recommend.best_unknown(frame(users).drop("tie"), frame(items), spark.createDataFrame(sorted(known), "user long, item long"), 4).collect()
    expected = []
    for u in range(50):
        best = sorted((-float(users[u] @ items[i]), 100 - i, i) for i in range(30) if (u, i) not in known)[:4]
        expected += [(u, rank, i, -s) for rank, (s, _, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_blocks_of_items_are_compared_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USERS", 4)
    monkeypatch.setattr(recommend, "ITEMS", 4)
    rows = spark.range(32).select("id", F.array(F.col("id").cast("double")).alias("features"), F.col("id").alias("tie"))
    users = spark.range(32).select("id", F.array(F.lit(1.0)).alias("features"))
    found = recommend.best_unknown(users, rows.withColumn("features", F.array(F.lit(2.0))), spark.createDataFrame([(0, 0)], "user long, item long"), 2)
    assert found._jdf.queryExecution().sparkPlan().toString().count("REPARTITION_BY_NUM") == 2


def test_items_that_cannot_score_high_enough_meet_no_user(spark, monkeypatch):
    monkeypatch.setattr(recommend, "ITEMS", 16)
    rng, met = np.random.default_rng(2), spark.sparkContext.accumulator(0)
    highest = recommend._highest

    def counted(scores, most):
        met.add(scores.size)
        return highest(scores, most)

    monkeypatch.setattr(recommend, "_highest", counted)
    users, items = rng.random((40, 3)), rng.random((200, 3)) / np.arange(1, 201)[:, None]
    frame = lambda m: spark.createDataFrame([(i, row.tolist(), i) for i, row in enumerate(m)], "id int, features array<double>, tie long")
    known = [(u, i) for u in range(40) for i in range(u % 7, 200, 7)]
    got = recommend.best_unknown(frame(users).drop("tie"), frame(items), spark.createDataFrame(known, "user long, item long"), 3).collect()
    scores = users @ items.T
    scores[tuple(np.transpose(known))] = -1
    assert {(r.user, r.rank, r.item) for r in got} == {(u, n + 1, int(i)) for u in range(40) for n, i in enumerate(np.argsort(-scores[u])[:3])}
    assert 0 < met.value < scores.size / 3


def test_recommendations(spark, sf_small):
    rows = recommend.item_recommendations(spark, sf_small).collect()
    known = {(r.user_id, r.item_id) for r in recommend._actions(spark, sf_small)[0].collect()}
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == {u for u, _ in known}
    for found in by_user.values():
        found.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
        assert all(a.score >= b.score for a, b in zip(found, found[1:]))
    assert not known & {(r.user_id, r.item_id) for r in rows}
    hits = {r.method: r.hits for r in recommend.recommendation_hits(spark, sf_small).collect()}
    assert hits["learned"] * 2 >= hits["popular"]


def made_up(name, n, **values):
    """Rows in the columns of a table; each value comes from a function of the row's number."""
    return [tuple(values[f.name](i) for f in schemas.TABLES[name].fields) for i in range(n)]


def test_takeovers_with_ties_replays_and_long_runs(spark, tmp_path):
    rng = random.Random(12)
    rows = made_up("login_log", 3000, seq=lambda i: i, user_id=lambda i: rng.randint(1, 60), ip=lambda i: rng.choice(["a", "b", "c", "d", "e", None]),
                   event_type=lambda i: rng.choice(["fail", "fail", "fail", "success", "logout"] if i % 9 else ["success"]), ts=lambda i: 1_740_000_000 + i // 60 * 2 + rng.randint(0, 2))
    assert matches(logins.account_takeovers, spark, written(spark, tmp_path, login_log=rows + rows[:200]), logins.ACCOUNT_TAKEOVERS_SQL)


def test_attribution_with_ties_and_copies(spark, tmp_path):
    rng = random.Random(13)
    values = {"user_id": lambda i: rng.randint(1, 40), "behavior": lambda i: rng.choice(["BROWSE", "CLICK", "PURCHASE", "UNINSTALL"]),
              "channel": lambda i: rng.choice(["web", "app", "Ad", None]), "ts": lambda i: 1_740_000_000_000 + rng.randint(0, 60) * 500}
    columns = [f.name for f in schemas.TABLES["marketing_log"].fields]
    rows = made_up("marketing_log", 2000, **values | {c: lambda i: None for c in columns if c not in values})
    folder = written(spark, tmp_path, marketing_log=rows + rows[:200])
    got = matches(marketing.channel_attribution, spark, folder, marketing.CHANNEL_ATTRIBUTION_SQL)
    assert sum(r[2] for r in got) == sum(r[3] for r in got) == pytest.approx(sum(r[4] for r in got))


def test_level_series_with_ties_and_silences(spark, tmp_path):
    rng = random.Random(14)
    rows = made_up("sensor_log", 400, seq=lambda i: i, sensor_id=lambda i: rng.choice("ab"), ts=lambda i: 1_740_000_000 + rng.randint(0, 2000) * 60 // rng.choice([1, 7]),
                   level=lambda i: rng.choice([None, *range(9)]), ingest_ms=lambda i: i)
    rows += [(*r,) for r in rows[:50]]
    assert matches(sensors.tank_level_series, spark, written(spark, tmp_path, sensor_log=rows), sensors.TANK_LEVEL_SERIES_SQL)
