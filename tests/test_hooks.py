"""Callers' own aggregates against plain sums."""

from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators.udx import window_aggregate


class Total:
    def create(self):
        return 0

    def add(self, acc, value):
        return acc + value

    def merge(self, a, b):
        return a + b

    def result(self, acc):
        return int(acc)


def test_more_groups_than_a_task_keeps_open(spark):
    rows = [(f"k{i % 40}" if i % 40 else None, i % 7 * 10, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t long, v long").repartition(3).withColumn("ts", F.timestamp_seconds("t"))
    got = window_aggregate(df, ["k"], "ts", 10, "v", Total(), "long", open_groups=5)
    got = got.select("k", F.unix_seconds("window_start"), "result").collect()
    want = Counter()
    for k, t, v in rows:
        want[k, t] += v
    assert len(got) == len(want) and {(k, t): v for k, t, v in got} == want
