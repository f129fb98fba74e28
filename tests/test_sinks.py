"""Sinks with in-process stand-ins for the external stores."""

import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from tidemark.sinks import keyvalue, search_index, text


class DirClient:
    """Key-value or bulk client writing one file per call into a folder."""

    def __init__(self, folder):
        self.folder = folder

    def set(self, key, value):
        with open(os.path.join(self.folder, f"kv-{uuid.uuid4().hex}"), "w") as f:
            json.dump([key, value], f)

    def bulk(self, index, docs):
        with open(os.path.join(self.folder, f"bulk-{uuid.uuid4().hex}"), "w") as f:
            json.dump([index, docs], f)

    def close(self):
        pass


def test_key_value_last_write_wins(spark):
    d = tempfile.mkdtemp(prefix="tidemark-kv-")
    df = spark.createDataFrame([("t1", 1, 5), ("t1", 3, 9), ("t1", 2, 7), ("t2", 4, 1)], "k string, seq long, v int")
    keyvalue.write_last(df, "k", "v", "seq", lambda: DirClient(d))
    store = dict(json.load(open(os.path.join(d, n))) for n in os.listdir(d))
    assert store == {"t1": "9", "t2": "1"}


def test_bulk_index_sends_every_document_once(spark):
    d = tempfile.mkdtemp(prefix="tidemark-es-")
    df = spark.range(7).select(search_index.data_document(F.col("id").cast("string")).alias("doc")).repartition(3)
    search_index.bulk_index(df, "doc", lambda: DirClient(d), "alerts", batch_size=2)
    docs = [doc for n in os.listdir(d) for doc in json.load(open(os.path.join(d, n)))[1]]
    assert sorted(json.loads(x)["data"] for x in docs) == [str(i) for i in range(7)]


def test_labelled_lines(spark):
    d = os.path.join(tempfile.mkdtemp(prefix="tidemark-txt-"), "out")
    df = spark.createDataFrame([("a",), ("b",)], "body string")
    text.write_lines(df.select(text.labelled(F.col("body"), "timeout").alias("line")), "line", d)
    assert sorted(r.value for r in spark.read.text(d).collect()) == ["timeout> a", "timeout> b"]
    assert df.select(text.labelled(F.col("body"), "").alias("l")).first().l == "a"
