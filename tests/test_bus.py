"""What the message-bus reader and writer hand to Spark. No broker is needed: loading and saving are replaced."""

import datetime as dt

import pytest
from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming.readwriter import DataStreamReader

from tidemark.sinks.bus import publish
from tidemark.sources.bus import parse_person_values, read_bus


@pytest.fixture
def given(monkeypatch):
    """Collects the format and options of every reader and writer."""
    found = {}
    for kind in (DataFrameReader, DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(kind, "format", lambda self, name: found.update(format=name) or self)
        monkeypatch.setattr(kind, "option", lambda self, key, value: found.update({key: value}) or self)
    return found


@pytest.mark.parametrize(("streaming", "kind"), [(True, DataStreamReader), (False, DataFrameReader)])
def test_records_are_read_as_text(spark, monkeypatch, given, streaming, kind):
    record = (2, 7, dt.datetime(2025, 3, 1), None, bytearray(b"ann 30 1"))  # made up for the test
    raw = spark.createDataFrame([record], "partition int, offset long, timestamp timestamp, key binary, value binary")
    monkeypatch.setattr(kind, "load", lambda self: raw)
    records = read_bus(spark, "broker:9092", "people", streaming=streaming, starting_offsets="earliest")
    assert given == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "people", "startingOffsets": "earliest"}
    row = parse_person_values(records).first()
    assert (row.partition, row.offset, row.key, row.name, row.age, row.sex, row.malformed) == (2, 7, None, "ann", 30, 1, None)


@pytest.mark.parametrize(("key", "sent"), [(None, ("5", None)), ("user", ("5", "9"))])
def test_messages_are_written_as_text(spark, monkeypatch, given, key, sent):
    saved = []
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: saved.extend(tuple(r) for r in self._df.select("value", "key").collect()))
    publish(spark.createDataFrame([(5, 9)], "value int, user int"), "broker:9092", "alerts", key=key, options={"kafka.acks": "all"})
    assert given == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "alerts", "kafka.acks": "all"}
    assert saved == [sent]
