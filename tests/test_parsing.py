"""Parsing rules for web-server lines, person values, text and delimited files."""

import datetime as dt
import os
import tempfile

import pytest

from tidemark.sources.access_log import parse_access_lines
from tidemark.sources.bus import parse_person_values
from tidemark.sources.text import read_lines, read_sensor_lines


def test_access_lines_rules(spark):
    # made-up log lines for the test, one per rule
    lines = [
        (1, "10.0.0.1 - - 03/03/2025:08:20:24 +0800 GET /a?x=1 HTTP/1.1 200 5"),
        (2, "10.0.0.2 bob - 03/03/2025:00:00:00 -0500 POST /B"),
        (3, "10.0.0.3  - - 03/03/2025:00:00:00 +0000 GET /"),        # doubled space
        (4, "10.0.0.4\t-\t-\t03/03/2025:00:00:00\t+0000\tGET\t/"),   # tabs
        (5, "10.0.0.5 - - 2025-03-04T10:11:12Z +0000 GET /"),        # ISO time
        (6, "10.0.0.6 - - 03/03/2025:00:00:00 0000 GET /"),          # zone without sign
        (7, "10.0.0.7 - - 03/03/2025:00:00:00 +0000  /x"),           # empty method
        (8, ""),
        (9, "10.0.0.9 - - 03/03/2025:00:00"),
    ]
    df = parse_access_lines(spark.createDataFrame(lines, "seq long, line string"))
    rows = {r.seq: r for r in df.collect()}
    assert rows[1].malformed is None and rows[1].ts == dt.datetime(2025, 3, 3, 0, 20, 24)
    assert rows[1].url == "/a?x=1" and rows[1].user is None and rows[1].method == "GET"
    assert rows[2].ts == dt.datetime(2025, 3, 3, 5, 0, 0) and rows[2].user == "bob"
    assert all(rows[i].malformed is not None for i in range(3, 10))


def test_person_values_rules(spark):
    # made-up feed values for the test
    vals = ["Ann 30 1", "Łucja 7 0", "Bo 2147483648 1", "Cy x 1", "Di 3", "Ed 1 0 extra", " Fa 1 1",
            "Gi\t1 1", "", "Ho 01 0"]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)], "partition int, offset long, value string")
    got = {r.offset: (r.name, r.age, r.sex) for r in parse_person_values(df).collect() if r.malformed is None}
    assert got == {0: ("Ann", 30, 1), 1: ("Łucja", 7, 0), 9: ("Ho", 1, 0)}


def test_read_lines_keeps_empty_and_tabs(spark):
    d = tempfile.mkdtemp(prefix="tidemark-text-")
    for name, body in [("a.log", "x\n\n\ty z\n"), ("b.log", "last\n")]:
        with open(os.path.join(d, name), "w") as f:
            f.write(body)
    assert sorted(r.line for r in read_lines(spark, d).collect()) == sorted(["x", "", "\ty z", "last"])


def test_read_sensor_lines_fails_fast(spark):
    good = tempfile.mkdtemp(prefix="tidemark-csv-")
    with open(os.path.join(good, "a.csv"), "w") as f:
        f.write("tank-1,100,5\ntank-2,101,\n")
    rows = sorted(tuple(r) for r in read_sensor_lines(spark, good).collect())
    assert rows == [("tank-1", dt.datetime(1970, 1, 1, 0, 1, 40), 5), ("tank-2", dt.datetime(1970, 1, 1, 0, 1, 41), None)]
    bad = tempfile.mkdtemp(prefix="tidemark-csv-")
    with open(os.path.join(bad, "a.csv"), "w") as f:
        f.write("tank-1,100\n")
    with pytest.raises(Exception):
        read_sensor_lines(spark, bad).collect()
