"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

LOGS = ["behavior_log", "access_lines", "ad_click_log", "marketing_log", "login_log",
        "order_log", "receipt_log", "sensor_log", "profile_feed"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOGS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_matches(df, folder: str, sql: str):
    got = canon(df.collect())
    exp = canon(duck(folder).execute(sql).fetchall())
    assert len(got) == len(exp), (len(got), len(exp))
    for a, b in zip(got, exp):
        assert a == b, (a, b)
    return got
