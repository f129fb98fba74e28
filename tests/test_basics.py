"""Jobs without reference SQL, checked by round trips and invariants."""

import json

import duckdb

from tidemark.plans import basics, custom


def test_click_json_round_trip(spark, sf_small):
    docs = {r.seq: json.loads(r.doc) for r in basics.scalar_map_json(spark, sf_small).collect()}
    rows = duckdb.sql(f"SELECT DISTINCT seq, province, city, ad_id FROM '{sf_small}/ad_click_log.parquet'").fetchall()
    assert len(docs) == len(rows)
    for seq, province, city, ad in rows:
        assert docs[seq] == {"province": province, "city": city, "ad_id": str(ad)}


def test_resource_per_task_labels_every_row(spark, sf_small):
    out = custom.udf_lifecycle(spark, sf_small).collect()
    n = duckdb.sql(f"SELECT count(DISTINCT seq) FROM '{sf_small}/sensor_log.parquet'").fetchall()[0][0]
    assert len(out) == n
    assert all(r.label == "Tank " + r.sensor_id.replace("tank-", "") and r.task >= 0 for r in out)
