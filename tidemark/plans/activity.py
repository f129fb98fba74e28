"""Cross-log tables: one activity table and a tagged order/receipt table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import seconds_to_ts
from tidemark.operators.routing import tagged_union, union_all as union_frames
from tidemark.sources.tables import read_log


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Shop, ad and login events in one activity table, every row kept."""
    behavior = read_log(spark, folder, "behavior_log").select(
        F.lit("behavior").alias("source"), "seq", "user_id", seconds_to_ts("ts").alias("ts"),
        F.col("behavior").alias("kind"))
    clicks = read_log(spark, folder, "ad_click_log").select(
        F.lit("ad_click").alias("source"), "seq", "user_id", seconds_to_ts("ts").alias("ts"),
        F.lit("click").alias("kind"))
    logins = read_log(spark, folder, "login_log").select(
        F.lit("login").alias("source"), "seq", "user_id", seconds_to_ts("ts").alias("ts"),
        F.col("event_type").alias("kind"))
    return union_frames([behavior, clicks, logins])


def connect_comap(spark: SparkSession, folder: str) -> DataFrame:
    """Order events and receipts, two record types, in one tagged table."""
    orders = read_log(spark, folder, "order_log").select(
        "seq", "tx_id", seconds_to_ts("ts").alias("ts"), "order_id", "event_type")
    receipts = read_log(spark, folder, "receipt_log").select(
        "seq", "tx_id", seconds_to_ts("ts").alias("ts"), "pay_channel")
    out = tagged_union({"order": orders, "receipt": receipts}, tag="side")
    return out.select("side", "seq", "tx_id", "ts", "order_id", "event_type", "pay_channel")


UNION_ALL_SQL = """
SELECT 'behavior' AS source, seq, user_id, epoch_ms(ts * 1000) AS ts, behavior AS kind FROM behavior_log
UNION ALL SELECT 'ad_click', seq, user_id, epoch_ms(ts * 1000), 'click' FROM ad_click_log
UNION ALL SELECT 'login', seq, user_id, epoch_ms(ts * 1000), event_type FROM login_log
"""

CONNECT_COMAP_SQL = """
SELECT 'order' AS side, seq, tx_id, epoch_ms(ts * 1000) AS ts, order_id, event_type, NULL AS pay_channel
FROM order_log
UNION ALL SELECT 'receipt', seq, tx_id, epoch_ms(ts * 1000), NULL, NULL, pay_channel FROM receipt_log
"""
