"""Ingest jobs: validate raw logs, quarantine bad rows with a reason and write
clean, replay-free tables. A target that exists is an error unless the caller
asks to overwrite it, so a re-run leaves each record once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import seconds_to_ts, utc_day
from tidemark.operators.dedup import drop_replays
from tidemark.sinks.tables import write_days
from tidemark.sources.tables import read_log

# Shop behaviours accepted as written (no trimming or case folding).
BEHAVIORS = ["pv", "cart", "fav", "buy"]


def _behavior_checked(spark, folder):
    rows = drop_replays(read_log(spark, folder, "behavior_log"))
    reason = (F.when(F.col("behavior").isNull() | ~F.col("behavior").isin(BEHAVIORS), F.lit("unknown behavior"))
              .when(F.col("user_id").isNull(), F.lit("missing user_id"))
              .when(F.col("item_id").isNull(), F.lit("missing item_id"))
              .when(F.col("ts").isNull(), F.lit("missing ts")))
    return rows.withColumn("reason", reason)


def ingest_behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid behaviour rows, one per seq, with a UTC timestamp and day."""
    ok = _behavior_checked(spark, folder).where(F.col("reason").isNull())
    return ok.select("seq", "user_id", "item_id", "category_id", "behavior",
                     seconds_to_ts("ts").alias("ts")).withColumn("day", utc_day("ts"))


def behavior_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _behavior_checked(spark, folder).where(F.col("reason").isNotNull())


def write_behavior_log(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Clean rows partitioned by day; invalid rows to the quarantine table."""
    write_days(ingest_behavior_log(spark, folder), f"{out}/behavior", mode)
    behavior_quarantine(spark, folder).write.mode(mode).parquet(f"{out}/quarantine")


def _orders_checked(spark, folder):
    rows = drop_replays(read_log(spark, folder, "order_log"))
    reason = (F.when(F.col("event_type").isNull() | ~F.col("event_type").isin("create", "pay"), F.lit("unknown event_type"))
              .when((F.col("event_type") == "pay") & (F.col("tx_id").isNull() | (F.col("tx_id") == "")),
                    F.lit("pay without tx_id")))
    return rows.withColumn("reason", reason)


def _receipts_checked(spark, folder):
    rows = drop_replays(read_log(spark, folder, "receipt_log"))
    return rows.withColumn("reason", F.when(F.col("tx_id") == "", F.lit("empty tx_id")))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    ok = _orders_checked(spark, folder).where(F.col("reason").isNull())
    return ok.select("seq", "order_id", "event_type",
                     F.when(F.col("event_type") == "pay", F.col("tx_id")).alias("tx_id"),
                     seconds_to_ts("ts").alias("ts"))


def clean_receipts(spark: SparkSession, folder: str) -> DataFrame:
    ok = _receipts_checked(spark, folder).where(F.col("reason").isNull())
    return ok.select("seq", "tx_id", "pay_channel", seconds_to_ts("ts").alias("ts"))


def ingest_order_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Valid order events and receipts in one typed table tagged by source."""
    o = clean_orders(spark, folder).select(
        "seq", F.lit("order").alias("source"), "order_id", "event_type", "tx_id",
        F.lit(None).cast("string").alias("pay_channel"), "ts")
    r = clean_receipts(spark, folder).select(
        "seq", F.lit("receipt").alias("source"), F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("string").alias("event_type"), "tx_id", "pay_channel", "ts")
    return o.unionByName(r)


def write_order_logs(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Orders and receipts to their own clean tables, invalid rows to quarantine."""
    clean_orders(spark, folder).write.mode(mode).parquet(f"{out}/orders")
    clean_receipts(spark, folder).write.mode(mode).parquet(f"{out}/receipts")
    bad_orders = _orders_checked(spark, folder).where(F.col("reason").isNotNull()).select(
        F.lit("order").alias("source"), "seq", "reason")
    bad_receipts = _receipts_checked(spark, folder).where(F.col("reason").isNotNull()).select(
        F.lit("receipt").alias("source"), "seq", "reason")
    bad_orders.unionByName(bad_receipts).write.mode(mode).parquet(f"{out}/quarantine")


INGEST_BEHAVIOR_LOG_SQL = """
SELECT seq, user_id, item_id, category_id, behavior, epoch_ms(ts * 1000) AS ts,
       CAST(epoch_ms(ts * 1000) AS DATE) AS day
FROM (SELECT DISTINCT * FROM behavior_log)
WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
"""

INGEST_ORDER_LOGS_SQL = """
SELECT seq, 'order' AS source, order_id, event_type, CASE WHEN event_type = 'pay' THEN tx_id END AS tx_id,
       NULL AS pay_channel, epoch_ms(ts * 1000) AS ts
FROM (SELECT DISTINCT * FROM order_log)
WHERE event_type = 'create' OR (event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '')
UNION ALL
SELECT seq, 'receipt', NULL, NULL, tx_id, pay_channel, epoch_ms(ts * 1000)
FROM (SELECT DISTINCT * FROM receipt_log) WHERE tx_id <> ''
"""

BEHAVIOR_QUARANTINE_SQL = """
SELECT *, CASE WHEN behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy') THEN 'unknown behavior'
               WHEN user_id IS NULL THEN 'missing user_id' WHEN item_id IS NULL THEN 'missing item_id'
               ELSE 'missing ts' END AS reason
FROM (SELECT DISTINCT * FROM behavior_log)
WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy') OR user_id IS NULL OR item_id IS NULL
   OR ts IS NULL
"""
