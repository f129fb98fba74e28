"""App marketing events: channel behaviour counts and the clean daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import millis_to_ts, utc_day
from tidemark.operators.dedup import drop_identical
from tidemark.operators.patterns import next_matching
from tidemark.operators.windows import sliding_counts
from tidemark.sinks.tables import write_days
from tidemark.sources.tables import read_log

# Behaviours the app reports; anything else is quarantined by the ingest job.
BEHAVIORS = ["BROWSE", "CLICK", "PURCHASE", "UNINSTALL"]
ACTIVE = BEHAVIORS[:3]


def channel_behavior_counts(spark: SparkSession, folder: str, *, size: int = 60,
                            slide: int = 5) -> DataFrame:
    """Events per channel and behaviour (as written) in one-minute windows
    sliding by five seconds; identical rows are one event."""
    events = drop_identical(read_log(spark, folder, "marketing_log")).where(F.col("channel").isNotNull())
    counts = sliding_counts(events.withColumn("ts", millis_to_ts("ts")), "ts", size, slide,
                            ["channel", "behavior"], name="events")
    return counts.select("window_start", "window_end", "channel", "behavior", "events")


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    events = drop_identical(read_log(spark, folder, "marketing_log"))
    reason = (F.when(~F.col("behavior").isin(BEHAVIORS) | F.col("behavior").isNull(), F.lit("unknown behavior"))
              .when(F.col("channel").isNull(), F.lit("missing channel")))
    return events.withColumn("reason", reason)


def ingest_marketing_log(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct events with a millisecond UTC timestamp and their UTC day."""
    ok = _checked(spark, folder).where(F.col("reason").isNull())
    return ok.select("user_id", "behavior", "channel", millis_to_ts("ts").alias("ts")).withColumn(
        "day", utc_day("ts"))


def marketing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(spark, folder).where(F.col("reason").isNotNull())


def write_marketing_log(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    write_days(ingest_marketing_log(spark, folder), f"{out}/events", mode)
    marketing_quarantine(spark, folder).write.mode(mode).parquet(f"{out}/quarantine")


def channel_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's new devices are active again ``day_no`` days later, per channel.

    A device belongs to the day and channel of its first activity (of equally
    early ones, the first channel by name); later activity counts in any
    channel. Events shrink to one row per device and day before anything else.
    """
    events = read_log(spark, folder, "marketing_log").where(F.col("behavior").isin(ACTIVE) & F.col("channel").isNotNull())
    days = events.groupBy("user_id", utc_day(millis_to_ts("ts")).alias("day")).agg(F.min(F.struct("ts", "channel")).alias("first"))
    days = days.withColumn("start", F.min("first").over(Window.partitionBy("user_id")))
    cohort_day = utc_day(millis_to_ts("start.ts"))
    active = days.groupBy(cohort_day.alias("cohort_day"), F.col("start.channel").alias("channel"), F.date_diff("day", cohort_day).alias("day_no")).agg(
        F.count("*").alias("retained"))
    devices = F.max(F.when(F.col("day_no") == 0, F.col("retained"))).over(Window.partitionBy("cohort_day", "channel"))
    return active.withColumn("devices", devices).select("cohort_day", "channel", "day_no", "devices", "retained",
                                                        (F.col("retained") / F.col("devices")).alias("retention"))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The channels that lead devices to their purchases: by first contact, last contact and shared credit.

    A contact is a view or click that came through a channel. It counts for the
    device's next purchase, at once or later, and for all purchases of that
    moment. ``credit`` shares each purchase among its contacts.
    """
    events = drop_identical(read_log(spark, folder, "marketing_log")).withColumn("ts", millis_to_ts("ts"))
    bought = F.col("behavior") == "PURCHASE"
    events = events.where(bought | (F.col("behavior").isin("BROWSE", "CLICK") & F.col("channel").isNotNull()))
    moments = events.groupBy("user_id", "ts", bought.alias("bought"), F.when(~bought, F.col("channel")).alias("channel")).agg(F.count("*").alias("n"))
    led = next_matching(moments, ["user_id"], ["ts", "bought", "channel"], F.col("bought"), ["ts", "n"]).where("NOT bought AND next IS NOT NULL")
    shares = led.groupBy("user_id", "next", "channel").agg(F.sum("n").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    purchase = Window.partitionBy("user_id", "next")
    shares = shares.select("channel", F.col("next.n").alias("purchases"), (F.col("n") / F.sum("n").over(purchase)).alias("share"),
                           (F.min(F.struct("first", "channel")).over(purchase)["channel"] == F.col("channel")).alias("is_first"),
                           (F.min(F.struct(-F.unix_micros("last"), "channel")).over(purchase)["channel"] == F.col("channel")).alias("is_last"))
    none = F.lit(0)
    return shares.groupBy("channel").agg(F.sum("purchases").alias("purchases"), F.sum(F.when(F.col("is_first"), F.col("purchases")).otherwise(none)).alias("first_touch"),
                                         F.sum(F.when(F.col("is_last"), F.col("purchases")).otherwise(none)).alias("last_touch"),
                                         F.sum(F.col("purchases") * F.col("share")).alias("credit"))


CHANNEL_RETENTION_SQL = """
WITH a AS (SELECT user_id, ts, channel, ts // 86400000 AS day FROM marketing_log
           WHERE behavior IN ('BROWSE', 'CLICK', 'PURCHASE') AND channel IS NOT NULL),
f AS (SELECT user_id, min(ts) // 86400000 AS start, arg_min(channel, (ts, channel)) AS channel FROM a GROUP BY user_id),
r AS (SELECT start, f.channel, day - start AS day_no, count(DISTINCT user_id) AS retained FROM f JOIN a USING (user_id) GROUP BY ALL),
d AS (SELECT start, channel, count(*) AS devices FROM f GROUP BY ALL)
SELECT CAST(epoch_ms(start * 86400000) AS DATE) AS cohort_day, channel, day_no, devices, retained, retained / devices AS retention
FROM r JOIN d USING (start, channel)
"""

CHANNEL_BEHAVIOR_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT user_id, behavior, channel, ts FROM marketing_log WHERE channel IS NOT NULL),
w AS (SELECT channel, behavior, ts - ts % 5000 - k * 5000 AS ws FROM e, range(0, 12) x(k))
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 60000) AS window_end, channel, behavior,
       count(*) AS events
FROM w GROUP BY ws, channel, behavior
"""

INGEST_MARKETING_LOG_SQL = """
SELECT user_id, behavior, channel, epoch_ms(ts) AS ts, CAST(epoch_ms(ts) AS DATE) AS day
FROM (SELECT DISTINCT user_id, behavior, channel, ts FROM marketing_log)
WHERE behavior IN ('BROWSE', 'CLICK', 'PURCHASE', 'UNINSTALL') AND channel IS NOT NULL
"""

CHANNEL_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM marketing_log),
p AS (SELECT user_id, ts, count(*) AS k, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pt FROM e WHERE behavior = 'PURCHASE' GROUP BY user_id, ts),
t AS (SELECT p.user_id, p.ts AS bought, k, e.ts, channel FROM p JOIN e ON e.user_id = p.user_id AND e.ts <= p.ts AND (pt IS NULL OR e.ts > pt)
      WHERE behavior IN ('BROWSE', 'CLICK') AND channel IS NOT NULL),
w AS (SELECT user_id, bought, count(*) AS n, arg_min(channel, (ts, channel)) AS f, arg_min(channel, (-ts, channel)) AS l FROM t GROUP BY user_id, bought),
c AS (SELECT user_id, bought, k, channel, count(*) AS own FROM t GROUP BY ALL)
SELECT channel, sum(k)::BIGINT AS purchases, coalesce(sum(k) FILTER (f = channel), 0)::BIGINT AS first_touch,
       coalesce(sum(k) FILTER (l = channel), 0)::BIGINT AS last_touch, sum(k * own / n) AS credit
FROM c JOIN w USING (user_id, bought) GROUP BY channel
"""
