"""Shop traffic: trending items, page views and visitors per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import visitor_hash
from tidemark.functions.report import RULE, ranked_lines
from tidemark.functions.time import seconds_to_ts, utc_text
from tidemark.operators.ranking import top_k
from tidemark.operators.scan import running
from tidemark.operators.windows import sliding_counts, with_tumbling_window
from tidemark.plans.common import distinct_page_views
from tidemark.sources.tables import read_log

HOUR = 3600


def hot_items(spark: SparkSession, folder: str, *, size: int = HOUR, slide: int = 300,
              k: int = 3) -> DataFrame:
    """Top ``k`` most-viewed items per one-hour window sliding by five minutes.

    Views are counted per item and window from five-minute panes, then ranked
    by views descending and item id ascending.
    """
    views = distinct_page_views(spark, folder, "item_id")
    counts = sliding_counts(views, "ts", size, slide, ["item_id"], name="views")
    ranked = top_k(counts, ["window_end"], [F.col("views").desc(), F.col("item_id").asc()], k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "item_id", "views")


HOT_ITEMS_SQL = """
WITH pv AS (SELECT DISTINCT seq, item_id, ts FROM behavior_log WHERE behavior = 'pv'),
w AS (SELECT item_id, ts - ts % 300 - k * 300 AS ws FROM pv, range(0, 12) r(k)),
c AS (SELECT ws, item_id, count(*) AS views FROM w GROUP BY ws, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, item_id) AS rk FROM c)
SELECT epoch_ms(ws * 1000) AS window_start, epoch_ms((ws + 3600) * 1000) AS window_end,
       CAST(rk AS INTEGER) AS rank, item_id, views
FROM r WHERE rk <= 3
"""


def hot_items_report(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """One text block per window: a header with the window end, one line per
    ranked item, and a closing rule, joined by newlines."""
    ranked = hot_items(spark, folder, **kw)
    line = F.format_string("No%d: item=%d views=%d", "rank", "item_id", "views")
    return ranked.groupBy("window_end").agg(ranked_lines(F.col("rank"), line).alias("_body")).select(
        "window_end",
        F.concat_ws("\n", F.concat(F.lit("window_end="), utc_text(F.col("window_end"))),
                    F.col("_body"), F.lit(RULE)).alias("report"))


def write_hot_items_report(report: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Each report is one multi-line text record in the output folder."""
    report.select("report").write.mode(mode).text(out)


def page_views(spark: SparkSession, folder: str, *, hours: int = 1) -> DataFrame:
    """Distinct page views per UTC hour."""
    views = views_of(spark, folder)
    return (with_tumbling_window(views, "ts", hours * HOUR)
            .groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("views")))


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct viewing users per UTC hour.

    Replays cannot change a set of users, so no seq de-duplication is needed:
    ``(hour, user)`` pairs are made distinct (a balanced shuffle on both
    columns) and then counted per hour with a map-side partial count.
    """
    views = raw_views(spark, folder, "user_id")
    pairs = with_tumbling_window(views, "ts", HOUR).select("window_start", "window_end", "user_id").distinct()
    return pairs.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("visitors"))


def unique_visitors_bitmap(spark: SparkSession, folder: str) -> DataFrame:
    """Set bits of a one-hash 2^29-bit visitor filter per UTC hour.

    The filter is held as Spark bitmaps: one 32 768-bit chunk per hour and
    bucket, built with ``bitmap_construct_agg`` (partial bitmaps merge with
    ``bitmap_or_agg`` map-side), then counted and summed.
    """
    views = raw_views(spark, folder, "user_id")
    h = visitor_hash(F.col("user_id"))
    chunks = (with_tumbling_window(views, "ts", HOUR).withColumn("_h", h)
              .groupBy("window_start", "window_end", F.bitmap_bucket_number("_h").alias("_b"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_h")).alias("_bits")))
    return chunks.groupBy("window_start", "window_end").agg(
        F.sum(F.bitmap_count("_bits")).cast("long").alias("visitors"))


def approx_unique_visitors(spark: SparkSession, folder: str, *, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewing users per UTC hour; sketches
    combine map-side, so the shuffle carries one sketch per hour and task."""
    views = raw_views(spark, folder, "user_id")
    return (with_tumbling_window(views, "ts", HOUR)
            .groupBy("window_start", "window_end")
            .agg(F.approx_count_distinct("user_id", rsd).alias("visitors_approx")))


def unique_visitors_running(spark: SparkSession, folder: str) -> DataFrame:
    """Always-current hourly visitor count, one row per first sighting.

    A user's first view in an hour is its lowest seq there; the count so far
    is a running count of first sightings in seq order, computed with the
    skew-safe bucketed scan so a busy hour is split over many tasks.
    """
    views = raw_views(spark, folder, "user_id")
    firsts = (with_tumbling_window(views, "ts", HOUR)
              .groupBy("window_start", "window_end", "user_id").agg(F.min("seq").alias("first_seq")))
    out = running(firsts, ["window_start"], ["first_seq"], {"visitors_so_far": ("count", None)})
    return out.select("window_start", "window_end", "user_id", "first_seq", "visitors_so_far")


def views_of(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return distinct_page_views(spark, folder, *cols)


def raw_views(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """Page-view rows with replays kept (for set-valued results)."""
    keep = list(dict.fromkeys(["seq", *cols, "ts"]))
    return (read_log(spark, folder, "behavior_log").where(F.col("behavior") == "pv")
            .select(*keep).withColumn("ts", seconds_to_ts("ts")))


_PV = "SELECT DISTINCT seq, user_id, item_id, ts FROM behavior_log WHERE behavior = 'pv'"

PAGE_VIEWS_SQL = f"""
SELECT epoch_ms((ts - ts % 3600) * 1000) AS window_start, epoch_ms((ts - ts % 3600 + 3600) * 1000) AS window_end,
       count(*) AS views
FROM ({_PV}) GROUP BY ALL
"""

UNIQUE_VISITORS_SQL = f"""
SELECT epoch_ms((ts - ts % 3600) * 1000) AS window_start, epoch_ms((ts - ts % 3600 + 3600) * 1000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM ({_PV}) GROUP BY ALL
"""

UNIQUE_VISITORS_BITMAP_SQL = f"""
WITH RECURSIVE v AS (SELECT DISTINCT ts - ts % 3600 AS h, CAST(user_id AS VARCHAR) AS u FROM ({_PV})),
fold(h, u, i, x) AS (
  SELECT h, u, 0, CAST(0 AS BIGINT) FROM v
  UNION ALL
  SELECT h, u, i + 1, (x * 20 + ascii(u[i + 1])) % 536870912 FROM fold WHERE i < length(u))
SELECT epoch_ms(h * 1000) AS window_start, epoch_ms((h + 3600) * 1000) AS window_end,
       count(DISTINCT x) AS visitors
FROM fold WHERE i = length(u) GROUP BY h
"""

UNIQUE_VISITORS_RUNNING_SQL = f"""
WITH f AS (SELECT ts - ts % 3600 AS h, user_id, min(seq) AS first_seq FROM ({_PV}) GROUP BY ALL)
SELECT epoch_ms(h * 1000) AS window_start, epoch_ms((h + 3600) * 1000) AS window_end, user_id, first_seq,
       count(*) OVER (PARTITION BY h ORDER BY first_seq) AS visitors_so_far
FROM f
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH r AS ({HOT_ITEMS_SQL})
SELECT window_end,
       'window_end=' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No' || rank || ': item=' || item_id || ' views=' || views, chr(10) ORDER BY rank)
       || chr(10) || '================' AS report
FROM r GROUP BY window_end
"""


def rolling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Live per-item view counter: each distinct page view with its item's
    views so far in seq order (skew-safe for a hot item)."""
    rows = raw_views(spark, folder, "item_id").select("seq", "item_id")
    out = running(rows, ["item_id"], ["seq"], {"views_so_far": ("count", None)}, dedup_on=["seq"])
    return out.select("seq", "item_id", "views_so_far")


ROLLING_SUM_SQL = """
SELECT seq, item_id, count(*) OVER (PARTITION BY item_id ORDER BY seq) AS views_so_far
FROM (SELECT DISTINCT seq, item_id FROM behavior_log WHERE behavior = 'pv')
"""
