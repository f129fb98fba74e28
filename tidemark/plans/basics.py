"""Everyday projections, filters, flattening and scalar functions over the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.report import RULE, ranked_lines
from tidemark.functions.time import seconds_to_ts, utc_text
from tidemark.operators.dedup import drop_replays
from tidemark.operators.windows import sliding_sums
from tidemark.plans import weblog
from tidemark.sources.tables import read_log


def project(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tank readings: timestamp from epoch seconds, the fill ratio
    (level out of 100) and the (sensor, level) key pair."""
    rows = drop_replays(read_log(spark, folder, "sensor_log"))
    return rows.select("seq", seconds_to_ts("ts").alias("ts"), F.col("sensor_id").alias("key"),
                       F.col("level").alias("value"), (F.col("level") / 100.0).alias("fill_ratio"))


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cart additions (behaviour exactly 'cart'), one per seq, with a known
    category: the input of basket analyses."""
    rows = read_log(spark, folder, "behavior_log").where(
        (F.col("behavior") == "cart") & F.col("category_id").isNotNull())
    return drop_replays(rows).select("seq", "user_id", "item_id", seconds_to_ts("ts").alias("ts"))


def flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-empty path segment of every request's URL (query string
    removed), with its 1-based position."""
    reqs = weblog.scan_access_log(spark, folder)
    path = F.split(F.col("url"), r"\?", 2).getItem(0)
    segs = F.filter(F.split(path, "/", -1), lambda s: s != "")
    return reqs.select("seq", F.posexplode(segs).alias("_p", "segment")).select(
        "seq", (F.col("_p") + 1).cast("int").alias("position"), "segment")


def scalar_string(spark: SparkSession, folder: str) -> DataFrame:
    """Login address parts: the first octet as a number, the address's second
    character and a user key, from split, index, substring, concat and casts."""
    rows = drop_replays(read_log(spark, folder, "login_log"))
    octet = F.get(F.split(F.col("ip"), r"\.", -1), F.lit(0))
    return rows.select("seq", "user_id", "ip", octet.try_cast("int").alias("first_octet"),
                       F.substring("ip", 2, 1).alias("second_char"),
                       F.concat(F.lit("user-"), F.col("user_id").cast("string")).alias("user_key"))


def scalar_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Order event times: epoch milliseconds, two text layouts and the next
    UTC midnight."""
    rows = drop_replays(read_log(spark, folder, "order_log")).withColumn("t", seconds_to_ts("ts"))
    return rows.select("seq", (F.col("ts") * 1000).alias("ts_ms"), utc_text(F.col("t")).alias("ts_text"),
                       F.date_format("t", "yyyy/MM/dd-HH:mm:ss").alias("ts_compact"),
                       (F.date_trunc("day", "t") + F.expr("INTERVAL 1 DAY")).alias("next_midnight"))


def scalar_math(spark: SparkSession, folder: str) -> DataFrame:
    """Level arithmetic for dashboards: tripled, parity, distance from half
    full, decile band, and a packed (level << 8 | level & 15) code."""
    rows = drop_replays(read_log(spark, folder, "sensor_log")).where(F.col("level").isNotNull())
    lv = F.col("level")
    return rows.select("seq", "level", (lv * 3).alias("tripled"), F.pmod(lv, F.lit(2)).alias("parity"),
                       F.abs(lv - 50).alias("from_half"), (lv.cast("long") / 10).cast("long").alias("decile"),
                       F.shiftleft(lv, 8).bitwiseOR(lv.bitwiseAND(15)).alias("packed"))


def scalar_map_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each click as a JSON object of string fields (a string map), for a
    document store."""
    rows = drop_replays(read_log(spark, folder, "ad_click_log"))
    doc = F.to_json(F.create_map(F.lit("province"), F.col("province"), F.lit("city"), F.col("city"),
                                 F.lit("ad_id"), F.col("ad_id").cast("string")))
    return rows.select("seq", doc.alias("doc"))


def window_sliding(spark: SparkSession, folder: str, *, size: int = 10, slide: int = 5) -> DataFrame:
    """Per tank readings and level totals in ten-second event-time windows
    sliding by five seconds."""
    rows = drop_replays(read_log(spark, folder, "sensor_log")).select(
        "sensor_id", "level", seconds_to_ts("ts").alias("ts"))
    out = sliding_sums(rows, "ts", size, slide, ["sensor_id"],
                       {"readings": F.lit(1).cast("long"),
                        "level_sum": F.coalesce(F.col("level"), F.lit(0)).cast("long")})
    return out.select("sensor_id", "window_start", "window_end", "readings", "level_sum")


def ranked_report(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-URL ranking rendered as one text block per window."""
    ranked = weblog.hot_urls(spark, folder)
    line = F.format_string("No%d: url=%s requests=%d", "rank", "url", "requests")
    return ranked.groupBy("window_end").agg(ranked_lines(F.col("rank"), line).alias("_body")).select(
        "window_end", F.concat_ws("\n", F.concat(F.lit("window_end="), utc_text(F.col("window_end"))),
                                  F.col("_body"), F.lit(RULE)).alias("report"))


PROJECT_SQL = """
SELECT seq, epoch_ms(ts * 1000) AS ts, sensor_id AS key, level AS value, level / 100.0 AS fill_ratio
FROM (SELECT DISTINCT * FROM sensor_log)
"""

FILTER_ROWS_SQL = """
SELECT DISTINCT seq, user_id, item_id, epoch_ms(ts * 1000) AS ts FROM behavior_log
WHERE behavior = 'cart' AND category_id IS NOT NULL
"""

FLATTEN_SQL = f"""
WITH r AS ({weblog.SCAN_ACCESS_LOG_SQL}),
s AS (SELECT seq, list_filter(string_split(split_part(url, '?', 1), '/'), lambda x: x <> '') AS parts FROM r)
SELECT seq, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position, unnest(parts) AS segment FROM s
"""

SCALAR_STRING_SQL = """
SELECT seq, user_id, ip, TRY_CAST(split_part(ip, '.', 1) AS INTEGER) AS first_octet, substring(ip, 2, 1) AS second_char,
       'user-' || user_id AS user_key
FROM (SELECT DISTINCT * FROM login_log)
"""

SCALAR_DATETIME_SQL = """
SELECT seq, ts * 1000 AS ts_ms, strftime(epoch_ms(ts * 1000), '%Y-%m-%d %H:%M:%S') AS ts_text,
       strftime(epoch_ms(ts * 1000), '%Y/%m/%d-%H:%M:%S') AS ts_compact,
       date_trunc('day', epoch_ms(ts * 1000)) + INTERVAL 1 DAY AS next_midnight
FROM (SELECT DISTINCT * FROM order_log)
"""

SCALAR_MATH_SQL = """
SELECT seq, level, level * 3 AS tripled, level % 2 AS parity, abs(level - 50) AS from_half,
       CAST(level // 10 AS BIGINT) AS decile, (level << 8) | (level & 15) AS packed
FROM (SELECT DISTINCT * FROM sensor_log) WHERE level IS NOT NULL
"""

WINDOW_SLIDING_SQL = """
WITH w AS (SELECT sensor_id, level, ts - ts % 5 - k * 5 AS ws FROM (SELECT DISTINCT * FROM sensor_log), range(0, 2) x(k))
SELECT sensor_id, epoch_ms(ws * 1000) AS window_start, epoch_ms((ws + 10) * 1000) AS window_end,
       count(*) AS readings, coalesce(sum(level), 0)::BIGINT AS level_sum
FROM w GROUP BY ALL
"""

RANKED_REPORT_SQL = f"""
WITH r AS ({weblog.HOT_URLS_SQL})
SELECT window_end,
       'window_end=' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No' || rank || ': url=' || url || ' requests=' || requests, chr(10) ORDER BY rank)
       || chr(10) || '================' AS report
FROM r GROUP BY window_end
"""
