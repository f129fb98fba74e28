"""Windowed stream aggregates closed by event-time watermarks (append mode:
each window is emitted once, when the watermark passes its end)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import millis_to_ts, seconds_to_ts
from tidemark.operators.alerts import PASS
from tidemark.operators.ranking import top_k
from tidemark.sources.access_log import parse_access_lines, requests
from tidemark.streaming.io import start_batches, start_files, write_batch
from tidemark.streaming.sliding import each_window, highest_in_windows, sliding_runs

ASCENDING = "1 millisecond"


def _views(stream: DataFrame, *cols: str) -> DataFrame:
    return (stream.where(F.col("behavior") == "pv").select("seq", *cols, seconds_to_ts("ts").alias("ts"))
            .withWatermark("ts", ASCENDING))


def distinct_in_panes(df: DataFrame, pane: str, ids: list[str], keys: list[str]) -> DataFrame:
    """Collapse replays: one row per tumbling ``pane`` window, record id and key.

    This is a watermarked aggregation, so a row is only discarded as late
    once its pane has been finalized; a replay has the same time as its
    original and so meets it in the same pane.
    """
    return df.groupBy(F.window("ts", pane).alias("p"), *ids, *keys).agg(F.count(F.lit(1)).alias("_copies"))


def page_views(stream: DataFrame) -> DataFrame:
    """Hourly distinct page views of a behaviour-log stream under an ascending
    watermark: replays collapse per (hour, seq), then each hour is counted."""
    views = distinct_in_panes(_views(stream), "1 hour", ["seq"], [])
    hourly = views.groupBy("p").agg(F.count(F.lit(1)).alias("views"))
    return hourly.select(F.col("p.start").alias("window_start"), F.col("p.end").alias("window_end"), "views")


def unique_visitors(stream: DataFrame) -> DataFrame:
    """Hourly distinct viewers: distinct (hour, user) pairs, then a count per
    hour, two chained watermarked aggregates."""
    pairs = _views(stream, "user_id").groupBy(F.window("ts", "1 hour").alias("w"), "user_id").agg(
        F.count(F.lit(1)).alias("_n"))
    hourly = pairs.groupBy("w").agg(F.count(F.lit(1)).alias("visitors"))
    return hourly.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "visitors")


def item_window_counts(stream: DataFrame, *, size: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    views = distinct_in_panes(_views(stream, "item_id"), slide, ["seq"], ["item_id"])
    counts = views.groupBy(F.window(F.window_time("p"), size, slide).alias("w"), "item_id").agg(
        F.count(F.lit(1)).alias("views"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "item_id", "views")


def start_ranked(counts: DataFrame, key: str, measure: str, out: str, checkpoint: str, k: int = 3):
    """Rank the counts of each closed window per micro-batch. In append mode a
    window's counts are all emitted in the batch that closes it, so ranking
    each batch is exact; the batch ranking uses the group-limited top-k."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k(batch, ["window_end"], [F.col(measure).desc(), F.col(key).asc()], k)
        write_batch(ranked.select("window_start", "window_end", F.col("rank").cast("int"), key, measure),
                    out, batch_id)

    return start_batches(counts, handle, checkpoint)


def start_hot_items(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Top three items per sliding hour, emitted as the watermark closes each window."""
    return start_ranked(item_window_counts(stream), "item_id", "views", out, checkpoint)


def start_hot_urls(lines: DataFrame, out: str, checkpoint: str, *, delay_s: int = 60, size_s: int = 600, slide_s: int = 5) -> StreamingQuery:
    """Top three URLs per ten-minute window sliding by five seconds, written once
    the one-minute disorder delay has passed (pane-ring operator)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ranked = highest_in_windows(batch, "url", "requests", 3, size_s=size_s, slide_s=slide_s)
        write_batch(ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "requests"), out, batch_id)

    reqs = requests(parse_access_lines(lines)).select("seq", "url", "ts")
    return start_batches(sliding_runs(reqs, ["url"], size_s=size_s, slide_s=slide_s, delay_s=delay_s, name="requests"), handle, checkpoint)


def start_ad_clicks(stream: DataFrame, table: str, checkpoint: str, *, delay_s: int = 60, **windows) -> StreamingQuery:
    """Clicks per province and ad in one-hour windows sliding by five seconds, each
    window added to ``table`` once the delay has passed (pane-ring operator).

    A click is in 720 windows, so the table holds runs of windows with equal
    counts instead; ``read_ad_clicks`` returns the windows."""
    clicks = stream.select("seq", "province", "ad_id", seconds_to_ts("ts").alias("ts"))
    return start_files(sliding_runs(clicks, ["province", "ad_id"], delay_s=delay_s, name="clicks", **windows), table, checkpoint)


def start_filtered_ad_clicks(flags: DataFrame, table: str, checkpoint: str, **windows) -> StreamingQuery:
    """``start_ad_clicks`` over those clicks that pass the flood filter, from a stream
    of its flags (``stateful.click_flags``), which a query of its own writes."""
    return start_ad_clicks(flags.where(F.col("status") == PASS).withColumn("ts", F.unix_seconds("ts")), table, checkpoint, **windows)


def read_ad_clicks(spark: SparkSession, table: str, **windows) -> DataFrame:
    return each_window(spark.read.parquet(table), **windows).select("window_start", "window_end", "province", "ad_id", "clicks")


def marketing_events(stream: DataFrame, *, delay: str = "5 seconds") -> DataFrame:
    return stream.withColumn("ts", millis_to_ts("ts")).withWatermark("ts", delay)


def visitor_bitmaps(views: DataFrame) -> DataFrame:
    """Per hour and user-id bucket, the bitmap of the users in ``views`` (exact
    for non-negative ids). Bitmaps merge map-side and can be joined later."""
    rows = views.where(F.col("behavior") == "pv").select("user_id", seconds_to_ts("ts").alias("ts"))
    return rows.groupBy(F.window("ts", "1 hour").alias("w"), F.bitmap_bucket_number("user_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("bits")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "bucket", "bits")


def start_visitor_serving(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Add the visitors of every micro-batch to a serving table as rows arrive.

    A batch writes the bitmaps of its own views only; ``serving_visitor_counts``
    merges them. So the job keeps no state, and a view counts however late it is."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(visitor_bitmaps(batch), table, batch_id)

    return start_batches(stream.select("behavior", "user_id", "ts"), handle, checkpoint)


def serving_visitor_counts(spark, table: str) -> DataFrame:
    """Current hourly visitors of the serving table: the merged bitmap of each
    hour and bucket, counted and summed."""
    from tidemark.streaming.io import read_batches

    merged = read_batches(spark, table).groupBy("window_start", "window_end", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    return merged.groupBy("window_start", "window_end").agg(
        F.sum(F.bitmap_count("bits")).cast("long").alias("visitors"))


def channel_counts(stream: DataFrame, *, delay: str = "5 seconds", size: str = "1 minute",
                   slide: str = "5 seconds") -> DataFrame:
    """Marketing events per channel and behaviour in sliding windows, closed by
    the watermark. Identical rows collapse within their pane first (they share
    every column, time included)."""
    ev = marketing_events(stream.withColumn("ts_ms", F.col("ts")), delay=delay).where(F.col("channel").isNotNull())
    distinct = ev.groupBy(F.window("ts", slide).alias("p"), "user_id", "behavior", "channel", "ts_ms").agg(
        F.count(F.lit(1)).alias("_copies"))
    counts = distinct.groupBy(F.window(F.window_time("p"), size, slide).alias("w"), "channel", "behavior").agg(
        F.count(F.lit(1)).alias("events"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "channel", "behavior", "events")


def sensor_sessions(stream: DataFrame, *, gap: str = "5 seconds", delay: str = "1 minute") -> DataFrame:
    """Per sensor activity sessions closed by the watermark: bounds, readings
    (distinct seq, so replays count once), highest level and member seqs."""
    rows = stream.select("seq", "sensor_id", "level", seconds_to_ts("ts").alias("ts")).withWatermark("ts", delay)
    s = rows.groupBy(F.session_window("ts", gap).alias("s"), "sensor_id").agg(
        F.sort_array(F.collect_set("seq")).alias("members"), F.max("level").alias("max_level"))
    return s.select("sensor_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    F.size("members").cast("long").alias("readings"), "max_level", "members")
