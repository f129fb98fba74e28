"""Water-level sensors: lateness audits, alarms, running state and windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import millis_to_ts, seconds_to_ts
from tidemark.operators.alerts import first_rise_alarm, rising_alarms
from tidemark.operators.counting import count_sliding, count_tumbling, sessions
from tidemark.operators.dedup import drop_replays
from tidemark.operators.lateness import DROPPED, LATE_ACCEPTED, lateness_audit
from tidemark.operators.patterns import next_matching
from tidemark.operators.scan import running
from tidemark.operators.windows import sliding_sums, with_tumbling_window
from tidemark.sources.tables import read_log

AUDIT_COLS = ["seq", "sensor_id", "ts", "window_end", "watermark", "status"]


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings with replays kept, ``ts`` as a UTC timestamp."""
    return read_log(spark, folder, "sensor_log").withColumn("ts", seconds_to_ts("ts"))


def _level_sum():
    return F.coalesce(F.sum("level"), F.lit(0)).cast("long")


def _audit(spark, folder, delay, lateness=0, window=5):
    return lateness_audit(readings(spark, folder), window=window, delay=delay, lateness=lateness)


def watermark_ascending(spark: SparkSession, folder: str, *, window: float = 5) -> DataFrame:
    """Lateness audit under an ascending watermark (highest time so far minus 1 ms)."""
    return _audit(spark, folder, 0.001, window=window).select(*AUDIT_COLS)


def watermark_bounded(spark: SparkSession, folder: str, *, delay: float = 3, window: float = 5) -> DataFrame:
    """Lateness audit under a watermark trailing the highest time by ``delay`` seconds."""
    return _audit(spark, folder, delay, window=window).select(*AUDIT_COLS)


def watermark_punctuated(spark: SparkSession, folder: str, *, window: float = 5) -> DataFrame:
    """Lateness audit where every reading proposes its own time, with no delay."""
    return _audit(spark, folder, 0, window=window).select(*AUDIT_COLS)


def allowed_lateness(spark: SparkSession, folder: str, *, delay: float = 3, lateness: float = 2,
                     window: float = 5) -> DataFrame:
    """Per sensor and window, the readings a watermark with allowed lateness
    keeps, and how many of them came late."""
    audit = _audit(spark, folder, delay, lateness, window).where(F.col("status") != DROPPED)
    return audit.groupBy("sensor_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("status") == LATE_ACCEPTED, F.lit(1))).alias("late_readings"),
        _level_sum().alias("level_sum"))


def late_side_output(spark: SparkSession, folder: str, *, delay: float = 3, lateness: float = 2,
                     window: float = 5) -> DataFrame:
    """Readings too late even for the allowed lateness of their window."""
    audit = _audit(spark, folder, delay, lateness, window).where(F.col("status") == DROPPED)
    return audit.select("seq", "sensor_id", "ts", "level", "window_end", "watermark")


def _levelled(spark, folder):
    return readings(spark, folder).where(F.col("level").isNotNull()).select("seq", "sensor_id", "ts", "level")


def rising_alarm(spark: SparkSession, folder: str, *, duration: float = 5) -> DataFrame:
    """Every strictly rising run of levels that no new run interrupts within
    ``duration`` seconds of its start."""
    alarms = rising_alarms(_levelled(spark, folder), "sensor_id", duration=duration)
    return alarms.select("sensor_id", "run_start_seq", "run_start_ts", "deadline", "run_length",
                         "readings_to_deadline")


def tank_level_series(spark: SparkSession, folder: str, *, step: int = 60, longest_gap: int = 3600) -> DataFrame:
    """One level per tank and minute (``step`` seconds), on the straight line between its readings.

    Silences of more than ``longest_gap`` seconds are not bridged. ``gap_s`` is
    the time between the two readings, 0 where a reading falls on the minute.
    Of readings at the same time the one with the highest ``seq`` counts.
    """
    rows = _levelled(spark, folder).groupBy("sensor_id", "ts").agg(F.max_by("level", "seq").cast("double").alias("level"))
    rows = next_matching(rows, ["sensor_id"], ["ts"], F.lit(True), ["ts", "level"])
    at, following = F.unix_seconds("ts"), F.unix_seconds("next.ts")
    gap = following - at
    last = F.when(gap <= longest_gap, following - 1).otherwise(at)
    first = F.ceil(at / step) * step
    minutes = F.when(first <= last, F.sequence(first, last, F.lit(step).cast("long")))
    points = rows.select("sensor_id", "level", "next", at.alias("at"), gap.alias("gap"), F.explode(minutes).alias("minute"))
    own = F.col("minute") == F.col("at")
    between = F.col("level") + (F.col("next.level") - F.col("level")) * ((F.col("minute") - F.col("at")) / F.col("gap"))
    return points.select("sensor_id", F.timestamp_seconds("minute").alias("minute"), F.when(own, F.col("level")).otherwise(between).alias("level"),
                         F.when(own, 0).otherwise(F.col("gap")).alias("gap_s"))


def rising_alarm_once(spark: SparkSession, folder: str, *, duration: float = 5) -> DataFrame:
    """One alarm per tank at its first rise unless a fall or stall follows
    within ``duration`` seconds."""
    return first_rise_alarm(_levelled(spark, folder), "sensor_id", duration=duration).select(
        "sensor_id", "rise_seq", "rise_ts", "deadline")


def threshold_side_output(spark: SparkSession, folder: str, *, threshold: int = 5) -> DataFrame:
    """Readings above ``threshold`` go to the side branch, the rest (and null
    levels) to the main branch."""
    rows = drop_replays(readings(spark, folder))
    return rows.select("seq", "sensor_id", "ts", "level",
                       F.when(F.col("level") > threshold, F.lit("side")).otherwise(F.lit("main")).alias("branch"))


def write_branches(routed: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Each branch to its own table (one pass over the input per branch)."""
    for branch in ("main", "side"):
        routed.where(F.col("branch") == branch).drop("branch").write.mode(mode).parquet(f"{out}/{branch}")


def map_with_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its sensor's running level total in arrival order."""
    rows = readings(spark, folder).select("seq", "sensor_id", "ts", "level")
    out = running(rows, ["sensor_id"], ["seq"], {"_sum": ("sum", F.col("level"))}, dedup_on=["seq"])
    return out.select("seq", "sensor_id", "ts", "level",
                      F.coalesce(F.col("_sum"), F.lit(0)).cast("long").alias("level_sum"))


def rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with its sensor's highest level so far in arrival order."""
    rows = read_log(spark, folder, "sensor_log").select("seq", "sensor_id", "level")
    out = running(rows, ["sensor_id"], ["seq"], {"max_level": ("max", F.col("level"))}, dedup_on=["seq"])
    return out.select("seq", "sensor_id", "level", "max_level")


def keyed_timers(spark: SparkSession, folder: str, *, delay_ms: int = 0) -> DataFrame:
    """A ``reading`` row at each arrival and one ``timer`` row per sensor and
    distinct timer instant (arrival plus ``delay_ms``)."""
    rows = drop_replays(read_log(spark, folder, "sensor_log").select("seq", "sensor_id", "ingest_ms"))
    arrivals = rows.select(F.lit("reading").alias("kind"), "sensor_id", millis_to_ts("ingest_ms").alias("at"),
                           "seq")
    timers = (rows.groupBy("sensor_id", (F.col("ingest_ms") + delay_ms).alias("_due"))
              .agg(F.min("seq").alias("seq"))
              .select(F.lit("timer").alias("kind"), "sensor_id", millis_to_ts("_due").alias("at"), "seq"))
    return arrivals.unionByName(timers)


def window_tumbling(spark: SparkSession, folder: str, *, size: float = 5) -> DataFrame:
    """Per sensor and event-time window: count, level total and member seqs."""
    rows = with_tumbling_window(drop_replays(readings(spark, folder)), "ts", size)
    return rows.groupBy("sensor_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("readings"), _level_sum().alias("level_sum"),
        F.sort_array(F.collect_list("seq")).alias("members"))


def window_session(spark: SparkSession, folder: str, *, gap: float = 5) -> DataFrame:
    """Per sensor activity sessions split by more than ``gap`` seconds of silence."""
    rows = readings(spark, folder).select("seq", "sensor_id", "ts", "level")
    out = sessions(rows, ["sensor_id"], "ts", gap, {
        "max_level": F.max("level"), "members": F.sort_array(F.collect_list("seq"))})
    return out.select("sensor_id", "session_start", "session_end", "readings", "max_level", "members")


def _arrival_windows(spark, folder, size, slide):
    rows = drop_replays(read_log(spark, folder, "sensor_log")).select(
        "sensor_id", "level", millis_to_ts("ingest_ms").alias("ingest_ts"))
    out = sliding_sums(rows, "ingest_ts", size, slide, ["sensor_id"],
                       {"readings": F.lit(1).cast("long"), "level_sum": F.coalesce(F.col("level"), F.lit(0)).cast("long")})
    return out.select("sensor_id", "window_start", "window_end", "readings", "level_sum")


def window_proctime_tumbling(spark: SparkSession, folder: str, *, size: float = 3) -> DataFrame:
    """Per sensor level totals in tumbling windows of arrival time."""
    return _arrival_windows(spark, folder, size, size)


def window_proctime_sliding(spark: SparkSession, folder: str, *, size: float = 3, slide: float = 2) -> DataFrame:
    """Per sensor level totals in sliding windows of arrival time."""
    return _arrival_windows(spark, folder, size, slide)


def window_count_tumbling(spark: SparkSession, folder: str, *, size: int = 3) -> DataFrame:
    """Level totals over each complete group of ``size`` consecutive readings."""
    rows = read_log(spark, folder, "sensor_log").select("seq", "sensor_id", "level")
    out = count_tumbling(rows, ["sensor_id"], size, {"level_sum": _level_sum()})
    return out.select("sensor_id", "group_no", "first_seq", "last_seq", "level_sum")


def window_count_sliding(spark: SparkSession, folder: str, *, size: int = 3, slide: int = 2) -> DataFrame:
    """Level totals over the last ``size`` readings at every ``slide``-th reading."""
    rows = read_log(spark, folder, "sensor_log").select("seq", "sensor_id", "level")
    out = count_sliding(rows, ["sensor_id"], size, slide, {"level_sum": _level_sum()})
    return out.select("sensor_id", "fire_no", "last_seq", "readings", "level_sum")


def latest_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Final contents of a last-write-wins key-value store fed in seq order:
    each sensor's level of its highest-seq reading with a level."""
    rows = read_log(spark, folder, "sensor_log").where(F.col("level").isNotNull())
    return rows.groupBy(F.col("sensor_id").alias("key")).agg(
        F.max_by(F.col("level"), F.col("seq")).cast("string").alias("value"), F.max("seq").alias("seq"))


# Reference SQL (DuckDB dialect, the logs as views).

_R = "SELECT DISTINCT seq, sensor_id, ts, level, ingest_ms FROM sensor_log"


def _audit_sql(delay_ms: int, lateness_ms: int = 0) -> str:
    return f"""
WITH r AS (SELECT *, max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
           FROM ({_R})),
a AS (SELECT *, ts - ts % 5 AS ws, mx - {delay_ms} AS wm, (ts - ts % 5 + 5) * 1000 - 1 AS last FROM r)
SELECT seq, sensor_id, epoch_ms(ts * 1000) AS ts, epoch_ms(ws * 1000) AS window_start,
       epoch_ms((ws + 5) * 1000) AS window_end, epoch_ms(wm) AS watermark, level,
       CASE WHEN wm IS NULL OR wm < last THEN 'on_time'
            WHEN wm < last + {lateness_ms} THEN 'late_accepted' ELSE 'dropped' END AS status
FROM a
"""


WATERMARK_ASCENDING_SQL = f"SELECT seq, sensor_id, ts, window_end, watermark, status FROM ({_audit_sql(1)})"
WATERMARK_BOUNDED_SQL = f"SELECT seq, sensor_id, ts, window_end, watermark, status FROM ({_audit_sql(3000)})"
WATERMARK_PUNCTUATED_SQL = f"SELECT seq, sensor_id, ts, window_end, watermark, status FROM ({_audit_sql(0)})"

ALLOWED_LATENESS_SQL = f"""
SELECT sensor_id, window_start, window_end, count(*) AS readings,
       count(*) FILTER (WHERE status = 'late_accepted') AS late_readings,
       coalesce(sum(level), 0)::BIGINT AS level_sum
FROM ({_audit_sql(3000, 2000)}) WHERE status <> 'dropped' GROUP BY ALL
"""

LATE_SIDE_OUTPUT_SQL = f"""
SELECT seq, sensor_id, ts, level, window_end, watermark FROM ({_audit_sql(3000, 2000)}) WHERE status = 'dropped'
"""

_L = f"SELECT * FROM ({_R}) WHERE level IS NOT NULL"

RISING_ALARM_SQL = f"""
WITH p AS (SELECT *, lag(level) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS pl FROM ({_L})),
s AS (SELECT *, sum(CASE WHEN pl IS NULL OR level <= pl THEN 1 ELSE 0 END)
                 OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS run FROM p),
g AS (SELECT sensor_id, run, arg_min(seq, (ts, seq)) AS run_start_seq, min(ts) AS st, count(*) AS run_length,
             count(*) FILTER (WHERE ts <= st0 + 5) AS readings_to_deadline
      FROM (SELECT *, min(ts) OVER (PARTITION BY sensor_id, run) AS st0 FROM s) GROUP BY sensor_id, run),
n AS (SELECT *, lead(st) OVER (PARTITION BY sensor_id ORDER BY run) AS nst FROM g)
SELECT sensor_id, run_start_seq, epoch_ms(st * 1000) AS run_start_ts, epoch_ms((st + 5) * 1000) AS deadline,
       run_length, readings_to_deadline
FROM n WHERE nst IS NULL OR nst > st + 5
"""

TANK_LEVEL_SERIES_SQL = f"""
WITH r AS (SELECT sensor_id, ts, arg_max(level, seq)::DOUBLE AS level FROM ({_L}) GROUP BY sensor_id, ts),
n AS (SELECT *, lead(ts) OVER w AS nt, lead(level) OVER w AS nl FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)),
m AS (SELECT *, unnest(range((ts + 59) // 60 * 60, CASE WHEN nt - ts <= 3600 THEN nt ELSE ts + 1 END, 60)) AS m FROM n)
SELECT sensor_id, epoch_ms(m * 1000) AS minute, CASE WHEN m = ts THEN level ELSE level + (nl - level) * (m - ts) / (nt - ts) END AS level,
       CASE WHEN m = ts THEN 0 ELSE nt - ts END AS gap_s
FROM m
"""

RISING_ALARM_ONCE_SQL = f"""
WITH p AS (SELECT *, coalesce(lag(level) OVER (PARTITION BY sensor_id ORDER BY ts, seq), 0) AS pl FROM ({_L})),
f AS (SELECT sensor_id, arg_min(seq, (ts, seq)) AS rise_seq, min(ts) AS rise_ts FROM p WHERE level > pl
      GROUP BY sensor_id)
SELECT f.sensor_id, rise_seq, epoch_ms(rise_ts * 1000) AS rise_ts, epoch_ms((rise_ts + 5) * 1000) AS deadline
FROM f WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE p.sensor_id = f.sensor_id AND p.level <= p.pl
    AND (p.ts > f.rise_ts OR (p.ts = f.rise_ts AND p.seq > f.rise_seq)) AND p.ts <= f.rise_ts + 5)
"""

THRESHOLD_SIDE_OUTPUT_SQL = f"""
SELECT seq, sensor_id, epoch_ms(ts * 1000) AS ts, level, CASE WHEN level > 5 THEN 'side' ELSE 'main' END AS branch
FROM ({_R})
"""

MAP_WITH_STATE_SQL = f"""
SELECT seq, sensor_id, epoch_ms(ts * 1000) AS ts, level,
       coalesce(sum(level) OVER (PARTITION BY sensor_id ORDER BY seq), 0)::BIGINT AS level_sum
FROM ({_R})
"""

ROLLING_MAX_SQL = f"""
SELECT seq, sensor_id, level, max(level) OVER (PARTITION BY sensor_id ORDER BY seq) AS max_level FROM ({_R})
"""

KEYED_TIMERS_SQL = f"""
SELECT 'reading' AS kind, sensor_id, epoch_ms(ingest_ms) AS at, seq FROM ({_R})
UNION ALL
SELECT 'timer', sensor_id, epoch_ms(ingest_ms), min(seq) FROM ({_R}) GROUP BY sensor_id, ingest_ms
"""

WINDOW_TUMBLING_SQL = f"""
SELECT sensor_id, epoch_ms((ts - ts % 5) * 1000) AS window_start, epoch_ms((ts - ts % 5 + 5) * 1000) AS window_end,
       count(*) AS readings, coalesce(sum(level), 0)::BIGINT AS level_sum, list(seq ORDER BY seq) AS members
FROM ({_R}) GROUP BY ALL
"""

WINDOW_SESSION_SQL = f"""
WITH p AS (SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS pt FROM ({_R})),
s AS (SELECT *, sum(CASE WHEN pt IS NULL OR ts - pt > 5 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS sid FROM p)
SELECT sensor_id, epoch_ms(min(ts) * 1000) AS session_start, epoch_ms((max(ts) + 5) * 1000) AS session_end,
       count(*) AS readings, max(level) AS max_level, list(seq ORDER BY seq) AS members
FROM s GROUP BY sensor_id, sid
"""

WINDOW_PROCTIME_TUMBLING_SQL = f"""
SELECT sensor_id, epoch_ms(ingest_ms - ingest_ms % 3000) AS window_start,
       epoch_ms(ingest_ms - ingest_ms % 3000 + 3000) AS window_end,
       count(*) AS readings, coalesce(sum(level), 0)::BIGINT AS level_sum
FROM ({_R}) GROUP BY ALL
"""

WINDOW_PROCTIME_SLIDING_SQL = f"""
WITH w AS (SELECT sensor_id, level, ingest_ms - ingest_ms % 2000 - k * 2000 AS ws, ingest_ms FROM ({_R}), range(0, 2) x(k))
SELECT sensor_id, epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end,
       count(*) AS readings, coalesce(sum(level), 0)::BIGINT AS level_sum
FROM w WHERE ingest_ms < ws + 3000 GROUP BY ALL
"""

WINDOW_COUNT_TUMBLING_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM ({_R}))
SELECT sensor_id, (n - 1) // 3 + 1 AS group_no, min(seq) AS first_seq, max(seq) AS last_seq,
       coalesce(sum(level), 0)::BIGINT AS level_sum
FROM n GROUP BY sensor_id, (n - 1) // 3 HAVING count(*) = 3
"""

WINDOW_COUNT_SLIDING_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM ({_R})),
f AS (SELECT *, sum(coalesce(level, 0)) OVER (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3
      FROM n)
SELECT sensor_id, n // 2 AS fire_no, seq AS last_seq, CASE WHEN n = 2 THEN 2 ELSE 3 END AS readings,
       s3::BIGINT AS level_sum
FROM f WHERE n % 2 = 0
"""

SINK_KEY_VALUE_SQL = """
SELECT sensor_id AS key, CAST(arg_max(level, seq) AS VARCHAR) AS value, max(seq) AS seq
FROM sensor_log WHERE level IS NOT NULL GROUP BY sensor_id
"""
