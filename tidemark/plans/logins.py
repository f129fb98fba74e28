"""Failed-login detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import seconds_to_ts
from tidemark.operators.components import connected_components
from tidemark.operators.patterns import consecutive_pairs, gap_at_most, gap_below, with_previous
from tidemark.operators.scan import TIME_BUCKET_ROWS, TIME_BUCKET_US, running
from tidemark.session import materialize
from tidemark.sources.tables import read_log

FAIL, SUCCESS = "fail", "success"


def attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "login_log").withColumn("ts", seconds_to_ts("ts"))


def login_fail_pattern(spark: SparkSession, folder: str, *, within: float = 2) -> DataFrame:
    """Two adjacent attempts of one account in (ts, seq) order, both failures,
    less than ``within`` seconds apart. A success in between breaks the
    pattern; three close failures give two overlapping matches."""
    rows = attempts(spark, folder).select("seq", "user_id", "event_type", "ts")
    both = (F.col("event_type") == FAIL) & (F.col("prev.event_type") == FAIL)
    pairs = consecutive_pairs(rows, ["user_id"], ["ts", "seq"], ["seq", "ts", "event_type"], both,
                              gap_below(F.col("ts"), F.col("prev.ts"), within), by_time=True,
                              dedup_on=["seq"])
    return pairs.select("user_id", F.col("prev.seq").alias("first_seq"), F.col("prev.ts").alias("first_ts"),
                        F.col("seq").alias("second_seq"), F.col("ts").alias("second_ts"))


def login_fail_repeat(spark: SparkSession, folder: str, *, within: float = 2) -> DataFrame:
    """Failures in arrival order per account; a failure alerts when its time
    minus the previous failure's is at most ``within`` (signed, so an older
    failure always alerts)."""
    fails = attempts(spark, folder).where(F.col("event_type") == FAIL).select("seq", "user_id", "ip", "ts")
    pairs = consecutive_pairs(fails, ["user_id"], ["seq"], ["seq", "ts"], F.lit(True),
                              gap_at_most(F.col("ts"), F.col("prev.ts"), within), dedup_on=["seq"])
    return pairs.select("user_id", "seq", "ts", F.col("prev.seq").alias("prev_seq"),
                        F.col("prev.ts").alias("prev_ts"), "ip")


def account_takeovers(spark: SparkSession, folder: str, *, within: float = 2) -> DataFrame:
    """Logins that succeed right after quick failures, from an address new to the account.

    The last two attempts before the success failed less than ``within``
    seconds apart, and the account has logged in from another address before.
    ``failures`` and ``first_fail_ts`` describe the unbroken run of failures.

    Attempts are numbered by the turns that end with anything but a failure, so
    a run of any length is one group of a partial aggregation. An address is
    new at the account's first success from it; these firsts are few.
    """
    by_time = {"bucket_on": F.unix_micros("ts"), "width": TIME_BUCKET_US, "rows_per_bucket": TIME_BUCKET_ROWS, "include_current": False}
    failed = F.col("event_type") == FAIL
    rows = attempts(spark, folder).select("seq", "user_id", "event_type", "ip", "ts")
    rows = materialize(with_previous(rows, ["user_id"], ["ts", "seq"], ["ts", "event_type"], by_time=True, dedup_on=["seq"]))
    quick = (F.col("prev.event_type") == FAIL) & gap_below(F.col("ts"), F.col("prev.ts"), within)
    turns = running(rows.withColumn("quick", F.coalesce(quick, F.lit(False))), ["user_id"], ["ts", "seq"], {"turn": ("count", F.when(~failed, 1))}, **by_time)
    ends = turns.groupBy("user_id", "turn").agg(
        F.max(F.when(F.col("event_type") == SUCCESS, F.col("seq"))).alias("success_seq"), F.count_if(failed).alias("failures"),
        F.min(F.when(failed, F.col("ts"))).alias("first_fail_ts"), F.max_by("quick", F.when(failed, F.struct("ts", "seq"))).alias("quick"))
    firsts = rows.where((F.col("event_type") == SUCCESS) & F.col("ip").isNotNull()).groupBy("user_id", "ip").agg(F.min(F.struct("ts", "seq")).alias("at"))
    known = running(firsts.select("user_id", "ip", "at.ts", "at.seq"), ["user_id"], ["ts", "seq"], {"known_ips": ("count", None)}, **by_time)
    new = known.where("known_ips > 0").select("user_id", F.col("seq").alias("success_seq"), F.col("ts").alias("success_ts"), "ip", "known_ips")
    return new.join(ends.where("quick"), ["user_id", "success_seq"]).select(
        "user_id", "success_seq", "success_ts", "ip", "failures", "first_fail_ts", "known_ips")


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Message-bus payloads for failed-login alerts: user_id, seq, ts,
    prev_seq, prev_ts as comma-joined decimals (times in epoch seconds)."""
    return alerts.select(F.concat_ws(
        ",", F.col("user_id").cast("string"), F.col("seq").cast("string"),
        F.unix_seconds("ts").cast("string"), F.col("prev_seq").cast("string"),
        F.unix_seconds("prev_ts").cast("string")).alias("value"))


_ATTEMPTS = "SELECT DISTINCT seq, user_id, ip, event_type, ts FROM login_log"

LOGIN_FAIL_PATTERN_SQL = f"""
WITH a AS (SELECT *, lag(event_type) OVER w AS pe, lag(ts) OVER w AS pt, lag(seq) OVER w AS ps
           FROM ({_ATTEMPTS}) WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, ps AS first_seq, epoch_ms(pt * 1000) AS first_ts, seq AS second_seq,
       epoch_ms(ts * 1000) AS second_ts
FROM a WHERE event_type = 'fail' AND pe = 'fail' AND ts - pt < 2
"""

LOGIN_FAIL_REPEAT_SQL = f"""
WITH a AS (SELECT *, lag(ts) OVER w AS pt, lag(seq) OVER w AS ps
           FROM ({_ATTEMPTS}) WHERE event_type = 'fail' WINDOW w AS (PARTITION BY user_id ORDER BY seq))
SELECT user_id, seq, epoch_ms(ts * 1000) AS ts, ps AS prev_seq, epoch_ms(pt * 1000) AS prev_ts, ip
FROM a WHERE ps IS NOT NULL AND ts - pt <= 2
"""

SINK_KAFKA_SQL = f"""
SELECT concat_ws(',', user_id, seq, epoch(ts)::BIGINT, prev_seq, epoch(prev_ts)::BIGINT) AS value
FROM ({LOGIN_FAIL_REPEAT_SQL})
"""


def failed_login_messages(spark: SparkSession, folder: str, *, within: float = 2) -> DataFrame:
    """The message-bus payloads of the arrival-order failed-login alerts."""
    return alert_messages(login_fail_repeat(spark, folder, within=within))


def account_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose failed logins share client addresses, directly or through other accounts.

    Each address links its accounts to the lowest one, so an address with n
    accounts adds n links, not one per pair.
    """
    fails = read_log(spark, folder, "login_log").where((F.col("event_type") == FAIL) & F.col("ip").isNotNull()).select("user_id", "ip")
    hubs = fails.groupBy("ip").agg(F.min("user_id").alias("hub"))
    links = fails.distinct().join(hubs, "ip").where("user_id <> hub").select("user_id", "hub")
    rings = materialize(connected_components(links))
    sizes = rings.groupBy(F.col("component").alias("ring_id")).agg(F.count("*").alias("accounts"))
    addresses = (hubs.join(rings, F.col("hub") == F.col("node")).groupBy(F.col("component").alias("ring_id")).agg(F.count("*").alias("addresses")))
    return (rings.select(F.col("node").alias("user_id"), F.col("component").alias("ring_id"))
            .join(sizes.join(addresses, "ring_id"), "ring_id").select("user_id", "ring_id", "accounts", "addresses"))


ACCOUNT_RINGS_SQL = """
WITH RECURSIVE f AS (SELECT DISTINCT user_id, ip FROM login_log WHERE event_type = 'fail' AND ip IS NOT NULL),
l AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM f a JOIN f b USING (ip)),
reached AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM reached r JOIN l ON r.b = l.a),
r AS (SELECT a AS user_id, min(b) AS ring_id FROM reached GROUP BY a)
SELECT user_id, ring_id, accounts, addresses
FROM r JOIN (SELECT ring_id, count(DISTINCT user_id) AS accounts, count(DISTINCT ip) AS addresses
             FROM r JOIN f USING (user_id) GROUP BY ring_id) USING (ring_id)
WHERE accounts > 1
"""

ACCOUNT_TAKEOVERS_SQL = f"""
WITH a AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS n FROM ({_ATTEMPTS})),
b AS (SELECT *, n - 1 - coalesce(max(CASE WHEN event_type <> 'fail' THEN n END)
                 OVER (PARTITION BY user_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failures,
             lag(ts) OVER (PARTITION BY user_id ORDER BY n) AS t1, lag(ts, 2) OVER (PARTITION BY user_id ORDER BY n) AS t2 FROM a),
k AS (SELECT s.user_id, s.n, count(DISTINCT o.ip) AS known_ips, count(*) FILTER (o.ip = s.ip) AS same
      FROM a s JOIN a o ON o.user_id = s.user_id AND o.n < s.n AND o.event_type = 'success' AND s.event_type = 'success'
      GROUP BY s.user_id, s.n)
SELECT b.user_id, b.seq AS success_seq, epoch_ms(b.ts * 1000) AS success_ts, b.ip, b.failures, epoch_ms(f.ts * 1000) AS first_fail_ts, known_ips
FROM b JOIN k USING (user_id, n) JOIN a f ON f.user_id = b.user_id AND f.n = b.n - b.failures
WHERE b.failures >= 2 AND t1 - t2 < 2 AND b.ip IS NOT NULL AND same = 0 AND known_ips > 0
"""
