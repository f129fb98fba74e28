"""Web-server logs: request parsing and trending URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.counting import sessions
from tidemark.operators.ranking import top_k
from tidemark.operators.windows import sliding_counts
from tidemark.sources.access_log import malformed_lines, parse_access_lines, requests
from tidemark.sources.tables import read_log


def parsed_access_log(spark: SparkSession, folder: str) -> DataFrame:
    return parse_access_lines(read_log(spark, folder, "access_lines"))


def scan_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed request rows of the well-formed web-server lines."""
    return requests(parsed_access_log(spark, folder))


def access_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return malformed_lines(parsed_access_log(spark, folder))


def landing_pages(spark: SparkSession, folder: str, *, pause: int = 1800) -> DataFrame:
    """The pages on which visits begin: how many end right there, and how far the others go.

    A visit ends when its visitor (address and user) is silent for more than
    ``pause`` seconds. A page is a URL without its query string.
    """
    rows = scan_access_log(spark, folder).select("seq", "ip", F.coalesce("user", F.lit("-")).alias("user"), "ts", F.substring_index("url", "?", 1).alias("page"))
    visits = sessions(rows, ["ip", "user"], "ts", pause, {"page": F.min_by("page", F.struct("ts", "seq"))})
    lasted = F.unix_seconds("session_end") - pause - F.unix_seconds("session_start")
    return visits.groupBy("page").agg(F.count("*").alias("visits"), F.count_if(F.col("readings") == 1).alias("bounces"),
                                      F.avg("readings").alias("avg_requests"), F.avg(lasted).alias("avg_duration_s"))


def write_access_log(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Parse once, write requests and quarantined lines; fail on an empty log."""
    parsed = parsed_access_log(spark, folder).persist()
    try:
        if parsed.isEmpty():
            raise ValueError("access log has no lines")
        requests(parsed).write.mode(mode).parquet(f"{out}/requests")
        malformed_lines(parsed).write.mode(mode).parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()


def hot_urls(spark: SparkSession, folder: str, *, size: int = 600, slide: int = 5,
             k: int = 3) -> DataFrame:
    """Top ``k`` requested URLs per ten-minute window sliding by five seconds."""
    reqs = scan_access_log(spark, folder).select("url", "ts")
    counts = sliding_counts(reqs, "ts", size, slide, ["url"], name="requests")
    ranked = top_k(counts, ["window_end"], [F.col("requests").desc(), F.col("url").asc()], k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "url", "requests")


# Reference SQL: the request rows of well-formed lines.
SCAN_ACCESS_LOG_SQL = r"""
WITH p AS (SELECT seq, string_split(line, ' ') AS f FROM access_lines),
q AS (
  SELECT seq, f[1] AS ip, f[2] AS u, f[4] AS t, f[5] AS z, f[6] AS method, f[7] AS url,
         try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS lt
  FROM p
  WHERE len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(f[5], '[+-][0-9]{4}') AND f[6] <> '' AND f[7] <> '')
SELECT seq, ip, CASE WHEN u = '-' THEN NULL ELSE u END AS "user",
       lt - (CASE WHEN z[1] = '-' THEN -1 ELSE 1 END)
            * (CAST(z[2:3] AS INTEGER) * INTERVAL 1 HOUR + CAST(z[4:5] AS INTEGER) * INTERVAL 1 MINUTE) AS ts,
       method, url
FROM q WHERE lt IS NOT NULL
"""

HOT_URLS_SQL = f"""
WITH r AS ({SCAN_ACCESS_LOG_SQL}),
s AS (SELECT url, epoch(ts)::BIGINT AS t FROM r),
w AS (SELECT url, t - t % 5 - k * 5 AS ws FROM s, range(0, 120) x(k)),
c AS (SELECT ws, url, count(*) AS requests FROM w GROUP BY ws, url),
k AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY requests DESC, url) AS rk FROM c)
SELECT epoch_ms(ws * 1000) AS window_start, epoch_ms((ws + 600) * 1000) AS window_end,
       CAST(rk AS INTEGER) AS rank, url, requests
FROM k WHERE rk <= 3
"""

LANDING_PAGES_SQL = f"""
WITH r AS (SELECT seq, ip, coalesce("user", '-') AS u, epoch(ts)::BIGINT AS t, string_split(url, '?')[1] AS page FROM ({SCAN_ACCESS_LOG_SQL})),
p AS (SELECT *, lag(t) OVER (PARTITION BY ip, u ORDER BY t, seq) AS pt FROM r),
v AS (SELECT *, count(*) FILTER (pt IS NULL OR t - pt > 1800) OVER (PARTITION BY ip, u ORDER BY t, seq) AS visit FROM p),
g AS (SELECT arg_min(page, (t, seq)) AS page, count(*) AS n, max(t) - min(t) AS lasted FROM v GROUP BY ip, u, visit)
SELECT page, count(*) AS visits, count(*) FILTER (n = 1) AS bounces, avg(n) AS avg_requests, avg(lasted) AS avg_duration_s FROM g GROUP BY page
"""
