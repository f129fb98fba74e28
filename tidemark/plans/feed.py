"""The profile message feed: parsing, routing, token counts and running reductions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import char_at, space_tokens
from tidemark.operators.dedup import drop_replays
from tidemark.operators.scan import TIME_BUCKET_ROWS, TIME_BUCKET_US, running
from tidemark.sources.bus import parse_person_values
from tidemark.sources.tables import read_log

RECORD = ["partition", "offset"]


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records, one per (partition, offset)."""
    return drop_replays(read_log(spark, folder, "profile_feed"), RECORD)


def _parsed(spark, folder):
    return parse_person_values(records(spark, folder))


def source_kafka(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed person records: partition, offset, ts, name, age, sex."""
    ok = _parsed(spark, folder).where(F.col("malformed").isNull())
    return ok.select("partition", "offset", "ts", "name", "age", "sex")


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records with partition, offset and the reason."""
    bad = _parsed(spark, folder).where(F.col("malformed").isNotNull())
    return bad.select("partition", "offset", "value", F.col("malformed").alias("reason"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every space-separated token across the feed's values."""
    tokens = records(spark, folder).select(F.explode(space_tokens(F.col("value"))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence with its token's count so far, in (ts, partition,
    offset, position) order; a skew-safe scan so a common token is split by day."""
    occ = records(spark, folder).select(
        "partition", "offset", "ts", F.posexplode(space_tokens(F.col("value"))).alias("_pos", "token"))
    occ = occ.withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos")
    out = running(occ, ["token"], ["ts", "partition", "offset", "position"],
                  {"count_so_far": ("count", None)}, bucket_on=F.unix_micros("ts"), width=TIME_BUCKET_US,
                  rows_per_bucket=TIME_BUCKET_ROWS)
    return out.select("partition", "offset", "position", "token", "count_so_far")


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Running reductions per name in (ts, partition, offset) order: the first
    record's age, the age sum so far, and the name repeated once per record."""
    people = source_kafka(spark, folder)
    out = running(people, ["name"], ["ts", "partition", "offset"],
                  {"_n": ("count", None), "age_sum": ("sum", F.col("age").cast("long")),
                   "first_age": ("first", F.col("age"))},
                  bucket_on=F.unix_micros("ts"), width=TIME_BUCKET_US,
                  rows_per_bucket=TIME_BUCKET_ROWS)
    return out.select("partition", "offset", "name", F.col("first_age").cast("int").alias("first_age"),
                      "age_sum", F.repeat(F.col("name"), F.col("_n").cast("int")).alias("name_concat"))


def split_select(spark: SparkSession, folder: str) -> DataFrame:
    """Records routed by the second character of the name: 'c', 'g' or 'default'."""
    second = char_at(F.col("name"), 2)
    branch = F.when(second == "c", F.lit("c")).when(second == "g", F.lit("g")).otherwise(F.lit("default"))
    return source_kafka(spark, folder).select("partition", "offset", "name", branch.alias("branch"))


def write_branches(routed: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Each branch as its own output folder."""
    routed.write.mode(mode).partitionBy("branch").parquet(out)


_REC = "SELECT DISTINCT partition, \"offset\", ts, value FROM profile_feed"

SOURCE_KAFKA_SQL = f"""
WITH p AS (SELECT partition, "offset", ts, string_split(value, ' ') AS f FROM ({_REC}) WHERE value IS NOT NULL)
SELECT partition, "offset", CAST(ts AS TIMESTAMP) AS ts, f[1] AS name, CAST(f[2] AS INTEGER) AS age,
       CAST(f[3] AS INTEGER) AS sex
FROM p
WHERE len(f) = 3 AND f[1] <> '' AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
  AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

WORD_COUNT_SQL = f"""
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(string_split(value, ' ')) AS token FROM ({_REC})) WHERE token <> '' GROUP BY token
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH t AS (SELECT partition, "offset", ts, unnest(list_filter(string_split(value, ' '), lambda x: x <> '')) AS token,
                  generate_subscripts(list_filter(string_split(value, ' '), lambda x: x <> ''), 1) AS position
           FROM ({_REC}))
SELECT partition, "offset", CAST(position AS INTEGER) AS position, token,
       count(*) OVER (PARTITION BY token ORDER BY ts, partition, "offset", position) AS count_so_far
FROM t
"""

ROLLING_REDUCE_SQL = f"""
WITH p AS ({SOURCE_KAFKA_SQL}),
r AS (SELECT *, first(age) OVER w AS first_age, sum(age) OVER w AS age_sum, count(*) OVER w AS n
      FROM p WINDOW w AS (PARTITION BY name ORDER BY ts, partition, "offset"))
SELECT partition, "offset", name, first_age, age_sum::BIGINT AS age_sum, repeat(name, n::INTEGER) AS name_concat
FROM r
"""

SPLIT_SELECT_SQL = f"""
SELECT partition, "offset", name,
       CASE substring(name, 2, 1) WHEN 'c' THEN 'c' WHEN 'g' THEN 'g' ELSE 'default' END AS branch
FROM ({SOURCE_KAFKA_SQL})
"""

FEED_QUARANTINE_SQL = f"""
WITH p AS (SELECT partition, "offset", value, string_split(value, ' ') AS f FROM ({_REC}))
SELECT partition, "offset", value,
       CASE WHEN value IS NULL THEN 'null value' WHEN len(f) <> 3 THEN 'not three fields'
            WHEN f[1] = '' THEN 'empty name'
            WHEN NOT regexp_full_match(f[2], '[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL THEN 'bad age'
            ELSE 'bad sex' END AS reason
FROM p
WHERE value IS NULL OR len(f) <> 3 OR f[1] = '' OR NOT regexp_full_match(f[2], '[0-9]+')
   OR TRY_CAST(f[2] AS INTEGER) IS NULL OR NOT regexp_full_match(f[3], '[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL
"""
