"""What shoppers do with items: from the first view to the purchase, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import seconds_to_ts, utc_day
from tidemark.operators.baskets import shared_baskets
from tidemark.sources.tables import read_log

VIEW, CART, BUY = "pv", "cart", "buy"


def item_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many viewers of each item go on to put it in the cart and to buy it.

    A step counts when it follows the first of the step before, at any later
    time; ``cart_buyers`` took all three. Only extremes per shopper and item
    matter, so replays need no removal, and the one value that depends on
    another, the first cart after the first view, looks at cart rows alone.
    """
    at = F.struct("ts", "seq")
    events = read_log(spark, folder, "behavior_log").select("user_id", "item_id", "behavior", at.alias("at"))
    key = ["user_id", "item_id"]
    steps = events.where(F.col("behavior").isin(VIEW, CART, BUY)).groupBy(*key).agg(
        F.min(F.when(F.col("behavior") == VIEW, F.col("at"))).alias("viewed"),
        F.max(F.when(F.col("behavior") == CART, F.col("at"))).alias("last_cart"),
        F.max(F.when(F.col("behavior") == BUY, F.col("at"))).alias("last_buy")).where("viewed IS NOT NULL")
    carts = events.where(F.col("behavior") == CART).select(*key, F.col("at").alias("cart"))
    first = (carts.join(steps.where("last_cart > viewed AND last_buy > viewed").select(*key, "viewed"), key)
             .where("cart > viewed").groupBy(*key).agg(F.min("cart").alias("first_cart")))
    counts = steps.join(first, key, "left").groupBy("item_id").agg(
        F.count("*").alias("viewers"), F.count_if(F.expr("last_cart > viewed")).alias("carters"),
        F.count_if(F.expr("last_buy > viewed")).alias("buyers"), F.count_if(F.expr("last_buy > first_cart")).alias("cart_buyers"))
    return counts.withColumn("buy_rate", F.col("buyers") / F.col("viewers"))


def also_bought(spark: SparkSession, folder: str, *, most: int = 10) -> DataFrame:
    """The ``most`` items that share the most baskets with each item.

    A basket is what one shopper buys on one UTC day. ``share`` is the part of
    the item's baskets that hold the other one too.
    """
    buys = read_log(spark, folder, "behavior_log").where(F.col("behavior") == BUY)
    bought = buys.select("user_id", utc_day(seconds_to_ts("ts")).alias("day"), "item_id").distinct()
    pairs = shared_baskets(bought, ["user_id", "day"], "item_id")
    both = pairs.select("baskets", F.explode(F.array(F.struct(F.col("first").alias("item_id"), F.col("second").alias("other_item_id")),
                                                     F.struct(F.col("second").alias("item_id"), F.col("first").alias("other_item_id")))).alias("p"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("baskets"), "other_item_id"))
    best = both.select("p.*", "baskets").withColumn("rank", rank).where(F.col("rank") <= most)
    held = bought.groupBy("item_id").agg(F.count("*").alias("held"))
    return best.join(held, "item_id").select("item_id", "rank", "other_item_id", "baskets", (F.col("baskets") / F.col("held")).alias("share"))


ITEM_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM behavior_log WHERE behavior IN ('pv', 'cart', 'buy')),
v AS (SELECT user_id, item_id, min((ts, seq)) AS v FROM e WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT user_id, item_id, min((ts, seq)) AS c FROM e JOIN v USING (user_id, item_id)
      WHERE behavior = 'cart' AND (ts, seq) > v GROUP BY ALL),
b AS (SELECT user_id, item_id, max((ts, seq)) AS b FROM e WHERE behavior = 'buy' GROUP BY ALL)
SELECT item_id, count(*) AS viewers, count(c) AS carters, count(*) FILTER (b > v) AS buyers,
       count(*) FILTER (b > c) AS cart_buyers, count(*) FILTER (b > v) / count(*) AS buy_rate
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY item_id
"""

ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT user_id, ts // 86400 AS day, item_id FROM behavior_log WHERE behavior = 'buy'),
p AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS baskets
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.item_id <> y.item_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY baskets DESC, other_item_id) AS rank FROM p)
SELECT item_id, rank, other_item_id, baskets, baskets / n AS share
FROM r JOIN (SELECT item_id, count(*) AS n FROM b GROUP BY item_id) USING (item_id) WHERE rank <= 10
"""
