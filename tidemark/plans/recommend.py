"""New items for every shopper, learned from what all shoppers did."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import drop_replays
from tidemark.operators.numbering import numbered
from tidemark.session import materialize
from tidemark.sources.tables import read_log

#: What an action says about a shopper's interest, compared with a view.
WEIGHTS = {"pv": 1.0, "fav": 3.0, "cart": 3.0, "buy": 4.0}
#: Shoppers and items that meet in one call, and how many of the shoppers are compared with the items at once.
USERS, ITEMS, ROWS = 4096, 8192, 512


def _actions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Actions before the last day, and those on it."""
    rows = read_log(spark, folder, "behavior_log").where(F.col("behavior").isin(*WEIGHTS))
    newest = rows.agg(F.max("ts")).first()[0] or 0
    rows, last_day = drop_replays(rows), newest - newest % 86400
    return rows.where(F.col("ts") < last_day), rows.where(F.col("ts") >= last_day)


def best_unknown(users: DataFrame, items: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """For every user the ``most`` items with the highest product of features that the user does not know.

    ``users`` and ``items`` have ``id``, numbered from 0, and ``features``;
    ``known`` has distinct pairs ``user`` and ``item``. Equal scores go to the
    lower ``tie`` of the items.

    A product is at most the length of one vector times that of the other. So
    items form blocks by falling length, and every user first meets the longest
    ones. Of the other blocks a user only meets those whose length still allows
    a score as high as the lowest of the ``most`` found.
    """
    def search(key, users, items):
        if not users.num_rows or not items.num_rows:
            return pa.table({"user": pa.array([], pa.int64()), "item": pa.array([], pa.int64()), "tie": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        items = items.sort_by("tie")
        ids, ties, goods = items.column("id").to_numpy(), items.column("tie").to_numpy(), _matrix(items).T
        order = np.argsort(ids)
        found = []
        for start in range(0, users.num_rows, ROWS):
            part = users.slice(start, ROWS)
            scores = _matrix(part) @ goods
            seen = part.column("seen").combine_chunks()
            row = np.repeat(np.arange(part.num_rows), seen.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            scores[row, order[np.searchsorted(ids[order], seen.flatten().to_numpy())]] = -np.inf
            row, place = _highest(scores, most)
            found.append((part.column("id").to_numpy()[row], ids[place], ties[place], scores[row, place]))
        return pa.table(dict(zip(("user", "item", "tie", "score"), map(np.concatenate, zip(*found)), strict=True)))

    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    users, items = (x.withColumns({"id": F.col("id").cast("long"), "length": length}) for x in (users, items))
    items, longest = _in_blocks(items)
    seen = materialize(known.join(items.select(F.col("id").alias("item"), "block"), "item").groupBy(F.col("user").alias("id"), "block").agg(F.collect_list("item").alias("seen")))
    tasks = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def meet(users: DataFrame, wanted: list[int]) -> DataFrame:
        # As many calls for a block as its users need. They are small but take long, so they must not be merged into a few tasks by their size.
        calls = F.array(*[F.lit(max(1, -(-n // USERS))) for n in wanted])[F.col("block")].cast("long")
        left = users.select("id", "features", "block", F.pmod("id", calls).alias("call")).join(seen, ["id", "block"], "left")
        right = items.where(F.col("block").isin([i for i, n in enumerate(wanted) if n])).select("id", "features", "tie", "block", F.explode(F.sequence(F.lit(0).cast("long"), calls - 1)).alias("call"))
        left, right = (x.repartition(tasks, "block", "call").groupBy("block", "call") for x in (left, right))
        return left.cogroup(right).applyInArrow(search, "user long, item long, tie long, score double")

    found = materialize(meet(users.withColumn("block", F.lit(0)), [users.count()]))
    lowest = found.groupBy(F.col("user").alias("id")).agg(F.when(F.count("*") >= most, F.min("score")).alias("lowest"))
    # A little more than the product, as sums of floating-point numbers are not exact.
    able = F.size(F.filter(F.array(*map(F.lit, longest)), lambda x: F.col("lowest").isNull() | (x * F.col("length") * (1 + 1e-9) >= F.col("lowest"))))
    others = materialize(users.join(lowest, "id", "left").select("id", "features", able.alias("able")).where("able > 1"))
    reach = {r["able"]: r["count"] for r in others.groupBy("able").count().collect()}
    wanted = [0] + [sum(n for able, n in reach.items() if able > block) for block in range(1, len(longest))]
    if any(wanted):
        found = found.unionByName(meet(others.withColumn("block", F.explode(F.sequence(F.lit(1), F.col("able") - 1))), wanted))
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "tie"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("user", "rank", "item", "score")


def _in_blocks(items: DataFrame) -> tuple[DataFrame, list[float]]:
    """Items with their ``block``, from the longest to the shortest, and the greatest length in each block.

    Only counts of some hundred levels of length, a fifth apart, are collected.
    """
    items = items.withColumn("_level", F.floor(4 * F.log2(F.greatest("length", F.lit(1e-9)))).cast("int"))
    levels = items.groupBy("_level").agg(F.count("*").alias("n"), F.max("length").alias("length")).orderBy(F.desc("_level")).collect()
    longest, places, size = [], [], ITEMS
    for level, n, length in levels:
        first, parts = len(longest) - (size < ITEMS // 2), -(-n // ITEMS)
        size = n // parts + (size if first < len(longest) and parts == 1 else 0)
        longest += [length] * (first + parts - len(longest))
        places.append((level, first, parts))
    places = items.sparkSession.createDataFrame(places, "_level int, _first int, _parts int")
    block = (F.col("_first") + F.pmod("id", "_parts")).cast("int").alias("block")
    return materialize(items.join(F.broadcast(places), "_level").select("id", "features", "tie", block)), longest


def _highest(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``most`` highest finite scores of each row; of equal ones, those further left."""
    most = min(most, scores.shape[1])
    least = np.partition(scores, -most, axis=1)[:, -most, None]
    row, place = np.nonzero((scores >= least) & (scores > -np.inf))
    best = np.lexsort((place, -scores[row, place], row))
    row, place = row[best], place[best]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < most
    return row[kept], place[kept]


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("features").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _learned(known: DataFrame, most: int, rank: int, popularity: float) -> tuple[DataFrame, DataFrame]:
    """The recommended items, and as a yardstick the most popular ones that each shopper does not know."""
    weight = F.create_map(*[F.lit(x) for pair in WEIGHTS.items() for x in pair])[F.col("behavior")]
    pairs = materialize(known.groupBy("user_id", "item_id").agg(F.sum(weight).alias("weight"), F.count("*").alias("actions")))
    users, items = materialize(numbered(pairs, "user_id", "user")), materialize(numbered(pairs, "item_id", "item"))
    pairs = materialize(pairs.join(users, "user_id").join(items, "item_id").select(F.col("user").cast("int"), F.col("item").cast("int"), F.log1p("weight").alias("weight"), "actions"))
    model = ALS(rank=rank, maxIter=8, regParam=0.05, alpha=4.0, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="weight", seed=7).fit(pairs)
    ties = items.select(F.col("item").alias("id"), F.col("item_id").alias("tie"))
    popular = pairs.groupBy(F.col("item").alias("id")).agg(F.array(F.sum("actions").cast("double")).alias("features")).join(ties, "id")
    ones = users.select(F.col("user").alias("id"), F.array(F.lit(1.0)).alias("features"))

    def named(found):
        return found.join(users, "user").join(items, "item").select("user_id", "rank", "item_id", "score")

    # One feature more, which is the same for all shoppers, adds what speaks for an item in general.
    shoppers = model.userFactors.select("id", F.concat("features", F.array(F.lit(1.0))).alias("features"))
    liked = popular.select("id", "tie", F.array(popularity * F.log(F.col("features")[0])).alias("general"))
    goods = model.itemFactors.join(liked, "id").select("id", "tie", F.concat("features", "general").alias("features"))
    return named(best_unknown(shoppers, goods, pairs, most)), named(best_unknown(ones, popular, pairs, most))


def item_recommendations(spark: SparkSession, folder: str, *, most: int = 10, rank: int = 16, popularity: float = 0.1) -> DataFrame:
    """The ``most`` items for each shopper that fit what they did before the last day and are new to them.

    Preferences come from factorizing the matrix of shoppers and items, where
    repeated and stronger actions weigh more; ``popularity`` says how much the
    logarithm of an item's actions adds to that.
    """
    return _learned(_actions(spark, folder)[0], most, rank, popularity)[0]


def recommendation_hits(spark: SparkSession, folder: str, *, most: int = 10, rank: int = 16, popularity: float = 0.1) -> DataFrame:
    """How many recommended items their shoppers acted on the last day, beside those of plain popularity."""
    known, last = _actions(spark, folder)
    acted = last.select("user_id", "item_id").distinct().withColumn("hit", F.lit(1))
    learned, popular = _learned(known, most, rank, popularity)
    both = learned.withColumn("method", F.lit("learned")).unionByName(popular.withColumn("method", F.lit("popular")))
    return both.join(acted, ["user_id", "item_id"], "left").groupBy("method").agg(F.count("*").alias("recommended"), F.count("hit").alias("hits"))
