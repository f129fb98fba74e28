"""Mix sources of documents so that each supplies its target share of words."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import NOT_SPACE, Words, pieces
from tidemark.llm.exchange import lasting_key
from tidemark.session import materialize

#: Documents of one source whose copies are settled in one task, and parts that meet in a node of the tree.
PART_ROWS = 50_000
FAN_IN = 64

_STATE = "source string, part long, doc_id long, key long, size long, copies long, chance double"


def with_word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` (the id, or what stands for it), ``source`` and ``size``, the number of words between white space (null: 0)."""
    def count(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                sizes = pa.array(Words(piece.column("text"), NOT_SPACE).counts)
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in ("doc_id", "key", "source")), sizes], ["doc_id", "key", "source", "size"])

    return docs.select(F.col("doc_id").cast("long"), lasting_key("doc_id", "text").alias("key"), F.col("source").cast("string"), "text").mapInArrow(count, "doc_id long, key long, source string, size long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: float = 3) -> DataFrame:
    """Words to take from each source: ``source, source_size, rows, target``.

    In the order of their names, null last, the sources weigh ``weights`` over
    and over, and share the words of all. None gives more than ``most_copies``
    times what it has; what is above goes to the others by weight, until none
    is above. Each step of that is one aggregate over the list of sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sources = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
                          .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_copies)))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * per_weight
        taken, weighing = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weighing or (now := (total - (taken or 0)) / weighing) <= per_weight:
            break
        per_weight = now
    return sources.select("source", "source_size", "rows", F.least("most", F.col("weight") * F.lit(per_weight)).alias("target"))


def settled(table: pa.Table, seed: int, last: bool) -> pa.Table:
    """Make all chances but one 0 or 1, and keep the expected number of words.

    Pivotal rounding: of two open documents, one hands words to the other
    until a chance reaches 0 or 1; which one gives is drawn so that neither
    chance changes on average. The open one goes on to the next. The draws
    follow from the ids, so a task that runs again decides alike.
    """
    table = table.sort_by([("size", "descending"), ("key", "ascending")])
    ids, size, chance = (table.column(c).to_numpy().copy() for c in ("key", "size", "chance"))
    draws = np.random.Generator(np.random.PCG64([seed, *np.frombuffer(np.sort(ids)[:1].astype("<i8").tobytes(), "<u4").tolist()])).random(len(ids) + 1).tolist()
    out, sizes, held = chance.tolist(), size.tolist(), -1
    for i, (p, s) in enumerate(zip(chance.tolist(), sizes, strict=True)):
        if s == 0 or p <= 0 or p >= 1:
            out[i] = float(p >= 1)
            continue
        if held < 0:
            held = i
            continue
        q, ratio = out[held], s / sizes[held]
        up, down = min(1 - q, p * ratio), min(q, (1 - p) * ratio)
        if draws[i] * (up + down) < down:
            q, p, ended = q + up, p - up / ratio, up == 1 - q
        else:
            q, p, ended = q - down, p + down / ratio, down == q
        if ended:
            out[held], out[i], held = float(round(q)), p, i
            if p < 1e-12 or p > 1 - 1e-12:
                out[i], held = float(round(p)), -1
        else:
            out[held], out[i] = q, float(round(p))
    if last and held >= 0:
        out[held] = float(draws[-1] < out[held])
    return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(out, pa.float64()))


def _settling(seed: int, last: bool):
    def settle(table):
        return settled(table, seed, last)

    return settle


def mixed_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 7) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` with
    ``taken = copies * size``. Each document has ``target / source_size``
    copies on average, at most ``most_copies``; a source misses its target by
    less than the words of one document. Null is a source of its own. A null
    or empty text has size 0 and whole copies only. The same documents give the
    same mix, however they are partitioned. Every row is a document of its own,
    also where ids are null or repeat.
    """
    sizes = materialize(with_word_counts(docs))
    targets = source_targets(sizes, weights, most_copies)
    share = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most_copies)))).otherwise(0.0)
    parts = F.ceil(F.col("rows") / PART_ROWS)
    joined = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    state = joined.select("source", F.pmod(F.xxhash64("key"), parts).alias("part"), "doc_id", "key", "size",
                          F.floor(share).alias("copies"), (share - F.floor(share)).alias("chance"))
    most_parts = math.ceil((targets.agg(F.max("rows")).first()[0] or 1) / PART_ROWS)
    done, level = [], 0
    while True:
        last = most_parts == 1
        state = materialize(state.groupBy("source", "part").applyInArrow(_settling(seed + level, last), _STATE))
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(state.filter(~open_))
        if last:
            break
        state = state.filter(open_).withColumn("part", F.floor(F.col("part") / FAN_IN))
        most_parts, level = math.ceil(most_parts / FAN_IN), level + 1
    decided = done[0]
    for more in done[1:]:
        decided = decided.union(more)
    out = decided.withColumn("copies", F.col("copies") + F.col("chance").cast("long")).drop("part", "key", "chance")
    return (out.join(targets.select(F.col("source").alias("of"), "source_size", "target"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("taken", F.col("copies") * F.col("size")))
