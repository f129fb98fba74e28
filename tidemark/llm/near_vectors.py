"""Link and group embeddings that point in almost the same direction."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components, roots
from tidemark.llm.exchange import lasting_key
from tidemark.session import materialize

#: Bytes of random hash bits of a vector that are compared in each pass.
SKETCH_BYTES = 36
#: The fewest passes, and of the bytes that lead in one and in no other.
PASSES, LEAD_BYTES = 12, 3
#: The part of linked pairs that may never be neighbours, in a label whose
#: vectors all have this cosine with each other.
MISSED, CROWDED = 0.001, 0.7
#: Neighbours in sorted order that a vector is compared with.
NEIGHBOURS = 12
#: Vectors of a group that are compared with as many others in one task.
BLOCK = 2000


def _numbers(column) -> tuple[np.ndarray, np.ndarray]:
    """All components as doubles (null as NaN) and where each vector starts."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.array([0 if v is None else v for v in pa.compute.list_value_length(column).to_pylist()], np.int64)
    return column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)])


def _plan(rows: int, cosine: float) -> tuple[int, int]:
    """The number of passes for a label of so many rows, and the bytes that lead in each.

    Two vectors of a linked pair are neighbours in a pass if they agree in as
    many leading bits as it takes to leave few others beside them. More rows
    take more bits, so a pass finds fewer pairs.
    """
    agree, others = (1 - math.acos(c) / math.pi for c in (cosine, CROWDED))
    bits = math.log(max(1, rows / (2 * NEIGHBOURS))) / -math.log(others)
    found = agree**bits
    passes = PASSES if found > 1 - MISSED else math.ceil(math.log(MISSED) / math.log(1 - found))
    return max(PASSES, passes), max(LEAD_BYTES, math.ceil(bits / 8))


def _sketched(batches, length: int):
    planes = {}
    for batch in batches:
        values, at = _numbers(batch.column("embedding"))
        sizes = np.diff(at)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            vectors = values[at[rows][:, None] + np.arange(size)]
            with np.errstate(over="ignore"):
                good = np.isfinite(vectors).all(1) & (vectors != 0).any(1)
            if size not in planes:
                planes[size] = np.random.Generator(np.random.PCG64(int(size))).standard_normal((size, length * 8))
            scaled = vectors[good] / np.abs(vectors[good]).max(1, keepdims=True)
            bits = np.packbits(scaled @ planes[size] > 0, axis=1)
            rows = pa.array(rows[good])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(rows), batch.column("label").take(rows), pa.array(np.full(len(rows), size, np.int32)),
                                              pa.array([b.tobytes() for b in bits], pa.binary())], ["vec_id", "label", "size", "sketch"])


def _most_bits(cosine: float) -> int:
    """Differing hash bits that a linked pair stays under, but for one in ten million."""
    p, n = math.acos(cosine) / math.pi, SKETCH_BYTES * 8
    return math.ceil(n * p + 5.2 * math.sqrt(n * p * (1 - p)))


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns ``vec_id``,
    ``n_links`` (other vectors linked to it), ``component_id`` (the smallest
    id that links reach) and ``kept`` (true for that one). A vector without a
    label, or one that is null, empty, zero or holds a null or non-finite
    number, has no links. Only vectors of equal length are compared. Rows with the
    same id are not linked to each other, and their links add up. A row without
    an id takes part under a number from 2**62 up that follows from its content.

    Each vector gets a string of random-hyperplane bits. In each pass the
    vectors are sorted by these strings, led by other bits than before, and
    compared with their neighbours; what is close in any pass is united. The
    number of passes grows with the largest label, so that no larger part of
    the pairs is missed there. The groups found in this way are then compared
    in full, in blocks, with exact cosines, which gives the number of links
    without writing pairs.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("given"), lasting_key("vec_id", "embedding", "label").alias("vec_id"), "embedding", F.col("label").cast("string"))
    vectors = given.drop("given")
    most = _most_bits(cosine)
    labelled = vectors.filter("""label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity') AND NOT isnan(x))
                              AND exists(embedding, x -> x <> 0)""")
    passes, lead = _plan(labelled.groupBy("label").count().agg(F.max("count")).first()[0] or 0, cosine)
    sketches = labelled.mapInArrow(lambda batches: _sketched(batches, passes * lead), "vec_id long, label string, size int, sketch binary")
    ring = sketches.withColumn("sketch", F.concat("sketch", F.expr(f"substring(sketch, 1, {SKETCH_BYTES})")))
    turned = F.expr(f"transform(sequence(0, {passes - 1}), p -> substring(sketch, p * {lead} + 1, {SKETCH_BYTES}))")
    every = ring.select("vec_id", "label", "size", F.posexplode(turned).alias("pass", "turned"))
    order = ["pass", "label", "size", "turned", "vec_id"]

    def neighbours(batches):
        tail = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if tail is None else pa.concat_tables([tail, pa.Table.from_batches([batch])])
            tail = table.slice(max(0, table.num_rows - NEIGHBOURS)).combine_chunks()
            ids = table.column("vec_id").to_numpy()
            bits = np.frombuffer(b"".join(table.column("turned").to_pylist()), "<u4").reshape(len(ids), -1)
            kind = pa.compute.binary_join_element_wise(*(table.column(c).cast(pa.string()) for c in ("pass", "size", "label")), "/").combine_chunks().dictionary_encode()
            kind = (kind.chunk(0) if isinstance(kind, pa.ChunkedArray) else kind).indices.to_numpy()
            a, b = [], []
            for d in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                near = np.flatnonzero((kind[d:] == kind[:-d]) & (np.bitwise_count(bits[d:] ^ bits[:-d]).sum(1) <= most))
                a.append(near)
                b.append(near + d)
            if a:
                root = roots(len(ids), np.concatenate(a), np.concatenate(b))
                linked = np.flatnonzero(root != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    close = every.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order).mapInArrow(neighbours, "a long, b long")
    groups = components(close)
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = labelled.join(groups.join(blocks, "component"), F.col("vec_id") == F.col("id")).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    turns = F.sequence(F.lit(0), F.col("blocks") - 1)
    sent = placed.select("vec_id", "label", "embedding", "component", F.explode(F.concat(
        F.transform(turns, lambda x: F.struct(F.col("own").alias("row"), x.alias("column"), F.lit(True).alias("asks"))),
        F.transform(turns, lambda x: F.struct(x.alias("row"), F.col("own").alias("column"), F.lit(False).alias("asks"))))).alias("t"))

    def compared(table):
        values, at = _numbers(table.column("embedding"))
        ids, asks = table.column("vec_id").to_numpy(), table.column("asks").to_numpy(zero_copy_only=False)
        _, kind = np.unique([f"{n}/{label}" for n, label in zip(np.diff(at), table.column("label").to_pylist(), strict=True)], return_inverse=True)
        out = []
        for k in range(kind.max() + 1):
            rows = np.flatnonzero(kind == k)
            x = values[at[rows][:, None] + np.arange(at[rows[0] + 1] - at[rows[0]])]
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.sqrt((x * x).sum(1, keepdims=True))
            own = ids[rows]
            q, c = np.flatnonzero(asks[rows]), np.flatnonzero(~asks[rows])
            linked = (x[q] @ x[c].T >= cosine) & (own[q][:, None] != own[c])
            at_q, at_c = np.nonzero(linked)
            names, back = np.unique(own, return_inverse=True)
            root = roots(len(names), back[q][at_q], back[c][at_c])
            out.append((own[q], linked.sum(1), names[root[back[q]]]))
        vec_id, links, root = (np.concatenate(x) for x in zip(*out, strict=True))
        return pa.table({"vec_id": vec_id, "links": links.astype(np.int64), "root": root})

    exact = materialize(sent.select("vec_id", "label", "embedding", "component", "t.*").groupBy("component", "row", "column")
                        .applyInArrow(compared, "vec_id long, links long, root long"))
    linked = exact.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    final = components(exact.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    out = given.select("given", "vec_id").join(linked, "vec_id", "left").join(final.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    group = F.coalesce("component", "vec_id")
    return out.select(F.col("given").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"), (F.col("vec_id") == group).alias("kept"))
