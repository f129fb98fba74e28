"""Group documents that say nearly the same in nearly the same words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import exchange
from tidemark.llm.arrays import ALPHANUMERIC, Words, mixed, span_hashes
from tidemark.llm.components import components
from tidemark.session import materialize

#: A pair of similarity 0.8 shares one of 10 bands of 3 samples in 99.9 % of cases.
BANDS, ROWS = 10, 3
#: How much more a shingle of one document weighs than one of all. With an
#: undamped inverse frequency, the text that a large group of copies shares
#: would weigh so little that a few changed words outweigh it.
DAMPING = 0.1
#: Size of the blocks in which the members of a bucket are compared, and what a
#: document counts for in it besides its shingles.
BLOCK_BYTES, DOCUMENT_BYTES = 500_000, 2000

_RANDOM = np.random.Generator(np.random.PCG64(11))
_R = _RANDOM.gamma(2, 1, 1 << 16).astype(np.float32)
_C = np.log(_RANDOM.gamma(2, 1, 1 << 16)).astype(np.float32)
_B = _RANDOM.random(1 << 16).astype(np.float32)
_SALT = _RANDOM.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASH_BITS = np.uint64(44)

SKETCHES = "doc_id long, content long, bands array<long>, shingles binary"


def samples(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Improved consistent weighted sampling (Ioffe 2010): one row per document.

    ``starts`` tells where the shingles of each document begin. Two documents
    have the same sample with a probability of their weighted Jaccard
    similarity.
    """
    log_weight, out = np.log(weights).astype(np.float32), []
    lengths = np.diff(np.append(starts, len(hashes)))
    for salt in _SALT:
        draw = mixed(hashes * salt)
        r, c, b = _R[draw >> np.uint64(48)], _C[(draw >> np.uint64(32)) & np.uint64(65535)], _B[(draw >> np.uint64(16)) & np.uint64(65535)]
        step = np.floor(log_weight / r + b)
        rank = c - r * (step - b + 1)
        lowest = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), lengths))
        chosen = lowest[np.searchsorted(lowest, starts)]
        out.append(mixed(hashes[chosen] * salt + step[chosen].astype(np.int64).view(np.uint64)))
    return np.stack(out, 1)


def weighted_jaccard(a: bytes, b: bytes) -> float:
    """The similarity of two packed sets of shingles: sum of minima over sum of maxima."""
    (ha, wa), (hb, wb) = _unpacked(a), _unpacked(b)
    place = np.minimum(np.searchsorted(hb, ha), len(hb) - 1)
    shared = hb[place] == ha
    common = np.minimum(wa[shared], wb[place[shared]]).sum(dtype=np.int64)
    return common / (wa.sum(dtype=np.int64) + wb.sum(dtype=np.int64) - common)


def _packed(hashes: np.ndarray, weights: np.ndarray) -> bytes:
    return (hashes >> np.uint64(12)).astype("<u4").tobytes() + np.minimum(weights * 4000, 65535).astype("<u2").tobytes()


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(packed) // 6
    return np.frombuffer(packed, "<u4", n), np.frombuffer(packed, "<u2", n, 4 * n)


def possible_pairs(sets: list[bytes], similarity: float) -> np.ndarray:
    """A matrix that is true for all pairs of packed sets that can be as similar as that.

    All shingles are put in one order, rare ones first. What comes in a set
    before the first shingle that it shares with a similar one is worth
    ``1 - similarity`` of its weight at most, so only shingles up to there are
    looked up. Each pair stands on one side of the diagonal only.
    """
    hashes, weights = (np.concatenate(x) for x in zip(*map(_unpacked, sets), strict=True))
    lengths = np.array([len(s) // 6 for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, shingle, count = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.lexsort((shingle, count[shingle], owner))
    passed = np.concatenate([[0], np.cumsum(weights[order], dtype=np.int64)])
    starts = np.cumsum(lengths) - lengths
    before = passed[:-1] - passed[starts][owner]
    total = (passed[starts + lengths] - passed[starts])[owner]
    lead = order[(before <= (1 - similarity + 1e-6) * total) & (count[shingle[order]] > 1)]
    lead = lead[np.argsort(shingle[lead], kind="stable")]
    shingle, owner = shingle[lead], owner[lead]
    possible, at, step = np.zeros((len(sets), len(sets)), bool), np.arange(len(lead)), 1
    while len(at := at[at + step < len(lead)]) and len(at := at[shingle[at] == shingle[at + step]]):
        possible[owner[at], owner[at + step]] = True
        step += 1
    return possible


def _rest(state: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between members of a bucket that are in different groups.

    A group larger than a block has blocks of its own, which are not compared
    with each other; the smaller groups of a bucket share blocks.
    """
    mixed_buckets = state.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("band")
    state = materialize(state.join(mixed_buckets, "band").join(sets, "doc_id").select("band", "group", "doc_id", "shingles"))
    sizes = state.groupBy("band", "group").agg(F.sum(F.length("shingles") + DOCUMENT_BYTES).alias("bytes")).withColumn("parts", F.floor(F.col("bytes") / BLOCK_BYTES))
    blocks = sizes.groupBy("band").agg(F.ceil(F.sum(F.when(F.col("parts") == 0, F.col("bytes")).otherwise(0)) / BLOCK_BYTES).alias("common"),
                                       F.collect_list(F.when(F.col("parts") > 0, F.struct("group", "parts"))).alias("large"))
    numbered = lambda owner, n: F.transform(F.filter(F.sequence(F.lit(0).cast("long"), n), lambda x: x < n), lambda x: F.struct(owner.alias("owner"), x.alias("part")))
    blocks = blocks.select("band", "common", F.concat(numbered(F.lit(None).cast("long"), F.col("common")), F.flatten(F.transform("large", lambda g: numbered(g["group"], g["parts"])))).alias("blocks"))
    owner = F.when(F.col("parts") > 0, F.col("group"))
    part = F.pmod(F.xxhash64("doc_id"), F.when(F.col("parts") > 0, F.col("parts")).otherwise(F.col("common")))
    others = F.filter("blocks", lambda b: F.coalesce(b["owner"] != owner, F.lit(True)))
    sent = (state.join(sizes.select("band", "group", "parts"), ["band", "group"]).join(blocks, "band")
            .select("band", "group", "doc_id", "shingles", F.xxhash64(owner, part).alias("own"), F.explode(F.transform(others, lambda b: F.xxhash64(b["owner"], b["part"]))).alias("other")))

    def compared(key, table):
        ids, own = table.column("doc_id").to_numpy(), table.column("own").to_numpy()
        texts = table.column("shingles").to_pylist()
        names, group = np.unique(table.column("group").to_numpy(), return_inverse=True)
        possible = possible_pairs(texts, similarity) & (group[:, None] != group)
        if key[1] != key[2]:
            possible &= own[:, None] != own
        root, found = list(range(len(names))), []

        def top(g):
            while root[g] != g:
                root[g] = g = root[root[g]]
            return g

        for i, j in np.argwhere(possible).tolist():
            g, h = top(group[i]), top(group[j])
            if g != h and weighted_jaccard(texts[i], texts[j]) >= similarity:
                root[g] = h
                found.append((i, j))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return materialize(sent.groupBy("band", F.least("own", "other"), F.greatest("own", "other")).applyInArrow(compared, "a long, b long"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, shingle: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every document into a group with its near copies.

    Texts are compared as sets of shingles, runs of ``shingle`` words (ASCII
    letters and digits and all other characters beyond ASCII; A-Z as a-z),
    weighted by a damped TF-IDF. Two are linked if their weighted Jaccard
    similarity is at least ``similarity``; groups are what links connect.

    Returns ``doc_id``, ``group_id`` (the smallest id in the group) and ``kept``
    (true for that one). A text with fewer words is one shingle; a null text
    or one without words is alone in its group. Rows with the same id are one
    document, in the smallest group of any of them. A row without an id takes
    part under a number from 2**62 up that follows from its text.

    The document frequencies come first. They show which documents can have a
    near copy at all: those that share shingles worth ``similarity`` of their
    weight with any other. Only these are sampled. Documents with equal sets
    of shingles stand as one. In each bucket of a band, every member is
    compared with a centre, the one that has most company in all its buckets:
    among copies of one original, that is the original or what is closest to
    it. Where members stay apart from the centre, the next centre comes from
    among them and is compared with all others, as long as that links many.
    This unites large groups at a few comparisons for each member. Then all
    members of a bucket that are still in different groups are compared, in
    blocks, so every link between documents that share a bucket counts.
    """
    docs, ranges = exchange.chunked(docs, id_column, text_column)
    log_n = np.log2(max(2, docs.count()))

    def shingles(table: pa.Table):
        """The sorted table; text number and hash of each distinct shingle, with its count; the distinct hashes."""
        table = exchange.in_order(table)
        hashes, text, _ = Words(table.column("text"), ALPHANUMERIC, lower=True).windows(shingle, short=True)
        keys, times = np.unique((text.astype(np.uint64) << _HASH_BITS) | (hashes >> (np.uint64(64) - _HASH_BITS)), return_counts=True)
        own = keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1))
        return table, (keys >> _HASH_BITS).astype(np.int64), own, times

    def entries(table: pa.Table):
        _, _, own, _ = shingles(table)
        distinct, documents = np.unique(own, return_counts=True)
        return distinct << (np.uint64(64) - _HASH_BITS), documents

    def frequency(hashes: np.ndarray, documents: np.ndarray) -> np.ndarray:
        starts = exchange.first_of_equal(hashes)
        level = np.ceil(np.log2(np.add.reduceat(documents, starts)) * 6)
        return np.repeat(np.minimum(level, 255).astype(np.uint8), np.diff(np.append(starts, len(hashes))))

    def sketch(key, table, found):
        table, text, own, times = shingles(table)
        distinct, back = np.unique(own, return_inverse=True)
        level = exchange.answers_for(distinct << (np.uint64(64) - _HASH_BITS), found, ranges)[back]
        weights = (1 + np.log(times)) * (1 + DAMPING * np.maximum(0, 1 - level / 6 / log_n))
        shared = np.bincount(text, weights * (level > 0), table.num_rows) >= (similarity - 1e-6) * np.bincount(text, weights, table.num_rows)
        keep = shared[text]
        text, own, weights = text[keep], own[keep], weights[keep]
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        rows = {"doc_id": table.column("key").to_numpy()[text[starts]], "content": [], "bands": [], "shingles": []}
        if len(starts):
            ends = np.append(starts[1:], len(text))
            bands = mixed((samples(own, weights, starts).reshape(len(starts), BANDS, ROWS) * _SALT[:ROWS]).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            rows["content"] = span_hashes(mixed(own * np.uint64(3) + times[keep].astype(np.uint64) * _SALT[0]), starts, ends).view(np.int64)
            rows["bands"] = bands.view(np.int64).tolist()
            rows["shingles"] = [_packed(own[a:b], weights[a:b]) for a, b in zip(starts, ends, strict=True)]
        return pa.table([pa.array(rows["doc_id"], pa.int64()), pa.array(rows["content"], pa.int64()), pa.array(rows["bands"], pa.list_(pa.int64())),
                         pa.array(rows["shingles"], pa.binary())], list(rows))

    def similar(batches):
        for batch in batches:
            a, b, x, y = (batch.column(i) for i in range(4))
            keep = pa.array([weighted_jaccard(p.as_buffer(), q.as_buffer()) >= similarity for p, q in zip(x, y, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])

    found = exchange.looked_up(docs, ranges, entries, frequency, hash_bytes=5)
    sketches = materialize(docs.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(sketch, SKETCHES))
    copies = sketches.groupBy("content").agg(F.min("doc_id").alias("first"))
    same = sketches.select("doc_id", "content").join(copies, "content").select("doc_id", "first")
    distinct = sketches.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    members = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = members.join(shared, "band")
    company = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    members = materialize(members.join(company, "doc_id").select("band", "doc_id", "company"))
    sets = distinct.select("doc_id", "shingles")
    enough = members.count() / 100
    state, links, done = members.withColumn("group", F.col("doc_id")), None, None
    while True:
        waiting = state if done is None else state.join(done.join(state, ["band", "doc_id"]).select("band", "group").distinct(), ["band", "group"], "left_anti")
        centres = materialize(waiting.groupBy("band").agg(F.max_by(F.struct("doc_id", "group"), F.struct("company", -F.col("doc_id"))).alias("c")).select("band", F.col("c.doc_id").alias("centre"), F.col("c.group").alias("own")))
        pairs = state.join(centres, "band").filter("group <> own").select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")).distinct()
        pairs = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
        new = materialize(pairs.mapInArrow(similar, "a long, b long"))
        links = new if links is None else links.union(new)
        if n_new := new.count():
            groups = components(links).toDF("doc_id", "component")
            state = materialize(members.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id")).drop("component"))
        if n_new <= enough:
            break
        centres = centres.select("band", F.col("centre").alias("doc_id"))
        done = centres if done is None else done.union(centres)
    groups = components(links.union(_rest(state, sets, similarity)))

    grouped = same.join(groups.withColumnRenamed("id", "first"), "first", "left").select("doc_id", F.coalesce("component", "first").alias("group"))
    grouped = grouped.groupBy(F.col("doc_id").alias("key")).agg(F.min("group").alias("group"))
    out = docs.select("doc_id", "key").join(grouped, "key", "left").withColumn("group_id", F.coalesce("group", "key"))
    return out.select("doc_id", "group_id", (F.col("key") == F.col("group_id")).alias("kept"))
