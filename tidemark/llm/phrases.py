"""Find the phrases of each language whose words belong together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import Words, packed_numbers, unpacked_numbers
from tidemark.llm.by_language import dictionary, gathered, key_filter, passes, stored

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
IN_WORD = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))

#: Side of a tile of pairs. A tile with a pair for every 16th of its cells is counted cell by cell.
TILE = 1 << 10
#: Parts into which equally frequent symbols are dealt to be numbered.
PARTS = 64

CHUNKS = "chunk long, lang string, n_words long, words array<binary>, counts array<long>, sequence binary"
RENAMED = "chunk long, lang string, names array<long>, sequence binary"
PAIRS = "chunk long, lang string, pair long, left long, right long, n long"


def phrases(docs: DataFrame, min_count: int = 30, longest: int = 4, covered_percent: int = 80, most: int = 2000,
            lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``most`` best phrases of 2 to ``longest`` words per language.

    ASCII letters are lower-cased. A phrase never crosses ``.,;:!?`` or the end
    of a line or text. It occurs ``a`` times, at least ``min_count``. Cut in
    two, its parts occur ``l`` and ``r`` times on their own, and ``score`` is
    2,000,000 a / (l + r), rounded down, at the cut that makes it lowest. A
    phrase is left out if one that contains it occurs ``covered_percent`` as
    often. ``n`` is the number of words of the language. Documents without a
    language count as ``und``; a null text is empty; other columns are ignored.

    Words are numbered by frequency and pairs of neighbours counted. Frequent
    pairs are numbered in turn, and neighbours among them, which share all but
    their outer words, are the candidates for phrases one word longer.
    """
    rows = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    chunks = stored(rows.mapInArrow(_encoded, CHUNKS), "phrase-words")
    words = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "x"))
    words = words.select("chunk", "lang", (F.col("at") + 1).cast("long").alias("pair"), F.col("x.words").cast("string").alias("phrase"), F.col("x.counts").alias("n"))
    totals = _frequent(words, ["phrase"], min_count)
    none = F.array().cast("array<long>")
    found = [stored(_numbered(totals, ["phrase"]).select("lang", "id", "a", "phrase", F.col("phrase").alias("last"), none.alias("heads"), none.alias("rests")), "phrases-1")]
    asked, key, sequences = words, ["phrase"], chunks.select("chunk", "lang", "sequence")
    for length in range(2, longest + 1):
        sequences = stored(_renamed(sequences, asked, found[-1], key), f"phrase-sequences-{length}")
        totals, key = _frequent(sequences.mapInArrow(_pairs(None), PAIRS), ["left", "right"], min_count), ["left", "right"]
        found.append(stored(_described(_numbered(totals, key), found[-1]), f"phrases-{length}"))
        if length < longest:
            # Chunks ask for the numbers of frequent pairs only, apart from the few others that a filter lets through.
            frequent = key_filter(totals.select("lang", F.concat_ws(" ", "left", "right").alias("pair")), "pair")
            asked = sequences.mapInArrow(_pairs(frequent), PAIRS)
    return _best(found, chunks.groupBy("lang").agg(F.sum("n_words").alias("n")), covered_percent, most)


def _encoded(batches):
    """Each chunk as the numbers of its words, from 1, with a 0 wherever a phrase must end."""
    for chunk, lang, table in gathered(batches):
        words = Words(table.column("text"), IN_WORD, lower=True)
        distinct, number = dictionary(words, IN_WORD)
        counts = np.bincount(number, minlength=len(distinct))
        order = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which pack well
        distinct, counts, number = distinct.take(pa.array(order)), counts[order], np.argsort(order)[number]
        breaks = np.searchsorted(np.flatnonzero(BREAKS[words.data]), words.start)  # before each word
        opens = np.concatenate([[True], breaks[1:] != breaks[:-1]])[: len(breaks)]
        opens[words.first[words.first < len(opens)]] = True
        sequence = np.zeros(len(number) + int(opens.sum()), np.int32)
        sequence[np.arange(len(number)) + np.cumsum(opens)] = number + 1
        whole = [0, len(distinct)]
        yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([lang], pa.string()), pa.array([len(number)]), pa.ListArray.from_arrays(whole, distinct.cast(pa.binary())),
                                          pa.ListArray.from_arrays(whole, pa.array(counts)), pa.array([packed_numbers(sequence)], pa.binary())],
                                         [x.split()[0] for x in CHUNKS.split(", ")])


def _frequent(asked: DataFrame, key: list[str], min_count: int) -> DataFrame:
    """How often each symbol occurs in all chunks, if often enough."""
    return stored(asked.groupBy("lang", *key).agg(F.sum("n").alias("a")).filter(F.col("a") >= min_count), "phrase-totals")


def _numbered(totals: DataFrame, key: list[str]) -> DataFrame:
    """Number the symbols of a language from 1, more frequent ones first (by powers of two), without sorting them all in one task."""
    totals = totals.withColumn("size", -F.floor(F.log2("a"))).withColumn("part", F.pmod(F.xxhash64(*key), F.lit(PARTS)))
    earlier = Window.partitionBy("lang").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.groupBy("lang", "size", "part").count().select("lang", "size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("lang", "size", "part").orderBy(F.desc("a"), *key))
    return totals.withColumn("place", place).join(before, ["lang", "size", "part"]).withColumn("id", F.col("before") + F.col("place")).drop("size", "part", "place", "before")


def _renamed(sequences: DataFrame, asked: DataFrame, found: DataFrame, key: list[str]) -> DataFrame:
    """Put the numbers of frequent symbols into each chunk; the others become 0."""
    def rename(_, chunk, known):
        if not chunk.num_rows:
            return pa.table({x.split()[0]: [] for x in RENAMED.split(", ")}, schema)
        symbols = _symbols(unpacked_numbers(chunk.column("sequence")[0].as_py()), pairs)
        known = known.sort_by("id")
        names, which = known.column("id").to_numpy(), known.column("pair").to_numpy()
        order = np.argsort(which)
        at = np.searchsorted(which[order], symbols) if len(which) else np.zeros(len(symbols), np.int64)
        at[at == len(which)] = 0
        sequence = np.zeros(len(symbols), np.int32)
        if len(which):
            hit = (which[order][at] == symbols) & (symbols > 0)
            sequence[hit] = order[at[hit]] + 1
        return pa.table({"chunk": chunk.column("chunk"), "lang": chunk.column("lang"), "names": pa.array([names]), "sequence": pa.array([packed_numbers(sequence)], pa.binary())}, schema)

    pairs = len(key) > 1
    schema = pa.schema([("chunk", pa.int64()), ("lang", pa.string()), ("names", pa.list_(pa.int64())), ("sequence", pa.binary())])
    known = asked.join(found if not pairs else found.select("lang", "left", "right", "id"), ["lang", *key]).select(F.col("chunk").alias("asked_by"), "pair", "id")
    return sequences.select("chunk", "lang", "sequence").groupBy("chunk").cogroup(known.groupBy("asked_by")).applyInArrow(rename, RENAMED)


def _symbols(sequence: np.ndarray, pairs: bool) -> np.ndarray:
    """What stands at each place: a symbol, or both of it and its neighbour in one number; 0 where a phrase must end."""
    if not pairs:
        return sequence.astype(np.int64)
    left, right = sequence[:-1].astype(np.int64), sequence[1:].astype(np.int64)
    return np.where((left > 0) & (right > 0), left << 32 | right, 0)


def _pairs(frequent):
    """Finds the distinct pairs of neighbours of each chunk, with their counts; only ``frequent`` ones, if that filter is given."""
    def count(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                lang, names = batch.column("lang")[i].as_py(), batch.column("names")[i].values.to_numpy()
                pairs = _symbols(unpacked_numbers(batch.column("sequence")[i].as_py()), True)
                pair, n = pair_counts(pairs[pairs > 0])
                left, right = pa.array(names[(pair >> 32) - 1]), pa.array(names[(pair & 0xFFFFFFFF) - 1])
                out = pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), batch.column("chunk")[i].as_py())), pa.array([lang] * len(pair), pa.string()),
                                                  pa.array(pair), left, right, pa.array(n)], [x.split()[0] for x in PAIRS.split(", ")])
                if frequent:
                    keys = pc.binary_join_element_wise(left.cast(pa.string()), right.cast(pa.string()), " ")
                    out = out.filter(pa.array(passes(frequent.value, lang, keys)))
                yield out

    return count


def pair_counts(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs and how often each occurs.

    Both halves of a pair are numbered by frequency, so the frequent pairs fill
    a few tiles. Full tiles are counted cell by cell; the pairs of all others
    are sorted.
    """
    left, right = pairs >> 32, pairs & 0xFFFFFFFF
    width = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * width + right // TILE
    full = np.bincount(tile) >= TILE * TILE // 16 if len(tile) else np.zeros(0, bool)
    found, counts = [], []
    for t in np.flatnonzero(full):
        inside = tile == t
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        found.append(t // width * TILE + used // TILE << 32 | t % width * TILE + used % TILE)
        counts.append(cells[used])
    rest, n = np.unique(pairs[~full[tile]], return_counts=True)
    return np.concatenate([*found, rest]), np.concatenate([*counts, n])


def _described(numbered: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add to each phrase its text and how often its first words (``heads``) and the rest (``rests``) occur, per cut."""
    left = shorter.select("lang", F.col("id").alias("left"), F.col("phrase").alias("first"), F.concat("heads", F.array("a")).alias("heads"))
    right = shorter.select("lang", F.col("id").alias("right"), "last", F.concat(F.array("a"), "rests").alias("rests"))
    return numbered.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select(
        "lang", "id", "left", "right", "a", F.concat_ws(" ", "first", "last").alias("phrase"), "last", "heads", "rests")


def _best(found: list[DataFrame], sizes: DataFrame, covered_percent: int, most: int) -> DataFrame:
    """Score the phrases and rank those that no longer phrase covers."""
    cut = F.expr("""array_min(transform(arrays_zip(heads, rests), (x, i) -> named_struct(
        'score', cast(a as decimal(19)) * 2000000 div (cast(x.heads as decimal(19)) + x.rests), 'i', i, 'l', x.heads, 'r', x.rests)))""")
    out = None
    for i, candidates in enumerate(found[1:], 1):
        if i + 1 < len(found):
            # A phrase two words longer that covers this one has a part one word longer that does so too.
            longer = found[i + 1].select("lang", F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("longer"))
            candidates = candidates.join(longer.groupBy("lang", "id").agg(F.max("longer").alias("longer")), ["lang", "id"], "left")
            candidates = candidates.filter(f"longer is null or cast(longer as decimal(19)) * 100 < cast(a as decimal(19)) * {int(covered_percent)}")
        scored = candidates.select("lang", "phrase", "a", cut.alias("cut"))
        out = scored if out is None else out.unionAll(scored)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    out = out.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= most)
    return out.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
