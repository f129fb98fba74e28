"""Show how the sources of a language differ in the terms they use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import Words, packed_numbers, unpacked_numbers
from tidemark.llm.by_language import dictionary, gathered, key_filter, passes, stored

#: ASCII letters and every byte of a character beyond ASCII.
IN_TERM = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
#: Ends every term, so that a term differs from the same bytes at the start of a longer one.
END = b"\0"

#: Bytes of the first prefixes; each level doubles them.
FIRST_BYTES = 3
#: Sources compared side by side, and terms held at once while they are.
BLOCK, PART_TERMS = 64, 20_000

CHUNKS = "lang string, sources array<string>, of binary, terms array<binary>, doc binary, term binary, n binary"
PAIRS = "lang string, source_id int, other_id int, excess long"


def source_divergence(docs: DataFrame, min_docs: int = 10, most_terms: int = 10, lang_column: str = "lang", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Compare each source with the others of its language, and with the language as a whole.

    Terms are runs of letters, ASCII ones lower-cased. Those in at least
    ``min_docs`` documents of a language are kept. A source uses a term with
    the share ``p``, in billionths, after adding 2 to each count. Two shares
    diverge by ``(p - q)^2 / (p + q)``, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair``, items are the other sources and the value is the sum over
    all kept terms; in part ``term``, they are the ``most_terms`` terms that
    the source prefers most. Null counts as empty, in texts, languages and
    sources; other columns are ignored.

    Most terms are rare. So prefixes of a few bytes are counted first, then
    longer ones, but only where the shorter one is in enough documents, until
    all that remain are whole terms.
    """
    names = {"lang": lang_column, "source": source_column, "text": text_column}
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in names.items()])
    chunks = stored(rows.mapInArrow(_encoded, CHUNKS), "divergence-terms")
    kept = stored(_frequent_terms(chunks, min_docs), "divergence-kept")
    counts = stored(_counts(chunks, kept), "divergence-counts")

    sizes = kept.groupBy("lang").agg(F.count("*").alias("v"))
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = chunks.select("lang", F.explode("sources").alias("source")).distinct().join(own, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "v"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(groups.withColumn("source_id", place).withColumn("none", _share(F.lit(0))), "divergence-groups")

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n")))
    out = _terms(shares, counts, sizes, most_terms).unionByName(_pairs(shares, groups))
    return out.select("lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank"))


def _share(n):
    """The smoothed share of a term with ``n`` of all ``total`` uses of ``v`` terms, in billionths."""
    whole = F.expr("nullif(cast(total as decimal(19)) + 2 * cast(v as decimal(19)), 0)")
    return 1 + F.coalesce(F.call_function("div", (n.cast("decimal(19)") + 2) * 1_000_000_000, whole), F.lit(0))


def _divergence(p: str, q: str):
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _encoded(batches):
    """Each chunk as its distinct terms and, per document, which of them occur how often.

    The numbers are compressed, as a task gets all chunks of its share at once.
    """
    for _, lang, table in gathered(batches):
        words = Words(table.column("text"), IN_TERM, lower=True)
        terms, number = dictionary(words, IN_TERM)
        seen, n = np.unique(np.repeat(np.arange(table.num_rows), words.counts) * max(1, len(terms)) + number, return_counts=True)
        doc, term = np.divmod(seen, max(1, len(terms)))
        source = table.column("source").combine_chunks().dictionary_encode()
        source = source.combine_chunks() if isinstance(source, pa.ChunkedArray) else source
        packed = [packed_numbers(x) for x in (source.indices.to_numpy(), doc, term, n)]
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([source.dictionary.to_pylist()], pa.list_(pa.string())), pa.array(packed[:1], pa.binary()),
                                          pa.array([[t + END for t in terms.to_pylist()]], pa.list_(pa.binary())), *[pa.array([x], pa.binary()) for x in packed[1:]]],
                                         [x.split()[0] for x in CHUNKS.split(", ")])


def _unpacked(batch: pa.RecordBatch, i: int):
    numbers = [unpacked_numbers(batch.column(c)[i].as_py()).astype(np.int64) for c in ("of", "doc", "term", "n")]
    return batch.column("lang")[i].as_py(), batch.column("terms")[i].values, *numbers


def _frequent_terms(chunks: DataFrame, min_docs: int) -> DataFrame:
    """The terms of each language in at least ``min_docs`` documents, found by ever longer prefixes."""
    size, passing, kept = FIRST_BYTES, None, None
    while True:
        frequent = _prefixes(chunks, size, passing).groupBy("lang", "prefix").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
        frequent = stored(frequent.select("lang", "prefix", F.endswith("prefix", F.lit(END)).alias("whole")), f"divergence-prefixes-{size}")
        whole = frequent.filter("whole").select("lang", F.col("prefix").alias("term"))
        kept = whole if kept is None else kept.unionAll(whole)
        longer = frequent.filter("not whole")
        if longer.isEmpty():
            return kept
        size, passing = size * 2, key_filter(longer, "prefix")


def _prefixes(chunks: DataFrame, size: int, passing) -> DataFrame:
    """In how many documents of each chunk a prefix of ``size`` bytes occurs, where half of it was frequent."""
    def count(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                lang, terms, of, doc, term, _ = _unpacked(batch, i)
                going_on = np.ones(len(terms), bool)
                if passing is not None:
                    going_on = (pc.binary_length(terms).to_numpy() > size // 2) & passes(passing.value, lang, pc.binary_slice(terms, 0, size // 2))
                prefixes = pc.binary_slice(terms.filter(pa.array(going_on)), 0, size).dictionary_encode()
                which = np.full(len(terms), -1)
                which[going_on] = prefixes.indices.to_numpy()
                seen = which[term] >= 0
                docs = np.bincount(np.unique(which[term[seen]] * len(of) + doc[seen]) // len(of), minlength=len(prefixes.dictionary))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(docs), pa.string()), prefixes.dictionary, pa.array(docs)], ["lang", "prefix", "docs"])

    return chunks.mapInArrow(count, "lang string, prefix binary, docs long")


def _counts(chunks: DataFrame, kept: DataFrame) -> DataFrame:
    """How often each source uses each kept term."""
    passing = key_filter(kept, "term")

    def count(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                lang, terms, of, doc, term, n = _unpacked(batch, i)
                source, seen = of[doc], passes(passing.value, lang, terms)[term]
                key, back = np.unique(source[seen] * max(1, len(terms)) + term[seen], return_inverse=True)
                sums = np.zeros(len(key), np.int64)
                np.add.at(sums, back, n[seen])
                sources = batch.column("sources")[i].values
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(key), pa.string()), sources.take(pa.array(key // max(1, len(terms)))),
                                                  terms.take(pa.array(key % max(1, len(terms)))), pa.array(sums)], ["lang", "source", "term", "n"])

    found = chunks.mapInArrow(count, "lang string, source string, term binary, n long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).join(kept, ["lang", "term"], "left_semi")


def _terms(shares: DataFrame, counts: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """The terms that each source prefers most, compared with its whole language."""
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    whole = whole.join(total, "lang").join(sizes, "lang").select("lang", "term", _share(F.col("n")).alias("q"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term"))
    found = shares.join(whole, ["lang", "term"]).filter("p > q").withColumn("value", _divergence("p", "q")).withColumn("rank", rank).filter(F.col("rank") <= most)
    item = F.substring("term", F.lit(1), F.length("term") - 1).cast("string")
    return found.select("lang", "source", F.lit("term").alias("part"), item.alias("item"), "value", "rank")


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language.

    Terms are dealt to parts and sources to blocks; a task compares two blocks
    over the terms of one part. It sums what each term adds to the divergence
    of two sources that both lack it.
    """
    def compare(key, table):
        lang, first, second = key[0].as_py(), key[2].as_py(), key[3].as_py()
        source, p = table.column("source_id").to_numpy(), table.column("p").to_numpy()
        absent = pc.is_null(table.column("term")).to_numpy()
        term = table.column("term").combine_chunks().dictionary_encode()
        term = (term.combine_chunks() if isinstance(term, pa.ChunkedArray) else term).indices.fill_null(0).to_numpy()
        ids, lacking = source[absent], p[absent]
        order = np.argsort(ids)
        ids, lacking = ids[order], lacking[order]
        dense = np.repeat(lacking[:, None], int(term.max()) + 1, axis=1)
        dense[np.searchsorted(ids, source[~absent]), term[~absent]] = p[~absent]
        of = ids // BLOCK
        left, right = np.flatnonzero(of == first), np.flatnonzero(of == second)
        rows = []
        for i in left:
            f = (dense[i] - dense[right]) ** 2 // (dense[i] + dense[right])
            both_lack = (lacking[i] - lacking[right]) ** 2 // (lacking[i] + lacking[right])
            excess = (f - both_lack[:, None]).sum(axis=1)
            rows += [(ids[i], ids[j], e) for j, e in zip(right, excess, strict=True) if i != j]
            rows += [(ids[j], ids[i], e) for j, e in zip(right, excess, strict=True) if first != second]
        columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.int32(), pa.int32(), pa.int64()])]
        return pa.Table.from_arrays([pa.array([lang] * len(rows), pa.string()), *columns], [x.split()[0] for x in PAIRS.split(", ")])

    parts = F.ceil(F.greatest(F.col("v"), F.lit(1)) / PART_TERMS).cast("int")
    blocks = groups.groupBy("lang").agg((F.max("source_id") / BLOCK).cast("int").alias("last"))
    used = shares.select("lang", F.pmod(F.xxhash64("term"), parts).cast("int").alias("of_part"), "source_id", "term", "p")
    lacking = groups.select("lang", F.explode(F.sequence(F.lit(0), parts - 1)).alias("of_part"), "source_id", F.lit(None).cast("binary").alias("term"), F.col("none").alias("p"))
    own = (F.col("source_id") / BLOCK).cast("int")
    rows = used.unionAll(lacking).join(blocks, "lang").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
    rows = rows.select("lang", "of_part", F.least(own, "other").alias("first"), F.greatest(own, "other").alias("second"), "source_id", "term", "p")
    found = rows.groupBy("lang", "of_part", "first", "second").applyInArrow(compare, PAIRS).groupBy("lang", "source_id", "other_id").agg(F.sum("excess").alias("excess"))
    other = groups.select("lang", F.col("source_id").alias("other_id"), F.col("source").alias("item"), F.col("none").alias("other_none"))
    found = found.join(groups, ["lang", "source_id"]).join(other, ["lang", "other_id"])
    found = found.withColumn("value", F.col("excess") + F.col("v") * _divergence("none", "other_none"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return found.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
