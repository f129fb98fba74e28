"""The training-data operators applied to a folder of tables.

Each job takes ``(spark, folder)``, reads ``documents``, ``embeddings``,
``pages``, ``benchmark``, ``labels`` or ``conversations`` from it and returns one row per record,
with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.benchmark_overlap import benchmark_overlap
from tidemark.llm.chat import conversation_digests, format_turns, read_turns
from tidemark.llm.divergence import source_divergence
from tidemark.llm.language import languages
from tidemark.llm.mixing import mixed_sources
from tidemark.llm.near_text import near_duplicates
from tidemark.llm.near_vectors import near_vectors
from tidemark.llm.phrases import phrases
from tidemark.llm.quality import quality_scores
from tidemark.llm.repeated_bytes import without_repeated_bytes
from tidemark.llm.repeated_words import without_repeated_words
from tidemark.llm.token_counts import token_counts
from tidemark.llm.warc import read_archives, write_archives
from tidemark.session import work_dir
from tidemark.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 20 words that occur earlier are gone."""
    out = without_repeated_words(read(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.size("spans").alias("n_spans"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat ten consecutive words of a benchmark item, and of which items."""
    out = benchmark_overlap(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    hit = F.size("hit_words").cast("long")
    return out.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                      F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words to take from each document so that every source meets its target."""
    return mixed_sources(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all strings of 400 bytes that occur twice are gone."""
    out = without_repeated_bytes(read(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one stays."""
    return near_duplicates(read(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The links of each embedding to others of its label, and which one of a group stays."""
    return near_vectors(read(spark, folder, "embeddings"))


def _hash_class(classes: int):
    """A number from 0 that splits documents into ``classes`` lasting parts."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % classes


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of the labels is held out."""
    held_out = _hash_class(3) == 1
    scores = quality_scores(read(spark, folder, "documents"), read(spark, folder, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from learning."""
    held_out = _hash_class(5) == 0
    docs = read(spark, folder, "documents")
    return languages(docs, docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens in every document."""
    return token_counts(read(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in new WARC files in the work folder, and list their records."""
    archive = work_dir(spark, "warc")
    write_archives(read(spark, folder, "pages"), archive)
    return read_archives(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation and of what a model learns from it, read back from its formatted tokens."""
    return conversation_digests(read_turns(format_turns(conversations)))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two to four words that are most typical of each language."""
    return phrases(read(spark, folder, "documents"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that each prefers."""
    return source_divergence(read(spark, folder, "documents"))
