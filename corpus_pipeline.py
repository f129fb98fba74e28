"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one
before it kept, and returns documents with the same columns; the last returns
the mix. ``run`` writes the result of each stage as Parquet and reads it again,
so a failed stage repeats none of the work before it.

Rows with the same id are one document, and so are those without an id: they
stay or go together. Other columns pass through, except that the mix replaces
``copies`` and ``taken``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.benchmark_overlap import without_benchmark_text
from tidemark.llm.jobs import read
from tidemark.llm.mixing import mixed_sources
from tidemark.llm.near_text import near_duplicates
from tidemark.llm.quality import quality_scores
from tidemark.llm.repeated_bytes import without_repeated_bytes
from tidemark.session import work_dir

#: Repeated passages of more than 50 words are cut; these take 300 bytes or more in most texts.
PASSAGE_BYTES = 250


def _among(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose ids are in ``chosen``."""
    return docs.join(chosen.select(F.col("doc_id").alias("_chosen_id")), F.col("doc_id").eqNullSafe(F.col("_chosen_id")), "left_semi")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return _among(docs, quality_scores(docs, read(spark, sf_dir, "labels")).filter("score >= 0.5"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _among(docs, near_duplicates(docs).filter("kept"))


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that occur more than once; drop documents of which nothing is left.

    A character that a cut splits is dropped. A null text becomes an empty one.
    A column ``n_chars``, if there is one, follows the text.
    """
    others = [c for c in docs.columns if c != "text"]
    cut, changed = without_repeated_bytes(docs, PASSAGE_BYTES, carried=others), F.col("n_removed") > 0
    rest = F.make_valid_utf8(F.col("kept").cast("string"))
    cut = cut.withColumn("text", F.when(changed, F.regexp_replace(rest, "�", "")).otherwise(rest)).filter(~changed | (F.trim("text") != ""))
    values = {c: F.col("carried")[c] for c in others} | {"text": F.col("text")}
    if "n_chars" in others:
        values["n_chars"] = F.when(changed, F.length("text")).otherwise(values["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.select([values[c].alias(c) for c in docs.columns])


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark."""
    return without_benchmark_text(docs, read(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of ``copies`` to train on."""
    chosen = mixed_sources(docs).filter("copies > 0").groupBy(F.col("doc_id").alias("_chosen_id")).agg(F.max("copies").alias("copies"), F.max("taken").alias("taken"))
    return docs.drop("copies", "taken").join(chosen, F.col("doc_id").eqNullSafe(F.col("_chosen_id"))).drop("_chosen_id")


STAGES = [
    ("quality", good_quality),
    ("near_copies", one_of_near_copies),
    ("repeated_passages", no_repeated_passages),
    ("benchmarks", no_benchmark_text),
    ("mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
