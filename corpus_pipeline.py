"""From raw documents to a training curriculum: STAGES are applied one after another, each to all that the last one kept.

Every stage takes (spark, docs, location) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``docs``, which may have further columns of any
name; the last adds the places in the mix. Documents with NULL or empty texts
have no language and go in the first stage; no stage fails on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, language, mixing, private_data, simhash
from reviewlens.llm.columns import free_name
from reviewlens.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents without letters; a missing ``lang`` is filled in, with ``und`` if no document has one."""
    name = free_name(docs, "languages")
    found = language.with_languages(docs, language.learn_languages(docs), into=name).where(F.size(name) > 0)
    return found.withColumn("lang", F.coalesce("lang", language.main_language(F.col(name)))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, whether or not its doc_id is missing or repeated."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that hold a test item."""
    items = spark.read.parquet(f"{location}/benchmark.parquet")
    name = free_name(docs, "leaks")
    return decontamination.with_leaks(docs, items, into=name).where(F.size(name) == 0).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace personal data and credentials by their kind in brackets."""
    found = private_data.find_private_data(docs.select(F.struct("*").alias("row"), "text"))
    text = private_data.mask(F.col("row.text"), F.col("spans")).alias("text")
    masked = found.select(*(text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents in training order, with the words that the mix takes of each and its training positions."""
    return mixing.in_training_order(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents of a location."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
