"""Jobs of (spark, location): each applies one operator to a whole table of the location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, extraction, language, mixing, private_data, quality, simhash, substrings, warc
from reviewlens.session import scratch_path


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics and the keep-or-reject verdict of every document."""
    judged = quality.judge_documents(_table(spark, location, "documents"), _table(spark, location, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document the training mix takes, and when."""
    mixed = mixing.mix_documents(_table(spark, location, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "positions")


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = private_data.find_private_data(_table(spark, location, "documents").select("doc_id", "text"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, private_data.BASE_KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    grouped = simhash.group_near_duplicates(_table(spark, location, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def web_archive(spark: SparkSession, location: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list the records read back from them."""
    name = "urn:page:"
    pages = _table(spark, location, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload"))
    records = warc.plan_revisits(pages).select(
        "*", F.concat(F.lit(name), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id")).withColumn(
        "refers_to", F.concat(F.lit(name), "refers_to"))
    path = scratch_path(spark, "web-archive")
    warc.write_archives(warc.chunked(records), path)

    def page(column: str):
        return F.expr(f"try_cast(substring({column}, {len(name) + 1}) AS bigint)")

    whole = F.col("record_type") == "response"
    return warc.read_archives(spark, path, with_data=False).where("is_last").select(
        page("record_id").alias("page_id"),
        F.when(whole, F.col("read_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(whole, F.col("digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, location, "pages").select("page_id", "url", "html")
    return extraction.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The main language of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = _table(spark, location, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.learn_languages(docs.where("not held_out"))
    return language.with_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", language.main_language(F.col("languages")).alias("lang_pred"),
        language.main_share(F.col("languages")).alias("score"), "languages")


def unrepeated_texts(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    kept = substrings.remove_repeated_passages(_table(spark, location, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Every document that holds a test item, with the item, the alignment score and the words that it takes up."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    return (decontamination.with_leaks(docs, _table(spark, location, "benchmark"))
            .select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*"))
