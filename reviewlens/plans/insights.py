"""Jobs over a store that explain opinion by updates, words and shared authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import utc_day
from reviewlens.operators import insights as ops
from reviewlens.operators import topics
from reviewlens.plans.daily import current_totals
from reviewlens.sources.tables import open_store


def patch_window_comparison(spark: SparkSession, location: str, weeks: int = 4) -> DataFrame:
    s = open_store(spark, location)
    return ops.patch_window_comparison(s.table("patch_notes"), s.reviews, s.review_scores, weeks)


def opinion_turning_points(spark: SparkSession, location: str) -> DataFrame:
    """Reads the stored totals per game and day if they are up to date, else the reviews."""
    s = open_store(spark, location)
    daily = current_totals(s)
    if daily is None:
        daily = (s.reviews.groupBy("appid", utc_day("timestamp_created").alias("day"))
                 .agg(F.count("voted_up").alias("verdict_count"), F.sum("voted_up").alias("recommended")))
    daily = daily.select("appid", "day", F.col("verdict_count").alias("verdicts"), F.col("recommended").alias("ups"))
    return ops.opinion_turning_points(daily, s.table("patch_notes"))


def related_games(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    return ops.related_games(open_store(spark, location).reviews, n)


def verdict_words(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    return ops.verdict_words(open_store(spark, location).reviews, n)


def review_topics(spark: SparkSession, location: str, **settings) -> DataFrame:
    return topics.review_topics(open_store(spark, location).reviews, **settings)
