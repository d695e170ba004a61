"""Dashboard jobs: read a store and return one summary table for every game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import dashboard as ops
from reviewlens.operators.reports import DEFAULT_PIVOT_DATE
from reviewlens.plans.daily import totals_of
from reviewlens.sources.tables import open_store


def game_catalog(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.game_catalog(s.games, s.reviews)


def compare_games(spark: SparkSession, location: str, appids=None) -> DataFrame:
    s = open_store(spark, location)
    return ops.compare_games(s.games, s.reviews, s.review_scores, appids)


def game_overview(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.game_overview(s.reviews, s.review_scores)


def daily_activity(spark: SparkSession, location: str) -> DataFrame:
    return ops.daily_activity(totals_of(open_store(spark, location)))


def pivot_signed_summary(spark: SparkSession, location: str,
                         pivot_date: str = DEFAULT_PIVOT_DATE) -> DataFrame:
    s = open_store(spark, location)
    return ops.pivot_signed_summary(s.reviews, s.review_scores, pivot_date)


def helpful_pool(spark: SparkSession, location: str, n: int = 200, min_length: int = 100) -> DataFrame:
    s = open_store(spark, location)
    return ops.helpful_pool(s.reviews, s.review_scores, n, min_length)


def sample_reviews(spark: SparkSession, location: str, k: int = 3) -> DataFrame:
    return ops.sample_reviews(helpful_pool(spark, location), k)


def longest_review(spark: SparkSession, location: str) -> DataFrame:
    return ops.longest_review(open_store(spark, location).reviews)


def funniest_review(spark: SparkSession, location: str) -> DataFrame:
    return ops.funniest_review(open_store(spark, location).reviews)


def most_dedicated_review(spark: SparkSession, location: str) -> DataFrame:
    return ops.most_dedicated_review(open_store(spark, location).reviews)


def most_complicated_review(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.most_complicated_review(s.reviews, s.review_scores)


def playtime_bins(spark: SparkSession, location: str) -> DataFrame:
    return ops.playtime_bins(open_store(spark, location).reviews)


def sentiment_verdict_counts(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.sentiment_verdict_counts(s.reviews, s.review_scores)


def negative_recommended_share(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.negative_recommended_share(s.reviews, s.review_scores)


def spike_pivot_comparison(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.spike_pivot_comparison(s.reviews, s.review_scores)


def playtime_quantiles_approx(spark: SparkSession, location: str) -> DataFrame:
    return ops.playtime_quantiles_approx(open_store(spark, location).reviews)


def distinct_reviewers_approx(spark: SparkSession, location: str) -> DataFrame:
    return ops.distinct_reviewers_approx(open_store(spark, location).reviews)


def review_language_mix(spark: SparkSession, location: str) -> DataFrame:
    return ops.review_language_mix(open_store(spark, location).reviews)


def reviewer_tenure_effect(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.reviewer_tenure_effect(s.reviews, s.review_scores, s.reviewers)
