"""Report jobs: read a store and return one report for every game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import reports as ops
from reviewlens.operators import reviews as base
from reviewlens.plans.daily import current_totals
from reviewlens.sources.tables import open_store


def scored_reviews(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return base.scored_reviews(s.reviews, s.review_scores)


def unscored_reviews(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return base.unscored_reviews(s.reviews, s.review_scores)


def pivot_comparison(spark: SparkSession, location: str,
                     pivot_date: str = ops.DEFAULT_PIVOT_DATE) -> DataFrame:
    s = open_store(spark, location)
    return ops.pivot_comparison(s.reviews, s.review_scores, pivot_date)


def rolling_7d(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.rolling_7d(s.reviews, current_totals(s))


def helpfulness_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return ops.helpfulness_percentiles(open_store(spark, location).reviews)


def day_over_day(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.day_over_day(s.reviews, current_totals(s))


def playtime_buckets(spark: SparkSession, location: str) -> DataFrame:
    return ops.playtime_buckets(open_store(spark, location).reviews)


def top_reviewers(spark: SparkSession, location: str, n: int = 50) -> DataFrame:
    s = open_store(spark, location)
    return ops.top_reviewers(s.reviews, s.reviewers, n)


def sentiment_vs_verdict(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.sentiment_vs_verdict(s.reviews, s.review_scores)


def weekly_trend(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.weekly_trend(s.reviews, s.review_scores, "monday", current_totals(s))


def weekly_trend_sunday(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.weekly_trend_sunday(s.reviews, s.review_scores, current_totals(s))


def busiest_game(reviews: DataFrame) -> int | None:
    """The appid with the most reviews (ties to the smallest); one small row reaches the Spark driver."""
    row = (reviews.groupBy("appid").count()
           .orderBy(F.col("count").desc(), F.col("appid").asc()).limit(1).collect())
    return row[0]["appid"] if row else None


def report_run(spark: SparkSession, location: str, appid: int | None = None,
               pivot_date: str | None = ops.DEFAULT_PIVOT_DATE) -> ops.ReportRun:
    """Run the eight reports for one game: their statuses, rows and error messages.

    Without an ``appid`` the game with the most reviews is reported.
    """
    s = open_store(spark, location)
    if appid is None:
        appid = busiest_game(s.reviews)
    return ops.run_reports(s.reviews, s.reviewers, s.review_scores, appid, pivot_date)


def run_reports(spark: SparkSession, location: str, appid: int | None = None,
                pivot_date: str | None = ops.DEFAULT_PIVOT_DATE) -> DataFrame:
    """The status table of ``report_run``."""
    return report_run(spark, location, appid, pivot_date).status


def sentiment_drift_weekly(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.sentiment_drift_weekly(s.reviews, s.review_scores)


def playtime_sentiment_curve(spark: SparkSession, location: str) -> DataFrame:
    s = open_store(spark, location)
    return ops.playtime_sentiment_curve(s.reviews, s.review_scores)
