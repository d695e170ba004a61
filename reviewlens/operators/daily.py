"""Sums per game and day, from which the daily and weekly reports can be worked out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import signed_sentiment, utc_day
from reviewlens.operators.reviews import DAY_SQL, SIGNED_SQL, with_scores

SUMS = ("review_count", "verdict_count", "recommended", "confidence_count", "confidence_sum", "signed_count", "signed_sum")


def daily_totals(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """(appid, day) with counts and sums of verdicts, confidences and signed sentiment; a sum of nothing is 0."""
    rows = with_scores(reviews, scores).select("appid", utc_day("timestamp_created").alias("day"), "voted_up", "sentiment_score",
                                               signed_sentiment().alias("signed"))
    sums = [F.count(F.lit(1))]
    for column in ("voted_up", "sentiment_score", "signed"):
        sums += [F.count(column), F.coalesce(F.sum(column), F.lit(0))]
    return rows.groupBy("appid", "day").agg(*(s.alias(name) for s, name in zip(sums, SUMS, strict=True)))


def added_up(totals: DataFrame, *by) -> DataFrame:
    """The sums over larger groups, or over several tables of totals."""
    return totals.groupBy(*by).agg(*(F.sum(c).alias(c) for c in SUMS))


def mean(of: str) -> F.Column:
    """The mean of ``verdict``, ``confidence`` or ``signed`` values from their sum and count; NULL without any."""
    return F.try_divide("recommended" if of == "verdict" else f"{of}_sum", f"{of}_count")


DAILY_TOTALS_SQL = f"""
SELECT r.appid, {DAY_SQL} AS day, count(*) AS review_count, count(r.voted_up) AS verdict_count,
       CAST(coalesce(sum(r.voted_up), 0) AS BIGINT) AS recommended, count(s.sentiment_score) AS confidence_count,
       coalesce(sum(s.sentiment_score), 0) AS confidence_sum, count({SIGNED_SQL}) AS signed_count,
       CAST(coalesce(sum({SIGNED_SQL}), 0) AS DOUBLE) AS signed_sum
FROM reviews r LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id
GROUP BY 1, 2
"""
