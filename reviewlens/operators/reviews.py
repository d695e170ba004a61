"""The scored-review base most reports read, and the list of unscored reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import signed_sentiment, utc_day


def with_scores(reviews: DataFrame, scores: DataFrame, how: str = "left") -> DataFrame:
    """Reviews joined to their score row (``left`` keeps unscored reviews).

    Both tables are keyed by ``recommendation_id`` and neither key is skewed,
    so a shuffle join on the key spreads evenly; Catalyst prunes both sides
    to the columns the caller uses.
    """
    s = scores.select("recommendation_id", "sentiment_label", "sentiment_score")
    return reviews.join(s, "recommendation_id", how)


def scored_reviews(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per review with its UTC day, label, confidence and signed sentiment."""
    return with_scores(reviews, scores).select(
        "recommendation_id",
        "appid",
        utc_day("timestamp_created").alias("day"),
        "voted_up",
        "sentiment_label",
        "sentiment_score",
        signed_sentiment().alias("sentiment_signed"),
    )


def has_text() -> Column:
    """Some text beyond ASCII spaces.

    Only U+0020 counts as blank, so text of tabs, newlines or ideographic
    spaces is still sent to the scorer.
    """
    return F.col("review_text").isNotNull() & (F.length(F.btrim("review_text", F.lit(" "))) > 0)


def unscored_reviews(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Reviews with text and no score row; a score row with a NULL label counts as scored."""
    return (reviews.filter(has_text())
            .join(scores.select("recommendation_id"), "recommendation_id", "left_anti")
            .select("recommendation_id", "review_text"))


DAY_SQL = "CAST(substr(r.timestamp_created, 1, 10) AS DATE)"
SIGNED_SQL = ("CASE s.sentiment_label WHEN 'positive' THEN s.sentiment_score "
              "WHEN 'neutral' THEN s.sentiment_score * 0.0 "
              "WHEN 'negative' THEN -s.sentiment_score END")

SCORED_REVIEWS_SQL = f"""
SELECT r.recommendation_id, r.appid, {DAY_SQL} AS day, r.voted_up,
       s.sentiment_label, s.sentiment_score, CAST({SIGNED_SQL} AS DOUBLE) AS sentiment_signed
FROM reviews r LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id
"""

UNSCORED_REVIEWS_SQL = """
SELECT r.recommendation_id, r.review_text
FROM reviews r
WHERE r.review_text IS NOT NULL AND length(trim(r.review_text, ' ')) > 0
  AND NOT EXISTS (SELECT 1 FROM review_scores s WHERE s.recommendation_id = r.recommendation_id)
"""
