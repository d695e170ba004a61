"""Checks of stored data: rows that reports would lose or misread, and reports that differ between two copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reviewlens.functions.columns import SENTIMENT_LABELS
from reviewlens.schemas import FLAG_COLUMNS, TIMESTAMP_COLUMNS
from reviewlens.sources.warehouse import stored_instant

#: Every rule and the table whose rows it checks.
RULES = (("game", "reviews"), ("author", "reviews"), ("length", "reviews"), ("time", "reviews"), ("flag", "reviews"),
         ("review", "review_scores"), ("label", "review_scores"))

#: Columns that name a row of each report.
REPORT_KEYS = {
    "pivot_comparison": ["appid", "period"],
    "rolling_7d": ["appid", "day"],
    "helpfulness_percentiles": ["recommendation_id"],
    "day_over_day": ["appid", "day"],
    "playtime_buckets": ["appid", "playtime_bucket"],
    "top_reviewers": ["rank"],
    "sentiment_vs_verdict": ["appid", "sentiment_label", "voted_up"],
    "weekly_trend": ["appid", "week_start"],
}
#: Decimals of the report columns that are not rounded to one.
DECIMALS = {"avg_sentiment_confidence": 3, "percentile_rank": 3}


def _any(conditions) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _broken(**rules: Column) -> Column:
    return F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))


def stored_row_findings(games: DataFrame, reviewers: DataFrame, reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """(rule, recommendation_id) for every stored row and every one of ``RULES`` that it breaks.

    What a row shows by itself is settled before the joins, so they carry ids
    and not texts.
    """
    own = reviews.select("recommendation_id", "appid", "steamid", _broken(
        length=~F.col("review_length").eqNullSafe(F.length(F.coalesce("review_text", F.lit("")))),
        time=_any(stored_instant(c).isNull() for c in TIMESTAMP_COLUMNS["reviews"]),
        flag=_any(F.coalesce(~F.col(c).isin(0, 1), F.lit(False)) for c in FLAG_COLUMNS["reviews"])).alias("own"))
    known = (own.join(games.select("appid", F.lit(True).alias("game")).distinct(), "appid", "left")
             .join(reviewers.select("steamid", F.lit(True).alias("author")).distinct(), "steamid", "left"))
    of_reviews = known.select("recommendation_id", F.concat("own", _broken(
        game=F.col("game").isNull(), author=F.col("steamid").isNotNull() & F.col("author").isNull())).alias("rules"))
    of_scores = (scores.select("recommendation_id", "sentiment_label")
                 .join(reviews.select("recommendation_id", F.lit(True).alias("review")).distinct(), "recommendation_id", "left")
                 .select("recommendation_id", _broken(
                     review=F.col("review").isNull(), label=~F.col("sentiment_label").isin(*SENTIMENT_LABELS)).alias("rules")))
    return of_reviews.unionByName(of_scores).select(F.explode("rules").alias("rule"), "recommendation_id")


def count_findings(findings: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """One row per rule, kept rules included; ``sizes`` holds the rows of each checked table."""
    rules = findings.sparkSession.createDataFrame(
        [(rule, table, sizes[table]) for rule, table in RULES], "rule string, table_name string, row_count bigint")
    return (rules.join(findings.groupBy("rule").agg(F.count(F.lit(1)).alias("violations")), "rule", "left")
            .fillna(0, ["violations"]))


def _same(column: str, is_double: bool) -> Column:
    """Equal values; rounded ones may be one unit of their last decimal apart."""
    a, b = F.col(f"a.{column}"), F.col(f"b.{column}")
    if not is_double:
        return a.eqNullSafe(b)
    unit = 10.0 ** -DECIMALS.get(column, 1)
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) < 1.5 * unit, F.lit(False))


def compare_report(name: str, stored: DataFrame, copy: DataFrame) -> DataFrame:
    """One row that says how many rows of a report are on one side only, or differ."""
    keys = REPORT_KEYS[name]
    a, b = (side.withColumn("_here", F.lit(True)).alias(alias) for side, alias in ((stored, "a"), (copy, "b")))
    on = reduce(lambda x, y: x & y, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
    in_a, in_b = F.col("a._here").isNotNull(), F.col("b._here").isNotNull()
    same = reduce(lambda x, y: x & y, [_same(f.name, isinstance(f.dataType, DoubleType))
                                       for f in stored.schema if f.name not in keys])
    counts = a.join(b, on, "full").agg(
        F.count_if(in_a).alias("stored_rows"), F.count_if(in_b).alias("warehouse_rows"),
        F.count_if(in_a & ~in_b).alias("only_stored"), F.count_if(in_b & ~in_a).alias("only_warehouse"),
        F.count_if(in_a & in_b & ~same).alias("changed"))
    return counts.select(F.lit(name).alias("report"), "*",
                         (F.col("only_stored") + F.col("only_warehouse") + F.col("changed") == 0).alias("agrees"))


STORED_TABLE_AUDIT_SQL = """
WITH r AS (
  SELECT *, coalesce(try_strptime(timestamp_created, '%Y-%m-%dT%H:%M:%S+00:00'),
                     try_strptime(timestamp_created, '%Y-%m-%d %H:%M:%S')) AS created,
         coalesce(try_strptime(timestamp_updated, '%Y-%m-%dT%H:%M:%S+00:00'),
                  try_strptime(timestamp_updated, '%Y-%m-%d %H:%M:%S')) AS updated
  FROM reviews)
SELECT 'game' AS rule, 'reviews' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE appid NOT IN (SELECT appid FROM games)) AS violations FROM r
UNION ALL SELECT 'author', 'reviews', count(*),
       count(*) FILTER (WHERE steamid IS NOT NULL AND steamid NOT IN (SELECT steamid FROM reviewers)) FROM r
UNION ALL SELECT 'length', 'reviews', count(*),
       count(*) FILTER (WHERE review_length IS DISTINCT FROM length(coalesce(review_text, ''))) FROM r
UNION ALL SELECT 'time', 'reviews', count(*), count(*) FILTER (WHERE created IS NULL OR updated IS NULL) FROM r
UNION ALL SELECT 'flag', 'reviews', count(*),
       count(*) FILTER (WHERE voted_up NOT IN (0, 1) OR steam_purchase NOT IN (0, 1) OR received_for_free NOT IN (0, 1)
                        OR written_during_early_access NOT IN (0, 1)) FROM r
UNION ALL SELECT 'review', 'review_scores', count(*),
       count(*) FILTER (WHERE recommendation_id NOT IN (SELECT recommendation_id FROM reviews)) FROM review_scores
UNION ALL SELECT 'label', 'review_scores', count(*),
       count(*) FILTER (WHERE sentiment_label NOT IN ('positive', 'neutral', 'negative')) FROM review_scores
"""
