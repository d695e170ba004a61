"""The eight analytics reports, for every game at once.

Each report aggregates reviews first (partial aggregation runs before the
shuffle, so a game with a huge share of the reviews costs one partial row
per task) and only then applies any window, over the small per-day or
per-week table of each game. Selecting one game is a filter on ``appid``
that Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from typing import NamedTuple

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import pct, rounded, signed_sentiment, utc_day, week_start
from reviewlens.functions.selection import texts_at_ranks
from reviewlens.operators.daily import added_up, mean
from reviewlens.operators.reviews import DAY_SQL, with_scores

DEFAULT_PIVOT_DATE = "2024-01-19"


def _as_date(d) -> F.Column:
    if isinstance(d, (dt.date, dt.datetime)):
        d = d.isoformat()[:10]
    return F.lit(d).cast("date")


def _period(day: F.Column, pivot: F.Column) -> F.Column:
    return F.when(day < pivot, F.lit("pre-pivot")).otherwise(F.lit("post-pivot"))


def _opinion_aggs():
    return [
        F.count(F.lit(1)).alias("review_count"),
        pct(F.avg("voted_up"), 1).alias("recommend_pct"),
        rounded(F.avg("sentiment_score"), 3).alias("avg_sentiment_confidence"),
    ]


def pivot_comparison(reviews: DataFrame, scores: DataFrame,
                     pivot_date=DEFAULT_PIVOT_DATE) -> DataFrame:
    """Volume, recommend rate and sentiment before and after a pivot date.

    The pivot day itself is 'post-pivot'. Unscored reviews count in volume.
    """
    base = with_scores(reviews, scores).select(
        "appid", "voted_up", "sentiment_label", "sentiment_score",
        _period(utc_day("timestamp_created"), _as_date(pivot_date)).alias("period"))
    return base.groupBy("appid", "period").agg(
        *_opinion_aggs(),
        F.count_if(F.col("sentiment_label") == "positive").alias("positive_count"),
        F.count_if(F.col("sentiment_label") == "negative").alias("negative_count"),
    )


def _daily(reviews: DataFrame, totals: DataFrame | None) -> DataFrame:
    """Volume and recommend rate per game and day, from stored totals where there are some."""
    if totals is not None:
        return totals.select("appid", "day", "review_count", mean("verdict").alias("rate"))
    return (reviews.select("appid", utc_day("timestamp_created").alias("day"), "voted_up")
            .groupBy("appid", "day")
            .agg(F.count(F.lit(1)).alias("review_count"), F.avg("voted_up").alias("rate")))


def rolling_7d(reviews: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Daily volume and recommend rate with trailing means over 7 observed days."""
    w = Window.partitionBy("appid").orderBy("day").rowsBetween(-6, 0)
    return _daily(reviews, totals).select(
        "appid", "day", "review_count",
        F.round(F.avg("review_count").over(w), 1).alias("rolling_7d_avg_reviews"),
        pct(F.col("rate"), 1).alias("recommend_pct"),
        pct(F.avg("rate").over(w), 1).alias("rolling_7d_recommend_pct"),
    )


def helpfulness_percentiles(reviews: DataFrame) -> DataFrame:
    """Helpfulness quartile (1 most helpful) and percent rank of every review in its game.

    Reviews are counted per game and number of votes. Running sums of these
    counts give every percent rank, and the quartile of all reviews whose
    equals in votes share one. Only where a quartile ends among equals does
    the order of ids matter: there the last id of the quartile is looked up.
    """
    votes = F.coalesce("votes_up", F.lit(-2 ** 63))
    rows = reviews.select("appid", "recommendation_id", "votes_up", "voted_up", votes.alias("_votes"))
    more = Window.partitionBy("appid").orderBy(F.desc("_votes")).rowsBetween(Window.unboundedPreceding, -1)
    n = F.sum("_same").over(Window.partitionBy("appid"))
    ends = F.array(*[F.expr(f"{t} * (_n div 4) + least({t}, _n % 4)") for t in (1, 2, 3)])
    values = (rows.groupBy("appid", "_votes").agg(F.count(F.lit(1)).alias("_same"))
              .select("appid", "_votes", "_same", F.coalesce(F.sum("_same").over(more), F.lit(0)).alias("_before"), n.alias("_n"))
              .withColumn("_ends", F.transform(ends, lambda e: e - F.col("_before"))).checkpoint())
    inside = (values.select("appid", "_votes", F.explode(F.array_distinct(F.filter(
        "_ends", lambda e: (e > 0) & (e < F.col("_same"))))).alias("rank")))
    borders = (texts_at_ranks(rows, ["appid", "_votes"], "recommendation_id", inside)
               .groupBy("appid", "_votes").agg(F.collect_list("recommendation_id").alias("_borders")))
    past = F.size(F.filter("_ends", lambda e: e <= 0))
    passed = F.coalesce(F.size(F.filter("_borders", lambda b: F.col("recommendation_id") > b)), F.lit(0))
    fewer = F.col("_n") - F.col("_before") - F.col("_same")
    rank = F.when(F.col("_n") <= 1, 0.0).otherwise(F.round(fewer / (F.col("_n") - 1), 3))
    return rows.join(values.join(borders, ["appid", "_votes"], "left"), ["appid", "_votes"]).select(
        "appid", "recommendation_id", "votes_up", "voted_up",
        (1 + past + passed).cast("int").alias("helpfulness_quartile"), rank.alias("percentile_rank"))


def day_over_day(reviews: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Change in daily volume from the previous day that has reviews."""
    w = Window.partitionBy("appid").orderBy("day")
    d = _daily(reviews, totals).select("appid", "day", "review_count",
                               F.lag("review_count").over(w).alias("_prev"))
    change = F.col("review_count") - F.col("_prev")
    return d.select(
        "appid", "day", "review_count",
        change.alias("change_from_prev_day"),
        F.round(F.try_divide(change * F.lit(100.0), F.col("_prev")), 1).alias("pct_change"),
    )


def playtime_bucket(minutes: F.Column) -> F.Column:
    """Half-open buckets of playtime at review; NULL falls into '200+ hrs'."""
    return (F.when(minutes < 600, "0-10 hrs")
            .when(minutes < 3000, "10-50 hrs")
            .when(minutes < 12000, "50-200 hrs")
            .otherwise("200+ hrs"))


def playtime_buckets(reviews: DataFrame) -> DataFrame:
    """Recommend rate and mean helpfulness per game and playtime bucket."""
    return (reviews.select("appid", "voted_up", "votes_up",
                           playtime_bucket(F.col("playtime_at_review")).alias("playtime_bucket"))
            .groupBy("appid", "playtime_bucket")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 pct(F.avg("voted_up"), 1).alias("recommend_pct"),
                 F.round(F.avg("votes_up"), 1).alias("avg_helpfulness_votes")))


def top_reviewers(reviews: DataFrame, reviewers: DataFrame, n: int = 50) -> DataFrame:
    """The most prolific stored reviewers across all games.

    Reviews are aggregated per author before the join, so the join sees one
    row per author instead of one per review.
    """
    per_author = (reviews.filter(F.col("steamid").isNotNull())
                  .groupBy("steamid")
                  .agg(F.count(F.lit(1)).alias("reviews_in_dataset"),
                       pct(F.avg("voted_up"), 1).alias("recommend_pct"),
                       F.round(F.avg("votes_up"), 1).alias("avg_helpfulness_votes")))
    joined = per_author.join(reviewers.select("steamid", "num_games_owned"), "steamid")
    order = [F.col("reviews_in_dataset").desc(),
             F.col("avg_helpfulness_votes").desc_nulls_last(),
             F.col("steamid").asc()]
    top = joined.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "steamid", "num_games_owned", "reviews_in_dataset", "recommend_pct",
        "avg_helpfulness_votes")


def sentiment_vs_verdict(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Counts per label and verdict, with the share within each label."""
    counts = (with_scores(reviews, scores, "inner")
              .groupBy("appid", "sentiment_label", "voted_up")
              .agg(F.count(F.lit(1)).alias("review_count")))
    w = Window.partitionBy("appid", "sentiment_label")
    return counts.select(
        "appid", "sentiment_label", "voted_up", "review_count",
        F.round(F.col("review_count") * F.lit(100.0) / F.sum("review_count").over(w), 1)
        .alias("pct_within_sentiment"))


def weekly_trend(reviews: DataFrame, scores: DataFrame, first_day: str = "monday", totals: DataFrame | None = None) -> DataFrame:
    """Weekly volume, recommend rate and mean confidence; weeks start Monday or Sunday."""
    if totals is not None:
        weeks = added_up(totals, "appid", week_start("day", first_day).alias("week_start"))
        return weeks.select("appid", "week_start", "review_count", pct(mean("verdict"), 1).alias("recommend_pct"),
                            rounded(mean("confidence"), 3).alias("avg_sentiment_confidence"))
    base = with_scores(reviews, scores).select(
        "appid", "voted_up", "sentiment_score",
        week_start(utc_day("timestamp_created"), first_day).alias("week_start"))
    return base.groupBy("appid", "week_start").agg(*_opinion_aggs())


def weekly_trend_sunday(reviews: DataFrame, scores: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """The warehouse form of the weekly trend, with weeks starting on Sunday."""
    return weekly_trend(reviews, scores, "sunday", totals)


REPORTS = (
    "pivot_comparison",
    "rolling_7d",
    "helpfulness_percentiles",
    "day_over_day",
    "playtime_buckets",
    "top_reviewers",
    "sentiment_vs_verdict",
    "weekly_trend",
)


def report_builders(reviews: DataFrame, reviewers: DataFrame, scores: DataFrame,
                    appid: int | None = None, pivot_date=None) -> dict:
    """Builders of each named report for one game (all games when ``appid`` is None).

    Returns ``{name: () -> DataFrame or None}``; pivot_comparison gives None
    without a pivot date. top_reviewers always spans every game.
    """
    r = reviews if appid is None else reviews.filter(F.col("appid") == F.lit(appid))
    builders = {
        "pivot_comparison": lambda: None if pivot_date is None else pivot_comparison(r, scores, pivot_date),
        "rolling_7d": lambda: rolling_7d(r),
        "helpfulness_percentiles": lambda: helpfulness_percentiles(r),
        "day_over_day": lambda: day_over_day(r),
        "playtime_buckets": lambda: playtime_buckets(r),
        "top_reviewers": lambda: top_reviewers(reviews, reviewers),
        "sentiment_vs_verdict": lambda: sentiment_vs_verdict(r, scores),
        "weekly_trend": lambda: weekly_trend(r, scores),
    }
    return builders


class ReportRun(NamedTuple):
    """What a run of the reports gave: statuses, each report's rows, and error messages by report."""

    status: DataFrame  # report, status, rows
    results: dict[str, DataFrame]
    errors: dict[str, str]


def run_reports(reviews: DataFrame, reviewers: DataFrame, scores: DataFrame,
                appid: int | None = None, pivot_date=None,
                names=REPORTS) -> ReportRun:
    """Run the named reports, isolating failures.

    A failing report is 'failed' and the rest still run; pivot_comparison is
    'skipped' without a pivot date.
    """
    spark = reviews.sparkSession
    builders = report_builders(reviews, reviewers, scores, appid, pivot_date)
    status, results, errors = [], {}, {}
    for name in names:
        try:
            frame = builders[name]()
            if frame is None:
                status.append((name, "skipped", None))
                continue
            rows = frame.count()
            results[name] = frame
            status.append((name, "ok", rows))
        except Exception as failure:  # one broken report must not cost the others
            errors[name] = str(failure)
            status.append((name, "failed", None))
    table = spark.createDataFrame(status, "report string, status string, rows bigint")
    return ReportRun(table, results, errors)


_P = DEFAULT_PIVOT_DATE

PIVOT_COMPARISON_SQL = f"""
SELECT r.appid,
       CASE WHEN {DAY_SQL} < DATE '{_P}' THEN 'pre-pivot' ELSE 'post-pivot' END AS period,
       count(*) AS review_count,
       round(100.0 * avg(r.voted_up), 1) AS recommend_pct,
       round(avg(s.sentiment_score), 3) AS avg_sentiment_confidence,
       CAST(sum(CASE WHEN s.sentiment_label = 'positive' THEN 1 ELSE 0 END) AS BIGINT) AS positive_count,
       CAST(sum(CASE WHEN s.sentiment_label = 'negative' THEN 1 ELSE 0 END) AS BIGINT) AS negative_count
FROM reviews r LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id
GROUP BY 1, 2
"""

ROLLING_7D_SQL = f"""
WITH daily AS (
  SELECT r.appid, {DAY_SQL} AS day, count(*) AS review_count, avg(r.voted_up) AS rate
  FROM reviews r GROUP BY 1, 2)
SELECT appid, day, review_count,
       round(avg(review_count) OVER w, 1) AS rolling_7d_avg_reviews,
       round(100.0 * rate, 1) AS recommend_pct,
       round(100.0 * avg(rate) OVER w, 1) AS rolling_7d_recommend_pct
FROM daily
WINDOW w AS (PARTITION BY appid ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

HELPFULNESS_PERCENTILES_SQL = """
SELECT appid, recommendation_id, votes_up, voted_up,
       CAST(ntile(4) OVER (PARTITION BY appid ORDER BY votes_up DESC NULLS LAST,
                                                   recommendation_id ASC) AS INTEGER) AS helpfulness_quartile,
       round(percent_rank() OVER (PARTITION BY appid ORDER BY votes_up ASC NULLS FIRST), 3)
         AS percentile_rank
FROM reviews
"""

DAY_OVER_DAY_SQL = f"""
WITH daily AS (SELECT r.appid, {DAY_SQL} AS day, count(*) AS review_count FROM reviews r GROUP BY 1, 2),
lagged AS (SELECT *, lag(review_count) OVER (PARTITION BY appid ORDER BY day) AS prev FROM daily)
SELECT appid, day, review_count, review_count - prev AS change_from_prev_day,
       round(100.0 * (review_count - prev) / prev, 1) AS pct_change
FROM lagged
"""

PLAYTIME_BUCKETS_SQL = """
SELECT appid,
       CASE WHEN playtime_at_review < 600 THEN '0-10 hrs'
            WHEN playtime_at_review < 3000 THEN '10-50 hrs'
            WHEN playtime_at_review < 12000 THEN '50-200 hrs'
            ELSE '200+ hrs' END AS playtime_bucket,
       count(*) AS review_count,
       round(100.0 * avg(voted_up), 1) AS recommend_pct,
       round(avg(votes_up), 1) AS avg_helpfulness_votes
FROM reviews GROUP BY 1, 2
"""

TOP_REVIEWERS_SQL = """
WITH agg AS (
  SELECT r.steamid, u.num_games_owned, count(*) AS reviews_in_dataset,
         round(100.0 * avg(r.voted_up), 1) AS recommend_pct,
         round(avg(r.votes_up), 1) AS avg_helpfulness_votes
  FROM reviews r JOIN reviewers u ON r.steamid = u.steamid
  GROUP BY r.steamid, u.num_games_owned HAVING count(*) >= 1)
SELECT CAST(row_number() OVER (ORDER BY reviews_in_dataset DESC, avg_helpfulness_votes DESC NULLS LAST,
                                        steamid ASC) AS INTEGER) AS rank,
       steamid, num_games_owned, reviews_in_dataset, recommend_pct, avg_helpfulness_votes
FROM agg
ORDER BY reviews_in_dataset DESC, avg_helpfulness_votes DESC NULLS LAST, steamid ASC
LIMIT 50
"""

SENTIMENT_VS_VERDICT_SQL = """
WITH c AS (
  SELECT r.appid, s.sentiment_label, r.voted_up, count(*) AS review_count
  FROM reviews r JOIN review_scores s ON r.recommendation_id = s.recommendation_id
  GROUP BY 1, 2, 3)
SELECT appid, sentiment_label, voted_up, review_count,
       round(100.0 * review_count / sum(review_count) OVER (PARTITION BY appid, sentiment_label), 1)
         AS pct_within_sentiment
FROM c
"""


def _weekly_sql(week_expr: str) -> str:
    return f"""
SELECT r.appid, {week_expr} AS week_start, count(*) AS review_count,
       round(100.0 * avg(r.voted_up), 1) AS recommend_pct,
       round(avg(s.sentiment_score), 3) AS avg_sentiment_confidence
FROM reviews r LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id
GROUP BY 1, 2
"""


WEEKLY_TREND_SQL = _weekly_sql(f"CAST(date_trunc('week', {DAY_SQL}) AS DATE)")
WEEKLY_TREND_SUNDAY_SQL = _weekly_sql(f"CAST({DAY_SQL} - CAST(dayofweek({DAY_SQL}) AS INTEGER) AS DATE)")


def sentiment_drift_weekly(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Weekly mean signed sentiment per game and its change from the previous week with scores.

    Flags opinion shifts (after a patch or a launch) that the volume-based
    reports miss. Weeks start on Monday; weeks without a scored review are
    skipped, like days in the day-over-day report.
    """
    weekly = (with_scores(reviews, scores)
              .select("appid", week_start(utc_day("timestamp_created")).alias("week_start"),
                      signed_sentiment().alias("signed"))
              .filter(F.col("signed").isNotNull())
              .groupBy("appid", "week_start")
              .agg(F.count(F.lit(1)).alias("scored_reviews"), F.avg("signed").alias("avg_sentiment")))
    w = Window.partitionBy("appid").orderBy("week_start")
    return weekly.select(
        "appid", "week_start", "scored_reviews",
        F.round("avg_sentiment", 3).alias("avg_sentiment"),
        F.round(F.col("avg_sentiment") - F.lag("avg_sentiment").over(w), 3).alias("change_from_prev_week"))


SENTIMENT_DRIFT_WEEKLY_SQL = f"""
WITH w AS (
  SELECT r.appid, CAST(date_trunc('week', {DAY_SQL}) AS DATE) AS week_start, count(*) AS scored_reviews,
         avg(CASE s.sentiment_label WHEN 'positive' THEN s.sentiment_score
                  WHEN 'neutral' THEN s.sentiment_score * 0.0 WHEN 'negative' THEN -s.sentiment_score END) AS m
  FROM reviews r JOIN review_scores s ON r.recommendation_id = s.recommendation_id
  WHERE s.sentiment_score IS NOT NULL AND s.sentiment_label IN ('positive', 'neutral', 'negative')
  GROUP BY 1, 2)
SELECT appid, week_start, scored_reviews, round(m, 3) AS avg_sentiment,
       round(m - lag(m) OVER (PARTITION BY appid ORDER BY week_start), 3) AS change_from_prev_week
FROM w
"""


def playtime_sentiment_curve(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean signed sentiment and recommend rate of scored reviews per game and playtime bucket.

    Shows whether players with many hours write differently from how they
    vote: text sentiment and verdict side by side along the playtime axis.
    """
    base = (with_scores(reviews, scores, "inner")
            .select("appid", "voted_up", signed_sentiment().alias("signed"),
                    playtime_bucket(F.col("playtime_at_review")).alias("playtime_bucket"))
            .filter(F.col("signed").isNotNull()))
    return base.groupBy("appid", "playtime_bucket").agg(
        F.count(F.lit(1)).alias("scored_reviews"),
        F.round(F.avg("signed"), 3).alias("avg_sentiment"),
        pct(F.avg("voted_up"), 1).alias("recommend_pct"))


PLAYTIME_SENTIMENT_CURVE_SQL = """
WITH b AS (
  SELECT r.appid, r.voted_up,
         CASE s.sentiment_label WHEN 'positive' THEN s.sentiment_score
              WHEN 'neutral' THEN s.sentiment_score * 0.0 WHEN 'negative' THEN -s.sentiment_score END AS signed,
         CASE WHEN r.playtime_at_review < 600 THEN '0-10 hrs' WHEN r.playtime_at_review < 3000 THEN '10-50 hrs'
              WHEN r.playtime_at_review < 12000 THEN '50-200 hrs' ELSE '200+ hrs' END AS playtime_bucket
  FROM reviews r JOIN review_scores s ON r.recommendation_id = s.recommendation_id)
SELECT appid, playtime_bucket, count(*) AS scored_reviews, round(avg(signed), 3) AS avg_sentiment,
       round(100.0 * avg(voted_up), 1) AS recommend_pct
FROM b WHERE signed IS NOT NULL GROUP BY 1, 2
"""
