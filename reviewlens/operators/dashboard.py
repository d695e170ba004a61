"""Per-game summaries behind the review dashboard, for every game at once.

Top-k picks use ``row_number() <= k`` over a per-game window; Spark plans
these with a partial ``WindowGroupLimit`` before the shuffle, so each task
forwards at most k rows per game and the largest game never reaches one
task whole. Aggregates use partial aggregation for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import hours, pct, rounded, signed_sentiment, utc_day
from reviewlens.operators.reports import DEFAULT_PIVOT_DATE, _as_date, _period
from reviewlens.operators.daily import mean
from reviewlens.operators.reviews import DAY_SQL, SIGNED_SQL, with_scores


def _count():
    return F.count(F.lit(1))


def _signed_base(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    return with_scores(reviews, scores).withColumn("sentiment_signed", signed_sentiment())


def game_catalog(games: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every stored game with its number of stored reviews (0 when none)."""
    counts = reviews.groupBy("appid").agg(_count().alias("review_count"))
    return (games.select("appid", "name").join(counts, "appid", "left")
            .select("appid", "name", F.coalesce("review_count", F.lit(0)).alias("review_count")))


def compare_games(games: DataFrame, reviews: DataFrame, scores: DataFrame,
                  appids=None) -> DataFrame:
    """Volume, recommend rate and mean signed sentiment for chosen games.

    Rounds halves to even, as the dashboard does.
    """
    r = reviews if appids is None else reviews.filter(F.col("appid").isin(list(appids)))
    per_game = (_signed_base(r, scores).groupBy("appid")
                .agg(_count().alias("reviews"),
                     pct(F.avg("voted_up"), 1, half_even=True).alias("recommend_pct"),
                     rounded(F.avg("sentiment_signed"), 3, half_even=True).alias("avg_sentiment")))
    return (games.select("appid", "name").join(per_game, "appid")
            .select("appid", "name", "reviews", "recommend_pct", "avg_sentiment"))


def sentiment_word(avg: F.Column, threshold: float = 0.15) -> F.Column:
    return (F.when(avg > threshold, "positive").when(avg < -threshold, "negative")
            .otherwise("mixed"))


def game_overview(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Headline figures per game with a one-word sentiment verdict."""
    agg = (_signed_base(reviews, scores)
           .withColumn("day", utc_day("timestamp_created"))
           .groupBy("appid")
           .agg(_count().alias("total_reviews"),
                F.avg("voted_up").alias("recommend_rate"),
                F.min("day").alias("start_date"),
                F.max("day").alias("end_date"),
                F.avg("sentiment_signed").alias("avg_sentiment")))
    return agg.withColumn("sentiment_word", sentiment_word(F.col("avg_sentiment")))


def daily_activity(totals: DataFrame) -> DataFrame:
    """Per game and observed day: volume, sentiment, recommend rate, 7-row rolling volume."""
    daily = totals.select("appid", "day", "review_count", mean("signed").alias("avg_sentiment"),
                          mean("verdict").alias("recommend_rate"))
    w = Window.partitionBy("appid").orderBy("day").rowsBetween(-6, 0)
    return daily.withColumn("rolling_7d_volume", F.avg("review_count").over(w))


def pivot_signed_summary(reviews: DataFrame, scores: DataFrame,
                         pivot_date=DEFAULT_PIVOT_DATE) -> DataFrame:
    """Before and after a pivot: volume, recommend rate, mean signed sentiment (halves to even)."""
    base = _signed_base(reviews, scores).withColumn(
        "period", _period(utc_day("timestamp_created"), _as_date(pivot_date)))
    return base.groupBy("appid", "period").agg(
        _count().alias("review_count"),
        pct(F.avg("voted_up"), 1, half_even=True).alias("recommend_pct"),
        rounded(F.avg("sentiment_signed"), 3, half_even=True).alias("avg_sentiment"))


def _top_per_game(df: DataFrame, order, k: int, rank_col: str = "_rank",
                  partition=("appid",)) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def helpful_pool(reviews: DataFrame, scores: DataFrame, n: int = 200,
                 min_length: int = 100) -> DataFrame:
    """Per game, the n most helpful reviews with text longer than ``min_length`` characters."""
    cand = reviews.filter(F.col("review_text").isNotNull()
                          & (F.length("review_text") > min_length))
    order = [F.col("votes_up").desc_nulls_last(), F.col("recommendation_id").asc()]
    pool = _top_per_game(cand, order, n, "pool_rank")
    labels = scores.select("recommendation_id", "sentiment_label")
    return pool.join(labels, "recommendation_id", "left").select(
        "appid", "pool_rank", "recommendation_id", "review_text", "voted_up", "votes_up",
        "playtime_at_review", "timestamp_created", "sentiment_label")


def excerpt(text: F.Column, limit: int) -> F.Column:
    """The first ``limit`` characters, with '...' only when the text was cut."""
    return F.when(F.length(text) > limit, F.concat(F.substring(text, 1, limit), F.lit("...")))\
        .otherwise(text)


def sample_reviews(pool: DataFrame, k: int = 3) -> DataFrame:
    """Up to k best-ranked pooled reviews per game and verdict."""
    picked = _top_per_game(pool.filter(F.col("voted_up").isNotNull()), [F.col("pool_rank")], k,
                           "side_rank", partition=("appid", "voted_up"))
    return picked.select(
        "appid", "voted_up", "side_rank", "recommendation_id", "votes_up",
        hours("playtime_at_review").alias("hours"),
        excerpt(F.col("review_text"), 1500).alias("excerpt"))


def _top_one(df: DataFrame, by: str) -> DataFrame:
    order = [F.col(by).desc_nulls_last(), F.col("recommendation_id").asc()]
    return _top_per_game(df, order, 1)


def longest_review(reviews: DataFrame) -> DataFrame:
    return _top_one(reviews.filter(F.col("review_text").isNotNull()), "review_length").select(
        "appid", "recommendation_id", "review_text", "review_length")


def funniest_review(reviews: DataFrame) -> DataFrame:
    return _top_one(reviews.filter(F.col("review_text").isNotNull()), "votes_funny").select(
        "appid", "recommendation_id", "review_text", "votes_funny", "voted_up")


def most_dedicated_review(reviews: DataFrame) -> DataFrame:
    return _top_one(reviews.filter(F.col("review_text").isNotNull()), "playtime_at_review").select(
        "appid", "recommendation_id", "review_text", "playtime_at_review",
        hours("playtime_at_review").alias("hours"), "voted_up")


def most_complicated_review(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """The most helpful review that reads negative although its author recommends the game."""
    negative = scores.filter(F.col("sentiment_label") == "negative").select("recommendation_id")
    cand = (reviews.filter(F.col("voted_up") == 1)
            .join(negative, "recommendation_id", "left_semi"))
    return _top_one(cand, "votes_up").select("appid", "recommendation_id", "review_text", "votes_up")


def playtime_bin(minutes: F.Column) -> F.Column:
    """Right-closed bins; zero, negative and NULL playtime fall in none."""
    return (F.when(minutes.isNull() | (minutes <= 0), F.lit(None))
            .when(minutes <= 600, "0-10 hrs")
            .when(minutes <= 3000, "10-50 hrs")
            .when(minutes <= 12000, "50-200 hrs")
            .otherwise("200+ hrs"))


def playtime_bins(reviews: DataFrame) -> DataFrame:
    binned = reviews.select("appid", "voted_up",
                            playtime_bin(F.col("playtime_at_review")).alias("playtime_bucket"))
    return (binned.filter(F.col("playtime_bucket").isNotNull())
            .groupBy("appid", "playtime_bucket")
            .agg(_count().alias("review_count"), pct(F.avg("voted_up"), None).alias("recommend_pct")))


def sentiment_verdict_counts(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    return (with_scores(reviews, scores, "inner")
            .filter(F.col("sentiment_label").isNotNull() & F.col("voted_up").isNotNull())
            .groupBy("appid", "sentiment_label", "voted_up")
            .agg(_count().alias("review_count")))


def negative_recommended_share(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Share of negative-toned reviews whose author recommends, per game and overall (appid NULL)."""
    neg = (with_scores(reviews, scores, "inner")
           .filter((F.col("sentiment_label") == "negative") & F.col("voted_up").isNotNull()))
    return (neg.rollup("appid")
            .agg(_count().alias("negative_reviews"),
                 F.count_if(F.col("voted_up") == 1).alias("negative_recommended"))
            .withColumn("share", F.col("negative_recommended") / F.col("negative_reviews")))


def spike_pivot_comparison(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Each game's opinion before and after its busiest day (ties to the earliest).

    Reviews are summed per game and day once; the busiest day and both
    periods are then found among those few rows.
    """
    days = (with_scores(reviews, scores).filter(F.col("appid").isNotNull())
            .groupBy("appid", utc_day("timestamp_created").alias("day"))
            .agg(_count().alias("n"),
                 F.sum("voted_up").alias("up"), F.count("voted_up").alias("votes"),
                 F.sum("sentiment_score").alias("confidence"), F.count("sentiment_score").alias("scored"),
                 F.count_if(F.col("sentiment_label") == "positive").alias("positive"),
                 F.count_if(F.col("sentiment_label") == "negative").alias("negative")))
    busiest = Window.partitionBy("appid").orderBy(F.col("n").desc(), F.col("day").asc_nulls_last())
    dated = (days.withColumn("pivot_day", F.first("day").over(busiest))
             .withColumn("period", _period(F.col("day"), F.col("pivot_day"))))
    return dated.groupBy("appid", "pivot_day", "period").agg(
        F.sum("n").alias("review_count"),
        pct(F.try_divide(F.sum("up"), F.sum("votes")), 1).alias("recommend_pct"),
        rounded(F.try_divide(F.sum("confidence"), F.sum("scored")), 3).alias("avg_sentiment_confidence"),
        F.sum("positive").alias("positive_count"),
        F.sum("negative").alias("negative_count"))


def playtime_quantiles_approx(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of playtime per game from mergeable sketches.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per task and
    merges them, so its rank error is at most n / accuracy however large the
    game is.
    """
    p = F.percentile_approx("playtime_at_review", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = (reviews.filter(F.col("playtime_at_review").isNotNull())
           .groupBy("appid")
           .agg(F.count("playtime_at_review").alias("n"), p.alias("_q")))
    return agg.select("appid", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                                      for i, name in enumerate(("p25", "p50", "p75", "p90"))])


def distinct_reviewers_approx(reviews: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact review count and a sketch estimate of distinct authors per game.

    The DataSketches HLL sketch is exact for small sets (it keeps the hashed
    values themselves until it needs to switch), has a relative standard
    error of about 1.04 / sqrt(2^lg_config_k) beyond that, and merges across
    tasks, so every game is counted in one partial-aggregation pass.
    """
    return reviews.groupBy("appid").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("steamid", lg_config_k)), F.lit(0))
        .cast("double").alias("reviewers_estimate"))


GAME_CATALOG_SQL = """
SELECT g.appid, g.name, coalesce(c.n, 0) AS review_count
FROM games g LEFT JOIN (SELECT appid, count(*) AS n FROM reviews GROUP BY appid) c ON g.appid = c.appid
"""

COMPARE_GAMES_SQL = f"""
SELECT g.appid, g.name, count(*) AS reviews,
       round_even(100.0 * avg(r.voted_up), 1) AS recommend_pct,
       round_even(avg({SIGNED_SQL}), 3) AS avg_sentiment
FROM reviews r JOIN games g ON r.appid = g.appid
LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id
GROUP BY g.appid, g.name
"""

GAME_OVERVIEW_SQL = f"""
WITH a AS (
  SELECT r.appid, count(*) AS total_reviews, avg(r.voted_up) AS recommend_rate,
         min({DAY_SQL}) AS start_date, max({DAY_SQL}) AS end_date,
         avg({SIGNED_SQL}) AS avg_sentiment
  FROM reviews r LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id
  GROUP BY r.appid)
SELECT *, CASE WHEN avg_sentiment > 0.15 THEN 'positive' WHEN avg_sentiment < -0.15 THEN 'negative'
               ELSE 'mixed' END AS sentiment_word
FROM a
"""

DAILY_ACTIVITY_SQL = f"""
WITH d AS (
  SELECT r.appid, {DAY_SQL} AS day, count(*) AS review_count,
         avg({SIGNED_SQL}) AS avg_sentiment, avg(r.voted_up) AS recommend_rate
  FROM reviews r LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id
  GROUP BY 1, 2)
SELECT *, avg(review_count) OVER (PARTITION BY appid ORDER BY day
                                  ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_volume
FROM d
"""

PIVOT_SIGNED_SUMMARY_SQL = f"""
SELECT r.appid,
       CASE WHEN {DAY_SQL} < DATE '{DEFAULT_PIVOT_DATE}' THEN 'pre-pivot' ELSE 'post-pivot' END AS period,
       count(*) AS review_count,
       round_even(100.0 * avg(r.voted_up), 1) AS recommend_pct,
       round_even(avg({SIGNED_SQL}), 3) AS avg_sentiment
FROM reviews r LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id
GROUP BY 1, 2
"""

HELPFUL_POOL_SQL = """
WITH ranked AS (
  SELECT r.*, CAST(row_number() OVER (PARTITION BY appid ORDER BY votes_up DESC NULLS LAST,
                                                recommendation_id ASC) AS INTEGER) AS pool_rank
  FROM reviews r WHERE review_text IS NOT NULL AND length(review_text) > 100)
SELECT k.appid, k.pool_rank, k.recommendation_id, k.review_text, k.voted_up, k.votes_up,
       k.playtime_at_review, k.timestamp_created, s.sentiment_label
FROM ranked k LEFT JOIN review_scores s ON k.recommendation_id = s.recommendation_id
WHERE k.pool_rank <= 200
"""

SAMPLE_REVIEWS_SQL = f"""
WITH pool AS ({HELPFUL_POOL_SQL}),
side AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY appid, voted_up ORDER BY pool_rank) AS INTEGER) AS side_rank
  FROM pool WHERE voted_up IS NOT NULL)
SELECT appid, voted_up, side_rank, recommendation_id, votes_up,
       CAST(playtime_at_review AS DOUBLE) / 60 AS hours,
       CASE WHEN length(review_text) > 1500 THEN substr(review_text, 1, 1500) || '...'
            ELSE review_text END AS excerpt
FROM side WHERE side_rank <= 3
"""


def _top_one_sql(by: str, cols: str, source: str = "reviews r WHERE r.review_text IS NOT NULL") -> str:
    return f"""
SELECT {cols} FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.appid ORDER BY r.{by} DESC NULLS LAST,
                                 r.recommendation_id ASC) AS rn
  FROM {source}) r
WHERE rn = 1
"""


LONGEST_REVIEW_SQL = _top_one_sql("review_length", "appid, recommendation_id, review_text, review_length")
FUNNIEST_REVIEW_SQL = _top_one_sql("votes_funny", "appid, recommendation_id, review_text, votes_funny, voted_up")
MOST_DEDICATED_REVIEW_SQL = _top_one_sql(
    "playtime_at_review",
    "appid, recommendation_id, review_text, playtime_at_review, CAST(playtime_at_review AS DOUBLE) / 60 AS hours, voted_up")
MOST_COMPLICATED_REVIEW_SQL = _top_one_sql(
    "votes_up", "appid, recommendation_id, review_text, votes_up",
    "reviews r JOIN review_scores s ON r.recommendation_id = s.recommendation_id "
    "WHERE s.sentiment_label = 'negative' AND r.voted_up = 1")

PLAYTIME_BINS_SQL = """
SELECT appid,
       CASE WHEN playtime_at_review <= 600 THEN '0-10 hrs' WHEN playtime_at_review <= 3000 THEN '10-50 hrs'
            WHEN playtime_at_review <= 12000 THEN '50-200 hrs' ELSE '200+ hrs' END AS playtime_bucket,
       count(*) AS review_count, 100.0 * avg(voted_up) AS recommend_pct
FROM reviews WHERE playtime_at_review > 0
GROUP BY 1, 2
"""

SENTIMENT_VERDICT_COUNTS_SQL = """
SELECT r.appid, s.sentiment_label, r.voted_up, count(*) AS review_count
FROM reviews r JOIN review_scores s ON r.recommendation_id = s.recommendation_id
WHERE s.sentiment_label IS NOT NULL AND r.voted_up IS NOT NULL
GROUP BY 1, 2, 3
"""

NEGATIVE_RECOMMENDED_SHARE_SQL = """
WITH n AS (
  SELECT r.appid, r.voted_up FROM reviews r JOIN review_scores s ON r.recommendation_id = s.recommendation_id
  WHERE s.sentiment_label = 'negative' AND r.voted_up IS NOT NULL)
SELECT appid, count(*) AS negative_reviews,
       CAST(sum(CASE WHEN voted_up = 1 THEN 1 ELSE 0 END) AS BIGINT) AS negative_recommended,
       sum(CASE WHEN voted_up = 1 THEN 1 ELSE 0 END) / count(*) AS share
FROM n GROUP BY ROLLUP (appid)
"""

SPIKE_PIVOT_COMPARISON_SQL = f"""
WITH d AS (SELECT r.appid, {DAY_SQL} AS day, count(*) AS n FROM reviews r GROUP BY 1, 2),
p AS (SELECT appid, day AS pivot_day FROM (
        SELECT *, row_number() OVER (PARTITION BY appid ORDER BY n DESC, day ASC) AS rn FROM d) WHERE rn = 1)
SELECT r.appid, p.pivot_day,
       CASE WHEN {DAY_SQL} < p.pivot_day THEN 'pre-pivot' ELSE 'post-pivot' END AS period,
       count(*) AS review_count,
       round(100.0 * avg(r.voted_up), 1) AS recommend_pct,
       round(avg(s.sentiment_score), 3) AS avg_sentiment_confidence,
       CAST(sum(CASE WHEN s.sentiment_label = 'positive' THEN 1 ELSE 0 END) AS BIGINT) AS positive_count,
       CAST(sum(CASE WHEN s.sentiment_label = 'negative' THEN 1 ELSE 0 END) AS BIGINT) AS negative_count
FROM reviews r JOIN p ON r.appid = p.appid
LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id
GROUP BY 1, 2, 3
"""

# Exact quantiles by position ceil(q * n); the approximate query must land within 1% of n.
PLAYTIME_QUANTILES_EXACT_SQL = """
WITH v AS (
  SELECT appid, playtime_at_review AS x,
         row_number() OVER (PARTITION BY appid ORDER BY playtime_at_review) AS pos,
         count(*) OVER (PARTITION BY appid) AS n
  FROM reviews WHERE playtime_at_review IS NOT NULL)
SELECT appid, n,
       max(CASE WHEN pos = ceil(0.25 * n) THEN x END) AS p25,
       max(CASE WHEN pos = ceil(0.5 * n) THEN x END) AS p50,
       max(CASE WHEN pos = ceil(0.75 * n) THEN x END) AS p75,
       max(CASE WHEN pos = ceil(0.9 * n) THEN x END) AS p90
FROM v GROUP BY appid, n
"""

DISTINCT_REVIEWERS_EXACT_SQL = """
SELECT appid, count(*) AS reviews, CAST(count(DISTINCT steamid) AS DOUBLE) AS reviewers_estimate
FROM reviews GROUP BY appid
"""


def review_language_mix(reviews: DataFrame) -> DataFrame:
    """Share of each review language per game and month, to see which markets a game reached.

    Counts are aggregated per (game, month, language) first; the monthly
    totals are a window over that small table.
    """
    counts = (reviews.select("appid", F.trunc(utc_day("timestamp_created"), "month").alias("month"),
                             "language")
              .groupBy("appid", "month", "language").agg(_count().alias("review_count")))
    w = Window.partitionBy("appid", "month")
    return counts.select("appid", "month", "language", "review_count",
                         (F.col("review_count") / F.sum("review_count").over(w)).alias("share"))


REVIEW_LANGUAGE_MIX_SQL = f"""
WITH c AS (SELECT r.appid, CAST(date_trunc('month', {DAY_SQL}) AS DATE) AS month, r.language,
                  count(*) AS review_count
           FROM reviews r GROUP BY 1, 2, 3)
SELECT *, review_count / sum(review_count) OVER (PARTITION BY appid, month) AS share FROM c
"""


def tenure_bucket(days: F.Column) -> F.Column:
    """Days between an author's first sighting and the review, in five groups."""
    return (F.when(days.isNull(), "unknown")
            .when(days < 0, "before stored")
            .when(days < 30, "0-29 days")
            .when(days < 365, "30-364 days")
            .otherwise("365+ days"))


def reviewer_tenure_effect(reviews: DataFrame, scores: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Recommend rate and signed sentiment per game by how long the author had been stored.

    Separates regular authors from newcomers; reviews whose author has no
    stored row, or no first-sighting time, are 'unknown'. Reviews are joined
    to one row per author, so the join never multiplies rows.
    """
    authors = reviewers.select("steamid", utc_day("first_seen_at").alias("_first_seen"))
    base = (_signed_base(reviews, scores).join(authors, "steamid", "left")
            .withColumn("tenure", tenure_bucket(F.datediff(utc_day("timestamp_created"), F.col("_first_seen")))))
    return base.groupBy("appid", "tenure").agg(
        _count().alias("review_count"),
        pct(F.avg("voted_up"), 1).alias("recommend_pct"),
        rounded(F.avg("sentiment_signed"), 3).alias("avg_sentiment"))


REVIEWER_TENURE_EFFECT_SQL = f"""
WITH b AS (
  SELECT r.appid, r.voted_up, {SIGNED_SQL} AS signed,
         {DAY_SQL} - CAST(substr(u.first_seen_at, 1, 10) AS DATE) AS days
  FROM reviews r LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id
  LEFT JOIN reviewers u ON r.steamid = u.steamid)
SELECT appid,
       CASE WHEN days IS NULL THEN 'unknown' WHEN days < 0 THEN 'before stored' WHEN days < 30 THEN '0-29 days'
            WHEN days < 365 THEN '30-364 days' ELSE '365+ days' END AS tenure,
       count(*) AS review_count, round(100.0 * avg(voted_up), 1) AS recommend_pct,
       round(avg(signed), 3) AS avg_sentiment
FROM b GROUP BY 1, 2
"""
