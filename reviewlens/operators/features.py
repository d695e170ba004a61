"""The feature table of the recommendation model, its splits, scaling and weights.

The model is global (all games together). Splits are exact: the number of
test rows is fixed by the row count, and which rows are chosen depends only
on a seeded hash of the review id, never on row order or partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlens.functions.columns import NEGATIVE, NEUTRAL, POSITIVE, signed_sentiment, utc_instant
from reviewlens.functions.ordering import ordered_positions
from reviewlens.functions.selection import is_among_first
from reviewlens.operators.reviews import SIGNED_SQL
from reviewlens.schemas import MODEL_FEATURES


def build_review_features(reviews: DataFrame, scores: DataFrame, reviewers: DataFrame) -> DataFrame:
    """One row of 24 columns per review with a labelled score, all games."""
    labelled = (scores.filter(F.col("sentiment_label").isNotNull())
                .select("recommendation_id", "sentiment_label", "sentiment_score"))
    authors = reviewers.select("steamid", "num_games_owned",
                               F.col("num_reviews").alias("reviewer_num_reviews"))
    j = reviews.join(labelled, "recommendation_id").join(authors, "steamid", "left")
    zero = F.lit(0).cast("bigint")
    created = utc_instant("timestamp_created")
    label = F.col("sentiment_label")
    return j.select(
        "recommendation_id",
        "review_length",
        F.coalesce("votes_up", zero).alias("votes_up"),
        F.coalesce("votes_funny", zero).alias("votes_funny"),
        F.coalesce("weighted_vote_score", F.lit(0.0)).alias("weighted_vote_score"),
        F.coalesce("comment_count", zero).alias("comment_count"),
        "playtime_forever",
        "playtime_at_review",
        "steam_purchase",
        "received_for_free",
        "written_during_early_access",
        created.alias("timestamp_created"),
        F.coalesce("num_games_owned", zero).alias("num_games_owned"),
        F.coalesce("reviewer_num_reviews", zero).alias("reviewer_num_reviews"),
        "sentiment_label",
        "sentiment_score",
        "voted_up",
        (label == NEGATIVE).alias("sentiment_negative"),
        (label == NEUTRAL).alias("sentiment_neutral"),
        (label == POSITIVE).alias("sentiment_positive"),
        signed_sentiment().alias("sentiment_signed"),
        (F.weekday(created)).cast("int").alias("day_of_week"),
        F.hour(created).cast("int").alias("hour_of_day"),
        F.coalesce(F.log1p(F.greatest(F.col("playtime_at_review"), F.lit(0)).cast("double")),
                   F.lit(0.0)).alias("log_playtime_at_review"),
    )


def labelled_reviews(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """The feature table's rows with only id, label, verdict and creation time.

    Splits, class weights and the summary need no more, so they read neither
    the reviewers nor the other review columns.
    """
    labelled = (scores.filter(F.col("sentiment_label").isNotNull())
                .select("recommendation_id", "sentiment_label"))
    return reviews.join(labelled, "recommendation_id").select(
        "recommendation_id", "sentiment_label", "voted_up",
        utc_instant("timestamp_created").alias("timestamp_created"))


def write_features(features: DataFrame, path: str) -> None:
    """Write the feature table as comma-separated text with a header row."""
    features.write.option("header", True).csv(path)


def read_features(spark, path: str, schema: StructType) -> DataFrame:
    """Read a feature table written by ``write_features`` with its declared schema."""
    return spark.read.option("header", True).schema(schema).csv(path)


def feature_summary(features: DataFrame) -> DataFrame:
    """Rows per label, total rows and the base recommend rate of the whole table."""
    per_label = features.groupBy("sentiment_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("voted_up").alias("_up"),
        F.count("voted_up").alias("_known"))
    everything = Window.partitionBy()
    return per_label.select(
        "sentiment_label", "n",
        F.sum("n").over(everything).alias("total"),
        (F.sum("_up").over(everything) / F.sum("_known").over(everything)).alias("base_rate"))


def labelled_rows(features: DataFrame) -> DataFrame:
    return features.filter(F.col("voted_up").isNotNull())


def stratified_quotas(class_counts: dict, test_size: float = 0.25) -> dict:
    """Test rows per class: floor shares of ceil(test_size * N), remainder by largest fraction.

    Ties in the dropped fraction go to the larger class.
    """
    n = sum(class_counts.values())
    t = math.ceil(test_size * n)
    base = {c: (t * k) // n for c, k in class_counts.items()}
    left = t - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), -class_counts[c], c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(features: DataFrame, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Seeded split with exact per-class test quotas.

    The test rows of a class are those with the smallest seeded hash of their
    id, so the choice does not depend on row order or partitioning.
    """
    rows = labelled_rows(features).select("recommendation_id", "voted_up")
    counts = {r["voted_up"]: r["n"] for r in rows.groupBy("voted_up")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = F.xxhash64(F.lit(seed), F.col("recommendation_id"))
    in_test = F.lit(False)
    for verdict, quota in stratified_quotas(counts, test_size).items():
        of_class = F.col("voted_up") == F.lit(verdict)
        first = is_among_first(rows.where(of_class), drawn, "recommendation_id", quota, shift=50)
        in_test = F.when(of_class, first).otherwise(in_test)
    return rows.withColumn("split", F.when(in_test, "test").otherwise("train"))


def temporal_split(features: DataFrame, train_fraction: float = 0.75) -> DataFrame:
    """The earliest floor(train_fraction * N) rows by creation time train; the rest test."""
    rows = labelled_rows(features).select("recommendation_id", "voted_up", "timestamp_created")
    in_train = is_among_earliest(rows, math.floor(train_fraction * rows.count()))
    return rows.select("recommendation_id", "voted_up", F.when(in_train, "train").otherwise("test").alias("split"))


def is_among_earliest(rows: DataFrame, n: int) -> F.Column:
    """Whether a row is one of the first ``n`` by ``timestamp_created`` (an instant, NULL first), then id."""
    return is_among_first(rows, F.unix_micros("timestamp_created"), "recommendation_id", n, shift=36)


def feature_value(name: str) -> F.Column:
    """A model feature as DOUBLE: booleans count 0/1 and NULL counts 0."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def with_split(features: DataFrame, split: DataFrame) -> DataFrame:
    return labelled_rows(features).join(split.select("recommendation_id", "split"), "recommendation_id")


def standardize_features(train: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    """Mean and population deviation of each feature over training rows (scale 1 when 0)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(feature_value(c)).alias(f"m_{c}"), F.stddev_pop(feature_value(c)).alias(f"s_{c}")]
    stats = train.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"),
                        F.col(f"m_{c}").alias("mean"),
                        F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("scale"))
               for i, c in enumerate(cols, start=1)]
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def scale_features(df: DataFrame, scaling_rows, cols=MODEL_FEATURES) -> DataFrame:
    """Apply a fitted scaling (rows of feature, mean, scale) to train or test rows."""
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in scaling_rows}
    return df.select("*", *[((feature_value(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]))
                             .alias(f"scaled_{c}") for c in cols])


def feature_drift(rows: DataFrame, cols=MODEL_FEATURES) -> DataFrame:
    """How far each feature of the ``split`` 'test' has moved from that of 'train'.

    ``drift`` is the largest gap between the two cumulative distributions. Rows
    are counted per distinct value first, and the running counts come from
    ``ordered_positions``, so a feature with as many values as rows is spread
    over all tasks.
    """
    values = rows.select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), feature_value(c).alias("value")) for c in cols])).alias("e")).select("split", "e.*")
    counts = values.groupBy("feature", "value").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test"))
    running = ordered_positions(counts, ["feature"], [F.col("value").asc()], sum_cols=["train", "test"])
    totals = running.groupBy("feature").agg(*[
        F.sum(side).alias(f"n_{side}") for side in ("train", "test")], *[
        F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"{side}_mean") for side in ("train", "test")])
    gap = F.abs(F.try_divide("train_running", "n_train") - F.try_divide("test_running", "n_test"))
    found = running.join(totals, "feature").groupBy("feature", "train_mean", "test_mean").agg(F.max(gap).alias("drift"))
    listed = rows.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return listed.join(found, "feature", "left")


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights N / (2 n_c), and the boosting weight n_0 / max(n_1, 1) for class 1.

    The class counts are a table of at most a few rows; the totals are
    windows over it.
    """
    counts = train.groupBy("voted_up").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    n0 = F.sum(F.when(F.col("voted_up") == 0, F.col("n")).otherwise(0)).over(everything)
    n1 = F.sum(F.when(F.col("voted_up") == 1, F.col("n")).otherwise(0)).over(everything)
    t = counts.select("voted_up", "n", F.sum("n").over(everything).alias("_N"),
                      n0.alias("_n0"), n1.alias("_n1"))
    balanced = t.select(F.lit("balanced").alias("mode"), "voted_up", "n",
                        (F.col("_N") / (F.lit(2.0) * F.col("n"))).alias("weight"))
    boosting = (t.filter(F.col("voted_up").isin(0, 1))
                .select(F.lit("boosting").alias("mode"), "voted_up", "n",
                        F.when(F.col("voted_up") == 1,
                               F.col("_n0") / F.greatest(F.col("_n1"), F.lit(1)))
                        .otherwise(F.lit(1.0)).cast("double").alias("weight")))
    return balanced.unionByName(boosting)


BUILD_REVIEW_FEATURES_SQL = f"""
WITH j AS (
  SELECT r.*, s.sentiment_label, s.sentiment_score, u.num_games_owned AS u_games, u.num_reviews AS u_reviews,
         coalesce(try_strptime(r.timestamp_created, '%Y-%m-%dT%H:%M:%S+00:00'),
                  try_strptime(r.timestamp_created, '%Y-%m-%d %H:%M:%S')) AS created
  FROM reviews r JOIN review_scores s ON r.recommendation_id = s.recommendation_id
  LEFT JOIN reviewers u ON r.steamid = u.steamid
  WHERE s.sentiment_label IS NOT NULL)
SELECT j.recommendation_id, review_length, coalesce(votes_up, 0) AS votes_up,
       coalesce(votes_funny, 0) AS votes_funny, coalesce(weighted_vote_score, 0.0) AS weighted_vote_score,
       coalesce(comment_count, 0) AS comment_count, playtime_forever, playtime_at_review,
       steam_purchase, received_for_free, written_during_early_access,
       created AS timestamp_created,
       coalesce(u_games, 0) AS num_games_owned, coalesce(u_reviews, 0) AS reviewer_num_reviews,
       sentiment_label, sentiment_score, voted_up,
       sentiment_label = 'negative' AS sentiment_negative,
       sentiment_label = 'neutral' AS sentiment_neutral,
       sentiment_label = 'positive' AS sentiment_positive,
       CAST({SIGNED_SQL.replace('s.', 'j.')} AS DOUBLE) AS sentiment_signed,
       CAST(isodow(created) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(created) AS INTEGER) AS hour_of_day,
       coalesce(ln(1 + greatest(playtime_at_review, 0)), 0.0) AS log_playtime_at_review
FROM j
"""

FEATURE_SUMMARY_SQL = f"""
WITH f AS ({BUILD_REVIEW_FEATURES_SQL})
SELECT sentiment_label, count(*) AS n, (SELECT count(*) FROM f) AS total,
       (SELECT avg(voted_up) FROM f) AS base_rate
FROM f GROUP BY sentiment_label
"""

TEMPORAL_SPLIT_SQL = f"""
WITH f AS ({BUILD_REVIEW_FEATURES_SQL}),
l AS (SELECT recommendation_id, voted_up, timestamp_created FROM f WHERE voted_up IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY timestamp_created ASC NULLS FIRST, recommendation_id) AS pos,
             count(*) OVER () AS n FROM l)
SELECT recommendation_id, voted_up, CASE WHEN pos <= floor(0.75 * n) THEN 'train' ELSE 'test' END AS split
FROM r
"""

_TRAIN_ROWS_SQL = f"""
WITH f AS ({BUILD_REVIEW_FEATURES_SQL}),
l AS (SELECT * FROM f WHERE voted_up IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY timestamp_created ASC NULLS FIRST, recommendation_id) AS pos,
             count(*) OVER () AS n FROM l)
SELECT * FROM r WHERE pos <= floor(0.75 * n)
"""


def _standardize_sql() -> str:
    parts = []
    for i, c in enumerate(MODEL_FEATURES, start=1):
        v = f"coalesce(CAST(CAST({c} AS INTEGER) AS DOUBLE), 0.0)" if c.startswith("sentiment_") and c != "sentiment_signed" \
            else f"coalesce(CAST({c} AS DOUBLE), 0.0)"
        parts.append(f"SELECT '{c}' AS feature, {i} AS position, avg({v}) AS mean, "
                     f"CASE WHEN stddev_pop({v}) = 0 THEN 1.0 ELSE stddev_pop({v}) END AS scale FROM t")
    return f"WITH t AS ({_TRAIN_ROWS_SQL})\n" + "\nUNION ALL\n".join(parts)


STANDARDIZE_FEATURES_SQL = _standardize_sql()

def _drift_sql() -> str:
    values = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, pos <= floor(0.75 * n) AS train, coalesce(CAST({c} AS DOUBLE), 0.0) AS value FROM t"
        for c in MODEL_FEATURES)
    every_row = _TRAIN_ROWS_SQL.replace("WHERE pos <= floor(0.75 * n)", "")
    return f"""
WITH t AS ({every_row}),
v AS ({values}),
s AS (SELECT feature, value, train,
             count(*) FILTER (WHERE train) OVER w / nullif(count(*) FILTER (WHERE train) OVER (PARTITION BY feature), 0) AS a,
             count(*) FILTER (WHERE NOT train) OVER w / nullif(count(*) FILTER (WHERE NOT train) OVER (PARTITION BY feature), 0) AS b
      FROM v WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT feature, avg(value) FILTER (WHERE train) AS train_mean, avg(value) FILTER (WHERE NOT train) AS test_mean,
       max(abs(a - b)) AS drift
FROM s GROUP BY feature
"""


FEATURE_DRIFT_SQL = _drift_sql()

CLASS_WEIGHTS_SQL = f"""
WITH t AS ({_TRAIN_ROWS_SQL}),
c AS (SELECT voted_up, count(*) AS n FROM t GROUP BY voted_up),
tot AS (SELECT sum(n) AS big_n, sum(CASE WHEN voted_up = 0 THEN n ELSE 0 END) AS n0,
               sum(CASE WHEN voted_up = 1 THEN n ELSE 0 END) AS n1 FROM c)
SELECT 'balanced' AS mode, voted_up, n, big_n / (2.0 * n) AS weight FROM c, tot
UNION ALL SELECT 'boosting', 1, CAST(n1 AS BIGINT), n0 / greatest(n1, 1) FROM tot
UNION ALL SELECT 'boosting', 0, CAST(n0 AS BIGINT), 1.0 FROM tot
"""
