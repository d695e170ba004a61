"""Declared schemas. Nothing is inferred.

The stored tables keep the database's export form: timestamps as UTC text
and flags as 0/1 integers. The warehouse form (``WAREHOUSE_SCHEMAS``) has
TIMESTAMP and BOOLEAN instead.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    types = {"string": StringType(), "bigint": LongType(), "int": IntegerType(),
             "double": DoubleType(), "boolean": BooleanType(), "timestamp": TimestampType()}
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


GAMES = _struct("appid bigint, name string, first_seen_at string")
REVIEWERS = _struct("steamid string, num_games_owned bigint, num_reviews bigint, first_seen_at string")
REVIEWS = _struct(
    "recommendation_id string, appid bigint, steamid string, review_text string, "
    "review_length bigint, language string, voted_up bigint, votes_up bigint, "
    "votes_funny bigint, weighted_vote_score double, comment_count bigint, "
    "playtime_forever bigint, playtime_at_review bigint, steam_purchase bigint, "
    "received_for_free bigint, written_during_early_access bigint, "
    "timestamp_created string, timestamp_updated string")
REVIEW_SCORES = _struct(
    "recommendation_id string, sentiment_label string, sentiment_score double, scored_at string")

STORED_SCHEMAS = {
    "games": GAMES,
    "reviewers": REVIEWERS,
    "reviews": REVIEWS,
    "review_scores": REVIEW_SCORES,
}

# Columns of each stored table that hold timestamp text or 0/1 flags.
TIMESTAMP_COLUMNS = {
    "games": ("first_seen_at",),
    "reviewers": ("first_seen_at",),
    "reviews": ("timestamp_created", "timestamp_updated"),
    "review_scores": ("scored_at",),
}
FLAG_COLUMNS = {
    "games": (),
    "reviewers": (),
    "reviews": ("voted_up", "steam_purchase", "received_for_free", "written_during_early_access"),
    "review_scores": (),
}

GAME_DETAILS = _struct("appid bigint, fetched_at timestamp, body string")

AUTHOR = _struct(
    "steamid string, num_games_owned bigint, num_reviews bigint, "
    "playtime_forever bigint, playtime_at_review bigint")

PAGE_REVIEW = StructType([
    StructField("recommendationid", StringType()),
    StructField("author", AUTHOR),
    StructField("review", StringType()),
    StructField("language", StringType()),
    StructField("voted_up", BooleanType()),
    StructField("votes_up", LongType()),
    StructField("votes_funny", LongType()),
    StructField("weighted_vote_score", StringType()),
    StructField("comment_count", LongType()),
    StructField("steam_purchase", BooleanType()),
    StructField("received_for_free", BooleanType()),
    StructField("written_during_early_access", BooleanType()),
    StructField("timestamp_created", LongType()),
    StructField("timestamp_updated", LongType()),
])

# One landed page of a pull: the envelope of the request and its reviews.
REVIEW_PAGE = StructType([
    StructField("appid", LongType()),
    StructField("run_id", LongType()),
    StructField("page_no", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("request_cursor", StringType()),
    StructField("success", IntegerType()),
    StructField("cursor", StringType()),
    StructField("reviews", ArrayType(PAGE_REVIEW)),
])

# Reviews and authors that arrived as a stream, per group of pulls.
_ARRIVAL = _struct("run_id bigint, page_no int, position int")
_PULL_GROUP = _struct("pull_group bigint")
STREAMED_REVIEWS = StructType([
    *REVIEWS.fields, *_ARRIVAL.fields,
    *[f for f in REVIEW_SCORES.fields if f.name != "recommendation_id"], *_PULL_GROUP.fields])
# Sums per game and day, in partitions of a month (202401 for January 2024).
DAILY_TOTALS = StructType([
    StructField("appid", LongType()), StructField("day", DateType()),
    *_struct("review_count bigint, verdict_count bigint, recommended bigint, confidence_count bigint, confidence_sum double, "
             "signed_count bigint, signed_sum double, month int").fields])

# Where the reviews came from that were moved from the stream to the stored tables.
SETTLED_ARRIVALS = StructType([
    *_struct("recommendation_id string").fields, *_ARRIVAL.fields, *_struct("scored boolean").fields])
STREAMED_AUTHORS = StructType([*REVIEWERS.fields, *_ARRIVAL.fields, *_PULL_GROUP.fields])
LANDED_PAGES = StructType([*REVIEW_PAGE.fields, *_struct("landed_at string, pull_group bigint, epoch string").fields])

# Seventeen model features, in the order the models see them.
MODEL_FEATURES = (
    "review_length",
    "votes_up",
    "votes_funny",
    "weighted_vote_score",
    "comment_count",
    "log_playtime_at_review",
    "num_games_owned",
    "reviewer_num_reviews",
    "sentiment_signed",
    "sentiment_negative",
    "sentiment_neutral",
    "sentiment_positive",
    "day_of_week",
    "hour_of_day",
    "steam_purchase",
    "received_for_free",
    "written_during_early_access",
)
