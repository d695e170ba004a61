"""Turning landed review pages into stored rows.

A pull (``run_id``) is a sequence of pages for one game. The stop rules
depend only on a few page-level facts, so they are resolved on a small
table of one row per page and joined back; the per-run review cap uses
per-page counts and their running offsets, so no task ever has to hold a
whole pull's reviews.

Arrival order is ``(run_id, page_no, position)``. "Earliest" and "latest"
arrivals are taken with ``min``/``max`` of a struct led by those three
fields, which Spark aggregates partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import bool_to_flag, utc_text
from reviewlens.schemas import REVIEWS

ARRIVAL = ("run_id", "page_no", "position")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Drop repeated landings of the same page; copies share (run_id, page_no).

    Pages are hash-partitioned by ``run_id`` once: that layout satisfies the
    de-duplication, the per-pull stop rules, the offsets and their joins, so
    the pages are shuffled a single time. A pull is at most a few dozen
    pages, so no partition is dominated by one key.
    """
    return pages.repartition("run_id").dropDuplicates(["run_id", "page_no"])


def _is_bad_page() -> F.Column:
    """A page without reviews or success: it is dropped and ends its pull."""
    return ((F.col("success") != 1) | F.col("success").isNull() | F.col("reviews").isNull() | (F.size("reviews") == 0))


def _is_last_page() -> F.Column:
    """A page that leads nowhere: it is kept and ends its pull."""
    return F.col("cursor").isNull() | (F.col("cursor") == F.col("request_cursor"))


def accepted_occurrences(pages: DataFrame, max_reviews: int | None = 2000,
                         language: str = "english") -> DataFrame:
    """Apply each pull's stop rules, language filter and cap (None: no cap).

    Returns one row per delivered review element: ``run_id, appid, page_no,
    fetched_at, position, recommendationid`` and the element itself as ``review``.
    """
    p = distinct_pages(pages)
    bad, last = _is_bad_page(), _is_last_page()
    stops = (p.groupBy("run_id")
             .agg(F.min(F.when(bad, F.col("page_no"))).alias("_first_bad"),
                  F.min(F.when(last, F.col("page_no"))).alias("_first_last")))
    kept = (p.join(stops, "run_id")
            .filter((F.col("_first_bad").isNull() | (F.col("page_no") < F.col("_first_bad")))
                    & (F.col("_first_last").isNull() | (F.col("page_no") <= F.col("_first_last")))))

    # Keep each element with its index in the page, then only the wanted language.
    indexed = F.transform("reviews", lambda r, i: F.struct(i.alias("position"), r.alias("review")))
    matching = F.filter(indexed, lambda e: e["review"]["language"] == F.lit(language))
    per_page = kept.select("run_id", "appid", "page_no", "fetched_at", matching.alias("_m"))
    per_page = per_page.withColumn("_n", F.size("_m"))

    # Reviews of the pull before each page. The pages are already partitioned by
    # run_id, so this window only sorts each pull's page rows in place.
    before = (Window.partitionBy("run_id").orderBy("page_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    if max_reviews is None:
        max_reviews = (1 << 63) - 1
    capped = (per_page.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .filter(F.col("_offset") < max_reviews))
    exploded = capped.select("run_id", "appid", "page_no", "fetched_at", "_offset",
                             F.posexplode("_m").alias("_k", "_e"))
    return (exploded.filter(F.col("_offset") + F.col("_k") < max_reviews)
            .select("run_id", "appid", "page_no", "fetched_at",
                    F.col("_e.position").cast("int").alias("position"),
                    F.col("_e.review.recommendationid").alias("recommendationid"),
                    F.col("_e.review").alias("review")))


def pull_progress(pages: DataFrame, max_reviews: int | None = 2000, language: str = "english") -> DataFrame:
    """(run_id, appid, finished) of every pull.

    A pull is finished when no page that lands later can change what it
    delivers: all its pages from 0 on have landed up to one that ends it or
    fills it up to ``max_reviews``.
    """
    wanted = F.when(_is_bad_page(), 0).otherwise(F.size(F.filter("reviews", lambda r: r["language"] == F.lit(language))))
    so_far = Window.partitionBy("run_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    enough = F.lit(False) if max_reviews is None else F.sum("_wanted").over(so_far) >= max_reviews
    return (distinct_pages(pages).where("page_no >= 0")
            .select("run_id", "appid", "page_no", wanted.alias("_wanted"), (_is_bad_page() | _is_last_page()).alias("_ends"))
            .withColumn("_done", (F.count(F.lit(1)).over(so_far) == F.col("page_no") + 1) & (F.col("_ends") | enough))
            .groupBy("run_id").agg(F.min("appid").alias("appid"), F.coalesce(F.bool_or("_done"), F.lit(False)).alias("finished")))


def accepted_page_reviews(pages: DataFrame, max_reviews: int = 2000,
                          language: str = "english") -> DataFrame:
    return accepted_occurrences(pages, max_reviews, language).select(
        "run_id", "appid", "page_no", "position", "recommendationid")


def _missing_field() -> F.Column:
    r = F.col("review")
    checks = [
        ("recommendationid", r["recommendationid"].isNull()),
        ("author", r["author"].isNull()),
        ("steamid", r["author"]["steamid"].isNull()),
        ("timestamp_created", r["timestamp_created"].isNull()),
        ("timestamp_updated", r["timestamp_updated"].isNull()),
    ]
    expr = None
    for name, cond in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def complete(occurrences: DataFrame) -> DataFrame:
    """Accepted occurrences with all required fields."""
    return occurrences.filter(_missing_field().isNull())


def rejected_page_reviews(occurrences: DataFrame) -> DataFrame:
    """Accepted occurrences lacking a required field, naming the first one missing."""
    return (occurrences.withColumn("missing", _missing_field())
            .filter(F.col("missing").isNotNull())
            .select("run_id", "page_no", "position", "recommendationid", "missing"))


def normalized_page_reviews(occurrences: DataFrame) -> DataFrame:
    """Flatten each complete occurrence into the stored review columns, with defaults."""
    r = F.col("review")
    a = r["author"]
    zero = F.lit(0).cast("bigint")
    text = F.coalesce(r["review"], F.lit(""))
    wvs = F.when(r["weighted_vote_score"].isNull(), F.lit(0.0)).otherwise(
        F.expr("try_cast(review.weighted_vote_score AS DOUBLE)"))
    return complete(occurrences).select(
        "run_id", "page_no", "position",
        r["recommendationid"].alias("recommendation_id"),
        "appid",
        a["steamid"].alias("steamid"),
        text.alias("review_text"),
        F.length(text).cast("bigint").alias("review_length"),
        r["language"].alias("language"),
        bool_to_flag(r["voted_up"]).alias("voted_up"),
        F.coalesce(r["votes_up"], zero).alias("votes_up"),
        F.coalesce(r["votes_funny"], zero).alias("votes_funny"),
        wvs.alias("weighted_vote_score"),
        F.coalesce(r["comment_count"], zero).alias("comment_count"),
        F.coalesce(a["playtime_forever"], zero).alias("playtime_forever"),
        F.coalesce(a["playtime_at_review"], zero).alias("playtime_at_review"),
        F.coalesce(a["num_games_owned"], zero).alias("num_games_owned"),
        F.coalesce(a["num_reviews"], zero).alias("num_reviews"),
        bool_to_flag(r["steam_purchase"]).alias("steam_purchase"),
        bool_to_flag(r["received_for_free"]).alias("received_for_free"),
        bool_to_flag(r["written_during_early_access"]).alias("written_during_early_access"),
        utc_text(F.timestamp_seconds(r["timestamp_created"])).alias("timestamp_created"),
        utc_text(F.timestamp_seconds(r["timestamp_updated"])).alias("timestamp_updated"),
    )


REVIEW_COLUMNS = tuple(f.name for f in REVIEWS.fields)


def first_arrivals(rows: DataFrame, *within: str) -> DataFrame:
    """The earliest row of each review id by arrival order (per value of ``within``, if given)."""
    keys = [*within, "recommendation_id"]
    rest = [*ARRIVAL, *[c for c in rows.columns if c not in keys and c not in ARRIVAL]]
    return (rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]))


def new_reviews(stored: DataFrame, normalized: DataFrame) -> DataFrame:
    """First arrival of each id that is not stored yet (insert-or-ignore)."""
    first = first_arrivals(normalized.select(*ARRIVAL, *REVIEW_COLUMNS)).select(*REVIEW_COLUMNS)
    return first.join(stored.select("recommendation_id"), "recommendation_id", "left_anti")


def ingest_reviews(stored: DataFrame, normalized: DataFrame) -> DataFrame:
    """The reviews table after inserting new ids: stored rows stay unchanged."""
    cols = list(REVIEW_COLUMNS)
    return stored.select(*cols).unionByName(new_reviews(stored, normalized).select(*cols))


def latest_author_counts(normalized: DataFrame) -> DataFrame:
    """Each author's counts from their latest occurrence by arrival order."""
    return (normalized.groupBy("steamid")
            .agg(F.max(F.struct(*ARRIVAL, "num_games_owned", "num_reviews")).alias("_l"))
            .select("steamid", F.col("_l.num_games_owned").alias("num_games_owned"),
                    F.col("_l.num_reviews").alias("num_reviews")))


def upsert_reviewers(reviewers: DataFrame, latest: DataFrame, now: str | None = None) -> DataFrame:
    """Stored authors with their latest counts.

    New authors are first seen ``now``, or at the ``first_seen_at`` that
    ``latest`` gives them.
    """
    first_seen = F.col("first_seen_at") if now is None else F.lit(now)
    seen = latest.select("steamid", F.lit(True).alias("_seen"), first_seen.alias("_first_seen"),
                         F.col("num_games_owned").alias("_games"), F.col("num_reviews").alias("_reviews"))
    stored = reviewers.withColumn("_stored", F.lit(True))
    j = stored.join(seen, "steamid", "full_outer")
    was_seen = F.col("_seen").isNotNull()
    return j.select(
        "steamid",
        F.when(was_seen, F.col("_games")).otherwise(F.col("num_games_owned")).alias("num_games_owned"),
        F.when(was_seen, F.col("_reviews")).otherwise(F.col("num_reviews")).alias("num_reviews"),
        F.when(F.col("_stored").isNull(), F.col("_first_seen")).otherwise(F.col("first_seen_at"))
        .alias("first_seen_at"),
    )


def refresh_reviewers(reviewers: DataFrame, normalized: DataFrame, now: str) -> DataFrame:
    """Upsert authors: the latest occurrence sets both counts, first_seen_at stays."""
    return upsert_reviewers(reviewers, latest_author_counts(normalized), now)


def detail_names(details: DataFrame) -> DataFrame:
    """Each game's name from its latest details response that has one.

    Only a non-empty JSON string in a valid body is a name. The body is parsed
    as the single element of an array, so that text after the JSON value makes
    it invalid.
    """
    body = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("\n]")))
    path = F.concat(F.lit("$[0]['"), F.col("appid").cast("string"), F.lit("'].data.name"))
    named = (details.select("appid", "fetched_at", body.alias("_body"), path.alias("_path"))
             .filter(F.try_variant_get("_body", "$[1]", "variant").isNull())
             .withColumn("_name", F.try_variant_get("_body", F.col("_path"), "variant"))
             .filter(F.schema_of_variant("_name") == "STRING")
             .select("appid", "fetched_at", F.try_variant_get("_name", "$", "string").alias("name"))
             .filter(F.col("name") != ""))
    return (named.groupBy("appid")
            .agg(F.max(F.struct("fetched_at", "name")).alias("_latest"))
            .select("appid", F.col("_latest.name").alias("name")))


def new_games(games: DataFrame, pages: DataFrame, details: DataFrame, now: str) -> DataFrame:
    """Every pulled game not stored yet, named from its latest details response."""
    pulled = pages.select("appid").distinct()
    new = pulled.join(games.select("appid"), "appid", "left_anti")
    return new.join(detail_names(details), "appid", "left").select(
        "appid",
        F.coalesce(F.col("name"), F.concat(F.lit("App "), F.col("appid").cast("string"))).alias("name"),
        F.lit(now).alias("first_seen_at"))


def register_new_games(games: DataFrame, pages: DataFrame, details: DataFrame, now: str) -> DataFrame:
    """Stored games unchanged (first write wins), plus every pulled game not stored yet."""
    return games.select("appid", "name", "first_seen_at").unionByName(new_games(games, pages, details, now))


def ingest_summary(pages: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Per pull: reviews delivered, earliest and latest creation time, and failure."""
    runs = pages.groupBy("run_id").agg(F.min("appid").alias("appid"))
    created = F.col("review.timestamp_created")
    per_run = occurrences.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pulled"),
        F.timestamp_seconds(F.min(created)).alias("earliest"),
        F.timestamp_seconds(F.max(created)).alias("latest"))
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", "appid",
                    F.coalesce("pulled", F.lit(0).cast("bigint")).alias("pulled"),
                    "earliest", "latest",
                    (F.coalesce("pulled", F.lit(0)) == 0).alias("failed")))


class NothingPulled(RuntimeError):
    """Every pull in a batch delivered no reviews."""


def check_pulled(summary: DataFrame) -> None:
    if summary.filter(~F.col("failed")).limit(1).count() == 0:
        raise NothingPulled("no pull delivered any review")


# DuckDB statements of the same rules, used to check the jobs above. They
# use the default parameters: a cap of 2000 reviews per pull, English only,
# and '2025-01-10 00:00:00' as the time of the refresh.
ACCEPTED_OCCURRENCES_SQL = """
WITH p AS (SELECT DISTINCT ON (run_id, page_no) * FROM review_pages),
stops AS (
  SELECT run_id,
         min(CASE WHEN success IS DISTINCT FROM 1 OR reviews IS NULL OR len(reviews) = 0
                  THEN page_no END) AS first_bad,
         min(CASE WHEN cursor IS NULL OR cursor = request_cursor THEN page_no END) AS first_last
  FROM p GROUP BY run_id),
kept AS (
  SELECT p.* FROM p JOIN stops USING (run_id)
  WHERE (first_bad IS NULL OR page_no < first_bad) AND (first_last IS NULL OR page_no <= first_last)),
el AS (
  SELECT run_id, appid, page_no, unnest(reviews) AS review,
         CAST(generate_subscripts(reviews, 1) - 1 AS INTEGER) AS position
  FROM kept),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page_no, position) AS k
  FROM el WHERE struct_extract(review, 'language') = 'english')
SELECT run_id, appid, page_no, position, review FROM ranked WHERE k <= 2000
"""

ACCEPTED_PAGE_REVIEWS_SQL = f"""
WITH acc AS ({ACCEPTED_OCCURRENCES_SQL})
SELECT run_id, appid, page_no, position, struct_extract(review, 'recommendationid') AS recommendationid
FROM acc
"""

REJECTED_PAGE_REVIEWS_SQL = f"""
WITH acc AS ({ACCEPTED_OCCURRENCES_SQL}),
m AS (
  SELECT run_id, page_no, position, struct_extract(review, 'recommendationid') AS recommendationid,
         CASE WHEN struct_extract(review, 'recommendationid') IS NULL THEN 'recommendationid'
              WHEN struct_extract(review, 'author') IS NULL THEN 'author'
              WHEN struct_extract(struct_extract(review, 'author'), 'steamid') IS NULL THEN 'steamid'
              WHEN struct_extract(review, 'timestamp_created') IS NULL THEN 'timestamp_created'
              WHEN struct_extract(review, 'timestamp_updated') IS NULL THEN 'timestamp_updated'
         END AS missing
  FROM acc)
SELECT * FROM m WHERE missing IS NOT NULL
"""

NORMALIZED_PAGE_REVIEWS_SQL = f"""
WITH acc AS ({ACCEPTED_OCCURRENCES_SQL}),
f AS (SELECT run_id, appid, page_no, position, unnest(review), unnest(struct_extract(review, 'author'))
      FROM acc WHERE struct_extract(struct_extract(review, 'author'), 'steamid') IS NOT NULL
        AND struct_extract(review, 'recommendationid') IS NOT NULL
        AND struct_extract(review, 'timestamp_created') IS NOT NULL
        AND struct_extract(review, 'timestamp_updated') IS NOT NULL)
SELECT run_id, page_no, position, recommendationid AS recommendation_id, appid, steamid,
       coalesce(review, '') AS review_text, CAST(length(coalesce(review, '')) AS BIGINT) AS review_length,
       language,
       CAST(coalesce(CAST(voted_up AS INTEGER), 0) AS BIGINT) AS voted_up,
       coalesce(votes_up, 0) AS votes_up, coalesce(votes_funny, 0) AS votes_funny,
       CASE WHEN weighted_vote_score IS NULL THEN 0.0
            ELSE TRY_CAST(weighted_vote_score AS DOUBLE) END AS weighted_vote_score,
       coalesce(comment_count, 0) AS comment_count,
       coalesce(playtime_forever, 0) AS playtime_forever,
       coalesce(playtime_at_review, 0) AS playtime_at_review,
       coalesce(num_games_owned, 0) AS num_games_owned, coalesce(num_reviews, 0) AS num_reviews,
       CAST(coalesce(CAST(steam_purchase AS INTEGER), 0) AS BIGINT) AS steam_purchase,
       CAST(coalesce(CAST(received_for_free AS INTEGER), 0) AS BIGINT) AS received_for_free,
       CAST(coalesce(CAST(written_during_early_access AS INTEGER), 0) AS BIGINT)
         AS written_during_early_access,
       strftime(make_timestamp(timestamp_created * 1000000), '%Y-%m-%dT%H:%M:%S+00:00') AS timestamp_created,
       strftime(make_timestamp(timestamp_updated * 1000000), '%Y-%m-%dT%H:%M:%S+00:00') AS timestamp_updated
FROM f
"""

INGEST_REVIEWS_SQL = f"""
WITH n AS ({NORMALIZED_PAGE_REVIEWS_SQL}),
first AS (
  SELECT * EXCLUDE (rn, run_id, page_no, position, num_games_owned, num_reviews) FROM (
    SELECT *, row_number() OVER (PARTITION BY recommendation_id ORDER BY run_id, page_no, position) AS rn
    FROM n) WHERE rn = 1)
SELECT * FROM reviews
UNION ALL
SELECT recommendation_id, appid, steamid, review_text, review_length, language, voted_up, votes_up,
       votes_funny, weighted_vote_score, comment_count, playtime_forever, playtime_at_review,
       steam_purchase, received_for_free, written_during_early_access, timestamp_created, timestamp_updated
FROM first WHERE recommendation_id NOT IN (SELECT recommendation_id FROM reviews)
"""

REFRESH_REVIEWERS_SQL = f"""
WITH n AS ({NORMALIZED_PAGE_REVIEWS_SQL}),
l AS (
  SELECT steamid, num_games_owned, num_reviews FROM (
    SELECT *, row_number() OVER (PARTITION BY steamid ORDER BY run_id DESC, page_no DESC, position DESC) AS rn
    FROM n) WHERE rn = 1)
SELECT coalesce(u.steamid, l.steamid) AS steamid,
       CASE WHEN l.steamid IS NOT NULL THEN l.num_games_owned ELSE u.num_games_owned END AS num_games_owned,
       CASE WHEN l.steamid IS NOT NULL THEN l.num_reviews ELSE u.num_reviews END AS num_reviews,
       CASE WHEN u.steamid IS NOT NULL THEN u.first_seen_at ELSE '2025-01-10 00:00:00' END AS first_seen_at
FROM reviewers u FULL OUTER JOIN l ON u.steamid = l.steamid
"""

REGISTER_NEW_GAMES_SQL = """
WITH pulled AS (SELECT DISTINCT appid FROM review_pages),
new AS (SELECT appid FROM pulled WHERE appid NOT IN (SELECT appid FROM games)),
d AS (
  SELECT appid, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body, '$."' || appid || '".data.name') = 'VARCHAR'
              THEN json_extract_string(body, '$."' || appid || '".data.name') END AS name
  FROM game_details),
best AS (
  SELECT appid, name FROM (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, name DESC) AS rn
    FROM d WHERE name IS NOT NULL AND name <> '') WHERE rn = 1)
SELECT appid, name, first_seen_at FROM games
UNION ALL
SELECT n.appid, coalesce(b.name, 'App ' || CAST(n.appid AS VARCHAR)) AS name,
       '2025-01-10 00:00:00' AS first_seen_at
FROM new n LEFT JOIN best b ON n.appid = b.appid
"""

INGEST_SUMMARY_SQL = f"""
WITH acc AS ({ACCEPTED_OCCURRENCES_SQL}),
runs AS (SELECT run_id, min(appid) AS appid FROM review_pages GROUP BY run_id),
per AS (SELECT run_id, count(*) AS pulled,
               make_timestamp(min(struct_extract(review, 'timestamp_created')) * 1000000) AS earliest,
               make_timestamp(max(struct_extract(review, 'timestamp_created')) * 1000000) AS latest
        FROM acc GROUP BY run_id)
SELECT r.run_id, r.appid, coalesce(p.pulled, 0) AS pulled, p.earliest, p.latest,
       coalesce(p.pulled, 0) = 0 AS failed
FROM runs r LEFT JOIN per p ON r.run_id = p.run_id
"""


def edited_review_changes(stored: DataFrame, normalized: DataFrame) -> DataFrame:
    """Pulled copies of stored reviews that differ from the stored row.

    Insert-or-ignore keeps the stored row, so edits made after a review was
    stored (new text, new vote counts, a changed verdict) never reach the
    table. This lists, per stored review pulled again, the latest pulled copy
    when it differs, with what changed.
    """
    latest = (normalized.groupBy("recommendation_id")
              .agg(F.max(F.struct(*ARRIVAL, "review_text", "votes_up", "voted_up",
                                  "timestamp_updated")).alias("_l"))
              .select("recommendation_id",
                      F.col("_l.run_id").alias("run_id"),
                      F.col("_l.review_text").alias("pulled_text"),
                      F.col("_l.votes_up").alias("pulled_votes_up"),
                      F.col("_l.voted_up").alias("pulled_voted_up"),
                      F.col("_l.timestamp_updated").alias("pulled_updated")))
    s = stored.select("recommendation_id", "appid", "review_text", "votes_up", "voted_up")
    j = s.join(latest, "recommendation_id")
    text_changed = ~F.col("review_text").eqNullSafe(F.col("pulled_text"))
    votes_changed = ~F.col("votes_up").eqNullSafe(F.col("pulled_votes_up"))
    verdict_changed = ~F.col("voted_up").eqNullSafe(F.col("pulled_voted_up"))
    return (j.filter(text_changed | votes_changed | verdict_changed)
            .select("recommendation_id", "appid", "run_id", "pulled_updated",
                    text_changed.alias("text_changed"),
                    (F.col("pulled_votes_up") - F.col("votes_up")).alias("votes_up_change"),
                    verdict_changed.alias("verdict_changed")))


EDITED_REVIEW_CHANGES_SQL = f"""
WITH n AS ({NORMALIZED_PAGE_REVIEWS_SQL}),
l AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY recommendation_id ORDER BY run_id DESC, page_no DESC,
                                     position DESC) AS rn FROM n) WHERE rn = 1)
SELECT r.recommendation_id, r.appid, l.run_id, l.timestamp_updated AS pulled_updated,
       r.review_text IS DISTINCT FROM l.review_text AS text_changed,
       l.votes_up - r.votes_up AS votes_up_change,
       r.voted_up IS DISTINCT FROM l.voted_up AS verdict_changed
FROM reviews r JOIN l ON r.recommendation_id = l.recommendation_id
WHERE r.review_text IS DISTINCT FROM l.review_text OR r.votes_up IS DISTINCT FROM l.votes_up
   OR r.voted_up IS DISTINCT FROM l.voted_up
"""
