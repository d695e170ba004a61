"""Reports that explain opinion: updates that changed it, words that go with it, games that share its authors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import pct
from reviewlens.operators.reviews import DAY_SQL, SIGNED_SQL, scored_reviews
from reviewlens.session import default_partitions

#: A letter or digit and the letters, digits and combining marks that follow it.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"

#: Games of one author that are paired with as many others in one step.
PAIRED_AT_ONCE = 256

#: Strength that a change of chance alone exceeds in one of twenty games.
CHANCE_LIMIT = 1.358


def patch_window_comparison(patches: DataFrame, reviews: DataFrame, scores: DataFrame, weeks: int = 4) -> DataFrame:
    """Opinion on a game in the weeks before each of its dated updates and from the release day on.

    Reviews are summed to one row per game and day first. Each update then
    looks up its days, so overlapping windows never multiply reviews.
    """
    days = 7 * weeks
    daily = scored_reviews(reviews, scores).groupBy("appid", "day").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("voted_up").alias("votes"), F.sum("voted_up").alias("ups"),
        F.count("sentiment_signed").alias("scored"), F.sum("sentiment_signed").alias("sentiment"))
    dated = (patches.filter(F.col("released_at").isNotNull())
             .select("patch_id", "appid", "title", F.to_date("released_at").alias("released_on")))
    window = dated.select("*", F.explode(F.sequence(
        F.date_sub("released_on", days), F.date_add("released_on", days - 1))).alias("day"))
    before = F.col("day") < F.col("released_on")

    def total(name: str, side: Column) -> Column:
        return F.sum(F.when(side, F.col(name)))

    def both(name: str, value) -> list[Column]:
        return [value(side).alias(f"{when}_{name}") for when, side in (("before", before), ("after", ~before))]

    return (window.join(daily, ["appid", "day"], "left").groupBy("patch_id", "appid", "title", "released_on").agg(
        *both("reviews", lambda side: F.coalesce(total("reviews", side), F.lit(0).cast("long"))),
        *both("recommend_pct", lambda side: pct(F.try_divide(total("ups", side), total("votes", side)), 1)),
        *both("avg_sentiment", lambda side: F.round(F.try_divide(total("sentiment", side), total("scored", side)), 3))))


def opinion_turning_points(daily: DataFrame, patches: DataFrame) -> DataFrame:
    """The day on which each game's recommend rate changed most, and the latest update up to that day.

    ``daily`` has the verdicts and recommendations per appid and day. A day
    splits a game's verdicts in two; the one whose sides differ most from the
    game's overall rate, in numbers of reviews, is the turning point. Its
    strength says how many standard deviations that is for verdicts in random
    order. Games with verdicts on a single day have no such day.
    """
    game, so_far = Window.partitionBy("appid"), Window.partitionBy("appid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    split = (daily.filter(F.col("day").isNotNull() & (F.col("verdicts") > 0)).select(
        "appid", "day", F.sum("verdicts").over(game).alias("n"), F.sum("ups").over(game).alias("r"),
        F.sum("verdicts").over(so_far).alias("b"), F.sum("ups").over(so_far).alias("q")).filter("b > 0"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "nrbq"}  # products of two counts can exceed a long
    turning = (split.withColumn("gap", F.abs(wide["q"] * wide["n"] - wide["b"] * wide["r"]))
               .groupBy("appid").agg(F.max(F.struct("gap", (-F.unix_date("day")).alias("earlier"), "day", "n", "r", "b", "q")).alias("t"))
               .select("appid", "t.*"))
    released = patches.select(F.col("appid").alias("_appid"), "patch_id", "released_at").filter(F.col("released_at").isNotNull())
    latest = (turning.join(released, (F.col("appid") == F.col("_appid")) & (F.to_date("released_at") <= F.col("day")))
              .groupBy("_appid").agg(F.max(F.struct("released_at", "patch_id"))["patch_id"].alias("patch_id")))
    n, r, b, q = (F.col(c).cast("double") for c in "nrbq")
    strength = F.when((F.col("r") > 0) & (F.col("r") < F.col("n")), F.col("gap").cast("double") / F.sqrt(n * r * (n - r))).otherwise(0.0)
    return (turning.join(latest, F.col("appid") == F.col("_appid"), "left").withColumn("strength", strength).select(
        "appid", F.col("day").alias("turning_day"), F.col("b").alias("before_reviews"), (F.col("n") - F.col("b")).alias("after_reviews"),
        pct(q / b, None).alias("before_recommend_pct"), pct((r - q) / (n - b), None).alias("after_recommend_pct"),
        "strength", (F.col("strength") > CHANCE_LIMIT).alias("is_change"), "patch_id"))


def related_games(reviews: DataFrame, n: int = 10) -> DataFrame:
    """For each game, the ``n`` games whose recommending authors overlap most with its own.

    Similarity is the share of authors who recommend both among those who
    recommend either. Authors who recommend the same games are counted together
    before their games are paired, and the pairs are summed before the shuffle.
    Long lists are paired in blocks that are spread over the tasks.
    """
    games = (reviews.filter((F.col("voted_up") == 1) & F.col("steamid").isNotNull())
             .groupBy("steamid").agg(F.array_sort(F.collect_set("appid")).alias("games"))
             .groupBy("games").agg(F.count(F.lit(1)).alias("authors")))
    fans = games.select(F.explode("games").alias("appid"), "authors").groupBy("appid").agg(F.sum("authors").alias("fans"))
    blocks = F.transform(F.sequence(F.lit(1), F.size("games"), F.lit(PAIRED_AT_ONCE)), lambda k: F.slice("games", k, PAIRED_AT_ONCE))
    pairs = (games.select("authors", blocks.alias("blocks"))
             .select("authors", "blocks", F.posexplode("blocks").alias("at", "first"))
             .select("authors", "first", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("second"))
             .repartition(default_partitions(reviews.sparkSession))
             .select("authors", "second", F.explode("first").alias("a")).select("authors", "a", F.explode("second").alias("b"))
             .filter("a < b").groupBy("a", "b").agg(F.sum("authors").alias("shared_fans")))
    similar = (pairs.join(fans.select(F.col("appid").alias("a"), F.col("fans").alias("fans_a")), "a")
               .join(fans.select(F.col("appid").alias("b"), F.col("fans").alias("fans_b")), "b")
               .select("a", "b", "shared_fans",
                       (F.col("shared_fans") / (F.col("fans_a") + F.col("fans_b") - F.col("shared_fans"))).alias("similarity")))
    either = similar.select(F.explode(F.array(
        F.struct(F.col("a").alias("appid"), F.col("b").alias("related_appid")),
        F.struct(F.col("b").alias("appid"), F.col("a").alias("related_appid")))).alias("pair"), "shared_fans", "similarity")
    order = Window.partitionBy("appid").orderBy(F.col("similarity").desc(), "related_appid")
    return (either.select("pair.*", "shared_fans", "similarity").withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= n).select("appid", "rank", "related_appid", "shared_fans", "similarity"))


def verdict_words(reviews: DataFrame, n: int = 10) -> DataFrame:
    """Per game and language, the words that most set one verdict's reviews apart from the other's.

    The score is the log odds ratio of a review holding the word, over its
    standard error, with half a review added to each count. Swapping the sides
    only turns its sign, so a word belongs to the side where it is above 0.
    """
    rows = (reviews.filter(F.col("voted_up").isin(0, 1) & F.col("review_text").isNotNull())
            .select("appid", "language", (F.lit(1) - F.col("voted_up")).alias("against"), "voted_up", "review_text"))
    sides = (rows.groupBy("appid", F.col("language").alias("_language"))
             .agg(F.sum("against").alias("all_against"), F.sum("voted_up").alias("all_for"))
             .filter((F.col("all_against") > 0) & (F.col("all_for") > 0)))
    found = F.regexp_extract_all("review_text", F.lit(WORD), F.lit(0))
    words = (rows.select("appid", "language", "against", "voted_up",
                         F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word"))
             .groupBy("appid", "language", "word").agg(F.sum("against").alias("n_against"), F.sum("voted_up").alias("n_for")))
    joined = words.join(sides.withColumnRenamed("appid", "_appid"),
                        (F.col("appid") == F.col("_appid")) & F.col("language").eqNullSafe(F.col("_language")))
    a, b = F.col("n_against") + 0.5, F.col("n_for") + 0.5
    c, d = F.col("all_against") - F.col("n_against") + 0.5, F.col("all_for") - F.col("n_for") + 0.5
    score = F.log(a * d / (b * c)) / F.sqrt(F.lit(1.0) / a + F.lit(1.0) / b + F.lit(1.0) / c + F.lit(1.0) / d)
    complaint = F.col("_score") > 0
    order = Window.partitionBy("appid", "language", "side").orderBy(F.col("score").desc(), "word")
    return (joined.withColumn("_score", score).select(
        "appid", "language", F.when(complaint, "complaint").otherwise("praise").alias("side"), "word",
        F.when(complaint, F.col("n_against")).otherwise(F.col("n_for")).alias("side_reviews"),
        F.when(complaint, F.col("n_for")).otherwise(F.col("n_against")).alias("other_reviews"),
        F.round(F.abs("_score"), 6).alias("score"))
        .filter(F.col("score") > 0).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
        .select("appid", "language", "side", "rank", "word", "side_reviews", "other_reviews", "score"))


PATCH_WINDOW_COMPARISON_SQL = f"""
WITH r AS (
  SELECT r.appid, {DAY_SQL} AS day, r.voted_up, {SIGNED_SQL} AS signed
  FROM reviews r LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id),
p AS (SELECT *, CAST(released_at AS DATE) AS released_on FROM patch_notes WHERE released_at IS NOT NULL)
SELECT p.patch_id, p.appid, p.title, p.released_on,
       count(r.appid) FILTER (WHERE day < released_on) AS before_reviews,
       count(r.appid) FILTER (WHERE day >= released_on) AS after_reviews,
       round(100.0 * avg(voted_up) FILTER (WHERE day < released_on), 1) AS before_recommend_pct,
       round(100.0 * avg(voted_up) FILTER (WHERE day >= released_on), 1) AS after_recommend_pct,
       round(avg(signed) FILTER (WHERE day < released_on), 3) AS before_avg_sentiment,
       round(avg(signed) FILTER (WHERE day >= released_on), 3) AS after_avg_sentiment
FROM p LEFT JOIN r ON r.appid = p.appid AND r.day >= p.released_on - 28 AND r.day < p.released_on + 28
GROUP BY ALL
"""

OPINION_TURNING_POINTS_SQL = f"""
WITH d AS (SELECT r.appid, {DAY_SQL} AS day, count(*) AS v, sum(r.voted_up) AS u FROM reviews r
           WHERE r.voted_up IN (0, 1) AND r.timestamp_created IS NOT NULL GROUP BY ALL),
s AS (SELECT appid, day, sum(v) OVER g AS n, sum(u) OVER g AS r, sum(v) OVER p AS b, sum(u) OVER p AS q
      FROM d WINDOW g AS (PARTITION BY appid),
                    p AS (PARTITION BY appid ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
t AS (SELECT *, abs(q * n - b * r) AS gap FROM s WHERE b > 0
      QUALIFY row_number() OVER (PARTITION BY appid ORDER BY gap DESC, day) = 1),
c AS (SELECT *, CASE WHEN r IN (0, n) THEN 0 ELSE gap / sqrt(n::DOUBLE * r * (n - r)) END AS strength FROM t)
SELECT appid, day AS turning_day, b::BIGINT AS before_reviews, (n - b)::BIGINT AS after_reviews,
       100.0::DOUBLE * q / b AS before_recommend_pct, 100.0::DOUBLE * (r - q) / (n - b) AS after_recommend_pct,
       strength, strength > 1.358 AS is_change,
       (SELECT p.patch_id FROM patch_notes p WHERE p.appid = c.appid AND CAST(p.released_at AS DATE) <= c.day
        ORDER BY p.released_at DESC, p.patch_id DESC LIMIT 1) AS patch_id
FROM c
"""

RELATED_GAMES_SQL = """
WITH f AS (SELECT DISTINCT appid, steamid FROM reviews WHERE voted_up = 1 AND steamid IS NOT NULL),
n AS (SELECT appid, count(*) AS fans FROM f GROUP BY appid),
p AS (SELECT a.appid, b.appid AS related_appid, count(*) AS shared_fans
      FROM f a JOIN f b ON a.steamid = b.steamid AND a.appid <> b.appid GROUP BY ALL),
s AS (SELECT p.*, shared_fans / (x.fans + y.fans - shared_fans) AS similarity
      FROM p JOIN n x ON x.appid = p.appid JOIN n y ON y.appid = p.related_appid)
SELECT appid, row_number() OVER (PARTITION BY appid ORDER BY similarity DESC, related_appid) AS rank,
       related_appid, shared_fans, similarity
FROM s QUALIFY rank <= 10
"""

VERDICT_WORDS_SQL = r"""
WITH r AS (SELECT * FROM reviews WHERE voted_up IN (0, 1) AND review_text IS NOT NULL),
w AS (SELECT DISTINCT recommendation_id, appid, language, voted_up,
             lower(unnest(regexp_extract_all(review_text, '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*'))) AS word FROM r),
g AS (SELECT appid, language, v.side, count(*) FILTER (WHERE voted_up = v.verdict) AS own,
             count(*) FILTER (WHERE voted_up <> v.verdict) AS other
      FROM r, (VALUES ('complaint', 0), ('praise', 1)) v(side, verdict) GROUP BY ALL HAVING own > 0 AND other > 0),
c AS (SELECT w.appid, w.language, g.side, word, own, other,
             count(*) FILTER (WHERE (voted_up = 0) = (side = 'complaint')) AS side_reviews,
             count(*) FILTER (WHERE (voted_up = 0) <> (side = 'complaint')) AS other_reviews
      FROM w JOIN g ON g.appid = w.appid AND g.language IS NOT DISTINCT FROM w.language GROUP BY ALL),
o AS (SELECT *, side_reviews + 0.5::DOUBLE AS a, other_reviews + 0.5::DOUBLE AS b,
             own - side_reviews + 0.5::DOUBLE AS c, other - other_reviews + 0.5::DOUBLE AS d FROM c),
s AS (SELECT *, round(ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d), 6) AS score FROM o)
SELECT appid, language, side, row_number() OVER (PARTITION BY appid, language, side ORDER BY score DESC, word) AS rank,
       word, side_reviews, other_reviews, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
