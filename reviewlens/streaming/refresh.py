"""Streaming ingest and scoring of review pages landing in a folder.

Pages are read with ``readStream`` and a declared schema; every micro-batch
goes through one idempotent ``foreachBatch`` function, and the checkpoint
records which files were consumed, so a stopped stream resumes where it
left off.

Pages of one pull can land in any order, late, or twice, and a page that
lands late can end its pull early and so withdraw reviews taken from later
pages. Streamed rows are therefore kept by groups of consecutive pulls. A
micro-batch

1. lands its pages under ``landed_pages``, by group and epoch;
2. recomputes the groups it touched from all of their landed pages;
3. replaces those groups in ``streamed_reviews`` (each with its sentiment)
   and ``streamed_authors``, and appends games seen for the first time.

Every write replaces whole partitions with rows that depend only on the
landed pages and the stored tables, so a crash between any two writes is
mended by the replay of the epoch. Groups without new pages are neither read
nor written: the cost of a batch follows its own pulls, not what was streamed
before. ``Store`` picks the first arrival of each review over all groups when
it reads a table, so reports and batch ingests see the streamed rows.

``settle`` moves the reviews of finished pulls into the stored tables.
"""

from __future__ import annotations

import uuid
import zlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.columns import utc_day
from reviewlens.operators import ingest as ops
from reviewlens.operators import sentiment
from reviewlens.operators.reviews import has_text
from reviewlens.plans.refresh import append_new_games, score_unscored
from reviewlens.plans.sentiment import store_scorer
from reviewlens.schemas import LANDED_PAGES, REVIEW_PAGE, REVIEWS, SETTLED_ARRIVALS, STREAMED_AUTHORS, STREAMED_REVIEWS
from reviewlens.session import configure, scratch_path
from reviewlens.sources.store import append_rows, rename, replace_table
from reviewlens.sources.tables import Store, table_path

#: Pulls with consecutive ids that share a partition: at most about 200,000 capped reviews.
PULLS_PER_GROUP = 100
GROUP = "pull_group"
SCORE = ("sentiment_label", "sentiment_score", "scored_at")


def with_group(rows: DataFrame) -> DataFrame:
    return rows.withColumn(GROUP, F.expr(f"run_id div {PULLS_PER_GROUP}"))


class StreamingRefresh:
    """Ingest and score pages from a landing folder into the store at ``location``."""

    def __init__(self, spark: SparkSession, location: str, now: str, load_classifier=None,
                 max_reviews: int | None = 2000, language: str = "english", batch_size: int = 32,
                 piece_chars: int | None = None):
        self.spark = configure(spark)
        self.location = location
        self.store = Store(spark, location)
        self.now = now
        self.user_model = {"load_classifier": load_classifier, "batch_size": batch_size, "piece_chars": piece_chars}
        self.max_reviews = max_reviews
        self.language = language
        self.source = "0"

    @cached_property
    def scorer(self) -> sentiment.Scorer:
        return store_scorer(self.spark, self.location, **self.user_model)

    def streamed_reviews(self) -> DataFrame:
        """The streamed reviews that are not among the stored ones."""
        rows = self.store.streamed_occurrences()
        if rows is None:
            return self.spark.createDataFrame([], REVIEWS)
        return ops.first_arrivals(rows).select(*ops.REVIEW_COLUMNS)

    def daily_counts(self) -> DataFrame:
        """Reviews per game and day that the stream has brought, settled ones included."""
        new, settled = self.streamed_reviews(), self.store.settled_arrivals()
        if settled is not None:
            new = new.unionByName(self.store.stored("reviews").join(settled, "recommendation_id", "left_semi").select(*ops.REVIEW_COLUMNS))
        return daily_counts(new)

    def _replace_groups(self, rows: DataFrame, groups: DataFrame, table: str, schema) -> None:
        """Replace the partitions of ``groups`` by ``rows``; a group without rows keeps a marker row."""
        marked = rows.unionByName(groups, allowMissingColumns=True).select(*schema.fieldNames())
        (marked.hint("rebalance", GROUP).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(GROUP)
         .parquet(table_path(self.location, table)))

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Fold one micro-batch of landed pages into the store; replaying an epoch changes nothing."""
        spark = self.spark
        self._finish_move()
        batch = with_group(batch)
        # One number per hundred pulls of the batch; they prune the partitions read below.
        touched = [row[GROUP] for row in batch.select(GROUP).distinct().collect()]
        if not touched:
            return
        groups = spark.createDataFrame([(g,) for g in touched], f"{GROUP} bigint")
        landing = table_path(self.location, "landed_pages")
        (batch.withColumn("landed_at", F.lit(self.now))
         .withColumn("epoch", F.lit(f"{self.source}-{epoch_id}"))
         .hint("rebalance", GROUP).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(GROUP, "epoch").parquet(landing))
        pages = spark.read.schema(LANDED_PAGES).parquet(landing).filter(F.col(GROUP).isin(touched))

        accepted = ops.accepted_occurrences(pages.select(*REVIEW_PAGE.fieldNames()),
                                            self.max_reviews, self.language)
        normalized = with_group(ops.normalized_page_reviews(accepted)).persist()
        self._take_back(normalized)
        reviews = self._with_scores(self._not_stored(normalized), touched)
        self._replace_groups(reviews, groups, "streamed_reviews", STREAMED_REVIEWS)

        landed = pages.groupBy("run_id").agg(F.min("landed_at").alias("first_seen_at"))
        authors = (normalized.join(landed, "run_id").groupBy(GROUP, "steamid")
                   .agg(F.max(F.struct(*ops.ARRIVAL, "num_games_owned", "num_reviews")).alias("_last"),
                        F.min("first_seen_at").alias("first_seen_at"))
                   .select(GROUP, "steamid", "_last.*", "first_seen_at"))
        self._replace_groups(authors, groups, "streamed_authors", STREAMED_AUTHORS)
        normalized.unpersist()
        append_new_games(spark, self.location, batch, self.now)

    def pull_status(self) -> DataFrame:
        """(run_id, appid, finished, settled, waiting): each landed pull and its new reviews, stored or still streamed."""
        pages = self.spark.read.schema(LANDED_PAGES).parquet(table_path(self.location, "landed_pages"))
        pulls = ops.pull_progress(pages, self.max_reviews, self.language)
        waiting = ops.first_arrivals(self.store.streamed_occurrences())
        status = pulls.join(waiting.groupBy("run_id").agg(F.count(F.lit(1)).alias("waiting")), "run_id", "left")
        settled = self.store.settled_arrivals()
        if settled is None:
            settled = self.spark.createDataFrame([], SETTLED_ARRIVALS)
        stored = ops.first_arrivals(settled).join(waiting.select("recommendation_id"), "recommendation_id", "left_anti")
        status = status.join(stored.groupBy("run_id").agg(F.count(F.lit(1)).alias("settled")), "run_id", "left")
        return status.select("run_id", "appid", "finished", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("settled", "waiting")))

    def settle(self) -> DataFrame:
        """Move the reviews of finished pulls, with their scores, into the stored tables; returns ``pull_status``.

        Do not run it beside a running stream. The rows to move are first
        written as ``settling``; from then on they count instead of all
        copies, and every later step can be repeated. So a move that is cut off
        changes no report, and the next one, or the next batch, ends it.
        """
        self._finish_move()
        streamed = self.store.streamed_occurrences()
        if streamed is not None:
            pages = self.spark.read.schema(LANDED_PAGES).parquet(table_path(self.location, "landed_pages"))
            finished = ops.pull_progress(pages, self.max_reviews, self.language).where("finished")
            moving = ops.first_arrivals(streamed).join(finished, "run_id", "left_semi").select(*STREAMED_REVIEWS.fieldNames())
            staging = table_path(self.location, f"settling-{uuid.uuid4().hex}")
            moving.write.parquet(staging)
            rename(self.spark, staging, table_path(self.location, "settling"))
            self._finish_move()
        return self.pull_status()

    def _finish_move(self) -> None:
        """Carry out the steps of a move that are still missing."""
        moving = self.store.settling()
        if moving is None:
            return
        spark, location, key = self.spark, self.location, "recommendation_id"
        for table, rows in (("reviews", moving), ("review_scores", moving.where("scored_at is not null"))):
            stored = self.store.stored(table)
            append_rows(rows.select(*stored.columns).join(stored.select(key), key, "left_anti").select(*stored.columns),
                        location, table, scratch_path(spark, "settling"))
        arrivals = moving.select(key, *ops.ARRIVAL, F.col("scored_at").isNotNull().alias("scored"))
        known = self.store.settled_arrivals()
        if known is not None:
            arrivals = arrivals.join(known, [key, *ops.ARRIVAL], "left_anti")
        append_rows(arrivals, location, "settled_arrivals", scratch_path(spark, "settling"))
        streamed = self.store.streamed_occurrences()
        groups = streamed.join(moving, key, "left_semi").select(GROUP).distinct()
        touched = [row[GROUP] for row in groups.collect()]  # one number per hundred pulls
        if touched:
            left = streamed.where(F.col(GROUP).isin(touched)).join(moving, key, "left_anti")
            self._replace_groups(left, spark.createDataFrame([(g,) for g in touched], f"{GROUP} bigint"), "streamed_reviews", STREAMED_REVIEWS)
        source = table_path(location, "settling")
        rename(spark, source, f"{source}.done-{uuid.uuid4().hex}")

    def _take_back(self, normalized: DataFrame) -> None:
        """Remove settled reviews from the stored tables of which ``normalized`` has an earlier arrival.

        That happens when a pull with a lower number lands late. The review then
        belongs to that pull and is streamed like any other.
        """
        settled, key = self.store.settled_arrivals(), "recommendation_id"
        if settled is None:
            return
        arrival = F.struct(*ops.ARRIVAL)
        earlier = normalized.groupBy(key).agg(F.min(arrival).alias("_new"))
        taken = (settled.groupBy(key).agg(F.min(arrival).alias("_old"), F.bool_or("scored").alias("scored"))
                 .join(earlier, key).where("_new < _old").join(self.store.stored("reviews"), key, "left_semi")
                 .select(key, "scored").checkpoint())
        if taken.isEmpty():
            return
        # Scores first: as long as the review is there, a repeated batch finds it again.
        for table, rows in (("review_scores", taken.where("scored")), ("reviews", taken)):
            replace_table(self.store.stored(table).join(rows, key, "left_anti"), self.location, table)

    def _not_stored(self, normalized: DataFrame) -> DataFrame:
        """First arrival of each id per group, without the ids of the stored reviews.

        The semi-join reduces the stored ids to those of this batch, so that a
        small batch is broadcast and the stored table is only scanned.
        """
        first = ops.first_arrivals(normalized.select(GROUP, *ops.ARRIVAL, *ops.REVIEW_COLUMNS), GROUP)
        known = self.store.stored("reviews").select("recommendation_id").join(
            normalized.select("recommendation_id"), "recommendation_id", "left_semi")
        return first.join(known, "recommendation_id", "left_anti")

    def _with_scores(self, reviews: DataFrame, touched: list[int]) -> DataFrame:
        """Attach sentiment: kept for occurrences scored before, computed for new ones.

        Ids that have a stored score row, and blank texts, get none.
        """
        key = [GROUP, "recommendation_id", *ops.ARRIVAL]
        before = self.store.streamed_occurrences()
        if before is None:
            before = self.spark.createDataFrame([], STREAMED_REVIEWS)
        kept = (before.filter(F.col(GROUP).isin(touched) & F.col("scored_at").isNotNull())
                .select(*key, *SCORE))
        # An id can occur in several groups with different texts, so the scorer gets the occurrence as id.
        occurrence = F.concat_ws(":", *key)
        todo = (reviews.filter(has_text()).join(kept, key, "left_anti")
                .join(self.store.stored("review_scores").select("recommendation_id"),
                      "recommendation_id", "left_anti")
                .select(occurrence.alias("recommendation_id"), "review_text"))
        scored = sentiment.stamp_scores(self.scorer.scores(todo), self.now)
        known = kept.select(occurrence.alias("_occurrence"), *SCORE).unionByName(
            scored.withColumnRenamed("recommendation_id", "_occurrence"))
        return reviews.withColumn("_occurrence", occurrence).join(known, "_occurrence", "left").drop("_occurrence")

    def start(self, landing: str, checkpoint: str, available_now: bool = True,
              max_files_per_trigger: int | None = 1000, glob: str | None = None) -> StreamingQuery:
        """Score what the store has not scored yet, then stream the pages of ``landing``."""
        score_unscored(self.spark, self.location, self.now, self.scorer)
        # Epochs count from zero for every checkpoint, so its name tells two streams apart.
        self.source = f"{zlib.crc32(checkpoint.encode()):08x}"
        reader = self.spark.readStream.schema(REVIEW_PAGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        writer = (reader.parquet(landing).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def daily_counts(new_reviews: DataFrame) -> DataFrame:
    """Streamed reviews per game and UTC creation day, with those recommending."""
    return (new_reviews.select("appid", utc_day("timestamp_created").alias("day"), "voted_up")
            .groupBy("appid", "day")
            .agg(F.count(F.lit(1)).alias("new_reviews"),
                 F.count_if(F.col("voted_up") == 1).alias("new_recommended")))
