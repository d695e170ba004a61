"""Reading the stored tables.

A store is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Reads are lazy: Catalyst prunes columns and pushes
filters (for example one game's ``appid``) down to the Parquet scan.

Reviews that arrive as a stream are kept apart from the stored tables, in
``streamed_reviews`` and ``streamed_authors``, because a page that lands late
can still withdraw them. ``Store.table`` combines both, so every reader sees
the streamed rows; ``Store.stored`` gives the stored rows alone. Reviews of
finished pulls are moved to the stored tables in time. While a move is under
way its rows lie in ``settling`` and count instead of all copies elsewhere.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import ingest
from reviewlens.schemas import SETTLED_ARRIVALS, STORED_SCHEMAS, STREAMED_AUTHORS, STREAMED_REVIEWS
from reviewlens.session import configure

STORED_TABLES = ("games", "reviewers", "reviews", "review_scores")
RAW_TABLES = ("review_pages", "game_details")


def table_path(location: str, table: str) -> str:
    return os.path.join(location, f"{table}.parquet")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path as a JVM object, and the JVM."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = file_system(spark, path)
    return bool(fs.exists(p))


def scan_table(spark: SparkSession, location: str, table: str,
               appid: int | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read one stored table, whole or for one game, from a file store or a database.

    File formats read ``<location>/<table>.<fmt>``; text formats (JSON, CSV)
    get the table's declared schema. ``fmt='jdbc'`` reads ``table`` from the
    database at URL ``location`` through a JDBC driver the user puts on the
    classpath, with ``options`` such as user and password. A game filter is
    pushed down to the scan (or into the database query).
    """
    options = dict(options or {})
    schema = STORED_SCHEMAS.get(table)
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(url=location, dbtable=table, **options).load()
    else:
        reader = spark.read.format(fmt).options(**options)
        if schema is not None and fmt in ("json", "csv"):
            reader = reader.schema(schema)
            if fmt == "csv":
                reader = reader.option("header", options.get("header", "true"))
        df = reader.load(os.path.join(location, f"{table}.{fmt}"))
    if appid is not None and "appid" in df.columns:
        df = df.filter(F.col("appid") == F.lit(appid))
    return df


@dataclass
class Store:
    """Lazy handles on the tables of one store.

    ``fmt`` and ``options`` say where the stored tables are, as in
    ``scan_table``; streamed rows are looked for in Parquet stores only.
    """

    spark: SparkSession
    location: str
    fmt: str = "parquet"
    options: dict | None = None

    def stored(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.location, name, fmt=self.fmt, options=self.options)

    def _streamed(self, name: str, schema, key: str) -> DataFrame | None:
        path = table_path(self.location, name)
        if self.fmt != "parquet" or not path_exists(self.spark, path):
            return None
        # A row without a key only marks a group of pulls that holds nothing.
        return self.spark.read.schema(schema).parquet(path).filter(F.col(key).isNotNull())

    def streamed_occurrences(self) -> DataFrame | None:
        """Streamed reviews per group of pulls, with their sentiment; None without a stream."""
        return self._streamed("streamed_reviews", STREAMED_REVIEWS, "recommendation_id")

    def streamed_authors(self) -> DataFrame | None:
        """Latest author counts per group of pulls; None without a stream."""
        return self._streamed("streamed_authors", STREAMED_AUTHORS, "steamid")

    def settling(self) -> DataFrame | None:
        """Streamed reviews on their way to the stored tables; None when no move is under way."""
        return self._streamed("settling", STREAMED_REVIEWS, "recommendation_id")

    def settled_arrivals(self) -> DataFrame | None:
        """The arrival that each settled review was taken from; None before the first move."""
        return self._streamed("settled_arrivals", SETTLED_ARRIVALS, "recommendation_id")

    def table(self, name: str) -> DataFrame:
        """The current rows of a table: the stored ones and those streamed since."""
        stored = self.stored(name)
        if name in ("reviews", "review_scores"):
            def of_table(rows: DataFrame) -> DataFrame:
                return (rows.filter(F.col("scored_at").isNotNull()) if name == "review_scores" else rows).select(*stored.columns)

            streamed, settling = self.streamed_occurrences(), self.settling()
            if streamed is not None:
                stored = stored.unionByName(of_table(ingest.first_arrivals(streamed)))
            if settling is not None:
                moving = of_table(settling)
                stored = stored.join(moving.select("recommendation_id"), "recommendation_id", "left_anti").unionByName(moving)
            return stored
        if name == "reviewers":
            authors = self.streamed_authors()
            if authors is not None:
                first_seen = authors.groupBy("steamid").agg(F.min("first_seen_at").alias("first_seen_at"))
                latest = ingest.latest_author_counts(authors).join(first_seen, "steamid")
                return ingest.upsert_reviewers(stored, latest)
        return stored

    @property
    def games(self) -> DataFrame:
        return self.table("games")

    @property
    def reviewers(self) -> DataFrame:
        return self.table("reviewers")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def review_scores(self) -> DataFrame:
        return self.table("review_scores")

    @property
    def review_pages(self) -> DataFrame:
        return self.table("review_pages")

    @property
    def game_details(self) -> DataFrame:
        return self.table("game_details")


def open_store(spark: SparkSession, location: str, fmt: str = "parquet",
               options: dict | None = None) -> Store:
    """A store's tables in a session set up for the jobs (UTC, adaptive execution)."""
    configure(spark)
    return Store(spark, location, fmt, options)
