"""The stored history of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import history as ops
from reviewlens.operators.ingest import accepted_occurrences
from reviewlens.sources.store import replace_table
from reviewlens.sources.tables import open_store, table_path

HISTORY = "review_history"


def refresh_review_history(spark: SparkSession, location: str, pages: DataFrame, max_reviews: int | None = 2000,
                           language: str = "english") -> DataFrame:
    """Write every version of the reviews in the store and in ``pages`` to ``review_history`` and return that table.

    ``pages`` are all landed pages, in any order and with repeats; the same
    pages give the same table. The stored reviews are only read.
    """
    store = open_store(spark, location)
    versions = ops.review_versions(store.reviews, accepted_occurrences(pages, max_reviews, language))
    replace_table(versions, location, HISTORY)
    return spark.read.schema(versions.schema).parquet(table_path(location, HISTORY))
