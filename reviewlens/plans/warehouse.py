"""Warehouse jobs: typed copies of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.tables import open_store
from reviewlens.session import scratch_path
from reviewlens.sources.warehouse import SYNC_ORDER, conform_types, sync_tables


def conform_review_types(spark: SparkSession, location: str) -> DataFrame:
    return conform_types(open_store(spark, location).reviews, "reviews")


def sync_warehouse_tables(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Sync the four stored tables to ``target`` (a new folder under the shared folder by default)."""
    s = open_store(spark, location)
    target = target or scratch_path(spark, "warehouse")
    return sync_tables(spark, {t: s.table(t) for t in SYNC_ORDER}, target)
