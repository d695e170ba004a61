"""Jobs that check a store: its rows, and its reports against those of its warehouse copy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import audit as ops
from reviewlens.operators.reports import DEFAULT_PIVOT_DATE, report_builders
from reviewlens.session import scratch_path
from reviewlens.sources.tables import STORED_TABLES, open_store, path_exists, table_path
from reviewlens.sources.warehouse import conform_types, stored_types, sync_tables


def stored_table_audit(spark: SparkSession, location: str, findings: str | None = None) -> DataFrame:
    """Broken rows per rule.

    The rule and id of every broken row are written to ``findings`` (a new
    table under the shared folder by default); the stored tables stay as they are.
    """
    s = open_store(spark, location)
    path = findings or scratch_path(spark, "findings")
    ops.stored_row_findings(s.games, s.reviewers, s.reviews, s.review_scores).write.parquet(path)
    return ops.count_findings(spark.read.parquet(path),
                              {"reviews": s.reviews.count(), "review_scores": s.review_scores.count()})


def warehouse_parity(spark: SparkSession, location: str, warehouse: str | None = None,
                     pivot_date: str = DEFAULT_PIVOT_DATE) -> DataFrame:
    """Per report, whether the stored tables and their warehouse copy give the same rows.

    Without a ``warehouse`` location a copy is made first. A table that the copy
    lacks counts as empty, since the sync leaves out empty tables.
    """
    s = open_store(spark, location)
    stored = {t: s.table(t) for t in STORED_TABLES}
    if warehouse is None:
        warehouse = scratch_path(spark, "warehouse")
        sync_tables(spark, stored, warehouse)

    def copied(name: str) -> DataFrame:
        path = table_path(warehouse, name)
        found = spark.read.parquet(path) if path_exists(spark, path) else conform_types(stored[name], name).limit(0)
        return stored_types(found, name)

    tables = ("reviews", "reviewers", "review_scores")
    ours = report_builders(*[stored[t] for t in tables], pivot_date=pivot_date)
    theirs = report_builders(*[copied(t) for t in tables], pivot_date=pivot_date)
    return reduce(DataFrame.unionByName, [ops.compare_report(name, ours[name](), theirs[name]()) for name in ours])
