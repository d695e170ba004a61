"""Results do not depend on how many partitions the work is spread over."""

import os

from reviewlens.plans import dashboard, metrics, reports


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_same_results_for_any_partition_count(spark, data_root):
    store = os.path.join(data_root, "sf0.001")
    jobs = (reports.helpfulness_percentiles, reports.rolling_7d, metrics.sentiment_roc_curve,
            dashboard.helpful_pool)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([_rows(job(spark, store)) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
