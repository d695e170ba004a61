"""Plan properties: scans are pruned, reports stay in the JVM, top-k per game limits early."""

import os

import pytest

from reviewlens.plans import dashboard, features, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def store(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [reports.pivot_comparison, reports.rolling_7d, reports.day_over_day,
                                 reports.playtime_buckets, reports.top_reviewers, reports.weekly_trend,
                                 dashboard.game_overview, dashboard.helpful_pool, dashboard.daily_activity])
def test_reports_run_without_python(spark, store, job):
    plan = _plan(job(spark, store))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_the_needed_columns(spark, store):
    plan = _plan(reports.playtime_buckets(spark, store))
    assert "review_text" not in plan and "playtime_at_review" in plan


def test_top_k_per_game_limits_before_the_shuffle(spark, store):
    df = dashboard.longest_review(spark, store)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_game_filter_reaches_the_scan(spark, store):
    from reviewlens.sources.tables import scan_table
    df = scan_table(spark, store, "reviews", appid=5)
    plan = _plan(df.select("recommendation_id"))
    assert "PushedFilters: [IsNotNull(appid), EqualTo(appid,5)]" in plan


def test_busiest_day_report_scans_the_reviews_once(spark, store):
    plan = dashboard.spike_pivot_comparison(spark, store)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2  # the reviews and their scores


def test_summary_reads_no_reviewers(spark, store):
    assert "steamid" not in _plan(features.feature_summary(spark, store))
