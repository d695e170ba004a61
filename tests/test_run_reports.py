"""The report runner: per-report status, skipping and failure isolation."""

from fixtures import edge_store
from reviewlens.operators.reports import REPORTS, run_reports


def test_statuses_and_rows(spark):
    _, reviewers, reviews, scores = edge_store(spark)
    status, results, errors = run_reports(reviews, reviewers, scores, appid=1, pivot_date="2024-01-08")
    got = {r.report: (r.status, r.rows) for r in status.collect()}
    assert list(got) == list(REPORTS)
    assert got["pivot_comparison"] == ("ok", 2) and got["rolling_7d"] == ("ok", 4)
    assert got["top_reviewers"] == ("ok", 4) and results["day_over_day"].count() == 4
    assert set(results) == set(REPORTS) and not errors


def test_missing_pivot_is_skipped_and_unknown_game_gives_empty_reports(spark):
    _, reviewers, reviews, scores = edge_store(spark)
    status = run_reports(reviews, reviewers, scores, appid=999).status
    got = {r.report: (r.status, r.rows) for r in status.collect()}
    assert got["pivot_comparison"] == ("skipped", None)
    assert got["helpfulness_percentiles"] == ("ok", 0) and got["top_reviewers"][0] == "ok"


def test_a_failing_report_does_not_stop_the_rest(spark):
    _, reviewers, reviews, scores = edge_store(spark)
    broken = reviewers.drop("num_games_owned")
    status, results, errors = run_reports(reviews, broken, scores, appid=1, pivot_date="2024-01-08")
    got = {r.report: (r.status, r.rows) for r in status.collect()}
    assert got["top_reviewers"] == ("failed", None)
    assert "num_games_owned" in errors["top_reviewers"] and "top_reviewers" not in results
    assert all(v[0] == "ok" for k, v in got.items() if k != "top_reviewers")
