"""Report values on the hand-made seven-review store, derived by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import edge_store
from reviewlens.operators.daily import daily_totals
from reviewlens.operators import dashboard, reports, reviews, timeseries
from reviewlens.operators.features import build_review_features

PIVOT = "2024-01-08"


@pytest.fixture(scope="module")
def store(spark):
    return edge_store(spark)


def _by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_pivot_comparison(store):
    _, _, r, s = store
    got = _by(reports.pivot_comparison(r.filter("appid = 1"), s, PIVOT), "period")
    pre, post = got["pre-pivot"], got["post-pivot"]
    assert (pre.review_count, pre.recommend_pct, pre.avg_sentiment_confidence,
            pre.positive_count, pre.negative_count) == (3, 66.7, 0.75, 1, 2)
    assert (post.review_count, post.recommend_pct, post.avg_sentiment_confidence,
            post.positive_count, post.negative_count) == (3, 66.7, 0.5, 0, 0)


def test_rolling_7d(store):
    _, _, r, _ = store
    rows = sorted(reports.rolling_7d(r.filter("appid = 1")).collect(), key=lambda x: x.day)
    assert [x.review_count for x in rows] == [1, 2, 1, 2]
    assert [x.rolling_7d_avg_reviews for x in rows] == [1.0, 1.5, 1.3, 1.5]
    assert [x.rolling_7d_recommend_pct for x in rows] == [100.0, 75.0, 83.3, 75.0]


def test_helpfulness_percentiles(store):
    _, _, r, _ = store
    got = _by(reports.helpfulness_percentiles(r.filter("appid = 1")), "recommendation_id")
    assert [got[f"r{i}"].helpfulness_quartile for i in range(1, 7)] == [1, 1, 2, 2, 3, 4]
    assert [got[f"r{i}"].percentile_rank for i in range(1, 7)] == [0.8, 0.8, 0.6, 0.0, 0.0, 0.0]


def test_day_over_day(store):
    _, _, r, _ = store
    rows = sorted(reports.day_over_day(r.filter("appid = 1")).collect(), key=lambda x: x.day)
    assert [x.change_from_prev_day for x in rows] == [None, 1, -1, 1]
    assert [x.pct_change for x in rows] == [None, 100.0, -50.0, 100.0]


def test_playtime_buckets_and_bins(store):
    _, _, r, _ = store
    got = _by(reports.playtime_buckets(r.filter("appid = 1")), "playtime_bucket")
    assert {k: v.review_count for k, v in got.items()} == {
        "0-10 hrs": 2, "10-50 hrs": 1, "50-200 hrs": 1, "200+ hrs": 2}
    bins = _by(dashboard.playtime_bins(r.filter("appid = 1")), "playtime_bucket")
    assert {k: v.review_count for k, v in bins.items()} == {"0-10 hrs": 2, "10-50 hrs": 1, "50-200 hrs": 1}


def test_top_reviewers(store):
    _, u, r, _ = store
    rows = reports.top_reviewers(r, u).orderBy("rank").collect()
    assert [x.steamid for x in rows] == ["u1", "u2", "u3", "u4"]
    assert (rows[0].reviews_in_dataset, rows[0].recommend_pct, rows[0].avg_helpfulness_votes) == (3, 100.0, 3.7)


def test_sentiment_vs_verdict(store):
    _, _, r, s = store
    got = _by(reports.sentiment_vs_verdict(r.filter("appid = 1"), s), "sentiment_label", "voted_up")
    assert got[("negative", 0)].pct_within_sentiment == 50.0
    assert got[("negative", 1)].pct_within_sentiment == 50.0
    assert got[("neutral", 1)].pct_within_sentiment == 100.0


def test_weekly_trends(store):
    _, _, r, s = store
    monday = {k: v.review_count for k, v in _by(reports.weekly_trend(r.filter("appid = 1"), s), "week_start").items()}
    sunday = {k: v.review_count for k, v in
              _by(reports.weekly_trend_sunday(r.filter("appid = 1"), s), "week_start").items()}
    assert monday == {dt.date(2024, 1, 1): 3, dt.date(2024, 1, 8): 3}
    assert sunday == {dt.date(2023, 12, 31): 1, dt.date(2024, 1, 7): 5}


def test_dashboard_figures(store):
    g, _, r, s = store
    assert {x.appid: x.review_count for x in dashboard.game_catalog(g, r).collect()} == {1: 6, 2: 1, 3: 0}
    ov = _by(dashboard.game_overview(r, s), "appid")[1]
    assert ov.total_reviews == 6 and abs(ov.recommend_rate - 4 / 6) < 1e-12
    assert abs(ov.avg_sentiment + 0.1875) < 1e-12 and ov.sentiment_word == "negative"
    pv = _by(dashboard.pivot_signed_summary(r.filter("appid = 1"), s, PIVOT), "period")
    assert pv["pre-pivot"].avg_sentiment == -0.25 and pv["post-pivot"].avg_sentiment == 0.0
    assert _by(dashboard.most_dedicated_review(r), "appid")[1].recommendation_id == "r5"
    assert _by(dashboard.most_complicated_review(r, s), "appid")[1].recommendation_id == "r3"


def test_unscored_counts_only_ascii_spaces_as_blank(store):
    _, _, r, s = store
    assert [x.recommendation_id for x in reviews.unscored_reviews(r, s).collect()] == ["r6"]


def test_features(store):
    _, u, r, s = store
    f = _by(build_review_features(r, s, u), "recommendation_id")
    assert len(f) == 5
    assert f["r2"].day_of_week == 6 and f["r2"].hour_of_day == 0
    assert f["r1"].log_playtime_at_review == 0.0


def test_daily_series_fills_the_calendar(store):
    _, _, r, s = store
    rows = sorted(timeseries.daily_series(daily_totals(r.filter("appid = 1"), s)).collect(), key=lambda x: x.day)
    assert [x.review_count for x in rows] == [1, 2, 1, 0, 0, 2]
    assert [x.avg_sentiment for x in rows] == [0.75, -0.75, 0.0, None, None, None]


def test_sample_excerpt_marks_cut_text(spark):
    df = spark.createDataFrame([("a" * 1500,), ("b" * 1501,), ("\U0001F600" * 1501,)], "t string")
    out = [x[0] for x in df.select(dashboard.excerpt(F.col("t"), 1500)).collect()]
    assert out[0] == "a" * 1500 and out[1] == "b" * 1500 + "..." and out[2] == "\U0001F600" * 1500 + "..."
