"""Statistical checks of the unit-root test, the decomposition and the forecast."""

import datetime as dt
import math

import numpy as np

from reviewlens.functions.series_stats import adf_test, mackinnon_p
from reviewlens.operators import timeseries


def test_mackinnon_p_matches_known_critical_values():
    assert abs(mackinnon_p(-2.86) - 0.05) < 0.002
    assert abs(mackinnon_p(-3.43) - 0.01) < 0.001
    assert mackinnon_p(5.0) == 1.0 and mackinnon_p(-30.0) == 0.0


def test_adf_rejects_white_noise_not_random_walk():
    rng = np.random.default_rng(42)
    noise = rng.normal(size=400)
    walk = np.cumsum(rng.normal(size=400))
    assert adf_test(noise)["is_stationary"] is True
    assert adf_test(walk)["is_stationary"] is False


def test_adf_skips_short_or_constant_series():
    assert adf_test([1.0, 2.0, 3.0])["status"] == "skipped"
    assert adf_test(np.ones(60))["status"] == "skipped"


def test_decomposition_adds_up_and_seasonal_sums_to_zero(spark):
    start = dt.date(2024, 1, 1)
    rows = [(1, "volume", start + dt.timedelta(days=i), math.sin(i * 2 * math.pi / 7) + 0.01 * i)
            for i in range(30)]
    rows += [(2, "volume", start + dt.timedelta(days=i), 1.0) for i in range(13)]
    series = spark.createDataFrame(rows, "appid long, metric string, day date, value double")
    out = timeseries.seasonal_decomposition(series).collect()
    assert {r.appid for r in out} == {1}
    full = [r for r in out if r.trend is not None]
    assert all(abs(r.trend + r.seasonal + r.resid - r.observed) < 1e-12 for r in full)
    week = {r.day.weekday(): r.seasonal for r in out}
    assert abs(sum(week.values())) < 1e-12
    assert sum(1 for r in out if r.trend is None) == 6


def test_forecast_repeats_a_steady_week_and_leaves_short_series_empty(spark):
    start = dt.date(2024, 1, 1)
    rows = [(1, "sentiment", start + dt.timedelta(days=i), float(i % 7)) for i in range(28)]
    rows += [(2, "volume", start + dt.timedelta(days=i), 1.0) for i in range(20)]
    series = spark.createDataFrame(rows, "appid long, metric string, day date, value double")
    out = timeseries.weekly_pattern_forecast(series, timeseries.seasonal_decomposition(series)).orderBy("appid", "day").collect()
    assert [round(r.forecast, 9) for r in out if r.appid == 1] == [0, 1, 2, 3, 4, 5, 6]
    assert [(r.forecast, r.lower, r.upper) for r in out if r.appid == 2] == [(None, None, None)] * 7


def test_time_series_job_covers_every_series(spark, data_root):
    import os

    from reviewlens.plans import timeseries as jobs
    store = os.path.join(data_root, "sf0.001")
    out = jobs.time_series_analysis(spark, store).collect()
    daily = jobs.daily_series(spark, store).collect()
    assert sorted((r.appid, r.day, r.metric) for r in out if r.value is not None) == sorted(
        (r.appid, r.day, m) for r in daily for m in ("volume", "sentiment"))
    ahead = {(r.appid, r.metric, r.day): r.forecast for r in out if r.value is None}
    assert ahead == {(r.appid, r.metric, r.day): r.forecast for r in jobs.weekly_pattern_forecast(spark, store).collect()}
    games = {r.appid for r in daily}
    assert {r.appid for r in out if r.spike_rank == 1} == games
    assert any(r.seasonal is not None for r in out)
