"""Time-series jobs: every game's daily series, spikes, tests, and decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import timeseries as ops
from reviewlens.plans.daily import totals_of
from reviewlens.sources.tables import open_store
from reviewlens.session import ship_package


def _daily(spark: SparkSession, location: str) -> DataFrame:
    return ops.daily_series(totals_of(open_store(spark, location)))


def _series(spark: SparkSession, location: str) -> DataFrame:
    return ops.prepare_series(_daily(spark, location))


def daily_series(spark: SparkSession, location: str) -> DataFrame:
    return _daily(spark, location)


def spike_days(spark: SparkSession, location: str, top_n: int = 5) -> DataFrame:
    return ops.spike_days(_daily(spark, location), top_n)


def prepare_series(spark: SparkSession, location: str) -> DataFrame:
    return _series(spark, location)


def seasonal_decomposition(spark: SparkSession, location: str, period: int = 7) -> DataFrame:
    return ops.seasonal_decomposition(_series(spark, location), period)


def stationarity_test(spark: SparkSession, location: str) -> DataFrame:
    ship_package(spark)
    return ops.stationarity_test(_series(spark, location))


def weekly_pattern_forecast(spark: SparkSession, location: str, horizon: int = 7) -> DataFrame:
    series = _series(spark, location)
    return ops.weekly_pattern_forecast(series, ops.seasonal_decomposition(series), horizon)


def time_series_analysis(spark: SparkSession, location: str) -> DataFrame:
    """All series steps in one job: one row per game, metric and day, the next seven days included.

    Every past day has its value, the parts of the weekly decomposition (NULL for
    series too short for one) and the day's rank if it is one of the game's
    busiest. The days ahead have a forecast with its 95% band instead. All of
    them have the result of the series' unit-root test.
    """
    ship_package(spark)
    daily = _daily(spark, location).checkpoint()
    series = ops.prepare_series(daily).checkpoint()
    spikes = ops.spike_days(daily).select("appid", "day", F.col("rank").alias("spike_rank"))
    adf = ops.stationarity_test(series).select("appid", "metric", "adf_stat", "p_value", "is_stationary",
                                               F.col("status").alias("adf_status"))
    parts = ops.seasonal_decomposition(series).checkpoint()
    ahead = ops.weekly_pattern_forecast(series, parts)
    return (series.join(parts.select("appid", "metric", "day", "trend", "seasonal", "resid"), ["appid", "metric", "day"], "left")
            .join(spikes, ["appid", "day"], "left").unionByName(ahead, allowMissingColumns=True)
            .join(adf, ["appid", "metric"], "left"))
