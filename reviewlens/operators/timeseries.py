"""Daily series per game: calendar, spikes, the two modelled series, decomposition and forecast.

Reviews are aggregated to one row per game and day before anything else,
so a game's series has one row per calendar day however many reviews it
has; every window below runs over those short series. Unit-root tests are
grouped ``applyInPandas`` calls, one series per group, and run in parallel
for all games.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.daily import mean
from reviewlens.operators.reviews import DAY_SQL, SIGNED_SQL

VOLUME, SENTIMENT = "volume", "sentiment"


def daily_series(totals: DataFrame) -> DataFrame:
    """Dense daily volume and mean signed sentiment from each game's first to last review day."""
    daily = (totals.filter(F.col("day").isNotNull())
             .select("appid", "day", "review_count", mean("signed").alias("avg_sentiment")))
    spans = daily.groupBy("appid").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = spans.select("appid", F.explode(F.sequence("_first", "_last")).alias("day"))
    return (calendar.join(daily, ["appid", "day"], "left")
            .select("appid", "day",
                    F.coalesce("review_count", F.lit(0).cast("bigint")).alias("review_count"),
                    "avg_sentiment"))


def spike_days(daily: DataFrame, top_n: int = 5) -> DataFrame:
    """Each game's top_n days by volume, ties to the earlier day."""
    w = Window.partitionBy("appid").orderBy(F.col("review_count").desc(), F.col("day").asc())
    return (daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
            .select("appid", "rank", "day", "review_count"))


def prepare_series(daily: DataFrame) -> DataFrame:
    """Two series per game: log1p of volume, and sentiment with gaps as 0."""
    return daily.select(
        "appid", "day",
        F.explode(F.array(
            F.struct(F.lit(VOLUME).alias("metric"),
                     F.log1p(F.col("review_count").cast("double")).alias("value")),
            F.struct(F.lit(SENTIMENT).alias("metric"),
                     F.coalesce(F.col("avg_sentiment"), F.lit(0.0)).alias("value")))).alias("s"))\
        .select("appid", "s.metric", "day", "s.value")


def seasonal_decomposition(series: DataFrame, period: int = 7, min_days: int | None = None) -> DataFrame:
    """Additive decomposition with a centred moving-average trend and phase means.

    Series shorter than two periods give no rows. For an even period the
    trend is the 2 x period centred average.
    """
    min_days = min_days if min_days is not None else 2 * period
    key = ["appid", "metric"]
    ordered = Window.partitionBy(*key).orderBy("day")
    half = period // 2
    sized = series.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key)))\
        .filter(F.col("_n") >= min_days)
    idx = sized.withColumn("_i", F.row_number().over(ordered) - 1)
    if period % 2 == 1:
        around = ordered.rowsBetween(-half, half)
        trend = F.when((F.col("_i") >= half) & (F.col("_i") < F.col("_n") - half),
                       F.avg("value").over(around))
    else:
        around = ordered.rowsBetween(-half, half)
        edge = (F.first("value").over(around) + F.last("value").over(around)) / 2
        trend = F.when((F.col("_i") >= half) & (F.col("_i") < F.col("_n") - half),
                       (F.sum("value").over(around) - edge) / period)
    with_trend = idx.withColumn("trend", trend).withColumn("_phase", F.col("_i") % period)
    phase_means = (with_trend.filter(F.col("trend").isNotNull())
                   .groupBy(*key, "_phase").agg(F.avg(F.col("value") - F.col("trend")).alias("_pm")))
    centred = phase_means.withColumn("seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(*key)))
    return (with_trend.join(centred.select(*key, "_phase", "seasonal"), [*key, "_phase"], "left")
            .select("appid", "metric", "day", F.col("value").alias("observed"), "trend", "seasonal",
                    (F.col("value") - F.col("trend") - F.col("seasonal")).alias("resid")))


def spread_series(series: DataFrame, slices: int | None = None) -> DataFrame:
    """Hash-partition series by (appid, metric) into a fixed number of slices.

    Each series costs Python time out of proportion to its size in bytes;
    adaptive execution would pack the small table into a single task. An
    explicit partition count keeps the fits spread over every core, and the
    grouped call reuses this partitioning without another shuffle.
    """
    n = slices or max(series.sparkSession.sparkContext.defaultParallelism * 2, 1)
    return series.repartition(n, "appid", "metric")


STATIONARITY_SCHEMA = ("appid bigint, metric string, n_obs bigint, used_lag int, adf_stat double, "
                       "p_value double, is_stationary boolean, status string")


def stationarity_test(series: DataFrame) -> DataFrame:
    """ADF test with AIC lag choice for every (appid, metric) series."""
    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        from reviewlens.functions.series_stats import adf_test
        pdf = pdf.sort_values("day")
        res = adf_test(pdf["value"].to_numpy())
        return pd.DataFrame([{"appid": pdf["appid"].iloc[0], "metric": pdf["metric"].iloc[0], **res}])

    return (spread_series(series.select("appid", "metric", "day", "value"))
            .groupBy("appid", "metric").applyInPandas(test, STATIONARITY_SCHEMA))


DAILY_SERIES_SQL = f"""
WITH d AS (
  SELECT r.appid, {DAY_SQL} AS day, count(*) AS review_count, avg({SIGNED_SQL}) AS avg_sentiment
  FROM reviews r LEFT JOIN review_scores s ON r.recommendation_id = s.recommendation_id GROUP BY 1, 2),
span AS (SELECT appid, min(day) AS f, max(day) AS l FROM d GROUP BY appid),
cal AS (SELECT appid, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT c.appid, c.day, coalesce(d.review_count, 0) AS review_count, d.avg_sentiment
FROM cal c LEFT JOIN d ON c.appid = d.appid AND c.day = d.day
"""

SPIKE_DAYS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY appid ORDER BY review_count DESC, day ASC) AS INTEGER) AS rank
      FROM s)
SELECT appid, rank, day, review_count FROM r WHERE rank <= 5
"""

PREPARE_SERIES_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT appid, 'volume' AS metric, day, ln(1 + review_count) AS value FROM s
UNION ALL SELECT appid, 'sentiment', day, coalesce(avg_sentiment, 0.0) FROM s
"""

SEASONAL_DECOMPOSITION_SQL = f"""
WITH p AS ({PREPARE_SERIES_SQL}),
i AS (SELECT *, row_number() OVER (PARTITION BY appid, metric ORDER BY day) - 1 AS i,
             count(*) OVER (PARTITION BY appid, metric) AS n,
             avg(value) OVER (PARTITION BY appid, metric ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS ma
      FROM p),
t AS (SELECT *, CASE WHEN i >= 3 AND i < n - 3 THEN ma END AS trend, i % 7 AS phase FROM i WHERE n >= 14),
pm AS (SELECT appid, metric, phase, avg(value - trend) AS m FROM t WHERE trend IS NOT NULL GROUP BY 1, 2, 3),
se AS (SELECT appid, metric, phase, m - avg(m) OVER (PARTITION BY appid, metric) AS seasonal FROM pm)
SELECT t.appid, t.metric, t.day, t.value AS observed, t.trend, se.seasonal,
       t.value - t.trend - se.seasonal AS resid
FROM t LEFT JOIN se ON t.appid = se.appid AND t.metric = se.metric AND t.phase = se.phase
"""


def weekly_pattern_forecast(series: DataFrame, decomposition: DataFrame, horizon: int = 7,
                            min_days: int = 21) -> DataFrame:
    """Each series' next days from its latest trend and weekly pattern, with a 95% band from past residuals.

    Series of fewer than ``min_days`` days get their rows with NULL values.
    Volume is mapped back from the log scale, and its band stops at zero.
    """
    keys = ["appid", "metric"]
    ends = series.groupBy(*keys).agg(F.max("day").alias("_last"), F.count("*").alias("_days"))
    fit = decomposition.groupBy(*keys).agg(
        F.max_by("trend", F.when(F.col("trend").isNotNull(), F.col("day"))).alias("_level"),
        F.sqrt(F.avg(F.col("resid") * F.col("resid"))).alias("_spread"))
    pattern = decomposition.groupBy(*keys, F.weekday("day").alias("_weekday")).agg(F.max("seasonal").alias("_seasonal"))
    ahead = (ends.join(fit, keys, "left").withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("day", F.date_add("_last", F.col("_step"))).withColumn("_weekday", F.weekday("day"))
             .join(pattern, [*keys, "_weekday"], "left"))
    middle = F.when(F.col("_days") >= min_days, F.col("_level") + F.col("_seasonal"))
    volume = F.col("metric") == VOLUME

    def bound(value):
        return F.when(volume & value.isNotNull(), F.greatest(F.expm1(value), F.lit(0.0))).otherwise(value)

    return ahead.select(*keys, "day", F.when(volume, F.expm1(middle)).otherwise(middle).alias("forecast"),
                        bound(middle - 1.96 * F.col("_spread")).alias("lower"),
                        bound(middle + 1.96 * F.col("_spread")).alias("upper"))
