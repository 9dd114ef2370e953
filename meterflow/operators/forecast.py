"""Each meter's energy in the coming week, forecast from its own load profile.

A forecast is the series' mean energy at the same time of day on the same kind
of day (workdays, or weekends and holidays), where recent days weigh more. As a
young series has few such days, the mean leans on the series' mean of that hour
over all days; without that hour, on its mean overall.

Past and future times of a series go through one aggregation by kind of day and
time of day. What remains of a series is then bounded by the times of a day,
however long its history is.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meterflow.operators.calendar import WORKDAY, with_day_type
from meterflow.operators.impute import series_points

SERIES_KEYS = ("source_file", "account_id")
# Days after which an observation counts half.
HALF_LIFE = 28
# How many observations the mean of the hour counts for.
HOUR_WEIGHT = 1.0
# Beyond so many half-lives all observations weigh the same, so that no weight becomes zero.
MOST_HALVINGS = 300
HORIZON, STEP = timedelta(days=7), timedelta(minutes=15)


def forecast_after_cut(points: DataFrame, holidays: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """A forecast for each time later than its series' ``cut``, from the values up to the cut alone.

    ``points`` has ``keys..., ts, value, cut``, each time of a series once.
    Returns ``keys..., ts, value, forecast_kwh``; the forecast is null where a
    series has no value up to its cut.
    """
    known = F.col("ts") <= F.col("cut")
    age = F.least(F.date_diff("cut", "ts") / HALF_LIFE, F.lit(MOST_HALVINGS))
    dated = with_day_type(points.withColumn("date", F.to_date("ts")), holidays).select(
        *keys,
        (F.col("day_type") == WORKDAY).alias("workday"),
        F.date_format("ts", "HH:mm:ss.SSSSSS").alias("time_of_day"),
        "value",
        F.when(known & F.col("value").isNotNull(), F.pow(F.lit(2.0), -age)).alias("weight"),
        F.when(~known, F.struct("ts", "value")).alias("target"),
    )
    # A week has at most seven targets of one time of day.
    by_time = dated.groupBy(*keys, "workday", "time_of_day").agg(
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.col("value")).alias("total"),
        F.collect_list("target").alias("targets"),
    )
    # The series' window comes first, so that the hour's can keep its partitioning.
    series, hour = W.partitionBy(*keys), W.partitionBy(*keys, F.substring("time_of_day", 1, 2))
    mean = lambda window: F.sum("total").over(window) / F.sum("weight").over(window)
    usual = by_time.withColumn("series_mean", mean(series)).withColumn("hour_mean", F.coalesce(mean(hour), "series_mean"))
    own_weight, own_total = F.coalesce("weight", F.lit(0.0)), F.coalesce("total", F.lit(0.0))
    forecast = (own_total + HOUR_WEIGHT * F.col("hour_mean")) / (own_weight + HOUR_WEIGHT)
    found = usual.select(*keys, forecast.alias("forecast_kwh"), F.explode("targets").alias("target"))
    return found.select(*keys, "target.ts", "target.value", "forecast_kwh")


def _observed(valid: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """Mean energy of each reading time that has any, and the first and last such time of each series."""
    lines = valid.where("kwh IS NOT NULL")
    spans = lines.groupBy(*keys).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    return series_points(lines, keys), spans


def last_week_forecast(valid: DataFrame, holidays: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Forecasts of each series' last delivered week beside what was measured: ``keys..., ts, actual_kwh, forecast_kwh``.

    The week is forecast without any of its readings. Series of less than two
    weeks are left out.
    """
    points, spans = _observed(valid, keys)
    long = spans.where(F.col("last") >= F.col("first") + F.lit(2 * HORIZON))
    cut = points.join(long.select(*keys, (F.col("last") - F.lit(HORIZON)).alias("cut")), list(keys))
    return forecast_after_cut(cut, holidays, keys).withColumnRenamed("value", "actual_kwh")


def coming_week_forecast(valid: DataFrame, holidays: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """A forecast for every quarter hour of the week after each series' last reading: ``keys..., ts, forecast_kwh``.

    Times follow the meter's own clock, counted from its last reading with energy.
    """
    points, spans = _observed(valid, keys)
    cut = F.col("last").alias("cut")
    past = points.join(spans.select(*keys, cut), list(keys))
    steps = F.sequence(F.col("last") + F.lit(STEP), F.col("last") + F.lit(HORIZON), F.lit(STEP))
    future = spans.select(*keys, F.explode(steps).alias("ts"), F.lit(None).cast("double").alias("value"), cut)
    return forecast_after_cut(past.unionByName(future), holidays, keys).drop("value")
