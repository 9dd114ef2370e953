"""Forecasts of metered energy, and how good they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.forecast import coming_week_forecast, last_week_forecast
from meterflow.operators.readings import parse_readings
from meterflow.plans.catalog import MeterTables
from meterflow.plans.jobs import load_holidays
from meterflow.sinks import publish_version
from meterflow.sources.delimited import read_raw_readings


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's last delivered week as it would have been forecast, beside what was measured."""
    t = MeterTables(spark, tables_dir)
    return last_week_forecast(t.valid, t.holidays)


def forecast_job(spark: SparkSession, raw_paths, forecast_dir: str, holidays_path: str | None = None, sep: str = "\t") -> str:
    """Write the coming week of every meter in the raw files as a new version of the table at ``forecast_dir``.

    :func:`meterflow.sinks.read_version` reads it. Returns the folder of the new version.
    """
    parsed = parse_readings(read_raw_readings(spark, raw_paths, sep=sep))
    return publish_version(coming_week_forecast(parsed.where("valid"), load_holidays(spark, holidays_path, parsed)), forecast_dir)
