"""Named access to the stored meter, customer, lookup and sales tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.calendar import date_span
from meterflow.operators.readings import parse_readings
from meterflow.sources.calendar import holiday_dates
from meterflow.sources.tables import read_table


class MeterTables:
    """Lazily read tables under one folder, plus the derived views most plans share.

    ``meter_readings`` holds raw interval lines, ``curated_readings`` the
    curated history, ``service_accounts`` the customer extract,
    ``naics_codes``, ``zip_areas`` and ``county_codes`` the lookups,
    ``reported_sales`` the utility filings, ``holiday_calendar`` the holidays
    and ``run_audit`` the audit files of earlier curate runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def raw(self) -> DataFrame:
        return self.table("meter_readings")

    @property
    def curated(self) -> DataFrame:
        return self.table("curated_readings")

    @property
    def customers(self) -> DataFrame:
        return self.table("service_accounts")

    @property
    def naics(self) -> DataFrame:
        return self.table("naics_codes")

    @property
    def zip_areas(self) -> DataFrame:
        return self.table("zip_areas")

    @property
    def counties(self) -> DataFrame:
        return self.table("county_codes")

    @property
    def sales(self) -> DataFrame:
        return self.table("reported_sales")

    @property
    def audits(self) -> DataFrame:
        return self.table("run_audit")

    @property
    def parsed(self) -> DataFrame:
        return parse_readings(self.raw)

    @property
    def valid(self) -> DataFrame:
        return self.parsed.where("valid")

    @cached_property
    def holidays(self) -> DataFrame:
        return holiday_dates(self.table("holiday_calendar"))

    def reading_dates(self) -> DataFrame:
        """Every calendar date from the first to the last valid reading."""
        return date_span(self.valid.select(F.to_date("ts").alias("date")))
