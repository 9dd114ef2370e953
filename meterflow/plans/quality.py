"""Data-quality queries over meter lines, curated files, lookups and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import audit, quality
from meterflow.plans.catalog import MeterTables


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading times delivered more than once within a series."""
    return quality.duplicate_readings(MeterTables(spark, tables_dir).valid)


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of reading times restated with different energy."""
    return quality.conflicting_readings(MeterTables(spark, tables_dir).valid)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrive out of time order within their file."""
    return quality.late_readings(MeterTables(spark, tables_dir).valid)


def off_grid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with readings off the quarter hour."""
    return quality.off_grid_readings(MeterTables(spark, tables_dir).valid)


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with readings but no customer record."""
    t = MeterTables(spark, tables_dir)
    return quality.orphan_readings(t.valid, t.customers)


def overlapping_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File pairs of one account with overlapping reading ranges."""
    return quality.overlapping_files(MeterTables(spark, tables_dir).valid)


def duplicate_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated in the customer and lookup tables."""
    t = MeterTables(spark, tables_dir)
    return quality.duplicate_lookup_keys(
        {
            "service_accounts": (t.customers, "account_id"),
            "naics_codes": (t.naics, "naics"),
            "zip_areas": (t.zip_areas, "zip"),
            "county_codes": (t.counties, "county_name"),
        }
    )


def duplicate_curated_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated files that are full copies of another."""
    return quality.duplicate_curated_files(MeterTables(spark, tables_dir).curated)


def compact_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All audit rows of earlier runs as one table."""
    return audit.compact_audit(MeterTables(spark, tables_dir).audits)


def audit_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files processed by more than one run."""
    return audit.audit_reruns(MeterTables(spark, tables_dir).audits)


def failed_audit_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of runs that wrote nothing or read no lines."""
    return audit.failed_audit_entries(MeterTables(spark, tables_dir).audits)
