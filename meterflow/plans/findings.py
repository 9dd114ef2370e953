"""What the reports leave open: lost energy, mismatches by key, figures to publish and hourly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import enrich, load_shape, losses, release, usage
from meterflow.operators.impute import curate
from meterflow.operators.readings import parse_readings
from meterflow.plans.catalog import MeterTables
from meterflow.session import checkpoint_root
from meterflow.sinks.files import write_single_delimited


def _lookups(t: MeterTables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return t.customers, t.naics, t.zip_areas, t.counties


def reconciliation_by_key_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metered against reported energy on two keys at a time, to tell which key causes a mismatch."""
    t = MeterTables(spark, tables_dir)
    report = usage.usage_report(enrich.enriched_customers(*_lookups(t)), usage.monthly_usage(t.curated))
    # Stored, since the comparison needs its months first and its sums after that.
    checkpoint_root(spark)
    report = report.select("account_id", "Year_Month", "naics_cis", "fips_county", "sum_kwh").checkpoint()
    return losses.reconciliation_by_key_pair(report, usage.reported_sales_report(t.sales))


def energy_lost_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much metered energy of each month reaches the reconciliation, and where the rest is lost."""
    t = MeterTables(spark, tables_dir)
    return losses.energy_lost_by_step(
        usage.monthly_usage(t.curated),
        enrich.enriched_customers(*_lookups(t)),
        usage.reported_sales_report(t.sales),
        *_lookups(t),
    )


def recover_lost_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage that the reports lose only because a key is spelt differently, with the customer it belongs to."""
    t = MeterTables(spark, tables_dir)
    return losses.recover_lost_usage(usage.monthly_usage(t.curated), enrich.enriched_customers(*_lookups(t)), *_lookups(t))


def public_usage_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly usage by county and sector that shows no single customer."""
    t = MeterTables(spark, tables_dir)
    return release.public_usage_release(enrich.enriched_customers(*_lookups(t)), usage.monthly_usage(t.curated))


def publish_usage_job(inputs: dict, public_out: str, confidential_dir: str, min_accounts: int = release.MIN_ACCOUNTS) -> str:
    """Write the public release of ``jobs.report_inputs`` to one file outside the folder of the confidential reports."""
    inside = confidential_dir.rstrip("/") + "/"
    if public_out.startswith(inside):
        raise ValueError(f"{public_out} lies in the confidential folder {inside}")
    enriched = enrich.enriched_customers(inputs["customers"], inputs["naics"], inputs["zip_areas"], inputs["counties"])
    rows = release.public_usage_release(enriched, usage.monthly_usage(inputs["curated"]), min_accounts)
    return write_single_delimited(rows, public_out)


def hourly_load_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly load per utility and sector, estimated from monthly sales and metered load shapes."""
    t = MeterTables(spark, tables_dir)
    columns = ["account_id", "ts", "kwh"]
    readings = parse_readings(t.curated).select(columns).unionByName(curate(t.parsed, t.holidays).select(columns))
    sectors = load_shape.code_sectors(t.naics)
    profiles = load_shape.sector_profiles(readings, t.customers, sectors, t.holidays)
    return load_shape.hourly_load_estimate(t.sales, sectors, profiles, t.holidays)
