"""Queries of the report job: enrichment, usage and sales reports, reconciliation and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import calendar as cal
from meterflow.operators import enrich, surplus, usage
from meterflow.plans.catalog import MeterTables


def _enriched(t: MeterTables) -> DataFrame:
    return enrich.enriched_customers(t.customers, t.naics, t.zip_areas, t.counties)


def _usage_report(t: MeterTables) -> DataFrame:
    return usage.usage_report(_enriched(t), usage.monthly_usage(t.curated))


def customer_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP text of each customer's service address."""
    return enrich.customer_zip(MeterTables(spark, tables_dir).customers)


def customers_with_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a known industry code and its descriptions."""
    t = MeterTables(spark, tables_dir)
    return enrich.customers_with_industry(t.customers, t.naics)


def customers_with_zip_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with county and service area from their ZIP."""
    t = MeterTables(spark, tables_dir)
    return enrich.customers_with_zip_area(t.customers, t.zip_areas)


def customers_with_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with county code and state."""
    t = MeterTables(spark, tables_dir)
    return enrich.customers_with_county(t.customers, t.zip_areas, t.counties)


def enriched_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with every lookup attached, in California."""
    return _enriched(MeterTables(spark, tables_dir))


def dropped_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows the enrichment drops, with the first failing lookup."""
    t = MeterTables(spark, tables_dir)
    return enrich.dropped_customers(t.customers, t.naics, t.zip_areas, t.counties)


def monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated energy per account and month, total and filled."""
    return usage.monthly_usage(MeterTables(spark, tables_dir).curated)


def daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated energy per account and day, total and filled."""
    return usage.daily_usage(MeterTables(spark, tables_dir).curated)


def imputed_share_by_account_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled share of each account-month."""
    return usage.imputed_share_by_account_month(MeterTables(spark, tables_dir).curated)


def usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report output one: enriched customers' monthly usage."""
    return _usage_report(MeterTables(spark, tables_dir))


def reported_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report output two: reported sales per industry, county code and period."""
    return usage.reported_sales_report(MeterTables(spark, tables_dir).sales)


def reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report output three: metered usage beside reported sales."""
    t = MeterTables(spark, tables_dir)
    return usage.reconciliation_report(_usage_report(t), usage.reported_sales_report(t.sales))


def group_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metered against reported energy per industry, county and month."""
    t = MeterTables(spark, tables_dir)
    return usage.group_reconciliation(_usage_report(t), usage.reported_sales_report(t.sales))


def unmatched_reported_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported groups that no metered usage explains."""
    t = MeterTables(spark, tables_dir)
    return usage.unmatched_reported_groups(_usage_report(t), usage.reported_sales_report(t.sales))


def metered_without_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metered account-months without a reported total."""
    t = MeterTables(spark, tables_dir)
    return usage.metered_without_reported(_usage_report(t), usage.reported_sales_report(t.sales))


def usage_by_county_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage report rolled up per county and month."""
    return usage.usage_rollup(_usage_report(MeterTables(spark, tables_dir)), ["county", "fips_county", "Year_Month"])


def usage_by_sector_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage report rolled up per major sector and month."""
    return usage.usage_rollup(_usage_report(MeterTables(spark, tables_dir)), ["major_sector", "Year_Month"])


def reported_sales_by_utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported lines and energy per utility and period."""
    return usage.reported_sales_by_utility(MeterTables(spark, tables_dir).sales)


def reported_sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines that the sales report loses or misplaces, per problem."""
    t = MeterTables(spark, tables_dir)
    return usage.reported_sales_anomalies(t.sales, t.naics)


def top_accounts_by_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest accounts per month of the curated history."""
    return usage.top_accounts_by_usage(usage.monthly_usage(MeterTables(spark, tables_dir).curated))


def account_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's monthly change against its previous month on record."""
    return usage.account_month_over_month(usage.monthly_usage(MeterTables(spark, tables_dir).curated))


def net_export_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals of net export per account and month."""
    return usage.net_export_intervals(MeterTables(spark, tables_dir).valid)


def monthly_peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest interval peak per account and month."""
    return usage.monthly_peak_demand(MeterTables(spark, tables_dir).valid)


def load_profile_by_day_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean energy per account, day type and time of day."""
    t = MeterTables(spark, tables_dir)
    # Cut from the zone-free text; a formatting pattern would pass through the session's time zone.
    time_of_day = F.substring(F.col("ts").cast("string"), 12, 8)
    # Sum per account, date and time of day first, so the day-type join sees one row per
    # reading time rather than per line, and the hot account's lines combine map-side.
    daily = (
        t.valid.where(F.col("kwh").isNotNull())
        .groupBy("account_id", F.to_date("ts").alias("date"), time_of_day.alias("time_of_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("kwh").alias("s"))
    )
    return (
        cal.with_day_type(daily, t.holidays)
        .groupBy("account_id", "day_type", "time_of_day")
        .agg(F.sum("n").alias("n_lines"), (F.sum("s") / F.sum("n")).alias("mean_kwh"))
    )


def approx_accounts_per_county_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct metered accounts per county and month."""
    report = _usage_report(MeterTables(spark, tables_dir))
    return report.groupBy("county", "Year_Month").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts_estimate")
    )


def approx_interval_kwh_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of interval energy per major sector."""
    t = MeterTables(spark, tables_dir)
    sectors = _enriched(t).select("account_id", "major_sector").distinct()
    lines = t.valid.where(F.col("kwh").isNotNull()).select("account_id", "kwh").join(sectors, "account_id")
    return lines.groupBy("major_sector").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("kwh", 0.5, accuracy).alias("median_kwh"),
        F.percentile_approx("kwh", 0.95, accuracy).alias("p95_kwh"),
    )


def source_audit(spark: SparkSession, tables_dir: str, destination: str = "usage_report.tsv", run_ts=None) -> DataFrame:
    """The report job's audit: row counts of customers, curated lines and each utility's sales."""
    import datetime as dt

    from meterflow.plans.jobs import source_audit_rows

    t = MeterTables(spark, tables_dir)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return source_audit_rows({"customers": t.customers, "curated": t.curated, "sales": t.sales}, destination, run_ts)


def curate_and_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation over the curated history plus this run's newly curated rows."""
    from meterflow.operators.impute import curate
    from meterflow.plans.jobs import combined_monthly_usage

    t = MeterTables(spark, tables_dir)
    monthly = combined_monthly_usage(t.curated, t.raw, curate(t.parsed, t.holidays))
    report = usage.usage_report(_enriched(t), monthly)
    return usage.reconciliation_report(report, usage.reported_sales_report(t.sales))


def overstated_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far repeated lines and rerun copies inflate each account's published monthly usage."""
    return surplus.overstated_usage(MeterTables(spark, tables_dir).curated)


def area_peak_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service area's hour of highest load per month, and the sectors behind it."""
    t = MeterTables(spark, tables_dir)
    return surplus.area_peak_by_sector(t.curated, _enriched(t))
