"""Usage and sales reports: monthly sums, enrichment join and reconciliation.

Curated lines are summed per account and ``yyMM`` month before any join, so
the wide enrichment join sees one row per account-month rather than one per
interval. Sales lines are summed per industry, county code and period the
same way. Both sums are partial-aggregated map-side, so the shuffles carry
group partials, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.parsing import parse_decimal, parse_mdy_date
from meterflow.functions.text import extrapolated_value, is_filled_status, reported_period, year_month
from meterflow.operators.readings import drop_header_lines

USAGE_COLUMNS = [
    "account_id",
    "naics_cis",
    "zip",
    "service_address",
    "sum_kwh",
    "fips_county",
    "naics_description",
    "major_sector",
    "naics_category",
    "electric_utility_service_area",
    "naics_ab1",
    "Year_Month",
    "sum_Extrapolated_value",
    "county",
]
SALES_COLUMNS = ["NAICS", "countyCode", "q_yearmonth", "sum_qfer_kwh"]
RECONCILIATION_COLUMNS = USAGE_COLUMNS + SALES_COLUMNS
MATCH_KEYS = [("Year_Month", "q_yearmonth"), ("naics_cis", "NAICS"), ("fips_county", "countyCode")]


def curated_lines(curated: DataFrame) -> DataFrame:
    """Curated text lines typed for the reports: account_id, Year_Month, kwh, filled flag."""
    lines = drop_header_lines(curated)
    return lines.select(
        F.col("Account_ID").alias("account_id"),
        year_month("date").alias("Year_Month"),
        parse_decimal("kwh").alias("kwh"),
        is_filled_status("status").alias("filled"),
    )


def monthly_sums(lines: DataFrame) -> DataFrame:
    """Per account and month: ``sum_kwh`` and the filled part ``sum_Extrapolated_value``."""
    return lines.groupBy("account_id", "Year_Month").agg(
        F.sum("kwh").alias("sum_kwh"),
        F.sum(F.when(F.col("filled"), F.col("kwh"))).alias("sum_Extrapolated_value"),
    )


def monthly_usage(curated: DataFrame) -> DataFrame:
    """Monthly usage of curated text lines (rerun copies and repeats count)."""
    return monthly_sums(curated_lines(curated))


def monthly_usage_of_curated_rows(rows: DataFrame) -> DataFrame:
    """Monthly usage of typed curated rows (``account_id, ts, kwh, status``)."""
    lines = rows.select(
        "account_id",
        F.coalesce(F.date_format("ts", "yyMM"), F.lit("")).alias("Year_Month"),
        "kwh",
        is_filled_status("status").alias("filled"),
    )
    return monthly_sums(lines)


def daily_usage(curated: DataFrame) -> DataFrame:
    """Per account and date: line counts, total and filled energy."""
    lines = drop_header_lines(curated).select(
        F.col("Account_ID").alias("account_id"),
        parse_mdy_date("date").alias("date"),
        parse_decimal("kwh").alias("kwh"),
        is_filled_status("status").alias("filled"),
    ).where(F.col("date").isNotNull())
    return lines.groupBy("account_id", "date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("filled").alias("n_filled"),
        F.sum("kwh").alias("kwh_sum"),
        F.sum(F.when(F.col("filled"), F.col("kwh"))).alias("filled_kwh_sum"),
    )


def imputed_share_by_account_month(curated: DataFrame) -> DataFrame:
    """Share of each account-month's lines that were filled."""
    return curated_lines(curated).groupBy("account_id", "Year_Month").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("filled").alias("n_filled"),
    ).withColumn("filled_share", F.col("n_filled") / F.col("n_lines"))


def usage_report(enriched: DataFrame, monthly: DataFrame) -> DataFrame:
    """Enriched customers beside their monthly usage: the 14-column usage report."""
    return enriched.join(monthly, "account_id").select(*USAGE_COLUMNS)


def reported_lines(sales: DataFrame) -> DataFrame:
    """Sales lines with their reported ``yyMM`` period as ``q_yearmonth``."""
    return sales.withColumn("q_yearmonth", reported_period("year", "month"))


def reported_sales_report(sales: DataFrame) -> DataFrame:
    """Reported sales summed per NAICS, county code and period, all utilities together."""
    return reported_lines(sales).groupBy("NAICS", "countyCode", "q_yearmonth").agg(
        F.sum("kwh").alias("sum_qfer_kwh")
    )


def _match(usage: DataFrame, sales: DataFrame):
    return [usage[u] == sales[s] for u, s in MATCH_KEYS]


def reconciliation_report(usage: DataFrame, sales_report: DataFrame) -> DataFrame:
    """Each account-month beside the reported total of its industry, county and month."""
    u, s = usage.alias("u"), sales_report.alias("s")
    return u.join(s, _match(u, s)).select(*[F.col(f"u.{c}") for c in USAGE_COLUMNS], *[F.col(f"s.{c}") for c in SALES_COLUMNS])


def metered_without_reported(usage: DataFrame, sales_report: DataFrame) -> DataFrame:
    """Usage rows with no reported total for their industry, county and month."""
    u, s = usage.alias("u"), sales_report.alias("s")
    return u.join(s, _match(u, s), "left_anti").select(*USAGE_COLUMNS)


def unmatched_reported_groups(usage: DataFrame, sales_report: DataFrame) -> DataFrame:
    """Reported groups with no metered usage row."""
    u, s = usage.alias("u"), sales_report.alias("s")
    return s.join(u, _match(u, s), "left_anti").select(*SALES_COLUMNS)


def group_reconciliation(usage: DataFrame, sales_report: DataFrame) -> DataFrame:
    """Metered and reported energy per industry, county and month, with their ratio."""
    groups = usage.groupBy("Year_Month", "naics_cis", "fips_county").agg(
        F.sum("sum_kwh").alias("metered_kwh"), F.count_distinct("account_id").alias("n_accounts")
    )
    g, s = groups.alias("g"), sales_report.alias("s")
    joined = g.join(s, _match(g, s)).select("g.*", F.col("s.sum_qfer_kwh").alias("reported_kwh"))
    ratio = F.when(F.col("reported_kwh") != 0, F.col("metered_kwh") / F.col("reported_kwh"))
    return joined.select(
        "Year_Month", "naics_cis", "fips_county", "metered_kwh", "n_accounts", "reported_kwh", ratio.alias("ratio")
    )


def usage_rollup(usage: DataFrame, keys: list[str]) -> DataFrame:
    """Usage report rows rolled up by ``keys``: total, filled part and distinct accounts."""
    return usage.groupBy(*keys).agg(
        F.sum("sum_kwh").alias("total_kwh"),
        F.sum("sum_Extrapolated_value").alias("filled_kwh"),
        F.count_distinct("account_id").alias("n_accounts"),
    )


def reported_sales_by_utility(sales: DataFrame) -> DataFrame:
    """Lines and total energy per utility and reported period."""
    return reported_lines(sales).groupBy("utility", "q_yearmonth").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("kwh").alias("total_kwh")
    )


def reported_sales_anomalies(sales: DataFrame, naics: DataFrame) -> DataFrame:
    """One row per sales line and problem that loses or misplaces it in the sales report."""
    codes = naics.select(F.col("naics").alias("NAICS")).where("NAICS IS NOT NULL").distinct().withColumn("_known", F.lit(True))
    lines = reported_lines(sales).join(codes, "NAICS", "left")
    problems = F.array(
        F.when(F.col("kwh").isNull(), F.lit("null_kwh")),
        F.when(F.col("kwh") < 0, F.lit("negative_kwh")),
        F.when(~F.col("q_yearmonth").rlike(r"^\d{4}$"), F.lit("bad_period")),
        F.when(~F.coalesce(F.col("countyCode").rlike(r"^\d{4}$"), F.lit(False)), F.lit("bad_county")),
        F.when(F.col("_known").isNull(), F.lit("unknown_naics")),
    )
    return lines.select("line_id", F.explode(F.array_compact(problems)).alias("problem"))


def _ordered_month(ym) -> F.Column:
    yy = F.substring(ym, 1, 2).cast("int")
    return F.when(yy >= 69, yy + 1900).otherwise(yy + 2000) * 100 + F.substring(ym, 3, 2).cast("int")


def top_accounts_by_usage(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest accounts by energy in each month (ties by account id)."""
    rows = monthly.where(
        F.col("account_id").isNotNull() & F.col("sum_kwh").isNotNull() & (F.length("Year_Month") == 4)
    )
    w = Window.partitionBy("Year_Month").orderBy(F.col("sum_kwh").desc(), F.col("account_id").asc())
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "Year_Month", F.col("rank").cast("int").alias("rank"), "account_id", "sum_kwh"
    )


def account_month_over_month(monthly: DataFrame) -> DataFrame:
    """Each account-month against the account's previous month on record."""
    rows = monthly.where(F.col("account_id").isNotNull() & F.col("Year_Month").rlike(r"^\d{4}$"))
    w = Window.partitionBy("account_id").orderBy(_ordered_month(F.col("Year_Month")))
    return rows.select(
        "account_id",
        "Year_Month",
        "sum_kwh",
        F.lag("Year_Month").over(w).alias("prev_Year_Month"),
        F.lag("sum_kwh").over(w).alias("prev_sum_kwh"),
    ).withColumn("change", F.col("sum_kwh") - F.col("prev_sum_kwh"))


def net_export_intervals(valid: DataFrame) -> DataFrame:
    """Intervals with negative energy per account and month: count and sum."""
    return (
        valid.where(F.col("kwh") < 0)
        .groupBy("account_id", F.date_format("ts", "yyMM").alias("Year_Month"))
        .agg(F.count(F.lit(1)).alias("n_intervals"), F.sum("kwh").alias("export_kwh"))
    )


def monthly_peak_demand(valid: DataFrame) -> DataFrame:
    """Highest interval peak demand per account and month, and its earliest time."""
    rows = valid.where(F.col("peak_kwh").isNotNull())
    best = F.min_by("ts", F.struct(-F.col("peak_kwh"), F.col("ts")))
    return rows.groupBy("account_id", F.date_format("ts", "yyMM").alias("Year_Month")).agg(
        F.max("peak_kwh").alias("max_peak_kwh"), best.alias("peak_ts")
    )
