"""Where metered energy and reported sales part ways, and how to bring lost usage back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.enrich import dropped_customers

# Two of the three keys of the reconciliation, by the name under which they are compared.
KEY_PAIRS = {
    "month_industry": ["Year_Month", "naics_cis"],
    "industry_county": ["naics_cis", "fips_county"],
    "month_county": ["Year_Month", "fips_county"],
}
# Why the enrichment drops a customer, from the first lookup to the last.
DROP_REASONS = ["no_naics", "no_zip", "no_county", "not_california"]
ACCOUNT_WIDTH = 10


def reconciliation_by_key_pair(usage_report: DataFrame, sales_report: DataFrame) -> DataFrame:
    """Metered and reported energy compared on two keys at a time: one row per pair and group that both sides have.

    Months that only one side covers are left out first, so that they do not
    pass for a mismatch of industry or county. Each side is summed per group
    before they meet. Both inputs are used twice; pass stored rows where they
    are costly to compute.
    """
    sales = sales_report.select(
        F.col("q_yearmonth").alias("Year_Month"),
        F.col("NAICS").alias("naics_cis"),
        F.col("countyCode").alias("fips_county"),
        "sum_qfer_kwh",
    )
    months = usage_report.select("Year_Month").distinct().join(sales.select("Year_Month").distinct(), "Year_Month")

    def grouped(rows: DataFrame, *sums: Column) -> DataFrame:
        # A row counts in a pair only if it has both keys, so a null in a group always means a key outside the pair.
        pairs = [
            F.when(
                F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull(),
                F.struct(
                    F.lit(pair).alias("pair"),
                    *((F.col(k) if k in keys else F.lit(None).cast("string")).alias(k) for k in ("Year_Month", "naics_cis", "fips_county")),
                ),
            )
            for pair, keys in KEY_PAIRS.items()
        ]
        rest = [c for c in rows.columns if c not in ("Year_Month", "naics_cis", "fips_county")]
        spread = rows.join(months, "Year_Month").select(F.explode(F.array_compact(F.array(*pairs))).alias("group"), *rest)
        return spread.groupBy("group").agg(*sums)

    metered = grouped(
        usage_report.select("Year_Month", "naics_cis", "fips_county", "account_id", "sum_kwh"),
        F.sum("sum_kwh").alias("metered_kwh"),
        F.count_distinct("account_id").alias("n_accounts"),
    )
    reported = grouped(sales, F.sum("sum_qfer_kwh").alias("reported_kwh"))
    ratio = F.when(F.col("reported_kwh") != 0, F.col("metered_kwh") / F.col("reported_kwh"))
    return metered.join(reported, "group").select("group.*", "metered_kwh", "n_accounts", "reported_kwh", ratio.alias("ratio"))


def energy_lost_by_step(
    monthly: DataFrame,
    enriched: DataFrame,
    sales_report: DataFrame,
    customers: DataFrame,
    naics: DataFrame,
    zip_areas: DataFrame,
    counties: DataFrame,
) -> DataFrame:
    """All metered energy of each month by how far it gets on its way to the reconciliation.

    Outcomes are ``reconciled``, ``no_reported_sales``, ``no_customer`` and the
    reasons for which the enrichment drops customers; of an account's records
    the one that got furthest decides. Every account-month counts once,
    however often its customer or lookup rows repeat.
    """
    groups = enriched.select("account_id", F.col("naics_cis").alias("NAICS"), F.col("fips_county").alias("countyCode")).distinct()
    reconciled = (
        groups.join(sales_report, ["NAICS", "countyCode"])
        .select("account_id", F.col("q_yearmonth").alias("Year_Month"), F.lit(True).alias("_reconciled"))
        .distinct()
    )
    kept = groups.select("account_id", F.lit(len(DROP_REASONS)).alias("step"))
    dropped = dropped_customers(customers, naics, zip_areas, counties).select(
        "account_id", (F.array_position(F.array(*map(F.lit, DROP_REASONS)), F.col("reason")) - 1).cast("int").alias("step")
    )
    furthest = kept.unionByName(dropped).groupBy("account_id").agg(F.max("step").alias("step"))
    outcome = F.when(F.col("_reconciled"), "reconciled").otherwise(
        F.coalesce(F.get(F.array(*map(F.lit, [*DROP_REASONS, "no_reported_sales"])), F.col("step")), F.lit("no_customer"))
    )
    rows = monthly.join(furthest, "account_id", "left").join(reconciled, ["account_id", "Year_Month"], "left")
    return rows.groupBy("Year_Month", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("sum_kwh").alias("kwh")
    )


def mended_account(account: str) -> Column:
    """An account number without outer blanks and with its leading zeros; null if nothing is left."""
    text = F.trim(F.col(account))
    return F.when(text != "", F.when(F.length(text) < ACCOUNT_WIDTH, F.lpad(text, ACCOUNT_WIDTH, "0")).otherwise(text))


def mended_code(code: str) -> Column:
    """A code without outer blanks and without the ``.0`` that spreadsheets add."""
    return F.regexp_replace(F.trim(F.col(code)), r"\.0\z", "")


def last_zip(address: str) -> Column:
    """The last run of exactly five digits in an address; null if there is none."""
    runs = F.regexp_extract_all(F.col(address), F.lit(r"(?<![0-9])[0-9]{5}(?![0-9])"), F.lit(0))
    return F.get(runs, F.size(runs) - 1)


def recover_lost_usage(
    monthly: DataFrame,
    enriched: DataFrame,
    customers: DataFrame,
    naics: DataFrame,
    zip_areas: DataFrame,
    counties: DataFrame,
    state: str = "California",
) -> DataFrame:
    """Account-months that the usage report lacks, matched to customers on mended keys.

    Account numbers, industry codes, ZIPs and county names are compared after
    differences of spelling are taken out. Each row shows the account as the
    readings have it, the customer record's own account (``customer_id``) and
    the mended keys. An account that the usage report has is never returned.
    """
    codes = naics.select(F.col("naics").alias("naics_cis")).distinct()
    places = counties.where(F.col("state") == state).select(
        F.lower("county_name").alias("_county"),
        F.col("county_name").alias("county"),
        F.regexp_replace(F.regexp_replace("fips_county", r"\.0\z", ""), "^0+", "").alias("fips_county"),
    )
    areas = zip_areas.select("zip", F.lower("county").alias("_county")).join(places, "_county").drop("_county").distinct()
    known = (
        customers.select(
            mended_account("account_id").alias("_account"),
            F.col("account_id").alias("customer_id"),
            mended_code("naics").alias("naics_cis"),
            last_zip("service_address").alias("zip"),
        )
        .distinct()
        .join(codes, "naics_cis")
        .join(areas, "zip")
    )
    lost = monthly.where("account_id IS NOT NULL").join(enriched.select("account_id").distinct(), "account_id", "left_anti")
    return (
        lost.withColumn("_account", mended_account("account_id"))
        .join(known, "_account")
        .select("account_id", "Year_Month", "customer_id", "naics_cis", "zip", "county", "fips_county", "sum_kwh")
    )
