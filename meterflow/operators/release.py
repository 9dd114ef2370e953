"""Usage figures that are safe to publish: no group shows a single customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_ACCOUNTS = 5


def _safe(n: Column, largest: Column, size: Column, min_accounts: int) -> Column:
    return (n >= min_accounts) & (2 * largest <= size)


def public_usage_release(enriched: DataFrame, monthly: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Monthly usage by county and sector, with groups too small to show pooled until they are safe.

    A group is safe if it has ``min_accounts`` accounts or more and none of them
    holds over half of its energy (by absolute values). Groups of a county and
    sector that are not safe are pooled by county, and what is still not safe
    by ``state``; if that row is unsafe too, its figures are null. Each
    account-month lies in one row: in the account's first county by name and
    its first sector there.
    """
    least = F.min(F.struct("county", F.col("major_sector").isNull().alias("unknown"), "major_sector"))
    homes = enriched.groupBy("account_id").agg(least.alias("home")).select("account_id", "home.county", "home.major_sector")
    size = F.abs("sum_kwh")
    groups = (
        monthly.where("sum_kwh IS NOT NULL")
        .join(homes, "account_id")
        .groupBy("Year_Month", "county", "major_sector")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sum_kwh").alias("kwh"), F.sum(size).alias("size"), F.max(size).alias("largest"))
    )
    # Pools are made of groups, of which a month has few; accounts are not needed again.
    small = ~_safe(F.col("n"), F.col("largest"), F.col("size"), min_accounts)
    county = Window.partitionBy("Year_Month", "county")
    left = lambda total, name: total(F.when(F.col("small"), F.col(name))).over(county)
    pooled = _safe(left(F.sum, "n"), left(F.max, "largest"), left(F.sum, "size"), min_accounts)
    level = F.when(~F.col("small"), "sector").when(pooled, "county").otherwise("state")
    levelled = groups.withColumn("small", small).withColumn("level", level)
    rows = levelled.groupBy(
        "Year_Month",
        "level",
        F.when(F.col("level") != "state", F.col("county")).alias("county"),
        F.when(F.col("level") == "sector", F.col("major_sector")).alias("major_sector"),
    ).agg(*(F.sum(c).alias(c) for c in ("n", "kwh", "size")), F.max("largest").alias("largest"))
    shown = (F.col("level") != "state") | _safe(F.col("n"), F.col("largest"), F.col("size"), min_accounts)
    return rows.select(
        "Year_Month",
        "level",
        "county",
        "major_sector",
        F.when(shown, F.col("n")).alias("n_accounts"),
        F.when(shown, F.col("kwh")).alias("total_kwh"),
    )
