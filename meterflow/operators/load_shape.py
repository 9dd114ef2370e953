"""Reported monthly sales spread over hours by the way metered customers use energy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.parsing import parse_mdy_date
from meterflow.operators.calendar import WORKDAY, with_day_type
from meterflow.operators.usage import reported_lines

# Values of a whole profile: each hour of workdays and of all other days.
PROFILE_VALUES = 48


def code_sectors(naics: DataFrame) -> DataFrame:
    """The major sector of each industry code, the first by name where a code is listed twice."""
    return naics.where("naics IS NOT NULL").groupBy("naics").agg(F.min("major_sector").alias("major_sector")).where("major_sector IS NOT NULL")


def sector_profiles(readings: DataFrame, customers: DataFrame, sectors: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean interval energy per sector, hour of day and kind of day: major_sector, workday, hour_of_day, mean_kwh.

    ``readings`` has account_id, ts and kwh; an account counts once in each sector that it has.
    """
    members = customers.join(sectors, "naics").select("account_id", "major_sector").distinct()
    # One row per account and hour before the join, so that lines never meet the customers.
    hourly = (
        readings.where("ts IS NOT NULL AND kwh IS NOT NULL")
        .groupBy("account_id", F.to_date("ts").alias("date"), F.hour("ts").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("kwh").alias("kwh"))
    )
    kinds = with_day_type(hourly, holidays).withColumn("workday", F.col("day_type") == WORKDAY)
    totals = kinds.groupBy("account_id", "workday", "hour_of_day").agg(F.sum("n").alias("n"), F.sum("kwh").alias("kwh"))
    return (
        totals.join(members, "account_id")
        .groupBy("major_sector", "workday", "hour_of_day")
        .agg((F.sum("kwh") / F.sum("n")).alias("mean_kwh"))
    )


def hourly_load_estimate(sales: DataFrame, sectors: DataFrame, profiles: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each utility's estimated load per sector and hour; the hours of a month add up to its reported sales.

    Sales that cannot be spread keep one row with a null hour: those without a
    sector, of a sector whose profile lacks an hour or does not add up to more
    than nothing, and those whose month cannot be read.
    """
    lines = reported_lines(sales).join(sectors.withColumnRenamed("naics", "NAICS"), "NAICS", "left")
    keys = ["utility", "major_sector", "q_yearmonth"]
    monthly = lines.groupBy(*keys).agg(F.sum("kwh").alias("sales_kwh"))

    text = F.col("q_yearmonth")
    first = parse_mdy_date(F.when(text.rlike(r"\A[0-9]{4}\z"), F.concat(F.substring(text, 3, 2), F.lit("/01/"), F.substring(text, 1, 2))))
    months = monthly.select("q_yearmonth").distinct().withColumn("first", first).where("first IS NOT NULL")
    dates = months.select("q_yearmonth", F.explode(F.sequence("first", F.last_day("first"), F.expr("INTERVAL 1 DAY"))).alias("date"))
    days = with_day_type(dates, holidays).select("q_yearmonth", "date", (F.col("day_type") == WORKDAY).alias("workday"))

    # Totals by kind of day keep the divisor of a month's shares a short expression.
    value = F.struct("workday", "hour_of_day", "mean_kwh")
    whole = (
        profiles.groupBy("major_sector")
        .agg(
            F.collect_list(value).alias("profile"),
            F.sum(F.when(F.col("workday"), F.col("mean_kwh"))).alias("workday_kwh"),
            F.sum(F.when(~F.col("workday"), F.col("mean_kwh"))).alias("other_kwh"),
        )
        .where(F.size("profile") == PROFILE_VALUES)
    )
    calendar = days.groupBy("q_yearmonth").agg(
        F.collect_list(F.struct("date", "workday")).alias("days"),
        F.count_if("workday").alias("n_workdays"),
        F.count_if(~F.col("workday")).alias("n_others"),
    )
    weight = F.col("workday_kwh") * F.col("n_workdays") + F.col("other_kwh") * F.col("n_others")
    # A month of one sector holds all of its hours: at most 744.
    hours = F.flatten(
        F.transform(
            "days",
            lambda d: F.transform(
                F.filter("profile", lambda v: v["workday"] == d["workday"]),
                lambda v: F.struct(
                    (F.to_timestamp_ntz(d["date"]) + F.make_dt_interval(F.lit(0), v["hour_of_day"])).alias("hour"),
                    (F.col("sales_kwh") * (v["mean_kwh"] / F.col("weight"))).alias("load_kwh"),
                ),
            ),
        )
    )
    unspread = F.array(F.struct(F.lit(None).cast("timestamp_ntz").alias("hour"), F.col("sales_kwh").alias("load_kwh")))
    spread = monthly.join(whole, "major_sector", "left").join(calendar, "q_yearmonth", "left").withColumn("weight", weight)
    load = F.explode(F.when(F.col("weight") > 0, hours).otherwise(unspread)).alias("load")
    return spread.select(*keys, load).select(*keys, "load.hour", "load.load_kwh")
