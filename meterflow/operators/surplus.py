"""Readings of the curated history counted once, and what repeats add to the published sums.

Rerun copies of a file count as one file, and repeated lines of an account and
time within a file as one reading. Different files of an account all count, as
it may have several meters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import year_month
from meterflow.operators.quality import duplicate_curated_files
from meterflow.operators.readings import parse_readings


def readings_once(curated: DataFrame) -> DataFrame:
    """Lines per account, written month, file and time: n_lines, sum_kwh, n_readings and single_kwh.

    A reading is the mean of its lines. Lines without a time count singly. In
    files that copy another, n_readings is 0 and single_kwh null.
    """
    lines = parse_readings(curated, keep=("date",)).where("account_id IS NOT NULL")
    grouped = lines.groupBy("account_id", year_month("date").alias("Year_Month"), "source_file", "ts").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("kwh").alias("sum_kwh"), F.avg("kwh").alias("mean_kwh")
    )
    copies = duplicate_curated_files(curated).select(F.col("file_b").alias("source_file"), F.lit(True).alias("copy")).distinct()
    timed = F.col("ts").isNotNull()
    return grouped.join(copies, "source_file", "left").select(
        "account_id",
        "Year_Month",
        "ts",
        "n_lines",
        "sum_kwh",
        F.when(F.col("copy"), 0).when(timed, 1).otherwise(F.col("n_lines")).alias("n_readings"),
        F.when(F.col("copy").isNull(), F.when(timed, F.col("mean_kwh")).otherwise(F.col("sum_kwh"))).alias("single_kwh"),
    )


def overstated_usage(curated: DataFrame) -> DataFrame:
    """Account-months with surplus lines: how many, the published sum, and the sum with each reading once."""
    return (
        readings_once(curated)
        .groupBy("account_id", "Year_Month")
        .agg(
            F.sum(F.col("n_lines") - F.col("n_readings")).alias("n_surplus"),
            F.sum("sum_kwh").alias("sum_kwh"),
            F.sum("single_kwh").alias("single_kwh"),
        )
        .where("n_surplus > 0")
    )


def area_peak_by_sector(curated: DataFrame, customers: DataFrame) -> DataFrame:
    """Each service area's hour of highest load per month, split by industry sector.

    ``customers`` are enriched customers; an account counts once in each pair
    of area and sector that it has. The earliest of equal hours is taken.
    """
    readings = readings_once(curated).where("ts IS NOT NULL AND single_kwh IS NOT NULL")
    hour = F.col("ts") - F.make_dt_interval(F.lit(0), F.lit(0), F.minute("ts"), F.second("ts"))
    # One row per account and hour before the join, so that lines never meet the customers.
    hourly = readings.groupBy("account_id", hour.alias("peak_hour")).agg(F.sum("single_kwh").alias("kwh"))
    area = "electric_utility_service_area"
    members = customers.select("account_id", area, "major_sector").distinct()
    sectors = hourly.join(members, "account_id").groupBy(area, "major_sector", "peak_hour").agg(
        F.sum("kwh").alias("sector_kwh"), F.count(F.lit(1)).alias("n_accounts")
    )
    # As many entries per hour as there are sectors in the lookup.
    loads = sectors.groupBy(area, "peak_hour").agg(
        F.sum("sector_kwh").alias("load"), F.collect_list(F.struct("major_sector", "sector_kwh", "n_accounts")).alias("parts")
    )
    earliest = -F.unix_timestamp(F.col("peak_hour").cast("timestamp"))
    peaks = loads.groupBy(area, F.date_format("peak_hour", "yyMM").alias("Year_Month")).agg(
        F.max_by(F.struct("peak_hour", "parts"), F.struct("load", earliest)).alias("peak")
    )
    return peaks.select(area, "Year_Month", "peak.peak_hour", F.explode("peak.parts").alias("part")).select(
        area, "Year_Month", "part.major_sector", "peak_hour", "part.sector_kwh", "part.n_accounts"
    )
