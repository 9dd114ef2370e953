"""Curating a long history one calendar month at a time.

Each step curates the readings of one month by account, across files. It
needs two things from earlier months, which the previous step persists as a
small state table under the checkpoint folder: the account's reading times
(the last one opens a gap that may close in this month) and the donor values
from the earliest donor date of the account's last reading on. A step finds the
gaps that *end* in its month, so a gap spanning a month boundary is filled
exactly once, each slot keeping its own time. Outputs and state are written
per step; a rerun skips finished steps and a restarted step rewrites the
same output, so the union of all steps equals curating everything at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.calendar import holiday_row, weekend_donor, workday_donors
from meterflow.operators.gaps import gaps_from_times
from meterflow.operators.impute import daily_points, fill_gaps, filled_rows, observed_rows
from meterflow.plans.catalog import MeterTables
from meterflow.session import scratch_dir
from meterflow.sinks.files import _fs

KEYS = ["account_id"]


def _done(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def curate_month_by_month_job(
    spark: SparkSession, parsed: DataFrame, holidays: DataFrame, work_dir: str, n: int = 3
) -> DataFrame:
    """Run the monthly steps under ``work_dir`` and return the union of their outputs."""
    staged = f"{work_dir}/parsed"
    if not _done(spark, staged):
        # One pass over the input: later steps read only their own month's partition.
        parsed.withColumn("month", F.coalesce(F.date_format("ts", "yyyy-MM"), F.lit("none"))).write.mode(
            "overwrite"
        ).partitionBy("month").parquet(staged)
    by_month = spark.read.parquet(staged)
    # One row per calendar month present: bounded by the calendar, not by the data volume.
    months = [r["month"] for r in by_month.select("month").distinct().orderBy("month").collect()]
    months = [m for m in months if m != "none"]
    schema = "account_id string, ts timestamp_ntz, value double"
    state = spark.createDataFrame([], schema)
    steps = months or [None]
    for i, month in enumerate(steps):
        out_dir, state_dir = f"{work_dir}/out/step={i:05d}", f"{work_dir}/state/step={i:05d}"
        if not (_done(spark, out_dir) and _done(spark, state_dir)):
            wanted = [m for m in (month, "none" if i == 0 else None) if m]
            month_rows = by_month.where(F.col("month").isin(wanted)).drop("month")
            start = None if month is None else f"{month}-01 00:00:00"
            rows, next_state = month_step(month_rows, holidays, state, start, n)
            rows.write.mode("overwrite").parquet(out_dir)
            next_state.write.mode("overwrite").parquet(state_dir)
        state = spark.read.parquet(state_dir)
    return spark.read.parquet(f"{work_dir}/out").drop("step")


def month_step(month_rows: DataFrame, holidays: DataFrame, state: DataFrame, start: str | None, n: int = 3):
    """Curated rows of one month's parsed rows and the state for the next month.

    ``start`` is the month's first instant as text (None when there are only
    rows without a time).
    """
    times = (
        month_rows.where("valid")
        .groupBy("account_id", "ts")
        .agg(F.avg("kwh").alias("value"))
    )
    all_times = state.unionByName(times)
    gaps = gaps_from_times(all_times.select("account_id", "ts"), KEYS)
    if start is not None:
        gaps = gaps.where(F.col("gap_end") >= F.lit(start).cast("timestamp_ntz"))
    filled = fill_gaps(gaps, daily_points(all_times.withColumnRenamed("value", "kwh"), KEYS), holidays, KEYS, n)
    rows = observed_rows(month_rows).unionByName(filled_rows(filled, KEYS))

    return rows, recent_values(all_times, holidays, n)


def recent_values(times: DataFrame, holidays: DataFrame, n: int = 3) -> DataFrame:
    """The part of ``times`` (account_id, ts, ...) that slots after each account's last reading may need as donors."""
    last = times.groupBy("account_id").agg(F.to_date(F.max("ts")).alias("_last")).crossJoin(F.broadcast(holiday_row(holidays)))
    donors = workday_donors(F.col("_last"), F.col("_holidays"), [n])[0], weekend_donor(F.col("_last"), F.lit(n))
    first = last.select("account_id", F.least("_last", *donors).alias("_first"))
    return times.join(first, "account_id").where(F.to_date("ts") >= F.col("_first")).drop("_first")


def curate_month_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month curation of the raw readings, in a fresh folder under the checkpoint root."""
    t = MeterTables(spark, tables_dir)
    return curate_month_by_month_job(spark, t.parsed, t.holidays, scratch_dir(spark, "monthly-curate"))
