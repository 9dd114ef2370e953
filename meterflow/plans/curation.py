"""Queries of the curate job: parsing, gaps, donor calendar, fills and curated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import calendar as cal
from meterflow.operators import gaps, impute, readings
from meterflow.plans.catalog import MeterTables


def parsed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line typed, with a ``valid`` flag; embedded header lines dropped."""
    return MeterTables(spark, tables_dir).parsed


def invalid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that cannot take part in gap finding, with the reason."""
    return readings.invalid_readings(MeterTables(spark, tables_dir).raw)


def repeated_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header lines embedded inside raw files."""
    return readings.repeated_header_rows(MeterTables(spark, tables_dir).raw)


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of 20 minutes or more per account and file."""
    return gaps.reading_gaps(MeterTables(spark, tables_dir).valid)


def missing_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing quarter-hour slots inside gaps, on the meter's own clock."""
    return gaps.missing_slots(MeterTables(spark, tables_dir).valid)


def long_outages(spark: SparkSession, tables_dir: str, min_minutes: float = 1440.0) -> DataFrame:
    """Gaps of a day or longer."""
    return gaps.long_outages(MeterTables(spark, tables_dir).valid, min_minutes)


def gap_summary_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness figures per account and file."""
    return gaps.gap_summary_by_series(MeterTables(spark, tables_dir).valid)


def cross_file_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps seen only when an account's files are read together."""
    return gaps.cross_file_gaps(MeterTables(spark, tables_dir).valid)


def day_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday, weekend or workday for each date of the reading span."""
    t = MeterTables(spark, tables_dir)
    return cal.day_types(t.reading_dates(), t.holidays)


def donor_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three ranked donor dates for each date of the reading span."""
    t = MeterTables(spark, tables_dir)
    return cal.donor_dates(t.reading_dates(), t.holidays)


def slot_donor_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each missing slot's three donor times."""
    t = MeterTables(spark, tables_dir)
    return impute.gap_donor_times(gaps.reading_gaps(t.valid), t.holidays)


def filled_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each missing slot with its donor mean and donor count."""
    t = MeterTables(spark, tables_dir)
    return impute.filled_slots(t.valid, t.holidays)


def donor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing slots by number of donors found."""
    t = MeterTables(spark, tables_dir)
    return impute.donor_coverage(impute.filled_slots(t.valid, t.holidays))


def unfilled_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing slots without any donor reading."""
    t = MeterTables(spark, tables_dir)
    filled = impute.filled_slots(t.valid, t.holidays)
    return filled.where(F.col("n_donors") == 0).select("source_file", "account_id", "ts")


def curate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed lines plus filled slots, file by file."""
    t = MeterTables(spark, tables_dir)
    return impute.curate(t.parsed, t.holidays)


def curate_readings_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed lines plus filled slots, one series per account across its files."""
    t = MeterTables(spark, tables_dir)
    return impute.curate(t.parsed, t.holidays, keys=("account_id",))


def imputation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the donor rule on hidden observed readings, per series."""
    t = MeterTables(spark, tables_dir)
    return impute.imputation_backtest(t.valid, t.holidays)


def holiday_calendar_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the holiday table and the yearly holiday rules."""
    from meterflow.sources.calendar import rule_holidays_for_years

    t = MeterTables(spark, tables_dir)
    hol = t.holidays
    years = hol.agg(F.min(F.year("date")).alias("lo"), F.max(F.year("date")).alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("year")
    )
    return cal.holiday_calendar_check(hol, rule_holidays_for_years(years))


def curated_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows in the delivery text layout, one output per source file when written."""
    t = MeterTables(spark, tables_dir)
    return impute.curated_text(impute.curate(t.parsed, t.holidays))


def file_audit(spark: SparkSession, tables_dir: str, prefix: str = "curated_", run_ts=None) -> DataFrame:
    """One audit row per raw file; the size is the file's delimited text length in bytes."""
    import datetime as dt

    from meterflow.functions.text import format_audit_time
    from meterflow.operators.audit import file_audit as audit_rows
    from meterflow.sources.delimited import RAW_READING_COLUMNS

    t = MeterTables(spark, tables_dir)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    line_bytes = F.octet_length(F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in RAW_READING_COLUMNS])) + 1
    header_bytes = len("\t".join(RAW_READING_COLUMNS)) + 1
    sizes = t.raw.groupBy("source_file").agg((F.sum(line_bytes) + header_bytes).alias("file_size"))
    return audit_rows(t.raw, format_audit_time(run_ts, "short"), prefix, sizes)


def merge_curated_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated history upserted with this run's curated rows, one row per account and time."""
    from meterflow.operators.history import merge_history, stored_history

    t = MeterTables(spark, tables_dir)
    return merge_history(stored_history(t.curated), impute.curate(t.parsed, t.holidays))
