"""Typing raw meter lines and sorting out the ones that cannot be used.

A raw line becomes ``(source_file, line_no, account_id, ts, kwh, peak_kwh,
valid)``. Header lines embedded where files were concatenated are dropped;
every other line is kept, repeats included, so counts and audits stay exact.
A line is *valid* when it has an account and a reading time; only valid lines
take part in gap finding and donor lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.parsing import parse_mdy_date, staged_reading_columns, time_of_day_seconds

PARSED_COLUMNS = ["source_file", "line_no", "account_id", "ts", "kwh", "peak_kwh", "valid"]


def is_header_line(date_col: str = "date"):
    """An embedded header line: its date field is exactly the header word."""
    return F.col(date_col) == F.lit(date_col)


def drop_header_lines(raw: DataFrame, date_col: str = "date") -> DataFrame:
    """Keep lines whose date text is neither null nor the header word."""
    return raw.where(F.col(date_col).isNotNull() & ~is_header_line(date_col))


def repeated_header_rows(raw: DataFrame) -> DataFrame:
    """Header lines found inside raw files: ``source_file, line_no``."""
    return raw.where(is_header_line()).select("source_file", "line_no")


def parse_readings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed meter lines with a ``valid`` flag; embedded header lines dropped.

    Columns named in ``keep`` are carried through unchanged.
    """
    lines = drop_header_lines(raw).withColumnRenamed("Account_ID", "account_id")
    staged = staged_reading_columns(lines, keep=("source_file", "line_no", "account_id", *keep))
    typed = staged.select("source_file", "line_no", "account_id", F.col("_ts").alias("ts"), "kwh", "peak_kwh", *keep)
    return typed.withColumn("valid", F.col("account_id").isNotNull() & F.col("ts").isNotNull())


def valid_readings(parsed: DataFrame) -> DataFrame:
    """Lines usable for gap finding and donor lookup."""
    return parsed.where("valid")


def invalid_readings(raw: DataFrame) -> DataFrame:
    """Lines that cannot take part in gap finding, with the first reason that applies.

    Reasons: ``missing_account``, ``bad_date``, ``bad_time``. The raw text of
    date, time and kwh is returned unchanged for return to the utility.
    """
    lines = drop_header_lines(raw)
    reason = (
        F.when(F.col("Account_ID").isNull(), F.lit("missing_account"))
        .when(parse_mdy_date("date").isNull(), F.lit("bad_date"))
        .when(time_of_day_seconds("time").isNull(), F.lit("bad_time"))
    )
    return lines.select(
        "source_file", "line_no", "Account_ID", "date", "time", "kwh", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
