"""Readers: stored tables, raw delimited meter files and the holiday calendar."""

from meterflow.sources.calendar import holiday_dates, rule_holidays
from meterflow.sources.delimited import RAW_READING_COLUMNS, read_raw_readings, scan_delimited
from meterflow.sources.tables import read_table

__all__ = [
    "RAW_READING_COLUMNS",
    "holiday_dates",
    "read_raw_readings",
    "read_table",
    "rule_holidays",
    "scan_delimited",
]
