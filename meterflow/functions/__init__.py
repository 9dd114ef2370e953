"""Column functions: typed parsing of delimited text and the report's text rules."""

from meterflow.functions.parsing import (
    epoch_seconds,
    parse_decimal,
    parse_holiday_date,
    parse_mdy_date,
    parse_reading_ts,
    seconds_between,
    time_of_day_seconds,
)
from meterflow.functions.text import (
    audit_time,
    format_audit_time,
    county_code,
    extract_zip,
    extrapolated_value,
    is_filled_status,
    pad_month,
    reported_period,
    year_month,
    year_part,
)

__all__ = [
    "audit_time",
    "format_audit_time",
    "county_code",
    "epoch_seconds",
    "extract_zip",
    "extrapolated_value",
    "is_filled_status",
    "pad_month",
    "parse_decimal",
    "parse_holiday_date",
    "parse_mdy_date",
    "parse_reading_ts",
    "reported_period",
    "seconds_between",
    "time_of_day_seconds",
    "year_month",
    "year_part",
]
