"""Typed parsing of meter text fields as Spark Column expressions.

Raw interval files carry every field as text. Dates come as month/day/year
with one- or two-digit month and day and a two- or four-digit year; times as
``H:MM:SS`` or ``HH:MM:SS`` where ``24:00:00`` means the midnight after the
date; energy as plain decimals that may be padded with blanks. Anything else
parses to null rather than failing the job, so one bad line never stops a run.
All expressions are built-ins and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$"
TIME_PATTERN = r"^(\d{1,2}):([0-5]\d):([0-5]\d)$"
# How most lines give date and time, tested as one text.
USUAL_PATTERN = r"^\d\d/\d\d/\d\d \d\d:[0-5]\d:[0-5]\d\z"
DECIMAL_PATTERN = r"^[ \t]*([+-]?(\d+\.?\d*|\.\d+))[ \t]*$"

# Two-digit years at or above this pivot belong to the 1900s, below it to the 2000s.
CENTURY_PIVOT = 69


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_from_text(text: Column, pivot: int | None) -> Column:
    # One pattern test, then cheap splitting: the pattern guarantees three digit groups.
    parts = F.split(text, "/")
    month = F.get(parts, 0).try_cast("int")
    day = F.get(parts, 1).try_cast("int")
    year_text = F.get(parts, 2)
    year = year_text.try_cast("int")
    if pivot is None:
        full_year = F.when(F.length(year_text) == 2, year + 2000).otherwise(year)
    else:
        century = F.when(year >= pivot, F.lit(1900)).otherwise(F.lit(2000))
        full_year = year + F.when(F.length(year_text) == 2, century).otherwise(F.lit(0))
    midnight = F.try_make_timestamp_ntz(full_year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(DATE_PATTERN), F.to_date(midnight))


def parse_mdy_date(c) -> Column:
    """Month/day/year text to a date; two-digit years 69-99 are 19xx, 00-68 20xx.

    Impossible dates such as ``02/30/18`` and any other shape give null.
    """
    return _date_from_text(_col(c), CENTURY_PIVOT)


def parse_holiday_date(c) -> Column:
    """Holiday calendar text ``MM/dd/yy``; two-digit years always mean 20xx."""
    return _date_from_text(_col(c), None)


def time_of_day_seconds(c) -> Column:
    """Seconds after midnight for ``H:MM:SS``; ``24:00:00`` gives 86400; else null."""
    text = _col(c)
    parts = F.split(text, ":")
    hour = F.get(parts, 0).try_cast("int")
    secs = hour * 3600 + F.get(parts, 1).try_cast("int") * 60 + F.get(parts, 2).try_cast("int")
    regular = F.when(text.rlike(TIME_PATTERN), F.when(hour <= 23, secs))
    return F.when(text == "24:00:00", F.lit(86400)).otherwise(regular)


def parse_reading_ts(date_text, time_text) -> Column:
    """Wall-clock reading time from the date and time fields, null if either is bad."""
    day = parse_mdy_date(date_text)
    secs = time_of_day_seconds(time_text)
    return F.to_timestamp_ntz(day) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def staged_reading_columns(lines, date_col: str = "date", time_col: str = "time", number_cols=("kwh", "peak_kwh"), keep=()):
    """Parse date, time and numbers of ``lines``; returns ``_ts`` and the numbers.

    Every line passes here. So the fields are put in the order of a standard
    timestamp and cast once, which costs a fraction of splitting them and
    building times. The time is the only element of an exploded array: a filter
    on it then uses the value, where it would else repeat the whole expression.
    """
    d, t = F.col(date_col), F.col(time_col)
    dash, part = F.lit("-"), lambda start, length: F.substring(d, start, length)
    century = F.when(part(-2, 2) >= str(CENTURY_PIVOT), F.lit("19")).otherwise(F.lit("20"))
    short_year = part(-3, 1) == "/"
    month_day = F.replace(F.substring_index(d, "/", 2), F.lit("/"), dash)
    full_year = F.lpad(F.substring_index(d, "/", -1).try_cast("int").cast("string"), 4, "0")
    ordered = F.when(short_year, F.concat(century, part(-2, 2), dash, month_day)).otherwise(F.concat(full_year, dash, month_day))
    day = F.when(d.rlike(DATE_PATTERN), ordered)
    midnight_after = F.to_timestamp_ntz(F.date_add(day.try_cast("date"), 1))
    # The parts of ``MM/dd/yy`` have fixed places.
    usual = F.concat(century, part(7, 2), dash, part(1, 2), dash, part(4, 2), F.lit(" "), t)
    ts = (
        F.when(t == "24:00:00", midnight_after)
        .when(F.concat(d, F.lit(" "), t).rlike(USUAL_PATTERN), usual.try_cast("timestamp_ntz"))
        .when(t.rlike(TIME_PATTERN), F.concat(day, F.lit(" "), t).try_cast("timestamp_ntz"))
    )
    return lines.select(*keep, F.explode(F.array(ts)).alias("_ts"), *[_plain_decimal(F.col(c)).alias(c) for c in number_cols])


def _plain_decimal(text: Column) -> Column:
    # The cast passes over blanks around a number; the pattern leaves no NaN, but digits enough for infinity.
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_decimal(c) -> Column:
    """Plain signed decimal text, blanks around allowed; other text, NaN and infinity give null."""
    text = _col(c)
    value = F.trim(text, F.lit(" \t")).try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(text.rlike(DECIMAL_PATTERN), F.when(finite, value))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` on the wall clock (no time zone)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp, time-zone free."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))
