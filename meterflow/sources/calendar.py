"""Holiday calendars: parsed from a holiday table or generated from the yearly rules.

The generated calendar carries ten holidays a year: January 1, July 4,
November 11 and December 25 (a Saturday moves to Friday, a Sunday to Monday);
the third Monday of January and of February; the last Monday of May; the first
Monday of September; the second Monday of October; the fourth Thursday of
November. A caller's table overrides it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.parsing import parse_holiday_date

# Fixed-date holidays as (month, day), moved off weekends.
FIXED_HOLIDAYS = [(1, 1), (7, 4), (11, 11), (12, 25)]
# Floating holidays as (month, weekday with Monday=1, occurrence); occurrence -1 is the last.
FLOATING_HOLIDAYS = [(1, 1, 3), (2, 1, 3), (5, 1, -1), (9, 1, 1), (10, 1, 2), (11, 4, 4)]


def holiday_dates(holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Distinct holiday dates (column ``date``) of a holiday table with ``MM/dd/yy`` text."""
    return holidays.select(parse_holiday_date(date_col).alias("date")).where("date IS NOT NULL").distinct()


def _weekday(d: Column) -> Column:
    """Monday=1 ... Sunday=7."""
    return F.weekday(d) + 1


def _observed(d: Column) -> Column:
    wd = _weekday(d)
    return F.when(wd == 6, F.date_sub(d, 1)).when(wd == 7, F.date_add(d, 1)).otherwise(d)


def _nth_weekday(year: Column, month: int, weekday: int, occurrence: int) -> Column:
    if occurrence > 0:
        first = F.make_date(year, F.lit(month), F.lit(1))
        shift = (F.lit(weekday) - _weekday(first) + 7) % 7
        return F.date_add(first, shift + 7 * (occurrence - 1))
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    back = (_weekday(last) - F.lit(weekday) + 7) % 7
    return F.date_sub(last, back)


def rule_dates(year: Column) -> Column:
    """Array of the ten rule holidays of ``year``."""
    fixed = [_observed(F.make_date(year, F.lit(m), F.lit(d))) for m, d in FIXED_HOLIDAYS]
    floating = [_nth_weekday(year, m, wd, n) for m, wd, n in FLOATING_HOLIDAYS]
    return F.array(*fixed, *floating)


def rule_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Generated holiday dates (column ``date``) for the years in the closed range."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    return years.select(F.explode(rule_dates(F.col("year"))).alias("date"))


def rule_holidays_for_years(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Generated holiday dates for each year in a DataFrame of years."""
    return years.select(F.explode(rule_dates(F.col(year_col).cast("int"))).alias("date"))
