"""Day types and donor dates: which earlier days may stand in for a missing reading.

Every date is a *holiday* (listed in the calendar), else a *weekend* (Saturday
or Sunday), else a *workday*. A workday takes the latest earlier Monday-to-
Friday dates that are not holidays; a weekend takes the latest earlier
Saturdays and Sundays; a holiday takes the weekend list and swaps each of its
dates for the earliest holiday strictly between it and the target, if any.

Donors come from counting, not from searching back. Weekdays are numbered
from a fixed Monday on; taking out the holidays before each of them numbers the
workdays. The donors of a date are the last numbers before its own, and a
number leads back to its date in the same way. So donors are an expression of a
date and the holidays, exact for any holiday table, however far back they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLIDAY, WEEKEND, WORKDAY = "holiday", "weekend", "workday"


def _is_weekend(d) -> F.Column:
    return F.weekday(d) >= 5


def with_day_type(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """``rows`` (with a column ``date``) and their ``day_type``; holidays win over weekends."""
    hol = holidays.select("date", F.lit(True).alias("_hol")).distinct()
    day_type = F.when(F.col("_hol"), F.lit(HOLIDAY)).when(_is_weekend(F.col("date")), F.lit(WEEKEND)).otherwise(F.lit(WORKDAY))
    return rows.join(hol, "date", "left").withColumn("day_type", day_type).drop("_hol")


def day_types(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """``date, day_type`` for each distinct date of ``dates`` (column ``date``)."""
    return with_day_type(dates.select("date").distinct(), holidays)


def date_span(dates: DataFrame) -> DataFrame:
    """Every calendar date from the earliest to the latest of ``dates`` (column ``date``)."""
    bounds = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date")
    )


MONDAY = "DATE'1970-01-05'"


def _weekdays_before(d: Column) -> Column:
    """Mondays to Fridays from the first Monday of all to the day before ``d``."""
    x = F.date_diff(d, F.expr(MONDAY))
    return 5 * F.floor(x / 7) + F.least(F.pmod(x, F.lit(7)), F.lit(5))


def _dated(number: Column, per_week: int, first: int) -> Column:
    """The date of a numbered day, of which each week has ``per_week``, starting ``first`` days after Monday."""
    days = 7 * F.floor(number / per_week) + first + F.pmod(number, F.lit(per_week))
    return F.date_add(F.expr(MONDAY), days.cast("int"))


def holiday_row(holidays: DataFrame) -> DataFrame:
    """All holidays as one row, ``_holidays``: ``days``, the weekdays among them, and the workdays before each."""
    days = holidays.agg(F.array_sort(F.collect_set("date")).alias("days"))
    days = days.withColumn("closed", F.filter("days", lambda d: ~_is_weekend(d)))
    before = F.transform("closed", lambda d, i: _weekdays_before(d) - i)
    return days.select(F.struct("days", "closed", before.alias("before")).alias("_holidays"))


def workday_donors(date: Column, holidays: Column, ranks: list[int]) -> Column:
    """The last workdays before ``date``, by rank, as an array."""
    number = _weekdays_before(date) - F.size(F.filter(holidays["closed"], lambda h: h < date))
    # Each step works on the values of the one before, so that no expression is nested in another many times over.
    workdays = F.transform(F.array(*map(F.lit, ranks)), lambda rank: number - rank)
    weekdays = F.transform(workdays, lambda k: k + F.size(F.filter(holidays["before"], lambda b: b <= k)))
    return F.transform(weekdays, lambda k: _dated(k, 5, 0))


def weekend_donor(date: Column, rank: Column) -> Column:
    """The ``rank``-th last Saturday or Sunday before ``date``."""
    x = F.date_diff(date, F.expr(MONDAY))
    return _dated(2 * F.floor(x / 7) + F.greatest(F.pmod(x, F.lit(7)) - 5, F.lit(0)) - rank, 2, 5)


def with_donors(rows: DataFrame, holidays: DataFrame, n: int = 3) -> DataFrame:
    """``rows`` (with a column ``date``), their ``day_type`` and ``donors``, the ``n`` donor dates in order of rank."""
    date, known = F.col("date"), F.col("_holidays")
    kind = F.when(F.array_contains(known["days"], date), HOLIDAY).when(_is_weekend(date), WEEKEND).otherwise(WORKDAY)
    ranks = list(range(1, n + 1))
    weekend = F.array(*[weekend_donor(date, F.lit(rank)) for rank in ranks])
    swapped = F.transform(weekend, lambda w: F.coalesce(F.array_min(F.filter(known["days"], lambda h: (h > w) & (h < date))), w))
    donors = (
        F.when(F.col("day_type") == WORKDAY, workday_donors(date, known, ranks))
        .when(F.col("day_type") == WEEKEND, weekend)
        .otherwise(swapped)
    )
    # Joined as a row, the holidays are a value to later steps, not a subquery repeated in each expression.
    typed = rows.crossJoin(F.broadcast(holiday_row(holidays))).withColumn("day_type", kind)
    return typed.withColumn("donors", donors).drop("_holidays")


def donor_dates(dates: DataFrame, holidays: DataFrame, n: int = 3) -> DataFrame:
    """``date, day_type, rank, donor_date`` with ``n`` ranked donor dates for each distinct date of ``dates``."""
    found = with_donors(dates.select("date").where("date IS NOT NULL").distinct(), holidays, n)
    return found.select("date", "day_type", F.posexplode("donors").alias("rank", "donor_date")).withColumn("rank", F.col("rank") + 1)


def holiday_calendar_check(holidays: DataFrame, rules: DataFrame) -> DataFrame:
    """Dates in exactly one of the holiday table and the rule calendar: ``date, in_table, in_rule``."""
    table = holidays.select("date", F.lit(True).alias("in_table")).distinct()
    rule = rules.select("date", F.lit(True).alias("in_rule")).distinct()
    both = table.join(rule, "date", "full")
    return both.select(
        "date",
        F.coalesce("in_table", F.lit(False)).alias("in_table"),
        F.coalesce("in_rule", F.lit(False)).alias("in_rule"),
    ).where(F.col("in_table") != F.col("in_rule"))
