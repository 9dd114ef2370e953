"""Gap finding in meter series.

A series is the valid lines of one key (by default one account in one file).
Its distinct reading times, in time order, give the gaps: consecutive times
at least ``threshold`` apart. Slots are the expected reading times inside a
gap, stepping ``step`` from the reading before it, so a meter whose clock is
off the quarter hour is filled on its own clock.

Times are packed before they are shuffled. A reading is a whole number of
quarter hours after a time in the first quarter hour of its half day; that
time names a row, and the quarter hours are the bits of one number. A day of a
meter takes two short rows instead of 96, whose bits add up in any order and
however often a time repeats. Gaps inside a day are found in its row; a window
over one row for each day finds those between days. So no task ever holds the
lines of a series, and a hot series (a master account with many meters) spreads
over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.parsing import seconds_between

SERIES_KEYS = ("source_file", "account_id")
GAP_COLUMNS = ["gap_start", "gap_end", "gap_minutes", "n_slots"]


def packed_times(times: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Distinct times as ``keys..., base, quarters``: bit ``k`` stands for the time ``k`` quarter hours after ``base``."""
    quarter = (F.hour("ts") % 12) * 4 + F.floor(F.minute("ts") / 15).cast("int")
    rows = times.select(*keys, "ts", quarter.alias("_quarter"))
    base = F.col("ts") - F.make_dt_interval(mins=F.col("_quarter") * 15)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_quarter"))
    return rows.groupBy(*keys, base.alias("base")).agg(F.bit_or(bit).alias("quarters"))


def daily_times(times: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """``keys..., day, times``: the distinct times of each series and day, in order; ``times`` may repeat."""
    # Packed rows are few, so a series is dealt out whole, for its days and for the window over them alike.
    packed = packed_times(times, keys).repartition(*keys).groupBy(*keys, F.to_date("base").alias("day")).agg(
        F.collect_list(F.struct("base", "quarters")).alias("packed")
    )
    present = lambda row: F.filter(F.sequence(F.lit(0), F.lit(47)), lambda k: F.call_function("getbit", row["quarters"], k) == 1)
    unpacked = F.transform("packed", lambda row: F.transform(present(row), lambda k: row["base"] + F.make_dt_interval(mins=k * 15)))
    return packed.select(*keys, "day", F.sort_array(F.flatten(unpacked)).alias("times"))


def gaps_from_times(times: DataFrame, keys=SERIES_KEYS, threshold_minutes: int = 20, step_minutes: int = 15) -> DataFrame:
    """Gaps of a table of series times, in which times may repeat.

    ``n_slots`` is ``floor((gap - (threshold - step)) / step)``, computed on
    whole seconds so 34:59 gives one slot and 35:00 two.
    """
    return gaps_of_days(daily_times(times, keys), keys, threshold_minutes, step_minutes)


def gaps_of_days(days: DataFrame, keys=SERIES_KEYS, threshold_minutes: int = 20, step_minutes: int = 15) -> DataFrame:
    """Gaps of series given as one row for each day, ``keys..., day, times``, with its distinct times in order."""
    keys = list(keys)
    wide = lambda pair: seconds_between(pair["gap_start"], pair["gap_end"]) >= threshold_minutes * 60
    pair = lambda start, end: F.struct(start.alias("gap_start"), end.alias("gap_end"))
    seen = F.col("times")
    within = F.zip_with(F.slice(seen, F.lit(1), F.size(seen) - 1), F.slice(seen, F.lit(2), F.size(seen) - 1), pair)
    days = days.select(
        *keys, "day", F.get(seen, F.lit(0)).alias("first"), F.element_at(seen, -1).alias("last"), F.filter(within, wide).alias("within")
    )
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("day"))
    across = F.filter(F.array(pair(F.col("before"), F.col("first"))), wide)
    found = days.withColumn("before", before).select(*keys, F.explode(F.concat(across, "within")).alias("gap"))
    secs = seconds_between("gap.gap_start", "gap.gap_end")
    lead = (threshold_minutes - step_minutes) * 60
    return found.select(
        *keys,
        "gap.gap_start",
        "gap.gap_end",
        (secs / F.lit(60.0)).alias("gap_minutes"),
        F.floor((secs - lead) / F.lit(step_minutes * 60)).cast("bigint").alias("n_slots"),
    )


def reading_gaps(valid: DataFrame, keys=SERIES_KEYS, threshold_minutes: int = 20, step_minutes: int = 15) -> DataFrame:
    """Gaps of at least ``threshold_minutes`` between consecutive distinct times of a series."""
    return gaps_from_times(valid.select(*keys, "ts"), keys, threshold_minutes, step_minutes)


def slots_in_gaps(gaps: DataFrame, keys=SERIES_KEYS, threshold_minutes: int = 20, step_minutes: int = 15) -> DataFrame:
    """One row per missing slot: ``gap_start + k*step`` up to ``gap_end - (threshold - step)``."""
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(step_minutes))
    lead = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(threshold_minutes - step_minutes))
    return gaps.select(
        *keys,
        F.explode(F.sequence(F.col("gap_start") + step, F.col("gap_end") - lead, step)).alias("ts"),
    )


def slot_runs(gaps: DataFrame, keys=SERIES_KEYS, step_minutes: int = 15) -> DataFrame:
    """The slots of each gap as one row for each calendar date: ``keys..., date, first_ts, n_slots``."""
    step = step_minutes * 60
    after = lambda k: F.col("gap_start") + F.make_dt_interval(secs=k * step)
    # The first slot on or after midnight, counted from the reading before the gap.
    slot_from = lambda day: F.ceil(seconds_between("gap_start", F.to_timestamp_ntz(day)) / F.lit(float(step)))
    dates = F.sequence(F.to_date(after(F.lit(1))), F.to_date(after(F.col("n_slots"))), F.expr("INTERVAL 1 DAY"))
    runs = gaps.where("n_slots > 0").select(*keys, "gap_start", "n_slots", F.explode(dates).alias("date"))
    runs = runs.withColumn("_from", F.greatest(F.lit(1), slot_from(F.col("date"))))
    runs = runs.withColumn("_to", F.least(F.col("n_slots"), slot_from(F.date_add("date", 1)) - 1))
    return runs.where("_to >= _from").select(
        *keys, "date", after(F.col("_from")).alias("first_ts"), (F.col("_to") - F.col("_from") + 1).alias("n_slots")
    )


def missing_slots(valid: DataFrame, keys=SERIES_KEYS, threshold_minutes: int = 20, step_minutes: int = 15) -> DataFrame:
    """Expected reading times missing inside gaps, anchored to the reading before each gap."""
    gaps = reading_gaps(valid, keys, threshold_minutes, step_minutes)
    return slots_in_gaps(gaps, keys, threshold_minutes, step_minutes)


def long_outages(valid: DataFrame, min_minutes: float = 1440.0, keys=SERIES_KEYS) -> DataFrame:
    """Gaps of at least ``min_minutes`` (a day by default)."""
    return reading_gaps(valid, keys).where(F.col("gap_minutes") >= min_minutes)


def gap_summary_by_series(valid: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Per series: line and time counts, span, number of gaps and missing slots, completeness."""
    keys = list(keys)
    lines = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("ts").alias("n_times"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    gaps = reading_gaps(valid, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_gaps"), F.sum("n_slots").alias("n_missing")
    )
    out = lines.join(gaps, keys, "left").select(
        *keys,
        "n_lines",
        "n_times",
        "first_ts",
        "last_ts",
        F.coalesce("n_gaps", F.lit(0)).cast("bigint").alias("n_gaps"),
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
    )
    return out.withColumn("completeness", F.col("n_times") / (F.col("n_times") + F.col("n_missing")))


def cross_file_gaps(valid: DataFrame) -> DataFrame:
    """Account-wide gaps that are not a gap of any single file of that account."""
    account_gaps = reading_gaps(valid, ["account_id"])
    file_gaps = reading_gaps(valid, SERIES_KEYS).select("account_id", "gap_start", "gap_end").distinct()
    return account_gaps.join(file_gaps, ["account_id", "gap_start", "gap_end"], "left_anti").select(
        "account_id", "gap_start", "gap_end", "n_slots"
    )
