"""Filling missing slots from donor readings, and the curate operator.

Each missing slot gets the same time of day on its date's donor dates. A
donor time's value is the mean non-null energy of the series' valid lines at
exactly that time (repeats and restated readings give one value); the slot's
estimate is the unweighted mean of the donor values that exist, and
``n_donors`` says how many did. Filled values never act as donors.

The whole fill is one plan over one pass of the lines. The readings of a series
and day become one row, which serves both for finding gaps and as donors. A gap
stays one row for each date that it covers and meets the days of its donor dates
by an equi-join on ``(series, date)``; only the readings that a slot needs are
spread into rows again. The job count does not grow with the number of gaps or
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.parsing import seconds_between
from meterflow.operators.calendar import donor_dates, with_donors
from meterflow.operators.gaps import SERIES_KEYS, gaps_of_days, reading_gaps, slot_runs, slots_in_gaps

CURATED_COLUMNS = ["source_file", "line_no", "account_id", "ts", "kwh", "peak_kwh", "status"]
OBSERVED, FILLED = "N", "Y"


def _slot_dates(slots: DataFrame) -> DataFrame:
    return slots.select(F.to_date("ts").alias("date")).distinct()


def slot_donor_times(slots: DataFrame, holidays: DataFrame, keys=SERIES_KEYS, n: int = 3, donors: DataFrame | None = None) -> DataFrame:
    """``keys..., ts, rank, donor_ts``: the slot's time of day on each donor date."""
    keys = list(keys)
    if donors is None:
        donors = donor_dates(_slot_dates(slots), holidays, n)
    dated = slots.withColumn("date", F.to_date("ts"))
    joined = dated.join(donors.select("date", "rank", "donor_date"), "date")
    offset = seconds_between(F.to_timestamp_ntz(F.col("date")), F.col("ts"))
    donor_ts = F.to_timestamp_ntz(F.col("donor_date")) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), offset
    )
    return joined.select(*keys, "ts", "rank", donor_ts.alias("donor_ts"))


def gap_donor_times(gaps: DataFrame, holidays: DataFrame, keys=SERIES_KEYS, n: int = 3, step_minutes: int = 15) -> DataFrame:
    """``keys..., ts, rank, donor_ts`` for every slot of ``gaps``: its time of day on each of its donor dates."""
    runs = with_donors(slot_runs(gaps, keys, step_minutes), holidays, n)
    shift = lambda k: F.make_dt_interval(secs=k * (step_minutes * 60))
    slots = runs.select(
        *keys,
        "date",
        "donors",
        F.explode(F.sequence("first_ts", F.col("first_ts") + shift(F.col("n_slots") - 1), shift(F.lit(1)))).alias("ts"),
    )
    donors = slots.select(*keys, "date", "ts", F.posexplode("donors").alias("rank", "donor_date"))
    moved = F.col("ts") + F.make_dt_interval(days=F.date_diff("donor_date", "date"))
    return donors.select(*keys, "ts", (F.col("rank") + 1).alias("rank"), moved.alias("donor_ts"))


def series_points(valid: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """One row per series and distinct reading time with its mean non-null energy (``value``)."""
    return valid.groupBy(*keys, "ts").agg(F.avg("kwh").alias("value"))


def donor_values(valid: DataFrame, keys=SERIES_KEYS, points: DataFrame | None = None) -> DataFrame:
    """Mean non-null energy per series and reading time: ``keys..., donor_ts, value``."""
    points = points if points is not None else series_points(valid, keys)
    return points.where(F.col("value").isNotNull()).select(*keys, F.col("ts").alias("donor_ts"), "value")


def daily_points(readings: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """``keys..., day, points``: the times and energies (``ts, kwh``) of each series and day as one row."""
    dated = readings.select(*keys, F.to_date("ts").alias("day"), F.struct("ts", "kwh").alias("point"))
    return dated.groupBy(*keys, "day").agg(F.collect_list("point").alias("points"))


def filled_slots(
    valid: DataFrame, holidays: DataFrame, keys=SERIES_KEYS, n: int = 3, max_gap_minutes: float | None = None
) -> DataFrame:
    """Every missing slot with its donor mean (null without donors) and donor count.

    Gaps longer than ``max_gap_minutes`` are left open, such as one that a
    wrong year in a single date opens; :func:`gaps.long_outages` lists them.
    """
    keys = list(keys)
    if "source_file" not in keys:
        # Many meters can share an account; one value for each time keeps its days short.
        valid = series_points(valid, keys).withColumnRenamed("value", "kwh")
    days = daily_points(valid, keys)
    times = F.sort_array(F.array_distinct(F.transform("points", lambda p: p["ts"])))
    gaps = gaps_of_days(days.select(*keys, "day", times.alias("times")), keys)
    if max_gap_minutes is not None:
        gaps = gaps.where(F.col("gap_minutes") <= max_gap_minutes)
    return fill_gaps(gaps, days, holidays, keys, n)


def fill_gaps(gaps: DataFrame, days: DataFrame, holidays: DataFrame, keys=SERIES_KEYS, n: int = 3, step_minutes: int = 15) -> DataFrame:
    """The slots of ``gaps`` filled from the readings of :func:`daily_points`: ``keys..., ts, kwh, n_donors``."""
    keys = list(keys)
    runs = with_donors(slot_runs(gaps, keys, step_minutes), holidays, n)
    # Two ranks of a holiday can name one date, which counts once. The row without a donor date brings the slots themselves.
    dates = F.concat(F.array(F.lit(None).cast("date")), F.array_distinct("donors"))
    asked = runs.select(*[F.col(k).alias(f"_{k}") for k in keys], "date", "first_ts", "n_slots", F.explode(dates).alias("donor_date"))
    # Compared null-safe, so that both uses of the days are the same rows and are computed once.
    same = [F.col(f"_{k}").eqNullSafe(F.col(k)) for k in keys]
    met = asked.join(days, [*same, F.col("donor_date").eqNullSafe(F.col("day"))], "left")

    step = step_minutes * 60
    later = lambda ts, k: ts + F.make_dt_interval(secs=k * step)
    found = lambda ts, kwh: F.struct(ts.alias("ts"), kwh.alias("kwh"))
    slots = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("n_slots") - 1), lambda k: found(later(F.col("first_ts"), k), F.lit(None).cast("double"))
    )
    # The slots' times of day on the donor date run from ``start`` to ``end``.
    met = met.withColumn("start", F.col("first_ts") + F.make_dt_interval(days=F.date_diff("donor_date", "date")))
    met = met.withColumn("end", later(F.col("start"), F.col("n_slots") - 1))
    needed = lambda p: p["ts"].between(F.col("start"), F.col("end")) & p["kwh"].isNotNull() & (seconds_between("start", p["ts"]) % step == 0)
    back = F.make_dt_interval(days=F.date_diff("date", "donor_date"))
    donors = F.transform(F.filter("points", needed), lambda p: found(p["ts"] + back, p["kwh"]))
    points = met.select(
        *[F.col(f"_{k}").alias(k) for k in keys], "donor_date", F.explode(F.when(F.col("donor_date").isNull(), slots).otherwise(donors)).alias("p")
    )
    values = points.select(*keys, "donor_date", "p.ts", "p.kwh").groupBy(*keys, "ts", "donor_date").agg(F.avg("kwh").alias("value"))
    return values.groupBy(*keys, "ts").agg(F.avg("value").alias("kwh"), F.count("value").cast("int").alias("n_donors"))


def donor_coverage(filled: DataFrame, n: int = 3) -> DataFrame:
    """Slots per donor count 0..n, with their share of all slots (always ``n + 1`` rows)."""
    spark = filled.sparkSession
    counts_ = filled.groupBy("n_donors").agg(F.count(F.lit(1)).alias("cnt"))
    levels = spark.range(0, n + 1).select(F.col("id").cast("int").alias("n_donors"))
    joined = levels.join(counts_, "n_donors", "left").select(
        "n_donors", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("n_slots")
    )
    # n + 1 rows only, so one window over the whole result is cheap.
    total = F.sum("n_slots").over(Window.partitionBy(F.lit(0)))
    return joined.select("n_donors", "n_slots", (F.col("n_slots") / F.when(total > 0, total)).alias("share"))


def observed_rows(parsed: DataFrame) -> DataFrame:
    """Every parsed line as an observed curated row, invalid lines included."""
    return parsed.select(
        "source_file", "line_no", "account_id", "ts", "kwh", "peak_kwh", F.lit(OBSERVED).alias("status")
    )


def filled_rows(filled: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Filled slots shaped as curated rows: no line number, peak 0.0, status ``Y``."""
    source = F.col("source_file") if "source_file" in keys else F.lit(None).cast("string")
    return filled.select(
        source.alias("source_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        "account_id",
        "ts",
        "kwh",
        F.lit(0.0).alias("peak_kwh"),
        F.lit(FILLED).alias("status"),
    )


def curate(
    parsed: DataFrame, holidays: DataFrame, keys=SERIES_KEYS, n: int = 3, max_gap_minutes: float | None = None
) -> DataFrame:
    """Observed lines flagged ``N`` plus a filled row flagged ``Y`` for every missing slot.

    ``keys`` defines a series: ``(source_file, account_id)`` curates file by
    file; ``("account_id",)`` curates each account across all its files. Gaps
    longer than ``max_gap_minutes``, if given, are not filled.
    """
    valid = parsed.where("valid")
    filled = filled_slots(valid, holidays, keys, n, max_gap_minutes)
    return observed_rows(parsed).unionByName(filled_rows(filled, keys))


def imputation_backtest(valid: DataFrame, holidays: DataFrame, keys=SERIES_KEYS, n: int = 3) -> DataFrame:
    """Hide each observed time, estimate it from its donors, and score per series.

    Only times with all ``n`` donor values present are scored: ``n_scored``,
    mean absolute error and mean signed error (bias).
    """
    keys = list(keys)
    values = donor_values(valid, keys)
    actual = values.select(*keys, F.col("donor_ts").alias("ts"), F.col("value").alias("actual"))
    # Equal donor dates are taken once, so a time has n rows only if it has n donors.
    donors = donor_dates(_slot_dates(actual), holidays, n).dropDuplicates(["date", "donor_date"])
    scored = (
        slot_donor_times(actual, holidays, [*keys, "actual"], n, donors)
        .join(values, [*keys, "donor_ts"])
        .groupBy(*keys, "ts")
        .agg(F.avg("value").alias("estimate"), F.count(F.lit(1)).alias("n_found"), F.first("actual").alias("actual"))
        .where(F.col("n_found") == n)
    )
    err = F.col("estimate") - F.col("actual")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")
    )


__all__ = [
    "CURATED_COLUMNS",
    "curate",
    "donor_coverage",
    "donor_values",
    "filled_rows",
    "filled_slots",
    "imputation_backtest",
    "observed_rows",
    "reading_gaps",
    "slot_donor_times",
    "slots_in_gaps",
]


def curated_text(curated: DataFrame) -> DataFrame:
    """Curated rows in the delivery text layout: ``MM/dd/yy`` dates and ``HH:mm:ss`` times."""
    # Cut from the zone-free text; formatting patterns would pass through the session's time zone.
    shown = F.col("ts").cast("timestamp_ntz").cast("string")
    part = lambda start, length: F.substring(shown, start, length)
    return curated.select(
        "source_file",
        F.col("account_id").alias("Account_ID"),
        F.concat_ws("/", part(6, 2), part(9, 2), part(3, 2)).alias("date"),
        part(12, 8).alias("time"),
        "kwh",
        "peak_kwh",
        "status",
    )
