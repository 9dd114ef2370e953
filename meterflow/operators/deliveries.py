"""What a late delivery changes: gaps that it closes, estimates that it replaces and the months concerned.

A series is one account over all its deliveries. Only accounts with new lines
can change, so all others are left out before anything is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.impute import filled_slots

KEYS = ["account_id"]


def month_of(ts: str = "ts") -> Column:
    """``yyMM`` of a wall-clock time, whatever the session's time zone."""
    shown = F.col(ts).cast("string")
    return F.concat(F.substring(shown, 3, 2), F.substring(shown, 6, 2))


def delivery_changes(
    earlier: DataFrame, new: DataFrame, holidays: DataFrame, n: int = 3, max_gap_minutes: float | None = None
) -> DataFrame:
    """Per account with a new line, and month: what taking in ``new`` changes.

    ``earlier`` and ``new`` are valid readings (account_id, ts, kwh). Returns
    account_id, Year_Month, n_new (new lines), n_replaced (estimated times that
    a new line gives), n_filled (times estimated afterwards), old_kwh and
    new_kwh (energy before and after, measured and estimated).
    """
    columns = ["account_id", "ts", "kwh"]
    new = new.select(*columns)
    before = earlier.select(*columns).join(new.select("account_id").distinct(), "account_id", "left_semi")
    old_fills = filled_slots(before, holidays, KEYS, n, max_gap_minutes)
    new_fills = filled_slots(before.unionByName(new), holidays, KEYS, n, max_gap_minutes)
    arrived = new.select("account_id", "ts").distinct().withColumn("late", F.lit(1))
    old_fills = old_fills.join(arrived, ["account_id", "ts"], "left")

    zero, none = F.lit(0), F.lit(None).cast("double")

    def part(rows: DataFrame, n_new=zero, n_replaced=zero, n_filled=zero, old=none, now=none) -> DataFrame:
        counts = {"n_new": n_new, "n_replaced": n_replaced, "n_filled": n_filled}
        values = [c.cast("bigint").alias(k) for k, c in counts.items()]
        return rows.select("account_id", month_of().alias("Year_Month"), *values, old.alias("old_kwh"), now.alias("new_kwh"))

    kwh = F.col("kwh")
    rows = part(before, old=kwh, now=kwh).unionByName(part(new, n_new=F.lit(1), now=kwh))
    rows = rows.unionByName(part(old_fills, n_replaced=F.coalesce("late", zero), old=kwh))
    rows = rows.unionByName(part(new_fills, n_filled=F.lit(1), now=kwh))
    return rows.groupBy("account_id", "Year_Month").agg(
        *(F.sum(c).alias(c) for c in ("n_new", "n_replaced", "n_filled", "old_kwh", "new_kwh"))
    )
