"""The curated history store: one row per account and reading time, newest data winning.

An upsert is a single grouped aggregation over the union of the store and the
new rows: each ``(account_id, ts)`` keeps the row with the greatest
``(side, observed, source_file, line_no)``, new side first, observed before
filled, nulls lowest. It is idempotent, so merging the same rows twice
changes nothing, and it partial-aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import is_filled_status
from meterflow.operators.readings import parse_readings

HISTORY_COLUMNS = ["account_id", "ts", "kwh", "peak_kwh", "status", "source_file"]


def stored_history(curated_text: DataFrame) -> DataFrame:
    """Curated text lines typed like raw lines, keeping their status as given."""
    return parse_readings(curated_text, keep=("status",)).drop("valid")


def merge_history(store: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` curated rows into ``store``: ``account_id, ts, kwh, peak_kwh, status, source_file``."""

    def side(df: DataFrame, rank: int) -> DataFrame:
        # Columns that decide come first; the rest only travels with them.
        observed = (~is_filled_status("status")).alias("observed")
        row = F.struct(F.lit(rank).alias("side"), observed, "source_file", "line_no", "kwh", "peak_kwh", "status")
        return df.where(F.col("account_id").isNotNull() & F.col("ts").isNotNull()).select(
            "account_id", "ts", row.alias("row")
        )

    both = side(store, 0).unionByName(side(new, 1))
    best = both.groupBy("account_id", "ts").agg(F.max("row").alias("row"))
    return best.select("account_id", "ts", "row.kwh", "row.peak_kwh", "row.status", "row.source_file")
