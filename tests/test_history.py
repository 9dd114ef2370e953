"""The curated history store: which row of an account's time is kept."""

import datetime as dt

from meterflow.operators.history import merge_history

SCHEMA = "source_file string, line_no long, account_id string, ts timestamp_ntz, kwh double, peak_kwh double, status string"
NOON = dt.datetime(2024, 1, 1, 12)


def test_merged_row_does_not_depend_on_the_order_of_lines(spark):
    # Made-up readings; the first two differ only in their energy.
    new = [("b", 1, "x", NOON, 2.0, 0.0, "N"), ("b", 1, "x", NOON, 1.0, 9.0, "N"), ("a", 7, "x", NOON, 5.0, 0.0, "N"), ("c", None, "x", NOON, 6.0, 0.0, "Y")]
    store = spark.createDataFrame([("z", 9, "x", NOON, 8.0, 0.0, "N"), ("z", 9, "y", NOON, 8.0, 0.0, "N")], SCHEMA)
    merged = [
        {tuple(r) for r in merge_history(store, spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()} for rows in (new, new[::-1])
    ]
    assert merged[0] == merged[1] == {("x", NOON, 2.0, 0.0, "N", "b"), ("y", NOON, 8.0, 0.0, "N", "z")}
