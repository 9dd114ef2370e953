"""Monthly sums, surplus lines and area peaks on small hand-computed cases."""

from __future__ import annotations

import datetime as dt

from meterflow.operators.impute import curate
from meterflow.operators.readings import parse_readings
from meterflow.operators.surplus import area_peak_by_sector, overstated_usage
from meterflow.plans.jobs import combined_monthly_usage, load_holidays
from helpers import RAW_SCHEMA

CURATED_SCHEMA = RAW_SCHEMA + ", status string"


def curated(spark, rows):
    """Curated lines from ``(file, line, account, date, time, kwh)``."""
    return spark.createDataFrame([(*r, "0", "N") for r in rows], CURATED_SCHEMA)


def test_new_readings_stay_in_the_month_of_their_written_date(spark):
    raw = spark.createDataFrame(
        [
            ("f", 2, "1", "01/31/18", "24:00:00", "1.0", None),
            ("f", 3, "1", "01/31/18", "25:99:00", "2.0", None),
            ("f", 4, "1", "02/30/18", "00:00:00", "4.0", None),
        ],
        RAW_SCHEMA,
    )
    history = curated(spark, [("h", 2, "1", "01/02/18", "00:00:00", "8.0")])
    holidays = load_holidays(spark, None, parse_readings(raw))
    monthly = combined_monthly_usage(history, raw, curate(parse_readings(raw), holidays))
    assert {(r.Year_Month, r.sum_kwh) for r in monthly.collect()} == {("1801", 11.0), ("", 4.0)}


def test_holidays_follow_the_years_of_the_readings(spark):
    parsed = spark.createDataFrame([(dt.datetime(2035, 7, 5),)], "ts timestamp_ntz")
    dates = {r.date for r in load_holidays(spark, None, parsed).collect()}
    assert dt.date(2035, 7, 4) in dates and {d.year for d in dates} == {2034, 2035, 2036}


REPEATS = [
    ("a", 2, "1", "01/10/18", "10:00:00", "1.0"),
    ("a", 3, "1", "01/10/18", "10:00:00", "3.0"),
    ("a", 4, "1", "01/10/18", "11:15:00", "2.0"),
    ("a", 5, "1", "01/10/18", "bad", "5.0"),
    ("a", 6, "1", "01/10/18", "bad", "5.0"),
    ("b", 2, "2", "01/10/18", "10:30:00", "7.0"),
]


def test_overstated_usage_counts_repeats_and_copied_files_once(spark):
    copy = [("rerun_b", *r[1:]) for r in REPEATS if r[0] == "b"]
    rows = {tuple(r) for r in overstated_usage(curated(spark, REPEATS + copy)).collect()}
    assert rows == {("1", "1801", 1, 16.0, 14.0), ("2", "1801", 1, 14.0, 7.0)}


def test_area_peak_takes_the_earliest_hour_and_splits_it_by_sector(spark):
    customers = spark.createDataFrame(
        [("1", None, "Retail"), ("1", None, "Retail"), ("2", None, None), ("2", "North", "Retail")],
        "account_id string, electric_utility_service_area string, major_sector string",
    )
    lines = curated(spark, REPEATS + [("c", 2, "2", "01/10/18", "12:00:00", "7.0")])
    rows = {tuple(r) for r in area_peak_by_sector(lines, customers).collect()}
    ten = dt.datetime(2018, 1, 10, 10)
    assert rows == {
        (None, "1801", "Retail", ten, 2.0, 1),
        (None, "1801", None, ten, 7.0, 1),
        ("North", "1801", "Retail", ten, 7.0, 1),
    }
