"""Checks and rollups of single readings, months and sales lines on small hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest

from meterflow.operators import quality, usage
from meterflow.operators.impute import donor_coverage

NOON = dt.datetime(2018, 1, 10, 12)
LATER = dt.datetime(2018, 1, 10, 13)


@pytest.fixture(scope="module")
def valid(spark):
    rows = [
        ("f", 2, "a", LATER, 1.0, 5.0),
        ("f", 3, "a", NOON, -2.0, 5.0),
        ("f", 4, "a", NOON, -2.0, 4.0),
        ("f", 5, "a", NOON, 3.0, None),
        ("g", 2, "a", NOON, None, None),
        ("g", 3, "b", NOON, 0.0, None),
        ("g", 4, "b", NOON, 0.0, None),
    ]
    return spark.createDataFrame(rows, "source_file string, line_no long, account_id string, ts timestamp_ntz, kwh double, peak_kwh double")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restated_readings_list_every_line_of_their_time(valid):
    assert rows(quality.conflicting_readings(valid)) == [("f", "a", NOON, n, kwh) for n, kwh in ((3, -2.0), (4, -2.0), (5, 3.0))]


def test_exports_count_repeated_lines(valid):
    assert rows(usage.net_export_intervals(valid)) == [("a", "1801", 2, -4.0)]


def test_the_earliest_of_equal_peaks_is_taken(valid):
    assert rows(usage.monthly_peak_demand(valid)) == [("a", "1801", 5.0, NOON)]


def test_months_are_compared_in_the_order_of_time(spark):
    months = [("a", "0001", 5.0), ("a", "9912", 2.0), ("a", "0003", None), ("a", "", 9.0), (None, "0001", 1.0)]
    monthly = spark.createDataFrame(months, "account_id string, Year_Month string, sum_kwh double")
    assert rows(usage.account_month_over_month(monthly)) == [
        ("a", "0001", 5.0, "9912", 2.0, 3.0),
        ("a", "0003", None, "0001", 5.0, None),
        ("a", "9912", 2.0, None, None, None),
    ]


def test_each_problem_of_a_sales_line_gives_a_row(spark):
    lines = [
        (1, "A", "2018", "1", "6037", "1100", 1.0),
        (2, "A", "18", "1", "06037", "1100", -1.0),
        (3, "A", "2018", None, None, None, None),
    ]
    sales = spark.createDataFrame(lines, "line_id long, utility string, year string, month string, countyCode string, NAICS string, kwh double")
    naics = spark.createDataFrame([("1100",), (None,)], "naics string")
    assert rows(usage.reported_sales_anomalies(sales, naics)) == [
        (2, "bad_county"),
        (2, "bad_period"),
        (2, "negative_kwh"),
        (3, "bad_county"),
        (3, "bad_period"),
        (3, "null_kwh"),
        (3, "unknown_naics"),
    ]


def test_coverage_lists_every_number_of_donors(spark):
    filled = spark.createDataFrame([(3,), (3,), (0,), (1,)], "n_donors int")
    assert rows(donor_coverage(filled)) == [(0, 1, 0.25), (1, 1, 0.25), (2, 0, 0.0), (3, 2, 0.5)]
    assert rows(donor_coverage(filled.limit(0))) == [(n, 0, None) for n in range(4)]
