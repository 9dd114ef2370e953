import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.functions import (
    county_code,
    extract_zip,
    extrapolated_value,
    parse_decimal,
    parse_mdy_date,
    parse_reading_ts,
    reported_period,
    year_month,
)
from meterflow.functions.parsing import TIME_PATTERN, staged_reading_columns
from meterflow.operators.readings import parse_readings


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12/25/17", dt.date(2017, 12, 25)),
        ("1/5/18", dt.date(2018, 1, 5)),
        ("01/05/2018", dt.date(2018, 1, 5)),
        ("03/04/95", dt.date(1995, 3, 4)),
        ("03/04/68", dt.date(2068, 3, 4)),
        ("02/30/18", None),
        ("NA", None),
        ("2018-01-05", None),
        (None, None),
    ],
)
def test_dates(spark, text, expected):
    assert one(spark, parse_mdy_date, text) == expected


@pytest.mark.parametrize(
    "date,time,expected",
    [
        ("01/05/18", "00:15:00", dt.datetime(2018, 1, 5, 0, 15)),
        ("01/05/18", "7:45:00", dt.datetime(2018, 1, 5, 7, 45)),
        ("01/05/18", "24:00:00", dt.datetime(2018, 1, 6, 0, 0)),
        ("12/31/17", "24:00:00", dt.datetime(2018, 1, 1, 0, 0)),
        ("01/05/18", "25:00:00", None),
        ("01/05/18", "12:00:00 PM", None),
        ("01/05/18", "12:5", None),
        ("01/05/18", None, None),
    ],
)
def test_reading_times(spark, date, time, expected):
    df = spark.createDataFrame([(date, time)], "d string, t string")
    assert df.select(parse_reading_ts("d", "t").alias("ts")).first()["ts"] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("1.5", 1.5), (" 1.5 ", 1.5), ("-0.25", -0.25), ("+2", 2.0), (".5", 0.5), ("NaN", None), ("-", None),
     ("1,204.5", None), ("kwh", None), ("Infinity", None), ("1" * 400, None), (None, None)],
)
def test_decimals(spark, text, expected):
    assert one(spark, parse_decimal, text) == expected


@pytest.mark.parametrize(
    "address,expected",
    [
        ("1 Main St, Fresno CA 93650-1234", "93650"),
        ("9 CAMINO RD CARLSBAD CA 92008", "92008"),
        ("5 Oak St Fresno CA", "5 Oak St Fresno"),
        ("12-B Elm St Reno NV 89501", "12"),
        ("1 Main St, Fresno Ca 93650", "1 Main St, Fresno Ca 93650"),
        ("CA", ""),
        (None, ""),
    ],
)
def test_zip(spark, address, expected):
    assert one(spark, extract_zip, address) == expected


def test_year_month_and_codes(spark):
    assert one(spark, year_month, "12/25/17") == "1712"
    assert one(spark, year_month, None) == ""
    assert [one(spark, county_code, v) for v in ["6037", "6037.0", "06037"]] == ["6037", "6037", "0603"]


def test_extrapolated(spark):
    df = spark.createDataFrame([("Y", 2.5), ("N", 2.5), ("y", 2.5), (None, 2.5)], "s string, k double")
    assert [r[0] for r in df.select(extrapolated_value("s", "k")).collect()] == [2.5, None, None, None]


@pytest.mark.parametrize(
    "year,month,expected",
    [("2017", "1", "1701"), ("2017", "12", "1712"), ("17", "1", "01"), (None, "1", ""), ("2017", None, ""),
     ("2017", "001", "1700")],
)
def test_reported_period(spark, year, month, expected):
    df = spark.createDataFrame([(year, month)], "y string, m string")
    assert df.select(reported_period("y", "m")).first()[0] == expected


def test_lines_are_typed_like_single_fields(spark):
    # Made-up texts, some of them deliberately malformed.
    dates = ["01/05/18", "1/5/18", "1/5/2018", "12/31/69", "12/31/68", "02/29/16", "02/30/18", "2/29/1900", "13/1/18", "1/5/018", "date", None]
    times = ["01:02:03", "1:02:03", "24:00:00", "24:00:01", "25:00:00", "1:2:3", "NA", None]
    rows = spark.createDataFrame([(d, t) for d in dates for t in times], "date string, time string")
    typed = staged_reading_columns(rows, number_cols=(), keep=("date", "time"))
    assert typed.where("_ts IS NOT NULL").count() == 6 * 3
    assert typed.where(~F.col("_ts").eqNullSafe(parse_reading_ts("date", "time"))).count() == 0


def test_a_filter_on_typed_lines_does_not_type_them_again(spark, capsys):
    columns = "source_file string, line_no long, Account_ID string, date string, time string, kwh string, peak_kwh string"
    raw = spark.createDataFrame([("f", 1, "a", "01/05/18", "00:15:00", "1", "2")], columns)
    parse_readings(raw).where("valid").select("ts").explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count(TIME_PATTERN) == 1
