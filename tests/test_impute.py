import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import RAW_SCHEMA, quarter_hours
from meterflow.operators.impute import curate, filled_slots, imputation_backtest
from meterflow.operators.readings import parse_readings
from meterflow.operators.usage import monthly_usage_of_curated_rows

START, END = dt.datetime(2017, 12, 16), dt.datetime(2018, 1, 14, 23, 45)
HOLIDAYS = [dt.date(2017, 12, 25), dt.date(2018, 1, 1)]
REMOVED = {
    dt.datetime(2018, 1, 10, 1): 7.333333,
    dt.datetime(2017, 12, 26, 2): 21.0,
    dt.datetime(2018, 1, 3, 3): 19.666667,
    dt.datetime(2018, 1, 13, 4): 14.666667,
    dt.datetime(2018, 1, 14, 5): 8.666667,
    dt.datetime(2017, 12, 25, 6): 21.333333,
    dt.datetime(2018, 1, 1, 7): 28.666667,
}


def dense(spark, removed):
    rows = []
    for i, t in enumerate(quarter_hours(START, END)):
        if t not in removed:
            rows.append(("f.csv", i + 2, "0000000001", t.strftime("%m/%d/%y"), t.strftime("%H:%M:%S"), str(t.day), "1"))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def run(spark, removed):
    hol = spark.createDataFrame([(h,) for h in HOLIDAYS], "date date")
    return curate(parse_readings(dense(spark, removed)), hol)


def test_dense_month_fill(spark):
    out = run(spark, set(REMOVED))
    counts = {r.status: r["count"] for r in out.groupBy("status").count().collect()}
    assert counts == {"N": 2873, "Y": 7}
    filled = {r.ts: r for r in out.where("status = 'Y'").collect()}
    for ts, value in REMOVED.items():
        assert filled[ts].kwh == pytest.approx(value, abs=1e-5)
        assert filled[ts].peak_kwh == 0.0 and filled[ts].line_no is None
    monthly = {r.Year_Month: r for r in monthly_usage_of_curated_rows(out).collect()}
    assert monthly["1712"].sum_kwh == pytest.approx(36087.333333, abs=1e-5)
    assert monthly["1712"].sum_Extrapolated_value == pytest.approx(42.333333, abs=1e-5)
    assert monthly["1801"].sum_kwh == pytest.approx(10118.0, abs=1e-5)
    assert monthly["1801"].sum_Extrapolated_value == pytest.approx(79.0, abs=1e-5)


def test_partial_and_missing_donors(spark):
    extra = {dt.datetime(2017, 12, 20, 9), dt.datetime(2017, 12, 19, 8), dt.datetime(2017, 12, 16, 10)}
    out = run(spark, set(REMOVED) | extra)
    filled = {r.ts: r.kwh for r in out.where("status = 'Y'").collect()}
    assert filled[dt.datetime(2017, 12, 20, 9)] == pytest.approx(18.5)
    assert filled[dt.datetime(2017, 12, 19, 8)] == pytest.approx(18.0)
    assert filled[dt.datetime(2017, 12, 16, 10)] is None


def test_curating_the_output_again_finds_no_slot(spark):
    out = run(spark, set(REMOVED))
    again = out.select(
        "source_file",
        F.lit(1).cast("bigint").alias("line_no"),
        F.col("account_id").alias("Account_ID"),
        F.date_format("ts", "MM/dd/yy").alias("date"),
        F.date_format("ts", "HH:mm:ss").alias("time"),
        F.coalesce(F.col("kwh"), F.lit(0.0)).cast("string").alias("kwh"),
        F.col("peak_kwh").cast("string").alias("peak_kwh"),
    )
    hol = spark.createDataFrame([(h,) for h in HOLIDAYS], "date date")
    assert curate(parse_readings(again), hol).where("status = 'Y'").count() == 0


def test_observed_rows_survive_unchanged(spark):
    raw = dense(spark, set(REMOVED))
    parsed = parse_readings(raw).drop("valid")
    out = run(spark, set(REMOVED)).where("status = 'N'").drop("status")
    assert parsed.exceptAll(out).count() == 0 and out.exceptAll(parsed).count() == 0


def test_backtest_scores_times_with_all_donors(spark):
    hol = spark.createDataFrame([(h,) for h in HOLIDAYS], "date date")
    [row] = imputation_backtest(parse_readings(dense(spark, set())).where("valid"), hol).collect()
    # The donors of each date from the first one on that has three; a value is the day of the month.
    days = [START.date() + dt.timedelta(days=i) for i in range(30)]
    free = lambda d: d.weekday() < 5 and d not in HOLIDAYS
    errors = []
    for day in days:
        alike = free if free(day) else lambda d: d.weekday() >= 5
        donors = [day - dt.timedelta(days=i) for i in range(1, 30) if alike(day - dt.timedelta(days=i))][:3]
        if day in HOLIDAYS:
            donors = [min((h for h in HOLIDAYS if d < h < day), default=d) for d in donors]
        if len(set(donors) & set(days)) == 3:
            errors.append(sum(d.day for d in donors) / 3 - day.day)
    assert row.n_scored == 96 * len(errors)
    assert row.mae == pytest.approx(sum(map(abs, errors)) / len(errors))
    assert row.bias == pytest.approx(sum(errors) / len(errors))


def test_gaps_and_donors_come_from_one_pass_over_the_lines(spark, capsys, workdir):
    hol = spark.createDataFrame([(h,) for h in HOLIDAYS], "date date")
    dense(spark, set(REMOVED)).write.parquet(f"{workdir}/lines")
    filled = filled_slots(parse_readings(spark.read.parquet(f"{workdir}/lines")).where("valid"), hol)
    assert filled.count() == len(REMOVED)
    filled.collect()
    capsys.readouterr()
    filled.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final
