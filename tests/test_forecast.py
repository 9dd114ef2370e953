"""Forecasts on small series made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import quarter_hours
from meterflow.operators import forecast
from meterflow.operators.impute import series_points
from meterflow.plans.catalog import MeterTables
from meterflow.plans.forecasts import demand_forecast, forecast_job
from meterflow.sinks import read_version

VALID = "source_file string, account_id string, ts timestamp_ntz, kwh double"
START = dt.datetime(2018, 1, 1)
WEEK = dt.timedelta(days=7)


def load(ts):
    """Energy that depends on the hour and on whether people work."""
    return ts.hour + (100.0 if ts.weekday() < 5 and ts.date() != dt.date(2018, 1, 15) else 0.0)


def series(account, end, start=START, value=load):
    return [("f", account, ts, value(ts)) for ts in quarter_hours(start, end)]


@pytest.fixture(scope="module")
def holidays(spark):
    return spark.createDataFrame([(dt.date(2018, 1, 15),)], "date date")


def test_regular_load_is_forecast_exactly_when_the_hour_has_no_say(spark, holidays, monkeypatch):
    monkeypatch.setattr(forecast, "HOUR_WEIGHT", 1e-12)
    end = START + 3 * WEEK - dt.timedelta(minutes=15)
    rows = series("a", end) + series("a", end)[:50] + series("short", START + dt.timedelta(days=13, hours=23))
    rows += [("f", "a", end + dt.timedelta(minutes=15), None)]
    found = forecast.last_week_forecast(spark.createDataFrame(rows, VALID), holidays).collect()
    assert sorted(r.ts for r in found) == [t for t in quarter_hours(START, end) if t > end - WEEK]
    assert {r.account_id for r in found} == {"a"}
    assert all(r.actual_kwh == load(r.ts) and r.forecast_kwh == pytest.approx(load(r.ts), abs=1e-6) for r in found)


def test_recent_days_weigh_more_and_the_hour_steadies_the_mean(spark, holidays):
    # Three Tuesdays at noon, of which the last is forecast, and one reading on a Sunday at the same hour.
    times = {dt.datetime(2018, 1, 2, 12): 1.0, dt.datetime(2018, 1, 7, 12, 30): 7.0, dt.datetime(2018, 1, 9, 12): 2.0, dt.datetime(2018, 1, 16, 12): 9.0}
    rows = [("f", "a", ts, kwh) for ts, kwh in times.items()]
    (found,) = forecast.last_week_forecast(spark.createDataFrame(rows, VALID), holidays).collect()
    old, sunday = 2 ** (-7 / 28), 2 ** (-2 / 28)
    hour = (old * 1 + sunday * 7 + 2) / (old + sunday + 1)
    assert found.forecast_kwh == pytest.approx((old * 1 + 2 + hour) / (old + 1 + 1))


def test_readings_of_the_forecast_week_change_no_forecast(spark, holidays):
    end = START + 3 * WEEK
    changed = lambda ts: load(ts) if ts <= end - WEEK else -5.0
    one, two = (
        {(r.account_id, r.ts): r.forecast_kwh for r in forecast.last_week_forecast(spark.createDataFrame(rows, VALID), holidays).collect()}
        for rows in (series("a", end) + series("b", end), series("a", end, value=changed) + series("b", end))
    )
    assert one == pytest.approx(two) and len(one) == 2 * 672


def test_coming_week_follows_the_clock_of_each_meter(spark, holidays):
    last = dt.datetime(2018, 1, 3, 10, 7)
    rows = [("f", "single", last, 4.0), ("f", "single", last + dt.timedelta(hours=1), None), ("f", "old", dt.datetime(1, 1, 1), 3.0), ("f", "old", last, 5.0)]
    found = forecast.coming_week_forecast(spark.createDataFrame(rows, VALID), holidays).collect()
    for account in ("single", "old"):
        times = sorted(r.ts for r in found if r.account_id == account)
        assert times == [last + dt.timedelta(minutes=15 * i) for i in range(1, 673)]
    assert {r.forecast_kwh for r in found if r.account_id == "single"} == {4.0}
    assert all(3 <= r.forecast_kwh <= 5 for r in found if r.account_id == "old")


def test_no_readings_give_no_forecasts(spark, holidays):
    nothing = spark.createDataFrame([], VALID)
    assert forecast.last_week_forecast(nothing, holidays).count() == 0
    assert forecast.coming_week_forecast(nothing, holidays).count() == 0


def test_job_writes_the_coming_week_of_raw_files(spark, workdir):
    lines = ["Account_ID\tdate\ttime\tkwh\tpeak_kwh", "a\t12/31/17\t23:45:00\t2.0\t1.0", "a\t12/31/17\t23:30:00\t2.0\t1.0"]
    path = os.path.join(workdir, "one.csv")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    forecast_job(spark, path, os.path.join(workdir, "forecast"))
    written = read_version(spark, os.path.join(workdir, "forecast"))
    assert written.count() == 672
    assert {r.forecast_kwh for r in written.collect()} == {2.0}


def test_forecasts_beat_repeating_the_week_before(spark, sf001):
    keys = ["source_file", "account_id", "ts"]
    rows = demand_forecast(spark, sf001).toPandas()
    assert rows.forecast_kwh.notna().all() and not rows.duplicated(keys).any()
    before = series_points(MeterTables(spark, sf001).valid).toPandas()
    before["ts"] += WEEK
    both = rows.merge(before.dropna(), on=keys)
    error = lambda guess: (both[guess] - both.actual_kwh).abs().mean()
    assert len(both) > 1000 and error("forecast_kwh") < 0.8 * error("value")
