"""Late deliveries: the changes that they make, and a history that takes them in one by one."""

from __future__ import annotations

import datetime as dt
import os

from meterflow.operators.deliveries import delivery_changes
from meterflow.operators.impute import curate
from meterflow.operators.readings import parse_readings
from meterflow.plans.deliveries import take_in_deliveries
from meterflow.sources.delimited import read_raw_readings
from oracle import diff_rows

HEADER = "Account_ID\tdate\ttime\tkwh\tpeak_kwh\n"
HOLIDAYS = "no,date,day_name\n1,01/15/18,Monday\n"


def lines(account: str, *readings: tuple[int, int, float | None]) -> str:
    return "".join(f"{account}\t01/{d:02}/18\t{h:02}:00:00\t{'' if k is None else k}\t0\n" for d, h, k in readings)


def land(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(HEADER + text)


def test_changes_of_a_late_reading(spark):
    at = lambda d, h, m=0: dt.datetime(2018, 1, d, h, m)
    rows = lambda *values: spark.createDataFrame(list(values), "account_id string, ts timestamp_ntz, kwh double")
    # The 10th at 08:15 and 08:30 are missing; the 9th gives 3 and 5 for them.
    earlier = rows(("a", at(9, 8), 1.0), ("a", at(9, 8, 15), 3.0), ("a", at(9, 8, 30), 5.0), ("b", at(10, 8), 1.0))
    earlier = earlier.unionByName(rows(("a", at(9, 8, 45), 1.0), ("a", at(10, 8), 1.0), ("a", at(10, 8, 45), 1.0)))
    new = rows(("a", at(10, 8, 15), None), ("a", at(10, 8, 15), 7.0), ("c", at(11, 8), 2.0))
    none = spark.createDataFrame([], "date date")
    found = {r.account_id: tuple(r)[1:] for r in delivery_changes(earlier, new, none, max_gap_minutes=60).collect()}
    assert found == {"a": ("1801", 2, 1, 1, 20.0, 24.0), "c": ("1801", 1, 0, 0, None, 2.0)}


def test_files_taken_in_one_by_one_equal_curating_all_at_once(spark, workdir):
    with open(f"{workdir}/holidays.csv", "w") as f:
        f.write(HOLIDAYS)
    days = [(d, 8, float(d)) for d in range(1, 12)]
    deliveries = [
        ("c.csv", lines("02", (3, 9, 1.0), (3, 12, 2.0))),
        ("b.csv", lines("01", (16, 8, 9.0), (16, 12, 4.0)) + "01\tbad\t08:00:00\t1\t0\n"),
        ("a.csv", lines("01", *days)),
        # Delivered again: one reading less, another value, and account 02 where 01 was.
        ("b.csv", lines("01", (16, 8, 5.0)) + lines("02", (4, 9, 1.0))),
        # Account 01 is no longer in it, and another file of that account follows.
        ("b.csv", lines("02", (4, 9, 1.0))),
        ("d.csv", lines("01", (12, 8, 1.0))),
        ("d.csv", lines("01", (12, 8, 1.0))),
    ]
    holidays = spark.createDataFrame([(dt.date(2018, 1, 15),)], "date date")
    root, stores = f"{workdir}/in", []
    for day, (name, text) in enumerate(deliveries, 1):
        land(root, name, text)
        got = take_in_deliveries(
            spark, root, f"{workdir}/store", f"{workdir}/audit", holidays_path=f"{workdir}/holidays.csv", run_ts=dt.datetime(2018, 5, day)
        )
        want = curate(parse_readings(read_raw_readings(spark, root)), holidays, ("account_id",))
        assert diff_rows([tuple(r) for r in got.select(want.columns).collect()], [tuple(r) for r in want.collect()]) == []
        stores.append(sorted(os.listdir(f"{workdir}/store/curated")))
    # The last delivery brought nothing new, so nothing was written.
    assert stores[-1] == stores[-2] and len(os.listdir(f"{workdir}/audit")) >= 4
