import datetime as dt

import pytest

from helpers import RAW_SCHEMA, raw_rows
from meterflow.operators.gaps import missing_slots, packed_times, reading_gaps
from meterflow.operators.readings import parse_readings

D = dt.datetime(2018, 1, 10)


def valid_of(spark, rows):
    return parse_readings(spark.createDataFrame(rows, RAW_SCHEMA)).where("valid")


@pytest.mark.parametrize(
    "prev,nxt,slots",
    [
        ((0, 0, 0), (0, 15, 0), []),
        ((0, 0, 0), (0, 19, 59), []),
        ((0, 0, 0), (0, 20, 0), ["00:15"]),
        ((0, 0, 0), (0, 34, 59), ["00:15"]),
        ((0, 0, 0), (0, 35, 0), ["00:15", "00:30"]),
        ((0, 7, 0), (1, 0, 0), ["00:22", "00:37", "00:52"]),
    ],
)
def test_gap_slots(spark, prev, nxt, slots):
    a = D.replace(hour=prev[0], minute=prev[1], second=prev[2])
    b = D.replace(hour=nxt[0], minute=nxt[1], second=nxt[2])
    got = sorted(r.ts.strftime("%H:%M") for r in missing_slots(valid_of(spark, raw_rows([(a, 1), (b, 1)]))).collect())
    assert got == slots


def test_gap_across_midnight_and_whole_day(spark):
    rows = raw_rows([(D.replace(hour=23, minute=30), 1), (D + dt.timedelta(days=1, minutes=15), 1)])
    got = sorted(r.ts for r in missing_slots(valid_of(spark, rows)).collect())
    assert got == [D.replace(hour=23, minute=45), D + dt.timedelta(days=1)]
    day = raw_rows([(D, 1), (D + dt.timedelta(days=1), 1)])
    gaps = reading_gaps(valid_of(spark, day)).collect()
    assert [(g.n_slots, g.gap_minutes) for g in gaps] == [(95, 1440.0)]


def test_line_order_and_repeats_do_not_matter(spark):
    times = [D + dt.timedelta(minutes=15 * k) for k in (0, 1, 5, 6, 9)]
    rows = raw_rows([(t, 1) for t in times])
    shuffled = [rows[i] for i in (3, 0, 4, 1, 2)] + [rows[2]]
    a = sorted(tuple(r) for r in reading_gaps(valid_of(spark, rows)).collect())
    b = sorted(tuple(r) for r in reading_gaps(valid_of(spark, shuffled)).collect())
    assert a == b and [r[-1] for r in a] == [3, 2]


def test_series_are_per_file_and_account(spark):
    rows = raw_rows([(D, 1)], "a.csv") + raw_rows([(D + dt.timedelta(hours=1), 1)], "b.csv")
    assert reading_gaps(valid_of(spark, rows)).count() == 0
    assert reading_gaps(valid_of(spark, rows), keys=["account_id"]).first().n_slots == 3


def test_invalid_lines_take_no_part(spark):
    rows = raw_rows([(D, 1), (D + dt.timedelta(minutes=30), 1)])
    rows.append(("f1.csv", 9, "0000000001", "02/30/18", "00:15:00", "1", "1"))
    rows.append(("f1.csv", 10, None, "01/10/18", "00:15:00", "1", "1"))
    assert [r.ts.minute for r in missing_slots(valid_of(spark, rows)).collect()] == [15]


def test_gap_spanning_many_days_is_not_one_task(spark):
    # Readings an hour apart for three days: gaps inside days and across midnights.
    times = [D + dt.timedelta(hours=h) for h in range(72)]
    gaps = reading_gaps(valid_of(spark, raw_rows([(t, 1) for t in times]))).collect()
    assert len(gaps) == 71 and all(g.n_slots == 3 for g in gaps)


def test_times_of_a_series_are_shuffled_by_day_once(spark, capsys):
    start = dt.datetime(2018, 1, 1)
    raw = spark.createDataFrame(raw_rows([(start, 1), (start + dt.timedelta(hours=30), 1)]), RAW_SCHEMA)
    reading_gaps(parse_readings(raw).where("valid")).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    # Apart from the one by series and day, which its readers share, only the summary of days is dealt out anew.
    assert sum("ENSURE_REQUIREMENTS" in line for line in shuffles) == 1


def test_a_day_of_times_is_packed_into_two_rows(spark):
    # Seven minutes off the quarter hour, each time twice.
    times = [D + dt.timedelta(minutes=7 + 15 * i) for i in range(96)] * 2
    packed = packed_times(valid_of(spark, raw_rows([(t, 1) for t in times]))).orderBy("base").collect()
    assert [(r.base, r.quarters) for r in packed] == [(D + dt.timedelta(minutes=7 + 720 * i), 2**48 - 1) for i in range(2)]


def test_gaps_around_noon_midnight_and_between_clocks(spark):
    at = lambda hour, minute, second=0: D + dt.timedelta(hours=hour, minutes=minute, seconds=second)
    times = [at(11, 45), at(12, 30), at(12, 37, 30), at(23, 59, 59), at(24, 0), at(24, 19, 59), at(24, 40)]
    gaps = reading_gaps(valid_of(spark, raw_rows([(t, 1) for t in times]))).orderBy("gap_start").collect()
    assert [(g.gap_start, g.gap_end) for g in gaps] == [(times[0], times[1]), (times[2], times[3]), (times[5], times[6])]
