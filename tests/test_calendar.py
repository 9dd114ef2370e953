import datetime as dt

import pytest

from meterflow.operators.calendar import day_types, donor_dates
from meterflow.sources.calendar import rule_holidays


def d(text):
    return dt.datetime.strptime(text, "%m/%d/%y").date()


def donors_for(spark, target, holidays):
    dates = spark.createDataFrame([(d(target),)], "date date")
    hol = spark.createDataFrame([(d(h),) for h in holidays], "date date")
    rows = donor_dates(dates, hol).orderBy("rank").collect()
    return rows[0].day_type, [r.donor_date for r in rows]


CASES = [
    ("01/10/18", "workday", ["01/09/18", "01/08/18", "01/05/18"]),
    ("12/26/17", "workday", ["12/22/17", "12/21/17", "12/20/17"]),
    ("01/03/18", "workday", ["01/02/18", "12/29/17", "12/28/17"]),
    ("01/13/18", "weekend", ["01/07/18", "01/06/18", "12/31/17"]),
    ("01/14/18", "weekend", ["01/13/18", "01/07/18", "01/06/18"]),
    ("12/25/17", "holiday", ["12/24/17", "12/23/17", "12/17/17"]),
    ("01/01/18", "holiday", ["12/31/17", "12/30/17", "12/25/17"]),
]


@pytest.mark.parametrize("target,kind,expected", CASES)
def test_donor_dates(spark, target, kind, expected):
    assert donors_for(spark, target, ["12/25/17", "01/01/18", "01/15/18"]) == (kind, [d(x) for x in expected])


def test_holiday_substitution_with_veterans_day(spark):
    kind, got = donors_for(spark, "11/22/12", ["11/12/12", "11/22/12"])
    assert (kind, got) == ("holiday", [d("11/18/12"), d("11/17/12"), d("11/12/12")])


def test_two_holidays_in_a_row_are_both_skipped(spark):
    kind, got = donors_for(spark, "12/28/17", ["12/25/17", "12/26/17", "12/27/17"])
    assert got == [d("12/22/17"), d("12/21/17"), d("12/20/17")]


def test_holiday_on_weekend_is_holiday(spark):
    dates = spark.createDataFrame([(d("07/04/20"),)], "date date")
    hol = spark.createDataFrame([(d("07/04/20"),)], "date date")
    assert day_types(dates, hol).first().day_type == "holiday"


def test_rule_holidays(spark):
    got = {r.date for r in rule_holidays(spark, 2017, 2018).collect()}
    for text in ["01/02/17", "01/16/17", "02/20/17", "05/29/17", "07/04/17", "09/04/17", "10/09/17",
                 "11/10/17", "11/23/17", "12/25/17", "01/01/18", "05/28/18", "11/12/18", "11/22/18"]:
        assert d(text) in got
    assert len(got) == 20


def test_donors_equal_a_day_by_day_search(spark):
    # Crowded holidays, among them whole weeks, so that donors lie far back.
    days = [dt.date(2017, 12, 1) + dt.timedelta(i) for i in range(70)]
    holidays = {x for i, x in enumerate(days) if i % 7 in (2, 3) or 20 < i < 36}
    hol = spark.createDataFrame([(x,) for x in sorted(holidays)] * 2, "date date")
    got = {(r.date, r["rank"]): r.donor_date for r in donor_dates(spark.createDataFrame([(x,) for x in days], "date date"), hol, 4).collect()}
    for day in days:
        back = [day - dt.timedelta(i) for i in range(1, 90)]
        if day in holidays or day.weekday() > 4:
            found = [x for x in back if x.weekday() > 4][:4]
        else:
            found = [x for x in back if x.weekday() < 5 and x not in holidays][:4]
        if day in holidays:
            found = [min((h for h in holidays if x < h < day), default=x) for x in found]
        assert [got[day, i] for i in range(1, 5)] == found
