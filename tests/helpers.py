"""Small builders of raw meter lines for tests."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = "source_file string, line_no bigint, Account_ID string, date string, time string, kwh string, peak_kwh string"


def raw_rows(readings, source_file="f1.csv", account="0000000001", start_line=2):
    """Raw lines from ``(datetime, kwh)`` pairs, written the way meter files write them."""
    rows = []
    for i, (ts, kwh) in enumerate(readings):
        rows.append(
            (source_file, start_line + i, account, ts.strftime("%m/%d/%y"), ts.strftime("%H:%M:%S"),
             None if kwh is None else str(kwh), "1.0")
        )
    return rows


def quarter_hours(start: dt.datetime, end: dt.datetime):
    t = start
    while t <= end:
        yield t
        t += dt.timedelta(minutes=15)
