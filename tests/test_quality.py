"""Checks of readings and files against plain versions, on random rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from meterflow.operators import quality

VALID = "source_file string, line_no bigint, account_id string, ts timestamp_ntz"
START = dt.datetime(2018, 1, 1)


def random_lines(seed, n=400):
    pick = random.Random(seed)
    return [(pick.choice("fgh"), i, pick.choice("ab"), START + dt.timedelta(minutes=15 * (i + pick.choice([0, 0, 0, -40, 90])))) for i in range(n)]


def test_late_lines_are_found_across_blocks(spark):
    rows = random_lines(1)
    want = set()
    for file, line, account, ts in rows:
        before = [r[3] for r in rows if r[0] == file and r[2] == account and r[1] < line]
        if before and max(before) > ts:
            want.add((file, line, account, ts, max(before), (max(before) - ts).total_seconds() / 60))
    for block_lines in (1, 7, 100_000):
        found = quality.late_readings(spark.createDataFrame(rows, VALID), block_lines=block_lines)
        assert {tuple(r) for r in found.collect()} == want


def test_overlapping_files_meet_once(spark):
    pick = random.Random(2)
    ranges = {}
    for i in range(40):
        start = START + dt.timedelta(hours=12 * pick.randrange(60))
        ranges[f"f{i:02}", pick.choice("ab")] = start, start + dt.timedelta(hours=12 * pick.choice([0, 1, 5, 30]))
    rows = [(file, i, account, ts) for (file, account), times in ranges.items() for i, ts in enumerate(times)]
    want = sorted(
        (a[1], a[0], b[0], max(ranges[a][0], ranges[b][0]), min(ranges[a][1], ranges[b][1]))
        for a in ranges
        for b in ranges
        if a[1] == b[1] and a[0] < b[0] and max(ranges[a][0], ranges[b][0]) <= min(ranges[a][1], ranges[b][1])
    )
    assert sorted(map(tuple, quality.overlapping_files(spark.createDataFrame(rows, VALID)).collect())) == want
