"""Landing zones: which files are taken, what a run writes, and what the next run still has to do."""

from __future__ import annotations

import datetime as dt
import glob
import os

from meterflow.operators.audit import FILE_AUDIT_COLUMNS
from meterflow.plans.jobs import curate_by_account_job, merge_history_job, quarantine_job
from meterflow.plans.landing import curate_landing_job, pending_files
from meterflow.sources.delimited import scan_delimited
from meterflow.sources.landing import raw_files

HEADER = "Account_ID\tdate\ttime\tkwh\tpeak_kwh\n"
LINES = HEADER + "0000000001\t01/10/18\t00:00:00\t1.0\t2.0\n0000000001\t01/10/18\t00:45:00\t4.0\t2.0\n"


def lay_out(root: str) -> None:
    files = {
        "imd/a.csv": LINES,
        "imd/north side/a.csv": LINES.replace("\n", "\r\n"),
        "imd/header only.csv": HEADER,
        "imd/empty.csv": "",
        "imd/no_energy.csv": LINES.replace("\tkwh", "\tusage"),
        "imd/one/two/deep.csv": LINES,
        "imd/notes.txt": LINES,
        "imd_hold/held.csv": LINES,
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", newline="") as f:
            f.write(text)


def test_manifest_takes_csv_files_within_depth(spark):
    names = ["/z/imd/a.csv", "/z/imd/x/b c.csv", "/z/imd/x/y/c.csv", "/z/imd/d.CSV", "/z/imd_hold/e.csv", "/z/imd/f.csv.part"]
    files = spark.createDataFrame([(n, "é\n") for n in names], "path string, content string")
    found = {d: {(r.source_file, r.file_size) for r in raw_files(files, "/z/imd", d).collect()} for d in (0, 1, 2)}
    assert found[0] == {("a.csv", 3)}
    assert found[1] == found[0] | {("x/b c.csv", 3)}
    assert found[2] == found[1] | {("x/y/c.csv", 3)}


def test_landing_job_accounts_for_every_file_and_next_run_skips_the_curated(spark, workdir):
    lay_out(workdir)
    out, trail = f"{workdir}/curated", f"{workdir}/audit"
    unusable = curate_landing_job(spark, f"{workdir}/imd", out, trail, run_ts=dt.datetime(2018, 4, 29, 14))
    assert [(os.path.basename(r.path), r.missing) for r in unusable.collect()] == [("no_energy.csv", ["kwh"])]
    curated = spark.read.option("sep", "\t").option("header", True).csv(out)
    # Two lines and the slots 00:15 and 00:30 between them.
    assert {r.source_file: r["count"] for r in curated.groupBy("source_file").count().collect()} == {"a.csv": 4, "north side/a.csv": 4}

    audits = scan_delimited(spark, glob.glob(f"{trail}/*.csv"), FILE_AUDIT_COLUMNS)
    counts = {r.Source.split("/imd/")[1]: (r.Row_Count, r.Destination is None) for r in audits.collect()}
    assert counts == {
        "a.csv": ("2", False),
        "north side/a.csv": ("2", False),
        "header only.csv": ("0", True),
        "no_energy.csv": ("0", True),
    }
    with open(f"{workdir}/imd/new.csv", "w") as f:
        f.write(LINES)
    curate_landing_job(spark, f"{workdir}/imd", out, trail, audits=audits, run_ts=dt.datetime(2018, 4, 30, 14))
    second = scan_delimited(spark, f"{trail}/metadata_{int(dt.datetime(2018, 4, 30, 14, tzinfo=dt.timezone.utc).timestamp())}000.csv", FILE_AUDIT_COLUMNS)
    assert {r.Source.split("/imd/")[1] for r in second.collect()} == {"new.csv", "header only.csv", "no_energy.csv"}
    assert spark.read.option("sep", "\t").option("header", True).csv(out).count() == 12


def test_one_success_is_enough_and_failures_are_told_apart(spark):
    files = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "path string")
    audits = spark.createDataFrame(
        [("a", "out", "3"), ("a", None, "3"), ("b", " ", "3"), ("c", "out", "00"), ("c", "out", None), (None, "out", "1")],
        "Source string, Destination string, Row_Count string",
    )
    assert {tuple(r) for r in pending_files(files, audits).collect()} == {("b", "failed"), ("c", "failed"), ("d", "new")}


def test_quarantine_account_months_and_history_survive_a_rerun(spark, workdir):
    os.makedirs(f"{workdir}/raw")
    with open(f"{workdir}/raw/a.csv", "w") as f:
        f.write(LINES + "0000000001\t02/30/18\t00:00:00\t1.0\t2.0\n\t01/10/18\t00:00:00\t1.0\t2.0\n")
    for _ in range(2):
        quarantine_job(spark, f"{workdir}/raw", f"{workdir}/bad")
        curate_by_account_job(spark, f"{workdir}/raw", f"{workdir}/months")
    bad = spark.read.parquet(f"{workdir}/bad").collect()
    assert {(r.line_no, r.reason) for r in bad} == {(4, "bad_date"), (5, "missing_account")} and len(bad) == 2
    assert os.path.isdir(f"{workdir}/months/account=0000000001/month=2018-01")
    assert spark.read.parquet(f"{workdir}/months/account=0000000001/month=2018-01").count() == 4

    schema = "source_file string, line_no bigint, account_id string, ts timestamp_ntz, kwh double, peak_kwh double, status string"
    at = dt.datetime(2018, 1, 10)
    old = spark.createDataFrame([("f", 2, "1", at, 1.0, 0.0, "N"), ("f", 3, "2", at, 2.0, 0.0, "N")], schema)
    new = spark.createDataFrame([("g", None, "1", at, 9.0, 0.0, "Y"), ("g", 2, "1", at, 5.0, 0.0, "N"), ("g", 3, None, at, 7.0, 0.0, "N")], schema)
    merge_history_job(spark, old, f"{workdir}/history")
    for _ in range(2):
        merged = merge_history_job(spark, new, f"{workdir}/history")
        assert {(r.account_id, r.kwh, r.source_file) for r in merged.collect()} == {("1", 5.0, "g"), ("2", 2.0, "f")}
