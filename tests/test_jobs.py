"""File round trips of the batch jobs on small raw files written by the test."""

import datetime as dt
import glob
import os

from meterflow.plans.jobs import compact_job, curate_and_reconcile_job, curate_job, report_inputs, report_job
from meterflow.sources.delimited import read_raw_readings

RUN = dt.datetime(2018, 4, 29, 14, 19, 30)


def write_raw(folder, name, lines, header="Account_ID\tdate\ttime\tkwh\tpeak_kwh"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(header + "\n" + "\n".join(lines) + "\n")


def raw_files(folder):
    write_raw(folder, "imd_a.csv", [
        "0000000001\t01/10/18\t00:00:00\t1.0\t2.0",
        "0000000001\t01/10/18\t00:45:00\t 4.0 \t2.0",
        "Account_ID\tdate\ttime\tkwh\tpeak_kwh",
        "0000000001\t1/10/2018\t01:00:00\tNaN\t",
        "0000000001\t01/10/18",
    ])
    # Columns in another order: bound by header names.
    write_raw(folder, "imd_b.csv", ["2.5\t01/09/18\t0000000002\t23:30:00\t1", "3.5\t01/09/18\t0000000002\t24:00:00\t1"],
              header="kwh\tdate\tAccount_ID\ttime\tpeak_kwh")


def test_raw_reader_numbers_lines_and_binds_by_name(spark, workdir):
    raw_files(f"{workdir}/raw")
    rows = {(r.source_file, r.line_no): r for r in read_raw_readings(spark, f"{workdir}/raw").collect()}
    assert rows[("imd_a.csv", 2)].kwh == "1.0"
    assert rows[("imd_a.csv", 4)].date == "date"
    assert rows[("imd_a.csv", 6)].time is None and rows[("imd_a.csv", 6)].date == "01/10/18"
    assert rows[("imd_b.csv", 3)].Account_ID == "0000000002" and rows[("imd_b.csv", 3)].kwh == "3.5"
    assert len(rows) == 7


def test_curate_job_writes_per_file_and_audit(spark, workdir):
    raw_files(f"{workdir}/raw")
    out = curate_job(spark, f"{workdir}/raw", f"{workdir}/curated", f"{workdir}/audit", run_ts=RUN)
    curated = spark.read.option("sep", "\t").option("header", True).csv(out["curated"])
    first_count = curated.count()
    by_file = {r.source_file: r["count"] for r in curated.groupBy("source_file").count().collect()}
    # imd_a: 5 lines without the embedded header, plus 2 slots (00:15, 00:30); imd_b: 2 lines, 1 slot.
    assert by_file == {"imd_a.csv": 6, "imd_b.csv": 3}
    audit_files = glob.glob(f"{workdir}/audit/metadata_*.csv")
    assert len(audit_files) == 1
    text = open(audit_files[0]).read().splitlines()
    assert text[0] == "Source\tDestination\tFile_Size\tRow_Count\tTime"
    assert {line.split("\t")[0]: line.split("\t")[1] for line in text[1:]} == {
        name: f"{workdir}/curated/source_file={name}" for name in ("imd_a.csv", "imd_b.csv")
    }
    assert all(os.path.isdir(line.split("\t")[1]) for line in text[1:])
    assert "04/29/2018 2:19:30 PM" in text[1]
    # A rerun replaces the same outputs: nothing doubled.
    curate_job(spark, f"{workdir}/raw", f"{workdir}/curated", f"{workdir}/audit", run_ts=RUN)
    again = spark.read.option("sep", "\t").option("header", True).csv(out["curated"])
    assert again.count() == first_count


def test_compact_job_keeps_rows_under_one_header(spark, workdir):
    os.makedirs(f"{workdir}/audits")
    for i in range(2):
        with open(f"{workdir}/audits/metadata_{i}.csv", "w") as f:
            f.write("Source\tDestination\tFile_Size\tRow_Count\tTime\n")
            f.write(f"a{i}.csv\tcurated_a{i}.csv\t10 bytes\t3\t01/01/2018 1:00:00 AM\n")
    dest = compact_job(spark, f"{workdir}/audits/*.csv", f"{workdir}/compact/all.csv")
    lines = open(dest).read().splitlines()
    assert lines[0].startswith("Source\t") and len(lines) == 3
    compact_job(spark, f"{workdir}/audits/*.csv", f"{workdir}/compact/all.csv")
    assert len(open(dest).read().splitlines()) == 3


def test_report_job_writes_three_reports(spark, data_root, workdir):
    sf = os.path.join(data_root, "sf0.001")
    inputs = report_inputs(
        spark,
        f"{sf}/service_accounts.parquet",
        f"{sf}/curated_readings.parquet",
        {"all": f"{sf}/reported_sales.parquet"},
        f"{sf}/naics_codes.parquet",
        f"{sf}/zip_areas.parquet",
        f"{sf}/county_codes.parquet",
    )
    out = report_job(spark, inputs, f"{workdir}/o/usage.tsv", f"{workdir}/o/sales.tsv", f"{workdir}/o/recon.tsv",
                     f"{workdir}/o/audit.tsv", run_ts=RUN)
    recon = open(out["reconciliation"]).read().splitlines()
    assert recon[0].split("\t")[-4:] == ["NAICS", "countyCode", "q_yearmonth", "sum_qfer_kwh"]
    audit = open(out["audit"]).read().splitlines()
    assert len(audit) == 5 and "Sun Apr 29 14:19:30 UTC 2018" in audit[1]
    names = sorted(f for f in os.listdir(f"{workdir}/o") if not f.startswith("."))
    assert names == ["audit.tsv", "recon.tsv", "sales.tsv", "usage.tsv"]


def write_text(path, *lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_chain_over_history_in_the_curated_folder_counts_each_file_once(spark, workdir):
    account = "0000000001"
    write_raw(f"{workdir}/old", "old.csv", [f"{account}\t01/10/18\t00:00:00\t1.0\t0"])
    # The second line's time is bad and the third is midnight at the end of its month: both stay in January.
    write_raw(f"{workdir}/new", "new.csv", [
        f"{account}\t01/31/18\t23:45:00\t2.0\t0",
        f"{account}\t01/31/18\tNA\t4.0\t0",
        f"{account}\t01/31/18\t24:00:00\t8.0\t0",
        f"{account}\t02/01/18\t00:15:00\t16.0\t0",
    ])
    curate_job(spark, f"{workdir}/old", f"{workdir}/curated", f"{workdir}/audit", run_ts=RUN)
    sources = {
        "readings_path": f"{workdir}/curated",
        # Columns in an order of their own, with one that no report uses.
        "customers_path": write_text(f"{workdir}/cis.tsv", "naics\tnote\taccount_id\tservice_address", f"1111\tx\t{account}\t1 Elm St, Davis CA 95616"),
        "naics_path": write_text(f"{workdir}/naics.tsv", "major_sector\tnaics\tnaics_description\tnaics_category\tnaics_ab1", "Farms\t1111\tGrain\tCrops\tA"),
        "zip_path": write_text(f"{workdir}/zip.tsv", "zip\tcounty\telectric_utility_service_area", "95616\tYolo\tNorth"),
        "county_path": write_text(f"{workdir}/county.tsv", "state\tcounty_name\tfips_county", "California\tYolo\t6113"),
        "sales_paths": {
            "A": write_text(f"{workdir}/a.tsv", "year\tmonth\tcountyCode\tNAICS\tkwh", "2018\t1\t6113\t1111\t100"),
            "B": write_text(f"{workdir}/b.tsv", "kwh\tNAICS\tcountyCode\tmonth\tyear", "50\t1111\t6113\t01\t2018", "7\t1111\t6113\t2\t2018"),
        },
    }
    names = ["usage", "sales", "reconciliation", "source_audit"]
    for _ in range(2):
        out = curate_and_reconcile_job(
            spark, f"{workdir}/new", None, f"{workdir}/curated", f"{workdir}/audit", sources, *(f"{workdir}/{n}.tsv" for n in names), run_ts=RUN
        )
        rows = spark.read.option("sep", "\t").option("header", True).csv(out["usage"]).collect()
        assert {(r.Year_Month, float(r.sum_kwh)) for r in rows} == {("1801", 15.0), ("1802", 16.0)} and len(rows) == 2
        lines = open(out["reconciliation"]).read().splitlines()[1:]
        assert {float(line.split("\t")[-1]) for line in lines} == {150.0, 7.0} and len(lines) == 2
    curated = spark.read.option("sep", "\t").option("header", True).csv(f"{workdir}/curated")
    assert {r.source_file: r["count"] for r in curated.groupBy("source_file").count().collect()} == {"old.csv": 1, "new.csv": 4}
