"""Raw files by path: ranges read in parallel, equal names in two folders, and files delivered again."""

from __future__ import annotations

import datetime as dt
import os

from meterflow.operators.audit import FILE_AUDIT_COLUMNS
from meterflow.plans.jobs import curate_job
from meterflow.plans.landing import curate_landing_job, report_landing_job
from meterflow.sinks.manifest import read_manifest
from meterflow.sources.delimited import name_fields, scan_delimited, split_raw_files, stage_lines

HEADER = "Account_ID\tdate\ttime\tkwh\tpeak_kwh\n"
ACCOUNT = "0000000001"


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def line(at: str, kwh: float = 1.0) -> str:
    return f"{ACCOUNT}\t01/10/18\t{at}:00\t{kwh}\t0\n"


def test_ranges_of_one_file_number_lines_like_a_whole_read(spark, workdir):
    body = "".join(f"{ACCOUNT}\t01/{d:02}/18\t00:00:00\t{'9' * (d % 7)}\t0\n" + ("\n" if d % 9 == 0 else "") for d in range(1, 29))
    write(f"{workdir}/raw/long.csv", HEADER + body * 5)
    write(f"{workdir}/raw/crlf+1 e.csv", (HEADER + body).replace("\n", "\r\n") + "\r\n")
    write(f"{workdir}/raw/cut.csv", (HEADER + body).rstrip("\n"))
    name = "replace(_metadata.file_name, '%20', ' ') AS source_file"
    whole = spark.read.text(f"{workdir}/raw", wholetext=True).selectExpr(name, "1 AS file_size", "value")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 300)
    try:
        lines = stage_lines(spark, f"{workdir}/raw")
        assert spark.read.text(f"{workdir}/raw").rdd.getNumPartitions() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    rows = lambda table: sorted(map(str, table.drop("file_size").collect()))
    assert rows(name_fields(lines)) == rows(split_raw_files(whole))


def test_equal_names_in_two_folders_stay_apart(spark, workdir):
    # Read as one series, the two files would have a gap of six slots.
    write(f"{workdir}/raw/a/x.csv", HEADER + line("00:00") + line("00:15"))
    write(f"{workdir}/raw/b/x.csv", HEADER + line("02:00"))
    write(f"{workdir}/raw/b/odd = [50%] name.csv", HEADER + line("04:00"))
    out = curate_job(spark, [f"{workdir}/raw/a", f"{workdir}/raw/b/*.csv"], f"{workdir}/curated", f"{workdir}/audit")
    assert spark.read.option("sep", "\t").option("header", True).csv(out["curated"]).count() == 4
    audit = {r.Source: r for r in scan_delimited(spark, out["audit"], FILE_AUDIT_COLUMNS).collect()}
    assert {name: r.Row_Count for name, r in audit.items()} == {"a/x.csv": "2", "b/x.csv": "1", "b/odd = [50%] name.csv": "1"}
    for row in audit.values():
        found = [name for name in os.listdir(row.Destination) if name.startswith("part-")]
        with open(f"{row.Destination}/{found[0]}") as f:
            assert len(f.readlines()) == 1 + int(row.Row_Count)
    manifest = {r.path: r.output for r in read_manifest(spark, f"{workdir}/curated").collect()}
    assert manifest == {f"file:{workdir}/raw/{name}": r.Destination for name, r in audit.items()}


def test_only_new_and_altered_files_are_curated_again(spark, workdir):
    root, out, trail = f"{workdir}/in", f"{workdir}/curated", f"{workdir}/audit"
    for name in ("same", "touched", "altered"):
        write(f"{root}/{name}.csv", HEADER + line("00:00"))
    run = lambda day: curate_landing_job(spark, root, out, trail, run_ts=dt.datetime(2018, 5, day), only_changed=True)
    run(1)
    write(f"{root}/touched.csv", HEADER + line("00:00"))
    os.utime(f"{root}/touched.csv", (1, 1))
    write(f"{root}/altered.csv", HEADER + line("00:00", 7.0) + line("00:15"))
    write(f"{root}/new.csv", HEADER + line("00:00"))
    run(2)
    seen = {r.source_file: (r.run_at.day, r.n_lines) for r in read_manifest(spark, out).collect()}
    assert seen == {"same.csv": (1, 1), "touched.csv": (1, 1), "altered.csv": (2, 2), "new.csv": (2, 1)}
    curated = spark.read.option("sep", "\t").option("header", True).csv(out)
    assert sorted((r.source_file, float(r.kwh)) for r in curated.collect()) == [
        ("altered.csv", 1.0), ("altered.csv", 7.0), ("new.csv", 1.0), ("same.csv", 1.0), ("touched.csv", 1.0)
    ]
    run(3)
    assert {r.run_at.day for r in read_manifest(spark, out).collect()} == {1, 2}


def test_landing_zone_is_reported_in_one_run(spark, workdir):
    write(f"{workdir}/in/north/x.csv", HEADER + line("00:00") + line("00:15", 2.0))
    write(f"{workdir}/in/x.csv", HEADER + line("01:00", 4.0))
    write(f"{workdir}/in/no_energy.csv", HEADER.replace("\tkwh", "\tusage") + line("05:00", 100.0))
    write(f"{workdir}/cis.tsv", f"naics\taccount_id\tservice_address\n1111\t{ACCOUNT}\t1 Elm St, Davis CA 95616\n")
    write(f"{workdir}/naics.tsv", "naics\tnaics_description\tmajor_sector\tnaics_category\tnaics_ab1\n1111\tGrain\tFarms\tCrops\tA\n")
    write(f"{workdir}/zip.tsv", "zip\tcounty\telectric_utility_service_area\n95616\tYolo\tNorth\n")
    write(f"{workdir}/county.tsv", "county_name\tfips_county\tstate\nYolo\t6113\tCalifornia\n")
    write(f"{workdir}/sales.tsv", "year\tmonth\tcountyCode\tNAICS\tkwh\n2018\t1\t6113\t1111\t100\n")
    names = {"customers_path": "cis", "naics_path": "naics", "zip_path": "zip", "county_path": "county"}
    sources = {k: f"{workdir}/{v}.tsv" for k, v in names.items()} | {"sales_paths": {"North Power": f"{workdir}/sales.tsv"}}
    outputs = [f"{workdir}/out/{n}.tsv" for n in ("usage", "sales", "reconciliation", "sources")]
    done = report_landing_job(spark, f"{workdir}/in", f"{workdir}/curated", f"{workdir}/audit", sources, *outputs)
    with open(done["reconciliation"]) as f:
        header, row = (x.rstrip("\n").split("\t") for x in f)
    found = dict(zip(header, row))
    assert (found["account_id"], found["Year_Month"], float(found["sum_kwh"])) == (ACCOUNT, "1801", 7.0)
    assert float(found["sum_qfer_kwh"]) == 100.0
    with open(done["source_audit"]) as f:
        counts = {x.split("\t")[0]: x.split("\t")[3] for x in f}
    assert counts["readings"] == "3" and counts["reported_sales_North Power"] == "1"
    assert [os.path.basename(r.path) for r in done["unusable"].collect()] == ["no_energy.csv"]
