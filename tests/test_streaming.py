"""Streaming jobs end equal to their batch counterparts, whatever the file arrival order."""

import os

from pyspark.sql import functions as F

from meterflow.operators.gaps import reading_gaps
from meterflow.operators.impute import curate
from meterflow.operators.readings import parse_readings
from meterflow.operators.usage import monthly_usage
from meterflow.plans.landing import raw_lines
from meterflow.sinks import read_version
from meterflow.sources.calendar import holiday_dates
from meterflow.sources.landing import raw_files, stream_landing_zone
from meterflow.streaming.jobs import (
    curate_stream,
    gap_alert_stream,
    last_reading_stream,
    last_readings,
    line_stream,
    monthly_usage_stream,
    read_stream_audit,
)
from oracle import diff_rows


def land_files(spark, table, folder, key="source_file", n_files=4):
    """Split a line table into several Parquet files, each holding whole source files."""
    df = spark.read.parquet(table)
    bucket = F.abs(F.hash(key)) % n_files
    df.withColumn("_bucket", bucket).write.partitionBy("_bucket").parquet(folder)
    return df.schema


def test_stream_curate_and_alerts_equal_batch(spark, sf001, workdir):
    schema = land_files(spark, f"{sf001}/meter_readings.parquet", f"{workdir}/landing")
    hol = holiday_dates(spark.read.parquet(f"{sf001}/holiday_calendar.parquet"))
    lines = line_stream(spark, f"{workdir}/landing/*", schema, "*.parquet", max_files_per_trigger=1)
    curate_stream(lines, hol, f"{workdir}/curated", f"{workdir}/audit", f"{workdir}/ck1").awaitTermination()
    # A restart with the same checkpoint finds nothing new and doubles nothing.
    curate_stream(lines, hol, f"{workdir}/curated", f"{workdir}/audit", f"{workdir}/ck1").awaitTermination()
    got = spark.read.parquet(f"{workdir}/curated").select("source_file", "line_no", "account_id", "ts", "kwh", "peak_kwh", "status")
    want = curate(parse_readings(spark.read.parquet(f"{sf001}/meter_readings.parquet")), hol)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []
    audits = spark.read.parquet(f"{workdir}/audit")
    assert audits.count() == audits.select("Source").distinct().count()

    gap_alert_stream(lines, f"{workdir}/alerts", f"{workdir}/ck2").awaitTermination()
    alerts = spark.read.parquet(f"{workdir}/alerts").drop("batch")
    batch = reading_gaps(parse_readings(spark.read.parquet(f"{sf001}/meter_readings.parquet")).where("valid"))
    assert diff_rows([tuple(r) for r in alerts.collect()], [tuple(r) for r in batch.collect()]) == []


def test_stream_monthly_usage_equals_batch(spark, sf001, workdir):
    schema = land_files(spark, f"{sf001}/curated_readings.parquet", f"{workdir}/landing", key="line_no", n_files=5)
    lines = line_stream(spark, f"{workdir}/landing/*", schema, "*.parquet", max_files_per_trigger=2)
    monthly_usage_stream(lines, f"{workdir}/sums", f"{workdir}/ck").awaitTermination()
    got = read_version(spark, f"{workdir}/sums")
    want = monthly_usage(spark.read.parquet(f"{sf001}/curated_readings.parquet"))
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []
    assert os.path.exists(f"{workdir}/sums/_CURRENT")


def test_file_that_arrives_in_two_parts_is_curated_whole(spark, workdir):
    schema = "source_file string, line_no long, Account_ID string, date string, time string, kwh string, peak_kwh string"
    times = ["00:00:00", "00:45:00", "01:30:00", "bad"]
    rows = [("f", i + 2, "1", "01/10/18", t, "1", "0") for i, t in enumerate(times)]
    whole = spark.createDataFrame(rows, schema)
    hol = spark.createDataFrame([], "date date")
    for part in (whole.where("line_no IN (2, 4)"), whole.where("line_no IN (3, 5)")):
        part.coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        lines = line_stream(spark, f"{workdir}/landing", whole.schema, "*.parquet")
        curate_stream(lines, hol, f"{workdir}/curated", f"{workdir}/audit", f"{workdir}/ck").awaitTermination()
    want = curate(parse_readings(whole), hol)
    got = spark.read.parquet(f"{workdir}/curated").select(*want.columns)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []
    assert [(r.Source, r.Row_Count) for r in read_stream_audit(spark, f"{workdir}/audit").collect()] == [("f", 4)]


def test_batch_of_many_files_is_one_part_and_a_file_that_comes_again_is_replaced_in_it(spark, workdir):
    schema = "source_file string, line_no long, Account_ID string, date string, time string, kwh string, peak_kwh string"
    hol = spark.createDataFrame([], "date date")
    first = [(f"f{i}", n, "1", "01/10/18", t, "1", "0") for i in range(30) for n, t in ((2, "00:00:00"), (3, "01:00:00"))]
    again = [("f7", 4, "1", "01/10/18", "02:00:00", "3", "0"), ("g", 2, "1", "01/10/18", "00:00:00", "1", "0")]
    for rows in (first, again):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        lines = line_stream(spark, f"{workdir}/landing", spark.createDataFrame(rows, schema).schema, "*.parquet")
        curate_stream(lines, hol, f"{workdir}/curated", f"{workdir}/audit", f"{workdir}/ck").awaitTermination()
        assert len([name for name in os.listdir(f"{workdir}/curated") if "=" in name]) == (1 if rows is first else 2)
    want = curate(parse_readings(spark.createDataFrame(first + again, schema)), hol)
    got = spark.read.parquet(f"{workdir}/curated").select(*want.columns)
    assert diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) == []


def test_last_readings_follow_raw_files_in_any_order_and_over_a_restart(spark, workdir):
    def land(name, *readings):
        os.makedirs(f"{workdir}/imd", exist_ok=True)
        with open(f"{workdir}/imd/{name}", "w") as f:
            f.write("date\ttime\tkwh\tAccount_ID\n" + "".join(f"{d}\t{t}\t{k}\t{a}\n" for d, t, k, a in readings))

    def run():
        root = f"file:{workdir}/imd"
        lines = raw_lines(raw_files(stream_landing_zone(spark, root, 1), root))
        last_reading_stream(lines, f"{workdir}/last", f"{workdir}/ck").awaitTermination()
        return {(r.account_id, str(r.last_ts), r.n_readings, r.n_files) for r in last_readings(spark, f"{workdir}/last").collect()}

    land("late.csv", ("03/01/18", "10:00:00", "x", "01"), ("03/01/18", "10:00:00", "x", "01"), ("NA", "10:00:00", "1", "01"))
    assert run() == {("01", "2018-03-01 10:00:00", 2, 1)}
    land("early.csv", ("01/01/18", "10:00:00", "1", "01"), ("01/01/18", "10:00:00", "1", "1"))
    assert run() == {("01", "2018-03-01 10:00:00", 3, 2), ("1", "2018-01-01 10:00:00", 1, 1)}
    assert run() == {("01", "2018-03-01 10:00:00", 3, 2), ("1", "2018-01-01 10:00:00", 1, 1)}
