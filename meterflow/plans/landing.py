"""Curating a landing zone of raw text files, whole or only what no earlier run has curated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import audit, enrich, impute, usage
from meterflow.operators.readings import parse_readings
from meterflow.plans import jobs
from meterflow.plans.catalog import MeterTables
from meterflow.plans.jobs import monthly_usage_of_new_rows
from meterflow.session import scratch_dir
from meterflow.sinks.manifest import describe_files, read_manifest, to_curate, to_read
from meterflow.sources.delimited import full_path, list_files, name_fields, split_raw_files, stage_lines
from meterflow.sources.landing import meter_files, missing_columns, raw_files, with_missing_columns

LANDING_ROOT = "/landing/raw/imd"


def raw_lines(files: DataFrame, sep: str = "\t") -> DataFrame:
    """Numbered raw lines of the files that have all needed columns; other files give none."""
    return split_raw_files(with_missing_columns(files, sep).where(F.size("missing") == 0), sep)


def pending_files(files: DataFrame, audits: DataFrame) -> DataFrame:
    """Files that no run in ``audits`` has curated, with ``reason``: ``failed`` if one tried, else ``new``.

    A run has curated a file if it names an output and counts at least one line.
    """
    tried = audits.where(F.col("Source").isNotNull()).groupBy(F.col("Source").alias("path")).agg(
        F.max(F.coalesce(audit.has_output(), F.lit(False))).alias("done")
    )
    return (
        files.join(tried, "path", "left")
        .where(~F.coalesce("done", F.lit(False)))
        .withColumn("reason", F.when(F.col("done").isNull(), "new").otherwise("failed"))
        .drop("done")
    )


def curate_landing_job(
    spark: SparkSession,
    landing_root: str,
    curated_dir: str,
    audit_dir: str,
    depth: int = 1,
    holidays_path: str | None = None,
    audits: DataFrame | None = None,
    run_ts: dt.datetime | None = None,
    sep: str = "\t",
    only_changed: bool = False,
) -> DataFrame:
    """Curate the raw files below ``landing_root`` and return those that lack a needed column.

    Each file's rows replace its earlier output under ``curated_dir``, keyed by
    relative path. The run's audit has one row per file; it and the manifest
    are published last, so a run that stops before is repeated in full and
    doubles nothing. With ``audits`` of earlier runs, only files that none of
    them has curated are read. With ``only_changed``, files are left out that
    the manifests of ``curated_dir`` know with the same lines; a file that was
    delivered again with other lines is curated again.
    """
    raw, files = landed_lines(spark, landing_root, curated_dir, depth, audits, sep, only_changed)
    curated = _curated_once(spark, raw, holidays_path)
    jobs.publish_curated(curated, files, curated_dir, audit_dir, run_ts or jobs._now(), sep, source="path")
    return files.where(F.size("missing") > 0).select("path", "missing")


def report_landing_job(
    spark: SparkSession,
    landing_root: str,
    curated_dir: str,
    audit_dir: str,
    sources: dict,
    usage_out: str,
    sales_out: str,
    reconciliation_out: str,
    source_audit_out: str,
    depth: int = 1,
    holidays_path: str | None = None,
    run_ts: dt.datetime | None = None,
    sep: str = "\t",
) -> dict:
    """Curate a landing zone and write the usage, sales and reconciliation reports of its readings.

    ``sources`` names the paths that :func:`meterflow.plans.jobs.report_inputs`
    takes, but for the readings. A file that lacks a needed column gives no
    rows and stops no other file; ``unusable`` in the result lists these.
    """
    run_ts = run_ts or jobs._now()
    raw, files = landed_lines(spark, landing_root, curated_dir, depth, None, sep, False)
    curated = _curated_once(spark, raw, holidays_path)
    inputs = jobs.report_inputs(spark, readings_path=None, **sources, sep=sep) | {"curated": impute.curated_text(curated)}
    monthly = monthly_usage_of_new_rows(raw, curated)
    written = jobs.report_job(spark, inputs, usage_out, sales_out, reconciliation_out, source_audit_out, run_ts, sep, monthly)
    written["source_audit"] = written.pop("audit")
    unusable = files.where(F.size("missing") > 0).select("path", "missing")
    return written | jobs.publish_curated(curated, files, curated_dir, audit_dir, run_ts, sep, source="path") | {"unusable": unusable}


def landed_lines(
    spark: SparkSession, landing_root: str, curated_dir: str, depth: int, audits: DataFrame | None, sep: str, only_changed: bool
) -> tuple[DataFrame, DataFrame]:
    """Numbered raw lines of the usable files below a landing root, and one row for every file taken in.

    Which files are taken in is told by ``audits`` of earlier runs or, with
    ``only_changed``, by the manifests in ``curated_dir``.
    """
    root = full_path(spark, landing_root)
    wanted = meter_files(list_files(spark, landing_root, recursive=True), root, depth)
    manifest = read_manifest(spark, curated_dir) if only_changed else None
    if audits is not None:
        wanted = pending_files(wanted, audits)
    if only_changed:
        wanted = to_read(wanted, manifest)
    lines = stage_lines(spark, landing_root, root, recursive=True, only=wanted)
    files = describe_files(lines, curated_dir).withColumn("missing", missing_columns(F.col("header"), sep))
    unusable = F.size("missing") > 0
    files = files.withColumn("n_lines", F.when(unusable, 0).otherwise(F.col("n_lines")))
    files = files.withColumn("output", F.when(~unusable, F.col("output")))
    path = f"{scratch_dir(spark, 'landing')}/files"
    (to_curate(files, manifest) if only_changed else files).write.parquet(path)
    files = spark.read.parquet(path)
    usable = files.where(F.size("missing") == 0).select("path")
    return name_fields(lines.join(usable, "path", "left_semi"), sep), files


def _curated_once(spark: SparkSession, raw: DataFrame, holidays_path: str | None) -> DataFrame:
    """Curated rows of ``raw``, written to the checkpoint folder for all that read them."""
    parsed = parse_readings(raw)
    path = f"{scratch_dir(spark, 'landing')}/curated"
    impute.curate(parsed, jobs.load_holidays(spark, holidays_path, parsed)).write.parquet(path)
    return spark.read.parquet(path)


def _files(t: MeterTables, root: str, depth: int) -> DataFrame:
    return raw_files(t.table("landing_files"), root, depth)


def raw_file_manifest(spark: SparkSession, tables_dir: str, root: str = LANDING_ROOT, depth: int = 1) -> DataFrame:
    """Raw meter files under a landing root with their sizes in bytes."""
    files = _files(MeterTables(spark, tables_dir), root, depth)
    return files.select(F.col("source_file").alias("path"), "file_size")


def curate_landing_zone(spark: SparkSession, tables_dir: str, root: str = LANDING_ROOT, depth: int = 1) -> DataFrame:
    """Observed lines plus filled slots of every raw file in the landing zone."""
    t = MeterTables(spark, tables_dir)
    return impute.curate(parse_readings(raw_lines(_files(t, root, depth))), t.holidays)


def incremental_curate(spark: SparkSession, tables_dir: str, root: str = LANDING_ROOT, depth: int = 1) -> DataFrame:
    """Landing files that no earlier run has curated, why, and how many rows curating each gives."""
    t = MeterTables(spark, tables_dir)
    files = pending_files(_files(t, root, depth), t.audits)
    rows = impute.curate(parse_readings(raw_lines(files)), t.holidays).groupBy("source_file").agg(
        F.count_if(F.col("status") == impute.OBSERVED).alias("n_observed"),
        F.count_if(F.col("status") == impute.FILLED).alias("n_filled"),
    )
    return files.join(rows, "source_file", "left").select(
        F.col("source_file").alias("path"),
        "file_size",
        "reason",
        F.coalesce("n_observed", F.lit(0)).cast("bigint").alias("n_observed"),
        F.coalesce("n_filled", F.lit(0)).cast("bigint").alias("n_filled"),
    )


def report_landing_zone(spark: SparkSession, tables_dir: str, root: str = LANDING_ROOT, depth: int = 1) -> DataFrame:
    """Metered usage of the landing zone, once curated, beside utility-reported sales."""
    t = MeterTables(spark, tables_dir)
    raw = raw_lines(_files(t, root, depth))
    monthly = monthly_usage_of_new_rows(raw, impute.curate(parse_readings(raw), t.holidays))
    customers = enrich.enriched_customers(t.customers, t.naics, t.zip_areas, t.counties)
    return usage.reconciliation_report(usage.usage_report(customers, monthly), usage.reported_sales_report(t.sales))
