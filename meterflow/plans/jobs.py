"""The batch jobs: curate raw files, build the three reports, compact audits.

Jobs take every input and output location as a parameter. Inputs may be
Parquet tables or headed delimited text (read with a declared all-text
schema); outputs are published with the atomic writers of
:mod:`meterflow.sinks`, so a rerun after a failure leaves no file lost or
doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import format_audit_time
from meterflow.operators import audit, enrich, history, impute, usage
from meterflow.operators.readings import drop_header_lines, invalid_readings, parse_readings
from meterflow.session import scratch_dir
from meterflow.sinks import publish_version, read_version, write_per_key, write_single_delimited
from meterflow.sources.calendar import holiday_dates, rule_holidays_for_years
from meterflow.sinks.manifest import describe_files, write_manifest
from meterflow.sources.delimited import name_fields, read_raw_readings, scan_delimited, stage_lines

CUSTOMER_COLUMNS = ["account_id", "service_address", "naics"]
NAICS_COLUMNS = ["naics", "naics_description", "major_sector", "naics_category", "naics_ab1"]
ZIP_COLUMNS = ["zip", "county", "electric_utility_service_area"]
COUNTY_COLUMNS = ["county_name", "fips_county", "state"]
SALES_COLUMNS = ["year", "month", "countyCode", "NAICS", "kwh"]
CURATED_TEXT_COLUMNS = ["Account_ID", "date", "time", "kwh", "peak_kwh", "status"]
HOLIDAY_COLUMNS = ["no", "date", "day_name"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def read_input(spark: SparkSession, path, columns: list[str], sep: str = "\t", optional: tuple[str, ...] = ()) -> DataFrame:
    """A Parquet table (path ending ``.parquet``) or headed delimited text with ``columns``."""
    paths = [path] if isinstance(path, str) else list(path)
    if all(p.rstrip("/").endswith(".parquet") for p in paths):
        return spark.read.parquet(*paths)
    return scan_delimited(spark, paths, columns, sep, optional)


def load_holidays(spark: SparkSession, path: str | None, parsed: DataFrame) -> DataFrame:
    """Holiday dates from a holiday table, or by the yearly rules for the years of ``parsed`` readings."""
    if path is None:
        # Donors of early January lie in the year before, and a New Year's Day on a Saturday moves to the year before.
        years = parsed.agg(F.min(F.year("ts")).alias("first"), F.max(F.year("ts")).alias("last"))
        years = years.select(F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("year"))
        return rule_holidays_for_years(years)
    return holiday_dates(read_input(spark, path, HOLIDAY_COLUMNS, sep=","))


def curate_job(
    spark: SparkSession,
    raw_paths,
    curated_dir: str,
    audit_dir: str,
    holidays_path: str | None = None,
    run_ts: dt.datetime | None = None,
    sep: str = "\t",
) -> dict[str, str]:
    """Curate raw interval files: one curated output per source file and one audit file per run.

    Observed lines are kept and flagged ``N``; every missing slot gains a
    filled row flagged ``Y``. Curated files land under ``curated_dir`` keyed by
    source file, its path below the folder that all ``raw_paths`` share (a
    rerun replaces exactly the files it processed). The run's audit rows are
    published as ``metadata_<epoch ms>.csv`` in ``audit_dir``, and last its
    manifest, which :func:`meterflow.sinks.manifest.read_manifest` reads.
    """
    lines = stage_lines(spark, raw_paths)
    raw = name_fields(lines, sep)
    curated = curate_raw(raw, load_holidays(spark, holidays_path, parse_readings(raw)))
    return publish_curated(curated, describe_files(lines, curated_dir), curated_dir, audit_dir, run_ts or _now(), sep)


def publish_curated(
    curated: DataFrame, files: DataFrame, curated_dir: str, audit_dir: str, run_ts: dt.datetime, sep: str, source: str = "source_file"
) -> dict[str, str]:
    """Write curated rows by source file, then the run's audit and manifest, which name each file's folder."""
    write_per_key(impute.curated_text(curated), curated_dir, "source_file", sep=sep)
    audit_rows = audit.run_audit(files, format_audit_time(run_ts, "short"), source)
    epoch_ms = int(run_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    audit_path = write_single_delimited(audit_rows, f"{audit_dir.rstrip('/')}/metadata_{epoch_ms}.csv", sep=sep)
    write_manifest(files, curated_dir, run_ts)
    return {"curated": curated_dir, "audit": audit_path}


def curate_raw(raw: DataFrame, holidays: DataFrame, keys=("source_file", "account_id")) -> DataFrame:
    """Curated rows of raw lines (the curate operator after parsing)."""
    return impute.curate(parse_readings(raw), holidays, keys)


def quarantine_job(spark: SparkSession, raw_paths, quarantine_dir: str, sep: str = "\t") -> str:
    """Write the unusable lines of raw files, with the reason, to a Parquet table keyed by source file."""
    bad = invalid_readings(read_raw_readings(spark, raw_paths, sep=sep))
    return write_per_key(bad, quarantine_dir, "source_file", fmt="parquet")


def curate_by_account_job(spark: SparkSession, raw_paths, curated_dir: str, holidays_path: str | None = None, sep: str = "\t") -> str:
    """Curate raw files with one series per account, and write Parquet per account and month.

    The folders are named by ``account`` and ``month``; the rows keep their
    account_id as text. A rerun replaces the account-months that it holds.
    """
    parsed = parse_readings(read_raw_readings(spark, raw_paths, sep=sep))
    curated = impute.curate(parsed, load_holidays(spark, holidays_path, parsed), keys=("account_id",))
    keyed = curated.withColumn("account", F.col("account_id")).withColumn("month", F.date_format("ts", "yyyy-MM"))
    return write_per_key(keyed, curated_dir, ["account", "month"], fmt="parquet")


def merge_history_job(spark: SparkSession, new_rows: DataFrame, history_root: str) -> DataFrame:
    """Upsert curated rows into the history stored at ``history_root`` as one commit, and return the history.

    Merging the same rows again changes nothing; a run that fails leaves the
    earlier history in place.
    """
    store = read_version(spark, history_root)
    # The store has one row per account and time, so line numbers no longer decide anything there.
    store = new_rows.limit(0) if store is None else store.withColumn("line_no", F.lit(None).cast("bigint"))
    publish_version(history.merge_history(store, new_rows), history_root)
    return read_version(spark, history_root)


def report_inputs(
    spark: SparkSession,
    customers_path,
    readings_path: str | None,
    sales_paths: dict[str, str],
    naics_path,
    zip_path,
    county_path,
    sep: str = "\t",
) -> dict:
    """Load the report job's inputs; each sales source without a column ``utility`` gets the name it is given under.

    Without ``readings_path`` the caller adds the curated rows itself.
    """
    sales, utilities = None, []
    for utility, path in sales_paths.items():
        part = read_input(spark, path, SALES_COLUMNS, sep, optional=("utility",))
        if "utility" not in part.columns:
            utilities.append(utility)
            part = part.withColumn("utility", F.lit(utility))
        part = part.select(*SALES_COLUMNS, "utility").withColumn("kwh", F.col("kwh").try_cast("double"))
        sales = part if sales is None else sales.unionByName(part)
    # A few names: those given, and those that the sales lines carry.
    utilities += [r["utility"] for r in sales.select("utility").distinct().collect() if r["utility"] is not None]
    curated = readings_path and read_input(spark, readings_path, CURATED_TEXT_COLUMNS, sep, optional=("source_file",))
    return {
        "customers": read_input(spark, customers_path, CUSTOMER_COLUMNS, sep),
        "curated": curated,
        "sales": sales,
        "utilities": sorted(set(utilities)),
        "naics": read_input(spark, naics_path, NAICS_COLUMNS, sep),
        "zip_areas": read_input(spark, zip_path, ZIP_COLUMNS, sep),
        "counties": read_input(spark, county_path, COUNTY_COLUMNS, sep),
    }


def report_job(
    spark: SparkSession,
    inputs: dict,
    usage_out: str,
    sales_out: str,
    reconciliation_out: str,
    audit_out: str,
    run_ts: dt.datetime | None = None,
    sep: str = "\t",
    monthly: DataFrame | None = None,
) -> dict[str, str]:
    """Write the usage, sales and reconciliation reports and the source audit.

    The usage and sales reports are materialised once as Parquet under the
    checkpoint folder and reused for the reconciliation, so no input is
    scanned twice for the reports and executor loss never forces a recompute
    from raw lines.
    """
    run_ts = run_ts or _now()
    work = scratch_dir(spark, "report")
    enriched = enrich.enriched_customers(inputs["customers"], inputs["naics"], inputs["zip_areas"], inputs["counties"])
    monthly = monthly if monthly is not None else usage.monthly_usage(inputs["curated"])
    usage_report = usage.usage_report(enriched, monthly)
    sales_report = usage.reported_sales_report(inputs["sales"])
    usage_report.write.parquet(f"{work}/usage")
    sales_report.write.parquet(f"{work}/sales")
    usage_saved = spark.read.parquet(f"{work}/usage")
    sales_saved = spark.read.parquet(f"{work}/sales")
    write_single_delimited(usage_saved, usage_out, sep)
    write_single_delimited(sales_saved, sales_out, sep)
    write_single_delimited(usage.reconciliation_report(usage_saved, sales_saved), reconciliation_out, sep)
    sources = source_audit_rows(inputs, usage_out, run_ts)
    write_single_delimited(sources, audit_out, sep)
    return {"usage": usage_out, "sales": sales_out, "reconciliation": reconciliation_out, "audit": audit_out}


def source_audit_rows(inputs: dict, destination: str, run_ts: dt.datetime) -> DataFrame:
    """The report job's audit rows: customers, readings and the sales lines of each of ``utilities`` (A and B by default)."""
    sales = inputs["sales"]
    return audit.source_audit(
        {
            "customers": inputs["customers"],
            "readings": drop_header_lines(inputs["curated"]),
        }
        | {f"reported_sales_{name}": sales.where(F.col("utility") == name) for name in inputs.get("utilities", ("A", "B"))},
        destination,
        format_audit_time(run_ts, "long"),
    )


def compact_job(spark: SparkSession, audit_paths, dest: str, sep: str = "\t") -> str:
    """Concatenate audit files into one headed file at ``dest`` (no dedup, no sort)."""
    audits = scan_delimited(spark, audit_paths, audit.FILE_AUDIT_COLUMNS, sep)
    return write_single_delimited(audit.compact_audit(audits), dest, sep)


def curate_and_reconcile_job(
    spark: SparkSession,
    raw_paths,
    holidays_path: str | None,
    curated_dir: str,
    audit_dir: str,
    sources: dict,
    usage_out: str,
    sales_out: str,
    reconciliation_out: str,
    source_audit_out: str,
    run_ts: dt.datetime | None = None,
    sep: str = "\t",
) -> dict[str, str]:
    """Curate new raw files, then report over the curated history plus the new rows.

    ``sources`` names the paths that :func:`report_inputs` takes. The history
    may lie in ``curated_dir`` itself: it is read before anything is written
    there, and a file curated again counts with its new rows only.
    """
    run_ts = run_ts or _now()
    lines = stage_lines(spark, raw_paths)
    raw, files = name_fields(lines, sep), describe_files(lines, curated_dir)
    path = f"{scratch_dir(spark, 'curate')}/curated"
    curate_raw(raw, load_holidays(spark, holidays_path, parse_readings(raw))).write.parquet(path)
    curated = spark.read.parquet(path)

    inputs = report_inputs(spark, **sources, sep=sep)
    if "source_file" in inputs["curated"].columns:
        inputs["curated"] = inputs["curated"].join(files.select("source_file"), "source_file", "left_anti")
    monthly = combined_monthly_usage(inputs["curated"], raw, curated)
    reports = report_job(spark, inputs, usage_out, sales_out, reconciliation_out, source_audit_out, run_ts, sep, monthly)
    # The report's own audit keeps its name beside the curate run's.
    reports["source_audit"] = reports.pop("audit")
    return reports | publish_curated(curated, files, curated_dir, audit_dir, run_ts, sep)


def combined_monthly_usage(history: DataFrame, raw: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Monthly usage over curated history text lines together with newly curated rows."""
    return usage.monthly_sums(usage.curated_lines(history).unionByName(_new_lines(raw, new_rows)))


def monthly_usage_of_new_rows(raw: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Monthly usage of newly curated rows alone; ``raw`` has the lines that they come from."""
    return usage.monthly_sums(_new_lines(raw, new_rows))


def _new_lines(raw: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Newly curated rows typed for the reports.

    An observed line belongs to the month of its date as delivered, whatever
    its time: a bad time or midnight as ``24:00:00`` does not move it.
    """
    observed = usage.curated_lines(raw.withColumn("status", F.lit("N")))
    filled = new_rows.where("status = 'Y'").select(
        "account_id", F.date_format("ts", "yyMM").alias("Year_Month"), "kwh", F.lit(True).alias("filled")
    )
    return observed.unionByName(filled)
