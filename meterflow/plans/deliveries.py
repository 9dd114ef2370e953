"""Taking new deliveries into a curated history, one series per account across all of them.

The store below one folder has the readings as delivered, by source file, and
the curated rows. Both are kept apart by a hash of the account, so a run reads
only the buckets of accounts that its files name, and writes again only the
parts (bucket and month) in which an account's month came out differently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import format_audit_time
from meterflow.operators import audit, gaps, impute
from meterflow.operators.deliveries import KEYS, delivery_changes, month_of
from meterflow.operators.readings import parse_readings
from meterflow.plans import jobs
from meterflow.plans.catalog import MeterTables
from meterflow.plans.landing import LANDING_ROOT, landed_lines, raw_lines
from meterflow.session import scratch_dir
from meterflow.sinks import exists, read_version, replace_parts, write_per_key, write_single_delimited
from meterflow.sinks.manifest import read_manifest, write_manifest
from meterflow.sources.landing import raw_files

BUCKETS = 64
LINES = "line_no long, account_id string, ts timestamp_ntz, kwh double, peak_kwh double, valid boolean, digest string, bucket int, source_file string"


def _bucket() -> Column:
    return F.pmod(F.hash("account_id"), F.lit(BUCKETS))


def take_in_deliveries(
    spark: SparkSession,
    landing_root: str,
    store: str,
    audit_dir: str,
    depth: int = 1,
    holidays_path: str | None = None,
    max_gap_minutes: float | None = None,
    run_ts: dt.datetime | None = None,
    sep: str = "\t",
) -> DataFrame | None:
    """Add the new files below ``landing_root`` to the history in ``store``, and return its curated rows.

    The result equals curating all files taken in so far at once, by account.
    A file that is known with the same lines is passed over; one delivered
    again with other lines replaces its earlier lines. Estimates give way to
    readings that came late. Gaps longer than ``max_gap_minutes`` stay open and
    are listed in ``audit_dir`` as ``long_gaps_<epoch ms>.csv``.

    The curated rows change in one commit. The audit, one row for each new
    file, and the manifest follow; a run that stops before them is repeated in
    full and doubles nothing. One run at a time may write to a store.
    """
    run_ts = run_ts or jobs._now()
    lines_dir, curated_dir = f"{store.rstrip('/')}/lines", f"{store.rstrip('/')}/curated"
    raw, files = landed_lines(spark, landing_root, lines_dir, depth, None, sep, True)
    if files.isEmpty():
        return read_version(spark, curated_dir)
    work = scratch_dir(spark, "deliveries")
    read = parse_readings(raw).join(files.select("source_file", "digest"), "source_file").withColumn("bucket", _bucket())
    read.write.parquet(f"{work}/new")
    new = spark.read.parquet(f"{work}/new")
    known = _stored_lines(spark, lines_dir)
    # A file delivered again also touches the accounts that it no longer names.
    touched = new.select("account_id", "bucket")
    if known is not None:
        known = known.join(files.select("source_file"), "source_file", "left_anti").unionByName(new)
        again = _stored_lines(spark, lines_dir).join(files.select("source_file"), "source_file", "left_semi")
        touched = touched.unionByName(again.select("account_id", "bucket"))
    touched.distinct().write.parquet(f"{work}/touched")
    touched = spark.read.parquet(f"{work}/touched")
    buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]

    lines = (new if known is None else known).where(F.col("bucket").isin(buckets))
    own = F.col("account_id").eqNullSafe(F.col("touched_account"))
    accounts = touched.select(F.col("account_id").alias("touched_account"))
    lines.join(accounts, own, "left_semi").drop("digest", "bucket").write.parquet(f"{work}/lines")
    parsed = spark.read.parquet(f"{work}/lines")
    curated = impute.curate(parsed, jobs.load_holidays(spark, holidays_path, parsed), KEYS, max_gap_minutes=max_gap_minutes)
    _with_part(curated).write.parquet(f"{work}/curated")
    _replace_changed(spark, curated_dir, spark.read.parquet(f"{work}/curated"), accounts, buckets)

    write_per_key(new, lines_dir, ["bucket", "source_file"], fmt="parquet")
    epoch_ms = int(run_ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    if max_gap_minutes is not None:
        long = gaps.reading_gaps(parsed.where("valid"), KEYS).where(F.col("gap_minutes") > max_gap_minutes)
        write_single_delimited(long, f"{audit_dir.rstrip('/')}/long_gaps_{epoch_ms}.csv", sep)
    rows = audit.run_audit(files.withColumn("output", F.when(F.col("n_lines") > 0, curated_dir)), format_audit_time(run_ts, "short"), "path")
    write_single_delimited(rows, f"{audit_dir.rstrip('/')}/metadata_{epoch_ms}.csv", sep)
    write_manifest(files.withColumn("output", F.lit(curated_dir)), lines_dir, run_ts)
    return read_version(spark, curated_dir)


def _stored_lines(spark: SparkSession, lines_dir: str) -> DataFrame | None:
    """The lines of all files taken in, each as last delivered; None before the first run.

    An account that a file no longer names leaves lines of an earlier delivery
    in its bucket; their digest tells them from the last.
    """
    if not exists(spark, lines_dir):
        return None
    last = read_manifest(spark, lines_dir).select("source_file", "digest")
    return spark.read.schema(LINES).parquet(lines_dir).join(last, ["source_file", "digest"], "left_semi")


def _with_part(curated: DataFrame) -> DataFrame:
    """Curated rows and the part that keeps them: bucket and month, ``none`` for lines without a time."""
    return curated.withColumn("part", F.concat_ws("-", _bucket().cast("string"), F.coalesce(month_of(), F.lit("none"))))


def _replace_changed(spark: SparkSession, curated_dir: str, curated: DataFrame, accounts: DataFrame, buckets: list[int]) -> None:
    """Write again the parts in which a month of ``accounts`` differs from what is stored."""
    own = F.col("account_id").eqNullSafe(F.col("touched_account"))
    stored = read_version(spark, curated_dir)
    if stored is None:
        replace_parts(curated, curated_dir, "part")
        return
    stored = _with_part(stored).where(_bucket().isin(buckets))
    content = F.sum(F.xxhash64(*(c for c in curated.columns if c != "part")).cast("decimal(38,0)"))
    digest = lambda rows, name: rows.groupBy("part").agg(F.struct(F.count(F.lit(1)), content).alias(name))
    before = digest(stored.join(accounts, own, "left_semi"), "before")
    differ = before.join(digest(curated, "after"), "part", "full").where("NOT before <=> after")
    # At most one name for each bucket and month.
    parts = [r["part"] for r in differ.select("part").collect()]
    if parts:
        rows = stored.join(accounts, own, "left_anti").unionByName(curated).where(F.col("part").isin(parts))
        replace_parts(rows, curated_dir, "part", emptied=tuple(parts))


def late_delivery_update(
    spark: SparkSession, tables_dir: str, root: str = LANDING_ROOT, depth: int = 1, max_gap_minutes: float | None = None
) -> DataFrame:
    """What the landing zone's files change in the months of the accounts that they name."""
    t = MeterTables(spark, tables_dir)
    new = parse_readings(raw_lines(raw_files(t.table("landing_files"), root, depth))).where("valid")
    return delivery_changes(t.valid, new, t.holidays, max_gap_minutes=max_gap_minutes)
