"""Streaming queries over stored line tables: each runs its stream to the end and returns the sink.

The line tables hold whole source files per Parquet file, so a stream over
the table's folder sees the same whole-file batches a landing zone of raw
files would. Each run uses a fresh folder under the checkpoint root for its
outputs and stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.impute import CURATED_COLUMNS
from meterflow.plans.catalog import MeterTables
from meterflow.plans.landing import LANDING_ROOT, raw_lines
from meterflow.session import scratch_dir
from meterflow.sinks import is_folder, read_version
from meterflow.sources.landing import raw_files
from meterflow.sources.tables import read_table, table_path
from meterflow.streaming.jobs import (
    curate_stream,
    gap_alert_stream,
    last_reading_stream,
    last_readings,
    line_stream,
    monthly_usage_stream,
    read_stream_audit,
)


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema, path = read_table(spark, tables_dir, name).schema, table_path(tables_dir, name)
    if is_folder(spark, path):
        # Lines of one source file may lie in several part files, so all that are there make one batch.
        return line_stream(spark, path, schema, "*.parquet", max_files_per_trigger=1_000_000)
    return line_stream(spark, tables_dir, schema, f"{name}.parquet")


def _run_curate(spark: SparkSession, tables_dir: str) -> str:
    work = scratch_dir(spark, "stream-curate")
    holidays = MeterTables(spark, tables_dir).holidays
    query = curate_stream(_lines(spark, tables_dir, "meter_readings"), holidays, f"{work}/curated", f"{work}/audit", f"{work}/checkpoint")
    query.awaitTermination()
    return work


def stream_curate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows written by the streaming curate job once every file has arrived."""
    work = _run_curate(spark, tables_dir)
    return spark.read.parquet(f"{work}/curated").select(*CURATED_COLUMNS)


def stream_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows written by the streaming curate job, one per raw file."""
    work = _run_curate(spark, tables_dir)
    return read_stream_audit(spark, f"{work}/audit")


def stream_last_reading(spark: SparkSession, tables_dir: str, root: str = LANDING_ROOT, depth: int = 1) -> DataFrame:
    """Each account's latest reading time, kept current while raw text files arrive."""
    work = scratch_dir(spark, "stream-last")
    lines = raw_lines(raw_files(_lines(spark, tables_dir, "landing_files"), root, depth))
    last_reading_stream(lines, f"{work}/readings", f"{work}/checkpoint").awaitTermination()
    return last_readings(spark, f"{work}/readings")


def stream_gap_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap alerts raised as raw files arrive."""
    work = scratch_dir(spark, "stream-gaps")
    query = gap_alert_stream(_lines(spark, tables_dir, "meter_readings"), f"{work}/alerts", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/alerts").drop("batch")


def stream_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sums kept up to date as curated lines arrive."""
    work = scratch_dir(spark, "stream-monthly")
    query = monthly_usage_stream(_lines(spark, tables_dir, "curated_readings"), f"{work}/sums", f"{work}/checkpoint")
    query.awaitTermination()
    table = read_version(spark, f"{work}/sums")
    if table is None:
        raise RuntimeError(f"no curated lines arrived from {tables_dir}")
    return table
