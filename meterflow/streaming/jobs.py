"""Streaming jobs over landing folders of meter files and curated lines."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import format_audit_time
from meterflow.operators import audit, gaps, impute
from meterflow.operators.readings import parse_readings
from meterflow.operators.usage import curated_lines
from meterflow.session import scratch_dir
from meterflow.sinks import current_parts, exists, read_version, remove_own, replace_parts

CURATED_SCHEMA = "line_no long, account_id string, ts timestamp_ntz, kwh double, peak_kwh double, status string, source_file string, part string"
MONTHLY_KEYS = ["account_id", "Year_Month"]


def _now_text() -> str:
    return format_audit_time(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0), "short")


def line_stream(spark: SparkSession, folder: str, schema, glob: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A stream of line tables (Parquet files holding whole source files) landing in ``folder``."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def curate_stream(
    lines: DataFrame,
    holidays: DataFrame,
    curated_dir: str,
    audit_dir: str,
    checkpoint: str,
    prefix: str = "curated_",
    trigger: dict | None = None,
):
    """Curate each batch of source files as it lands; write curated rows and audit rows.

    Each batch adds one part to the table at ``curated_dir``, however many source
    files it brings. When more lines of a file arrive later, the file is curated
    anew with all its lines and replaced in its part, and so a replayed batch
    replaces its own output. Audit rows go to ``audit_dir``
    under the batch id; :func:`read_stream_audit` sums them up by file.
    Returns the started query.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = scratch_dir(spark, "stream-lines")
        _with_earlier_lines(parse_readings(batch), curated_dir).write.mode("overwrite").parquet(staged)
        _replace_files(impute.curate(spark.read.parquet(staged), holidays), spark.read.parquet(staged), curated_dir)
        sizes = batch.select("source_file", "file_size") if "file_size" in batch.columns else None
        rows = audit.file_audit(batch, _now_text(), prefix, sizes)
        rows.write.mode("overwrite").parquet(f"{audit_dir}/batch={batch_id}")
        remove_own(spark, staged)

    return _start(lines, per_batch, checkpoint, trigger)


def _replace_files(curated: DataFrame, lines: DataFrame, curated_dir: str) -> None:
    """Store ``curated``, all rows of the source files in ``lines``: known files in their old parts, the others in a new one."""
    spark, new = curated.sparkSession, f"v-{uuid.uuid4().hex}"
    files = lines.select("source_file").distinct()
    parts = []
    if exists(spark, curated_dir):
        stored = spark.read.schema(CURATED_SCHEMA).parquet(curated_dir)
        # One name for each earlier batch that brought lines of these files.
        parts = [r[0] for r in stored.join(files, "source_file", "left_semi").select("part").distinct().collect()]
    if not parts:
        curated.write.parquet(f"{curated_dir}/part={new}")
        return
    touched = stored.where(F.col("part").isin(parts))
    homes = touched.select("source_file", "part").distinct()
    placed = curated.join(homes, "source_file", "left").withColumn("part", F.coalesce("part", F.lit(new)))
    rows = placed.unionByName(touched.join(files, "source_file", "left_anti"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(curated_dir)


def _with_earlier_lines(parsed: DataFrame, curated_dir: str) -> DataFrame:
    """``parsed`` and the observed lines of the same files that earlier batches have written."""
    spark = parsed.sparkSession
    if not exists(spark, curated_dir):
        return parsed
    earlier = spark.read.schema(CURATED_SCHEMA).parquet(curated_dir).where(F.col("status") == impute.OBSERVED)
    earlier = earlier.join(parsed.select("source_file").distinct(), "source_file", "left_semi")
    earlier = earlier.join(parsed.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    valid = F.col("account_id").isNotNull() & F.col("ts").isNotNull()
    return parsed.unionByName(earlier.withColumn("valid", valid).select(*parsed.columns))


def read_stream_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    """One audit row per source file, with the lines of all its arrivals and the time of the last."""
    rows = spark.read.parquet(audit_dir).groupBy("Source", "Destination").agg(
        F.max_by("File_Size", "batch").alias("File_Size"),
        F.sum("Row_Count").alias("Row_Count"),
        F.max_by("Time", "batch").alias("Time"),
    )
    return rows.select(*audit.FILE_AUDIT_COLUMNS)


def last_reading_stream(lines: DataFrame, readings_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep what :func:`last_readings` needs: one small row per account and file, under the batch that brought it."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        valid = parse_readings(batch).where("valid")
        seen = valid.groupBy("account_id", "source_file").agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_readings"))
        seen.write.mode("overwrite").parquet(f"{readings_dir}/batch={batch_id}")

    return _start(lines, per_batch, checkpoint, trigger)


def last_readings(spark: SparkSession, readings_dir: str) -> DataFrame:
    """Each account's latest reading time so far, its readings and the files that they came in."""
    return spark.read.parquet(readings_dir).groupBy("account_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("n_readings").alias("n_readings"),
        F.count_distinct("source_file").alias("n_files"),
    )


def gap_alert_stream(lines: DataFrame, alerts_dir: str, checkpoint: str, trigger: dict | None = None):
    """Emit the gaps of each batch of whole files to an append-only folder of alerts."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        valid = parse_readings(batch).where("valid")
        gaps.reading_gaps(valid).write.mode("overwrite").parquet(f"{alerts_dir}/batch={batch_id}")

    return _start(lines, per_batch, checkpoint, trigger)


def monthly_usage_stream(curated: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None):
    """Keep per-account monthly sums of curated lines up to date in a versioned table.

    The running sums live in the stream's state store; each batch emits the
    groups it changed. Only the months that hold such a group are written
    again, each a part of the versioned table at ``table_root``. A month's
    earlier rows stay until the second commit after they were replaced, for
    readers that opened them, and then go if this same run wrote them.
    """
    sums = curated_lines(curated).groupBy(*MONTHLY_KEYS).agg(
        F.sum("kwh").alias("sum_kwh"),
        F.sum(F.when(F.col("filled"), F.col("kwh"))).alias("sum_Extrapolated_value"),
    )

    written: set[str] = set()
    replaced: list[str] = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = scratch_dir(spark, "stream-months")
        batch.select(*MONTHLY_KEYS, "sum_kwh", "sum_Extrapolated_value").write.mode("overwrite").parquet(staged)
        changed = spark.read.parquet(staged)
        part = F.concat(F.lit("m"), F.regexp_replace(F.coalesce("Year_Month", F.lit("")), "[^0-9A-Za-z]", "-"))
        # One name for each month that the batch touches.
        months = [r[0] for r in changed.select(part).distinct().collect()]
        merged, current = changed, read_version(spark, table_root, months)
        if current is not None:
            kept = current.join(changed.select(*MONTHLY_KEYS), [current[k].eqNullSafe(changed[k]) for k in MONTHLY_KEYS], "left_anti")
            merged = kept.unionByName(changed)
        gone = replace_parts(merged.withColumn("month", part), table_root, "month")
        for folder in replaced:
            remove_own(spark, folder)
        replaced[:] = [folder for folder in gone if folder in written]
        written.update(current_parts(spark, table_root)[m] for m in months)
        remove_own(spark, staged)

    query = sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    return query.trigger(**(trigger or {"availableNow": True})).start()


def _start(stream: DataFrame, per_batch, checkpoint: str, trigger: dict | None):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
