"""Audit trails: per-file curate audits, the report job's source audit, and checks on old audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_AUDIT_COLUMNS = ["Source", "Destination", "File_Size", "Row_Count", "Time"]
SOURCE_AUDIT_COLUMNS = ["Source", "Destination", "Size", "Row_Count", "Time"]


def file_audit(raw: DataFrame, time_text: str, prefix: str = "curated_", sizes: DataFrame | None = None) -> DataFrame:
    """One row per raw file: source, destination, size, lines before filling, run time.

    ``raw`` holds every line of the files (embedded headers and invalid lines
    included). ``sizes`` may supply ``source_file, file_size`` in bytes for all
    files; one without lines, such as a lone header, then counts 0. Without it
    the size is left null.
    """
    counts = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("Row_Count"))
    if sizes is not None:
        counts = sizes.select("source_file", "file_size").distinct().join(counts, "source_file", "left")
        size = F.col("file_size").cast("string")
    else:
        size = F.lit(None).cast("string")
    return counts.select(
        F.col("source_file").alias("Source"),
        F.concat(F.lit(prefix), F.col("source_file")).alias("Destination"),
        size.alias("File_Size"),
        F.coalesce("Row_Count", F.lit(0)).cast("bigint").alias("Row_Count"),
        F.lit(time_text).alias("Time"),
    )


def run_audit(files: DataFrame, time_text: str, source: str = "source_file") -> DataFrame:
    """Audit rows of the files that a run took in, as its manifest describes them; ``source`` names them."""
    return files.select(
        F.col(source).alias("Source"),
        F.col("output").alias("Destination"),
        F.col("file_size").cast("string").alias("File_Size"),
        F.col("n_lines").cast("bigint").alias("Row_Count"),
        F.lit(time_text).alias("Time"),
    )


def compact_audit(audits: DataFrame) -> DataFrame:
    """All audit rows of earlier runs under one header, kept as given."""
    return audits.select(*FILE_AUDIT_COLUMNS)


def _audit_rows(audits: DataFrame) -> DataFrame:
    return audits.where(~F.coalesce(F.col("Source") == "Source", F.lit(False)))


def has_output():
    """Whether an audit row names an output and counts at least one line."""
    count = F.col("Row_Count")
    return (F.trim("Destination") != "") & count.rlike(r"^[0-9]+\z") & ~count.rlike(r"^0+\z")


def audit_reruns(audits: DataFrame) -> DataFrame:
    """Sources processed in two or more distinct audit files."""
    return (
        _audit_rows(audits)
        .groupBy("Source")
        .agg(F.count_distinct("audit_file").alias("n_runs"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_runs") >= 2)
    )


def failed_audit_entries(audits: DataFrame) -> DataFrame:
    """Audit rows that wrote no output or read no lines, with the first reason."""
    dest = F.col("Destination")
    count = F.col("Row_Count")
    reason = (
        F.when(dest.isNull() | (F.trim(dest) == ""), F.lit("no_destination"))
        .when(~F.coalesce(count.rlike(r"^\d+$"), F.lit(False)), F.lit("bad_count"))
        .when(count.rlike(r"^0+$"), F.lit("no_lines"))
    )
    return _audit_rows(audits).select("audit_file", "Source", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def source_audit(counts: dict[str, DataFrame], destination: str, time_text: str) -> DataFrame:
    """One row per named source with its row count, all pointing at ``destination``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("Row_Count")).select(
            F.lit(name).alias("Source"),
            F.lit(destination).alias("Destination"),
            F.lit("NIL").alias("Size"),
            F.col("Row_Count").cast("bigint").alias("Row_Count"),
            F.lit(time_text).alias("Time"),
        )
        for name, df in counts.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
