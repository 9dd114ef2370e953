"""What a folder of curated files holds: one manifest per run, from each source's full path to its output.

A run writes its manifest last, so it lists finished outputs only. It lies in
a folder that readers of the curated rows pass over. Besides the output it
keeps what tells a redelivered file from an unchanged one: size and time as
listed, and a digest of the numbered lines.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sinks.files import exists

# Signs that Spark writes as % and two hexadecimal digits in folder names, % first.
ESCAPED = "%\"#'*/:=?\\{[]^"
COLUMNS = "path string, source_file string, output string, file_size long, modified timestamp, n_lines long, digest string, run_at timestamp_ntz"


def key_folder(folder: str, key: str) -> Column:
    """The folder below ``folder`` that holds the output of column ``key``'s value."""
    name = reduce(lambda c, sign: F.replace(c, F.lit(sign), F.lit(f"%{ord(sign):02X}")), ESCAPED, F.col(key))
    return F.concat(F.lit(f"{folder.rstrip('/')}/{key}="), name)


def describe_files(lines: DataFrame, curated_dir: str) -> DataFrame:
    """One row per file of ``lines`` (as staged by the raw reader): where it comes from, its output and its digest.

    ``n_lines`` leaves out the header. A file without other lines has no output.
    """
    digest = F.sum(F.xxhash64("line_no", "text").cast("decimal(38,0)")).cast("string")
    files = lines.groupBy("path", "source_file", "file_size", "modified").agg(
        (F.count(F.lit(1)) - 1).alias("n_lines"), F.first("header").alias("header"), digest.alias("digest")
    )
    return files.withColumn("output", F.when(F.col("n_lines") > 0, key_folder(curated_dir, "source_file")))


def write_manifest(files: DataFrame, curated_dir: str, run_at: dt.datetime) -> None:
    """Record ``files`` (of :func:`describe_files`) as curated into ``curated_dir``."""
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    rows = files.withColumn("run_at", F.lit(run_at).cast("timestamp_ntz")).select(*names)
    rows.write.parquet(f"{curated_dir.rstrip('/')}/_manifest/{run_at:%Y%m%d%H%M%S}-{uuid.uuid4().hex}")


def read_manifest(spark: SparkSession, curated_dir: str) -> DataFrame:
    """The latest entry of every source that runs have curated into ``curated_dir``; empty before the first."""
    folder = f"{curated_dir.rstrip('/')}/_manifest"
    if not exists(spark, folder):
        return spark.createDataFrame([], COLUMNS)
    # Named as a pattern, since folders that start with an underscore are passed over otherwise.
    entries = spark.read.schema(COLUMNS).parquet(f"{folder}/*")
    whole = F.struct("run_at", *(c for c in entries.columns if c not in ("run_at", "path")))
    return entries.groupBy("path").agg(F.max(whole).alias("last")).select("path", "last.*").select(*entries.columns)


def to_read(listed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files of ``listed`` (path, file_size, modified) that may differ from what the manifest has of them."""
    return listed.join(manifest.select("path", "file_size", "modified"), ["path", "file_size", "modified"], "left_anti")


def to_curate(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files that are new, or were delivered again with other lines, with ``reason``: ``new`` or ``changed``."""
    earlier = manifest.select("path", F.col("digest").alias("earlier"), F.lit(True).alias("known"))
    reason = F.when(F.col("known").isNull(), "new").otherwise("changed")
    found = files.join(earlier, "path", "left").where("known IS NULL OR NOT digest <=> earlier")
    return found.withColumn("reason", reason).drop("earlier", "known")
