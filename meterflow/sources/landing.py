"""Landing zones: raw meter files below a root folder, in folders of their own.

A file is known by its path relative to the root, so equal names in two
folders stay apart. A landing zone comes either from a file system
(:func:`read_landing_zone`) or from a stored table with the columns ``path``
and ``content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns without which a raw file cannot be curated.
NEEDED_COLUMNS = ["Account_ID", "date", "time", "kwh"]


def read_landing_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as it is stored: path, content. Spark passes over files without a byte."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return files.select("path", F.decode("content", "UTF-8").alias("content"))


def stream_landing_zone(spark: SparkSession, root: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The files of :func:`read_landing_zone` as a stream, each picked up once and whole."""
    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(root)
    )
    return files.select("path", F.decode("content", "UTF-8").alias("content"))


def meter_files(files: DataFrame, root: str, depth: int = 1) -> DataFrame:
    """Rows of ``files`` whose ``path`` is a ``.csv`` file at most ``depth`` folders below ``root``, with source_file."""
    root = root.rstrip("/") + "/"
    relative = F.col("path").substr(F.lit(len(root) + 1), F.length("path"))
    inside = F.col("path").startswith(root) & F.col("path").endswith(".csv")
    return files.where(inside & (F.size(F.split(relative, "/")) <= depth + 1)).withColumn("source_file", relative)


def raw_files(files: DataFrame, root: str, depth: int = 1) -> DataFrame:
    """The ``.csv`` files of ``files`` (path, content) with at most ``depth`` folders between root and file.

    Returns path (full), source_file (relative to the root), file_size (bytes)
    and value (the whole text).
    """
    return meter_files(files, root, depth).select(
        "path",
        "source_file",
        F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint").alias("file_size"),
        F.col("content").alias("value"),
    )


def with_missing_columns(files: DataFrame, sep: str = "\t") -> DataFrame:
    """Adds ``missing``: the needed columns that a file's header lacks, an empty array if it has all."""
    return files.withColumn("missing", missing_columns(F.split(F.coalesce("value", F.lit("")), r"\r?\n", 2)[0], sep))


def missing_columns(header: Column, sep: str = "\t") -> Column:
    """The needed columns that a header line lacks."""
    return F.array_except(F.array(*map(F.lit, NEEDED_COLUMNS)), F.split(header, sep, -1))
