"""Opening files of the shared store from inside tasks."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; one without lies in Spark's default file system, not on a task's own disk."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path and the path within it."""
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    scheme, _, rest = uri.partition(":")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{rest}" if not rest.startswith("//") else f"{scheme}:{rest}")
