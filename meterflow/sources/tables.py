"""Stored tables: one Parquet dataset per table name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    select only the columns they use.
    """
    return spark.read.parquet(table_path(root, name))
