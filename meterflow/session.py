"""Spark session defaults and shared scratch locations.

Operators never create sessions; jobs and tests call :func:`build_session`
or pass their own. Scratch state (checkpoints, staged writes, streaming
progress) lives under ``spark.checkpoint.dir`` so it survives executor loss
on a cluster; a machine-local folder is used only for local masters where the
setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "meterflow", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Reads ``spark.checkpoint.dir`` from the session. Where it is unset and the
    master is local, a fresh temporary folder is created and registered; on a
    cluster an unset value is an error, since a machine-local folder would be
    lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="meterflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
