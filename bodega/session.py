"""Spark session settings for the jobs, and the shared work folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic (overflow raises instead of
# wrapping), zone-free timestamps compared as stored, AQE to coalesce small
# shuffles, convert joins to broadcast from runtime sizes and split skewed keys,
# and runtime Bloom filters that prune the large side of a selective join.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "bodega", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their targets, staging data and stream checkpoints below it, so
    every executor sees them and they survive the loss of any one machine.

    On a single machine (a ``local`` master) with no folder set, a new temporary
    folder is taken and set as the session's checkpoint folder; on a cluster the
    setting is required, since a machine-local folder would not survive the loss
    of that machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="bodega-shared-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
