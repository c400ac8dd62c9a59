"""Session setup and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "keelson") -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution stays on: shuffle partitions coalesce to their
    advisory size, and skewed join partitions split at run time.  The
    vessel-detail joins follow one another on the same key without a
    shuffle in between, where a skewed partition could not be split, so
    skew handling may add a shuffle before a later join when (and only when)
    it finds a skewed key.  ``shuffle_partitions`` sets the initial number
    of shuffle partitions; on a cluster leave it large (the default 200 or
    more) and let coalescing size the stages.  The UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    In local mode an unset folder is replaced by a fresh temporary one; on a
    cluster an unset folder is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    local = tempfile.mkdtemp(prefix="keelson-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/keelson-runs/{label}-{uuid.uuid4().hex[:12]}"
