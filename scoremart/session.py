"""Spark session settings the jobs are tuned for, and the shared scratch root."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Pages are tens of kilobytes each, so Arrow
# batches to the Python locators are kept small enough to stay in memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.parquet.aggregatePushdown": "true",
    # Exact medians keep one counter per distinct score and model; past this many models a task sorts its rows instead.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Files of finished runs' checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "scoremart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, staging tables and exports below it, so it
    must be storage every executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current is None:
        raise ValueError("no checkpoint folder: set spark.checkpoint.dir to shared storage")
    return current.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/scoremart/{label}-{uuid.uuid4().hex}"
