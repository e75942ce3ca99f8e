"""Session helpers: a configured SparkSession and the shared folders a job uses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster's own settings take precedence.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "tallyframe", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for published tables: the session's warehouse setting."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and hand-off data.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Otherwise a
    folder under the warehouse (a shared location on a cluster, unlike a
    machine's temporary folder) is set as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    folder = f"{warehouse_dir(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_id() -> str:
    """A fresh identifier for versioned output folders of one run."""
    return uuid.uuid4().hex[:12]
