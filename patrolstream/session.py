"""Session helpers: building a session for command-line runs and locating shared storage.

Jobs that write tables (feature tables, model state, metric logs, stream checkpoints) keep
them under the shared folder the cluster names in ``spark.checkpoint.dir``. The folder is
read from the session; it is only set here when the session has none, which is the case
for local runs and tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "patrolstream",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    target = configured or fallback
    if not target:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, e.g. ``workspace(spark, "features", run)``."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([root, "patrolstream", *parts])


def fresh_workspace(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return workspace(spark, kind, uuid.uuid4().hex)
