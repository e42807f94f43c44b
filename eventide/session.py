"""Session settings and the shared work folder.

Jobs that cut lineage (iterative identity resolution) or keep streaming state
write below the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be on shared storage; it is read from the session, never invented
here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "eventide",
                  **extra: str) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All jobs define days, hours and cutoffs in UTC; pin the session zone to it.

    JSON objects may repeat a key (the last value holds), so allow that too.
    """
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster.

    Raises if none is configured: a machine-local default would silently break
    recovery when an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def enable_checkpointing(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the configured folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"
