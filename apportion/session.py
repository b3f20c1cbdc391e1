"""Session and shared-folder helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for development and tests, with adaptive execution on."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("apportion")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared working folder: the session's checkpoint directory.

    Jobs write intermediate and output tables below it and cut long
    lineage with ``checkpoint()``. On a local master with no setting, a
    fresh folder is created and registered; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="apportion-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")
