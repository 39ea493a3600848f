"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    Timestamps are UTC instants, so the session time zone is pinned to UTC.
    Adaptive execution re-plans joins and coalesces small shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir``.  A local session that has
    none uses the warehouse folder; on a cluster that could be a folder of one
    machine, so there the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        base = configured.rstrip("/")
    elif not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    else:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_quarry"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base + "/checkpoints")
    return base


def materialize(df):
    """Checkpoint ``df`` into the shared folder, computing it once.

    A reliable checkpoint writes the data by running the plan a second time
    unless it is persisted, so the rows are persisted for the duration of the
    checkpoint and released afterwards.  The returned DataFrame reads the
    checkpoint files and has no lineage behind it.
    """
    from pyspark import StorageLevel
    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
