"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the library assumes. AQE re-plans joins and
# coalesces shuffle partitions from runtime sizes, and splits skewed join
# partitions (one partner user carries a large share of all events).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "eventide", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the library's recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their stored tables, quarantines and streaming checkpoints
    below it, so every executor (and a restarted job) sees the same files.
    When no checkpoint folder is configured, the session's warehouse folder
    (``spark.sql.warehouse.dir``, where Spark keeps managed tables) is used.
    """
    try:
        path = spark.sparkContext.getCheckpointDir()
    except NotImplementedError:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        path = f"{warehouse.rstrip('/')}/_eventide_work"
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/eventide/{job}/{uuid.uuid4().hex}"
