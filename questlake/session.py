"""Session helpers: UTC time semantics and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the library relies on.  Times without an offset are UTC and every
#: calendar day is a UTC day, so the session zone is pinned to UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (parsing and day boundaries use it)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(app_name: str = "questlake", master: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``) and the lakehouse's run folders
    live there, so they survive the loss of any executor.  The setting is
    read from the session; it is never invented here.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder shared by the "
            "whole cluster before running jobs that write tables or checkpoints")
    return directory.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/questlake-{purpose}-{uuid.uuid4().hex[:12]}"
