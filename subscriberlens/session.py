"""Session settings and shared storage locations.

The analyses assume UTC timestamps and calendar dates taken in UTC, so every
entry point pins the session time zone. Intermediate tables and job outputs live
under the folder the cluster names in ``spark.checkpoint.dir``; only when a
session has none (a local test run) is a fresh temporary folder assigned.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "subscriberlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the library relies on.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed join partitions (one visitor can own a tenth of all views).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone of every timestamp column."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written stages and job outputs.

    Read from ``spark.checkpoint.dir``. If a local session names none, a new
    temporary folder is created and registered as the checkpoint folder. On a
    cluster that is an error, since executors would not share it.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="subscriberlens-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared root, e.g. ``output_path(spark, "jobs", "x")``."""
    return os.path.join(shared_root(spark), "subscriberlens", *parts)


def source_tag(path: str) -> str:
    """A short stable tag of a source folder, so outputs of different sources never mix."""
    import hashlib

    return hashlib.sha1((path if "://" in path else os.path.abspath(path)).encode()).hexdigest()[:12]


def job_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where ``job`` writes its tables for the source folder ``tables_dir``."""
    return output_path(spark, "jobs", source_tag(tables_dir), job)
