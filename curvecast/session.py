"""Spark session helpers shared by every job.

Jobs never pick their own storage for intermediate tables: they use the shared
folder named by ``spark.checkpoint.dir``, which must be set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "curvecast",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that joins against small covariate tables become broadcast
    joins only when their measured size allows it, and skewed partitions split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return spark


def ensure_work_dir(spark: SparkSession) -> str:
    """The shared work folder that spark.checkpoint.dir names; raises if the session has none."""
    current = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError(f"set {WORK_DIR_CONF} to a folder that all executors share before starting the session")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique path under the shared work folder for one job's output."""
    base = ensure_work_dir(spark)
    # The checkpoint dir may be a URI (hdfs://, s3a://); join with '/'.
    return "/".join([base.rstrip("/"), *parts, uuid.uuid4().hex])
