"""Spark session settings for warehouse jobs, and the shared work folder.

Jobs that materialise intermediate tables write them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared by all
executors (HDFS, S3, a network mount); it is read from the session and only
set here for a session that runs in one process, as tests do.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: exact ANSI arithmetic, UTC dates, adaptive
# execution (partition coalescing and skew-join splitting at run time).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "cumulus",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The work folder shared by all executors, set as the checkpoint folder too.

    It is the one in ``spark.checkpoint.dir``. A session that runs in a single
    process may go without: it gets a new temporary folder. On a cluster that
    would be a folder only one machine sees, so there the setting is required.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if not folder:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="cumulus-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared work folder for one job run."""
    return f"{shared_dir(spark)}/cumulus-{purpose}-{uuid.uuid4().hex[:12]}"
