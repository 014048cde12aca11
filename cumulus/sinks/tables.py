"""Writing warehouse tables so that reruns are idempotent and failures harmless.

* Partition replacement uses Spark's dynamic partition overwrite: only the
  partitions present in the new rows are replaced; every other partition is
  kept, and a failed job leaves the old partitions (Spark stages the new
  files and moves them on commit).
* Whole-table publication writes a new version folder and readers take the
  newest version whose write committed (it holds Spark's ``_SUCCESS``
  marker), so a failed rebuild leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _grouped(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Rows of one partition brought together, so it gets few files; Spark splits the large ones."""
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; keep all others."""
    (_grouped(df, partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def ensure_table(df: DataFrame, path: str, partition_cols: list[str]) -> bool:
    """Create a partitioned table from ``df`` unless one exists; True when created."""
    spark = df.sparkSession
    if path_exists(spark, f"{path}/{SUCCESS}"):
        return False
    _grouped(df, partition_cols).write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)
    return True


def publish(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new committed version of table ``name``; return its folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    path = f"{root.rstrip('/')}/{name}/version={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed version of table ``name``, or None."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(p):
        return None
    versions = sorted((s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()), reverse=True)
    for v in versions:
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{v}/{SUCCESS}")):
            return v
    return None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest committed version of table ``name``, or None if never published."""
    v = latest_version(spark, root, name)
    return spark.read.parquet(v) if v else None
