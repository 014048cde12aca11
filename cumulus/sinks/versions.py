"""Tables that only gain rows, each with a log of which version of a key counts.

A writer adds rows under a version of its own and then an entry in the log.
Readers take the newest entry of each key. So what they see changes in one step,
a writer that is stopped halfway changes nothing, and one that is repeated
rewrites its own partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.operators.joins import if_small
from cumulus.sinks.tables import path_exists, replace_partitions

BATCH = "batch_id"


def next_batch(spark: SparkSession, log: str) -> int:
    """The number after that of the last batch in a log."""
    return 1 + spark.read.parquet(log).agg(F.max(BATCH)).first()[0] if path_exists(spark, log) else 0


def append_batch(df: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Writes a batch's own partitions; a repeated batch writes the same ones again."""
    replace_partitions(df.withColumn(BATCH, F.lit(batch_id)), path, [BATCH, *by])


def write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Writes all of a batch's rows where they are computed, without a shuffle, and returns them as read back.

    A repeated batch replaces what an earlier attempt left.
    """
    folder = f"{path}/{BATCH}={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def newest(log: DataFrame, key: str, version: str) -> DataFrame:
    """The newest version of each key."""
    return log.groupBy(key).agg(F.max(version).alias(version))


def same(a: DataFrame, b: DataFrame, *columns: str) -> Column:
    """Equality on ``columns``, a null being equal to a null."""
    first, *rest = (a[c].eqNullSafe(b[c]) for c in columns)
    for condition in rest:
        first = first & condition
    return first


def current_rows(spark: SparkSession, rows: str, log: str, key: str, version: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """The rows of a table that its log names as the newest of their key; none if nothing was ever logged.

    With ``before``, only entries of earlier batches count: what a batch saw when it first ran.
    """
    if not path_exists(spark, log):
        return spark.createDataFrame([], schema)
    entries = spark.read.parquet(log)
    latest = if_small(newest(entries if before is None else entries.where(F.col(BATCH) < before), key, version))
    table = spark.read.parquet(rows)
    return table.join(latest, same(table, latest, key, version), "left_semi").select(*schema.names)
