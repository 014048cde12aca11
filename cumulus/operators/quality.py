"""Data-quality checks. Each returns its violations; empty means pass.

NULL handling follows the usual warehouse test conventions: ``unique``
ignores NULLs, ``unique_combination`` groups NULLs together and counts them,
``relationships`` ignores NULL child keys, ``not_null`` reports NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring more than once, with their count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def combination_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` occurring more than once; NULLs group together."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def relationship_violations(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no ``field`` value in the parent."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    c = child.where(F.col(col).isNotNull())
    return c.join(keys, c[col] == keys["__parent_key"], "left_anti")


def missing_keys(keys_col, required: Sequence[str]):
    """Required names absent from an array of present names, in ``required`` order.

    When ``keys_col`` is NULL (the payload is not a JSON object) every
    required name is missing.
    """
    req = F.array(*[F.lit(k) for k in required])
    return F.when(keys_col.isNull(), req).otherwise(F.array_except(req, keys_col))


CHECK_REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def check_row(model: str, check: str, column: str, violations: DataFrame, count_col: str | None = None) -> DataFrame:
    """One report row: the number of violations of one check.

    ``count_col`` counts a pre-aggregated violation table by rows (when
    None) - the number of failing values or rows.
    """
    n = violations.agg(F.count(F.lit(1)).cast("long").alias("failures"))
    return n.select(F.lit(model).alias("model"), F.lit(check).alias("check"),
                    F.lit(column).alias("column"), F.col("failures"),
                    (F.col("failures") == 0).alias("passed"))
