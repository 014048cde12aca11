"""Reading stored tables.

Tables are Parquet folders or files named after the table under a root
folder. Reads are lazy: Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored Parquet table in full."""
    return spark.read.parquet(table_path(root, name))
