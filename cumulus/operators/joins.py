"""Intermediate tables that outlive lost executors, and joins that broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.session import shared_dir

#: Rows of a table of a few narrow columns that may be sent to every executor.
BROADCAST_ROWS = 500_000


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, which is cheap to compute, marked for broadcast only if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` computed once, marked for broadcast only if it has at most ``max_rows`` rows.

    A larger one is joined as Spark sees fit, by a shuffle of both sides.
    """
    return if_small(kept(df), max_rows)
