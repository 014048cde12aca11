"""Ordered per-key window operators that survive hot keys.

A plain ``Window.partitionBy(key)`` sends a key's whole series to one task,
so a key holding a large share of the rows becomes a straggler. These
operators split every key's series into blocks of ``block_days`` days and
run the window per ``(key, block)``. A window that looks back ``lookback``
rows needs the rows just before a block; those few rows (a "halo") are copied
into the block that needs them. The halo is found with a ``row_number() <=
lookback`` filter, which Spark plans as a partial top-k before the shuffle,
and the per-block row counts come from a map-side combined aggregate. The
only full shuffle of the data is the final window's.

Ties on the order column are broken by the ``tiebreak`` columns so that a
recomputed task (after a lost executor) orders rows exactly as before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cumulus.functions import exact, mean_of

BLOCK = "__block"
RANK_FROM_END = "__rank_from_end"
OWN = "__own"
TARGETS = "__targets"
ROWS = "__rows"
# Block id given to rows whose order value is NULL; they sort first.
NULL_BLOCK = -(2 ** 40)

DEFAULT_BLOCK_DAYS = 64


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition treating NULL keys as equal (NULL is one group)."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def order_columns(order_col: str, tiebreak: Sequence[str], descending: bool = False) -> list[Column]:
    """Deterministic ordering: the order column, then every tiebreak column."""
    if descending:
        return [F.col(order_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    return [F.col(order_col).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]


def blocked_window(df: DataFrame, keys: Sequence[str], order_col: str, tiebreak: Sequence[str],
                   lookback: int, compute: Callable[[DataFrame, WindowSpec], DataFrame],
                   block_days: int = DEFAULT_BLOCK_DAYS, block: Column | None = None,
                   split: Column | None = None) -> DataFrame:
    """Apply ``compute`` as if over ``Window.partitionBy(keys).orderBy(order)``.

    ``compute(frame, w)`` adds columns using window functions over ``w`` that
    read at most ``lookback`` preceding rows (``lag(c, k)`` with k <=
    lookback, frames ``rowsBetween(-lookback, 0)``). By default ``order_col``
    is a date and blocks span ``block_days`` days; ``block`` may instead give
    any long-valued block id that never decreases along the order. ``split``,
    a condition on the keys, names the series that need splitting; the others
    stay whole, and only rows of split series are read again for the halos.
    Rows keep their columns; helper columns are dropped.
    """
    keys = list(keys)
    cols = df.columns
    if block is None:
        day = F.unix_date(F.col(order_col))
        block = F.floor(day / F.lit(block_days)).cast("long")
    block = F.coalesce(block.cast("long"), F.lit(NULL_BLOCK))
    if split is not None:
        block = F.when(split, block).otherwise(F.lit(0).cast("long"))
    d = df.withColumn(BLOCK, block)
    long_series = d if split is None else d.where(split)
    parts = keys + [BLOCK]
    w = Window.partitionBy(*parts).orderBy(*order_columns(order_col, tiebreak))
    if lookback <= 0:
        return compute(d, w).drop(BLOCK)

    # Row count per (key, block), combined map-side.
    blocks = long_series.groupBy(*parts).agg(F.count(F.lit(1)).alias(ROWS))
    wb = Window.partitionBy(*keys).orderBy(BLOCK)
    # For each block, the following blocks that still need some of its last
    # rows, and how many: block m needs lookback minus the rows in between.
    targets, between = [], F.lit(0).cast("long")
    for m in range(1, lookback + 1):
        need = F.lit(lookback) - between
        targets.append(F.struct(F.lead(BLOCK, m).over(wb).alias("t"), need.alias("need")))
        between = between + F.coalesce(F.lead(ROWS, m).over(wb), F.lit(0))
    blocks = blocks.select(
        *parts,
        F.filter(F.array(*targets), lambda s: s["t"].isNotNull() & (s["need"] > 0)).alias(TARGETS),
    ).where(F.size(TARGETS) > 0)

    # The last `lookback` rows of every block (a partial top-k before the shuffle).
    w_end = Window.partitionBy(*parts).orderBy(*order_columns(order_col, tiebreak, descending=True))
    tail = long_series.withColumn(RANK_FROM_END, F.row_number().over(w_end)).where(F.col(RANK_FROM_END) <= lookback)
    blocks = blocks.select(*[F.col(c).alias(f"__key{i}") for i, c in enumerate(parts)], TARGETS)
    cond = None
    for i, c in enumerate(parts):
        e = F.col(c).eqNullSafe(F.col(f"__key{i}"))
        cond = e if cond is None else cond & e
    halo = (
        tail.join(blocks, cond, "inner")
        .select(*cols, RANK_FROM_END, F.explode(TARGETS).alias("__t"))
        .where(F.col(RANK_FROM_END) <= F.col("__t.need"))
        .select(*cols, F.col("__t.t").alias(BLOCK), F.lit(False).alias(OWN))
    )
    frame = d.withColumn(OWN, F.lit(True)).unionByName(halo)
    out = compute(frame, w)
    return out.where(F.col(OWN)).drop(OWN, BLOCK)


def cumulative_to_delta(df: DataFrame, keys: Sequence[str], order_col: str,
                        counters: dict[str, str], tiebreak: Sequence[str],
                        block_days: int = DEFAULT_BLOCK_DAYS, block: Column | None = None,
                        split: Column | None = None) -> DataFrame:
    """Turn cumulative counters into per-row changes.

    ``counters`` maps a counter column to its delta column. The delta is the
    value minus the previous row's value in ``order_col`` order within the
    key; it is NULL on a key's first row or when either value is NULL.
    Missing days are not filled, so after a gap the whole change lands on the
    next row, and downward revisions stay negative.
    """
    def compute(frame: DataFrame, w: WindowSpec) -> DataFrame:
        return frame.withColumns({out: F.col(c) - F.lag(c, 1).over(w) for c, out in counters.items()})

    return blocked_window(df, keys, order_col, tiebreak, 1, compute, block_days, block, split)


def previous_values(df: DataFrame, keys: Sequence[str], order_col: str, cols: dict[str, str],
                    tiebreak: Sequence[str], block_days: int = DEFAULT_BLOCK_DAYS) -> DataFrame:
    """Add the previous row's value of each column (``cols`` maps source to output name)."""
    def compute(frame: DataFrame, w: WindowSpec) -> DataFrame:
        return frame.withColumns({out: F.lag(c, 1).over(w) for c, out in cols.items()})

    return blocked_window(df, keys, order_col, tiebreak, 1, compute, block_days)


def moving_average(df: DataFrame, keys: Sequence[str], order_col: str, cols: dict[str, str],
                   tiebreak: Sequence[str], rows: int = 7, scale: int = 2,
                   block_days: int = DEFAULT_BLOCK_DAYS, block: Column | None = None,
                   split: Column | None = None) -> DataFrame:
    """Mean of each column over the current and ``rows - 1`` preceding rows.

    Frames count rows, not days, and short frames at a series start count.
    NULLs take a slot in the frame but not a share of the divisor; an
    all-NULL frame gives NULL. The exact mean is rounded half away from zero.
    """
    def compute(frame: DataFrame, w: WindowSpec) -> DataFrame:
        f = w.rowsBetween(-(rows - 1), Window.currentRow)
        return frame.withColumns({
            out: mean_of(F.sum(exact(c)).over(f), F.count(c).over(f), scale)
            for c, out in cols.items()
        })

    return blocked_window(df, keys, order_col, tiebreak, rows - 1, compute, block_days, block, split)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   value_cols: Sequence[str]) -> DataFrame:
    """Each key's greatest ``order_col`` with values from a row at that value.

    An aggregate of ``max(struct(order, values...))``: combined map-side, so
    a hot key costs no more than any other. When rows tie on the greatest
    order value, the one with the greatest values is taken.
    """
    best = F.max(F.struct(F.col(order_col).alias("o"), *[F.col(c).alias(c) for c in value_cols]))
    agg = df.groupBy(*keys).agg(best.alias("__best"))
    return agg.select(*keys, F.col("__best.o").alias(order_col),
                      *[F.col(f"__best.{c}").alias(c) for c in value_cols])
