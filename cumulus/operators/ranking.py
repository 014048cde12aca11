"""Ranking without funnelling a whole partition through one task.

``rank() OVER (ORDER BY v DESC)`` with no partition runs in a single task.
Here a row's rank is computed as 1 + the number of rows strictly ahead of it:

1. count rows per distinct value (map-side combined, so repeated values and
   hot values cost nothing extra);
2. split the value axis into ranges at approximate quantiles of the distinct
   values - a bounded list of numbers taken to the driver;
3. total each range (one row per range and partition key) and add up the
   totals of the ranges ahead of it, over that small table;
4. inside each range, add up the counts of the values ahead of each value;
5. join the ranks back to the rows on the value (a skewed value is split by
   adaptive execution's skew-join handling).

NULL values rank ahead of every number, ties share a rank and leave gaps
(1, 1, 3), like SQL ``rank()`` ordered descending with NULLs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.windows import null_safe_on

RANGE = "__range"
COUNT = "__count"


def _range_bounds(values: DataFrame, col: str, ranges: int) -> list:
    """Approximate quantiles splitting the distinct non-NULL values into ranges."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    numeric = values.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias(col))
    bounds = numeric.approxQuantile(col, probs, 0.001)
    return sorted(set(b for b in bounds if b is not None))


def rank_desc(df: DataFrame, value_col: str, out_col: str,
              partition_cols: Sequence[str] = (), ranges: int = 64) -> DataFrame:
    """Add ``out_col``: the descending rank of ``value_col`` (NULLs first).

    With ``partition_cols`` the rank restarts for each combination of those
    columns (NULL partition values form one group). Output rank is a long.
    """
    parts = list(partition_cols)
    counts = df.groupBy(*parts, value_col).agg(F.count(F.lit(1)).alias(COUNT))
    bounds = _range_bounds(counts, value_col, ranges)
    v = F.col(value_col).cast("double")
    # Range 0 holds the NULLs; larger values get smaller range numbers.
    n_ahead = F.aggregate(F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>"),
                          F.lit(0), lambda acc, b: acc + F.when(b > v, 1).otherwise(0))
    counts = counts.withColumn(RANGE, F.when(F.col(value_col).isNull(), F.lit(0)).otherwise(n_ahead + 1))

    totals = counts.groupBy(*parts, RANGE).agg(F.sum(COUNT).alias("__range_rows"))
    w_offset = Window.partitionBy(*parts).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__offset", F.coalesce(F.sum("__range_rows").over(w_offset), F.lit(0)))

    w_in = (Window.partitionBy(*parts, RANGE).orderBy(F.col(value_col).desc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, -1))
    ranked = counts.withColumn("__ahead", F.coalesce(F.sum(COUNT).over(w_in), F.lit(0)))
    join_cols = parts + [RANGE]
    ranked = (ranked.join(totals, null_safe_on(ranked, totals, join_cols), "inner")
              .select(*[ranked[c].alias(f"__key{i}") for i, c in enumerate(parts)],
                      ranked[value_col].alias("__value"),
                      (F.lit(1) + totals["__offset"] + ranked["__ahead"]).cast("long").alias(out_col)))

    cond = F.col(value_col).eqNullSafe(F.col("__value"))
    for i, c in enumerate(parts):
        cond = cond & F.col(c).eqNullSafe(F.col(f"__key{i}"))
    out = df.join(ranked, cond, "inner")
    return out.select(*df.columns, out_col)
