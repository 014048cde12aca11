"""Exact scalar column expressions.

All of them stay inside Spark's built-in expressions, so they run in
whole-stage generated code. Counts are rounded half away from zero before
narrowing (Spark's casts would truncate), ratios are computed on exact
decimals (Spark divides integers as doubles), and dates are derived without
depending on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cumulus.schemas import AVERAGE_DECIMAL, RATIO_DECIMAL

# Wide enough for any 64-bit integer, narrow enough that a quotient of two of
# them keeps 19 fractional digits (see safe_ratio).
EXACT_INT = "decimal(19,0)"
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_long(c) -> Column:
    """Round half away from zero to a whole number and narrow to 64 bits.

    With ANSI mode on, a value outside the 64-bit range raises an error.
    """
    return F.round(_col(c), 0).cast("long")


def round_to_int(c) -> Column:
    """Round half away from zero and narrow to 32 bits; out of range raises."""
    return F.round(_col(c), 0).cast("int")


def exact(c) -> Column:
    """An integer column as an exact decimal, for division and averaging."""
    return _col(c).cast(EXACT_INT)


def safe_ratio(numerator, denominator, scale: int = 4, out_type=RATIO_DECIMAL) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero.

    NULL when either side is NULL or the denominator is zero. The quotient of
    two ``decimal(19,0)`` values keeps 19 fractional digits, so rounding it
    to ``scale`` places never rounds twice across a tie for divisors below
    10**15. The result is a fraction: it is never clamped.
    """
    q = F.try_divide(exact(numerator), exact(denominator))
    return F.round(q, scale).cast(out_type)


def mean_of(total, count, scale: int = 2, out_type=AVERAGE_DECIMAL) -> Column:
    """Exact mean ``total / count`` rounded half away from zero."""
    q = F.try_divide(_col(total).cast("decimal(29,0)"), exact(count))
    return F.round(q, scale).cast(out_type)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_weekday(d) -> Column:
    """ISO weekday: Monday = 1 to Sunday = 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def year_month_label(d) -> Column:
    """Year and zero-padded month, e.g. ``2025-03``."""
    return F.date_format(_col(d), "yyyy-MM")


def iso_week_start(d) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(_col(d), F.weekday(_col(d)))


def is_whole(c) -> Column:
    """True when a decimal value has no fractional part."""
    return _col(c) == F.floor(_col(c))
