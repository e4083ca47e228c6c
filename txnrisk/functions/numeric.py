"""Numeric and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column, den: Column, zero: float | None = None) -> Column:
    """num / den as a double; ``zero`` (null by default) when den is 0 or null."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if zero is None else F.coalesce(r, F.lit(float(zero)))


def safe_pct(num: Column, den: Column) -> Column:
    """100 * num / den, null when den is 0."""
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))


def round_half_even(x: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with ties to even on the scaled value.

    Spark's ``round`` rounds half up on the decimal value and ``bround`` works on
    the exact decimal expansion; reports that must agree with NumPy-style
    rounding use ``rint(x * 10^d) / 10^d`` instead.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC whatever the session zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """The UTC calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(F.date_from_unix_date(utc_day(ts)), "yyyy-MM")
