"""Money sums and guarded ratios.

Money is summed as exact decimals (``amount * rate`` is ``decimal(31,10)``, its sum ``decimal(38,10)``)
and only then cast to double.  An exact sum does not depend on row order or partitioning, so a report
gives the same bits on one core or a thousand executors.  Division never runs on a zero denominator:
each ratio states what a zero (or non-positive) denominator yields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(value: str | Column, where: Column | None = None) -> Column:
    """Sum of a decimal money column as double; nulls skipped, 0 when there are no values."""
    v = _col(value)
    if where is not None:
        v = F.when(where, v)
    return F.coalesce(F.sum(v).cast("double"), F.lit(0.0))


def count_where(where: Column) -> Column:
    """Rows satisfying ``where``, as a bigint."""
    return F.count(F.when(where, F.lit(1))).cast("bigint")


def pct_or_zero(n: str | Column, d: str | Column) -> Column:
    """``n / d * 100``, and 0 when ``d`` is 0; a negative denominator divides normally."""
    n, d = _col(n), _col(d)
    return F.when(d == 0, F.lit(0.0)).otherwise(n / d * 100)


def pct_if_positive(n: str | Column, d: str | Column, otherwise=None) -> Column:
    """``n / d * 100`` when ``d > 0``, else ``otherwise`` (null by default)."""
    n, d = _col(n), _col(d)
    other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise).cast("double")
    return F.when(d > 0, n / d * 100).otherwise(other)


def pct_or_null(n: str | Column, d: str | Column) -> Column:
    """``n / d * 100``, null when ``d`` is 0 or null."""
    n, d = _col(n), _col(d)
    return F.when(d != 0, n / d * 100)


def in_millions(c: str | Column, absolute: bool = False) -> Column:
    """The value in millions, optionally as a magnitude."""
    v = _col(c) / 1e6
    return F.abs(v) if absolute else v
