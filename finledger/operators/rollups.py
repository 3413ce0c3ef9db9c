"""Grouped sums, series endpoints and small windows over aggregated series.

Facts are reduced by one grouped aggregation (partial on every partition, then final after one
shuffle of partial sums), so a hot entity or month costs nothing extra.  Windows, ranks and sorts
run afterwards on the reduced series, whose size is months times groups, never on fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finledger.functions import accounts as A
from finledger.functions.measures import count_where, money_sum
from finledger.operators.fx import EXACT_USD


def class_totals(
    usd: DataFrame,
    keys: Sequence[str],
    sums=(A.REVENUE, A.COGS, A.OPEX),
    counts=A.CLASSES,
) -> DataFrame:
    """Per group of ``keys``: ``<class>_usd`` sums of the exact USD amount for ``sums`` and
    ``<class>_rows`` row counts for ``counts``.

    Every row of a group counts under exactly one class, so the four counts add up to its rows.
    """
    aggs: list[Column] = []
    for c in sums:
        aggs.append(money_sum(EXACT_USD, A.class_predicate(c)).alias(f"{c}_usd"))
    for c in counts:
        aggs.append(count_where(A.class_predicate(c)).alias(f"{c}_rows"))
    if keys:
        return usd.groupBy(*keys).agg(*aggs)
    return usd.agg(*aggs)


def series_endpoints(df: DataFrame, value: str, keys: Sequence[str] = (), order: str = "month") -> DataFrame:
    """Per group: ``first_value``, ``last_value`` in ``order`` and the number of points ``n``."""
    aggs = [
        F.min_by(value, order).alias("first_value"),
        F.max_by(value, order).alias("last_value"),
        F.count(F.lit(1)).alias("n"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def newest_n(df: DataFrame, n: int, keys: Sequence[str] = (), order: str = "month") -> DataFrame:
    """The ``n`` newest points of each group's series (the series has one row per ``order``)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def period_change(df: DataFrame, value: str, keys: Sequence[str] = (), order: str = "month") -> DataFrame:
    """Adds ``previous_value``: the value of the previous observed point, null for the first."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("previous_value", F.lag(value).over(w))


def share_of_total(df: DataFrame, value: str, within: Sequence[str] = (), total: str = "total") -> DataFrame:
    """Adds the group total of ``value`` over ``within`` as column ``total``."""
    w = Window.partitionBy(*within)
    return df.withColumn(total, F.sum(value).over(w))


def positions(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Numbers rows 1, 2, ... within each group in ``order`` (a total order keeps it deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
