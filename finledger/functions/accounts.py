"""The chart of accounts as exact, case-sensitive string rules.

``Revenue`` and ``COGS`` match whole values; operating expenses are any account starting with
``Opex:``.  Variants such as ``revenue``, `` Revenue`` or ``opex:x`` and null accounts belong to no
class and so enter no total; ``unmapped_accounts`` lists them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account names that define the classes, exactly as stored.
REVENUE_ACCOUNT = "Revenue"
COGS_ACCOUNT = "COGS"
OPEX_PREFIX = "Opex:"

REVENUE = "revenue"
COGS = "cogs"
OPEX = "opex"
OTHER = "other"
CLASSES = (REVENUE, COGS, OPEX, OTHER)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_revenue(account: str | Column = "account_category") -> Column:
    """Exactly ``Revenue``."""
    return _col(account) == F.lit(REVENUE_ACCOUNT)


def is_cogs(account: str | Column = "account_category") -> Column:
    """Exactly ``COGS``."""
    return _col(account) == F.lit(COGS_ACCOUNT)


def is_opex(account: str | Column = "account_category") -> Column:
    """Starts with ``Opex:`` (case-sensitive)."""
    return _col(account).startswith(OPEX_PREFIX)


def account_class(account: str | Column = "account_category") -> Column:
    """``'revenue'``, ``'cogs'``, ``'opex'`` or ``'other'`` (null accounts are other)."""
    a = _col(account)
    return (
        F.when(is_revenue(a), F.lit(REVENUE))
        .when(is_cogs(a), F.lit(COGS))
        .when(is_opex(a), F.lit(OPEX))
        .otherwise(F.lit(OTHER))
    )


def class_predicate(cls: str, account: str | Column = "account_category") -> Column:
    """A null-safe test for one class; cheaper than comparing ``account_class`` for each sum."""
    a = _col(account)
    known = F.coalesce(is_revenue(a) | is_cogs(a) | is_opex(a), F.lit(False))
    return {
        REVENUE: F.coalesce(is_revenue(a), F.lit(False)),
        COGS: F.coalesce(is_cogs(a), F.lit(False)),
        OPEX: F.coalesce(is_opex(a), F.lit(False)),
        OTHER: ~known,
    }[cls]


def class_filter(classes, account: str | Column = "account_category") -> Column | None:
    """A predicate keeping only rows of ``classes``, or None when every row is needed.

    Equality and prefix tests on the raw column reach the Parquet scan as pushed filters.
    """
    classes = set(classes)
    if OTHER in classes:
        return None
    a = _col(account)
    conds = []
    if REVENUE in classes:
        conds.append(is_revenue(a))
    if COGS in classes:
        conds.append(is_cogs(a))
    if OPEX in classes:
        conds.append(is_opex(a))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return cond


def opex_category(account: str | Column = "account_category") -> Column:
    """The account with every ``Opex:`` removed: ``Opex:Opex:Facilities`` gives ``Facilities``."""
    return F.replace(_col(account), F.lit(OPEX_PREFIX), F.lit(""))
