"""The month rule shared by every ledger table, and month arithmetic.

A month cell is usable when its text, unchanged, is ``yyyy-MM``, ``yyyy-M`` or a valid calendar date
``yyyy-MM-dd`` with a month of 1-12; it stands for the first day of that month.  A null or empty
cell is *blank* (the row carries no month and is dropped).  Any other text is *invalid*: the row is
set aside and counts nowhere.  Exports whose months are spelt otherwise name further date patterns,
which are tried in the given order on every cell that the rule above does not accept.

Everything here is a built-in column expression, so the rule runs inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` anchors at the very end: Java's ``$`` would also accept a trailing newline.
YEAR_MONTH_PATTERN = r"^(\d{4})-(0?[1-9]|1[0-2])\z"
YEAR_MONTH_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

# Months as spreadsheets show them: any day of the month written month first (6/15/2025), or the full
# or short English name and the year, in any letter case.
SPREADSHEET_FORMATS = ("M/d/yyyy", "MMMM yyyy", "MMM yyyy")

BLANK = "blank"
INVALID = "invalid"
USABLE = "ok"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(text: str | Column, formats: Sequence[str] = ()) -> Column:
    """First day of the month named by ``text``, or null when the text is blank or invalid.

    ``formats`` are Spark date patterns that are accepted too.
    """
    t = _col(text)
    # Once the pattern has matched, the year is the first four characters and the month the rest.
    year_month = F.make_date(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.lit(1),
    )
    full_date = F.trunc(F.try_to_date(t, "yyyy-MM-dd"), "month")
    standard = (
        F.when(t.rlike(YEAR_MONTH_PATTERN), year_month)
        .when(t.rlike(YEAR_MONTH_DAY_PATTERN), full_date)
        .cast("date")
    )
    return F.coalesce(standard, *[F.trunc(F.try_to_date(t, f), "month") for f in formats]) if formats else standard


def is_blank(text: str | Column) -> Column:
    """True for a null or empty month cell."""
    t = _col(text)
    return t.isNull() | (t == F.lit(""))


def month_status(text: str | Column, formats: Sequence[str] = ()) -> Column:
    """``'blank'``, ``'invalid'`` or ``'ok'`` for a raw month cell."""
    t = _col(text)
    return (
        F.when(is_blank(t), F.lit(BLANK))
        .when(month_start(t, formats).isNull(), F.lit(INVALID))
        .otherwise(F.lit(USABLE))
    )


def to_month(value) -> _dt.date | None:
    """A Python month parameter (``'2025-06'``, ``'2025-06-15'``, a date) as its first day."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        return value.replace(day=1)
    text = str(value).strip()
    parts = text.split("-")
    if len(parts) not in (2, 3):
        raise ValueError(f"not a month: {value!r}")
    year, month = int(parts[0]), int(parts[1])
    if len(parts) == 3:
        _dt.date(year, month, int(parts[2]))
    return _dt.date(year, month, 1)


def add_months(month: _dt.date, n: int) -> _dt.date:
    """The first day of the month ``n`` months after ``month`` (a Python date)."""
    index = month.year * 12 + (month.month - 1) + n
    return _dt.date(index // 12, index % 12 + 1, 1)


def raw_year_prefilter(text: str | Column, start=None, end=None) -> Column:
    """A superset filter on the raw month text for a month range.

    Every usable month text starts with its four-digit year, so ``text >= 'YYYY'`` and
    ``text < 'YYYY+1'`` keep all rows of the range.  Plain string comparisons on the raw column are
    pushed into the Parquet scan and skip row groups, which the parsed month cannot do.
    """
    t = _col(text)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (t >= F.lit(f"{to_month(start).year:04d}"))
    if end is not None:
        cond = cond & (t < F.lit(f"{to_month(end).year + 1:04d}"))
    return cond


# Ranges up to this many months are prefiltered by their exact month texts, longer ones by year.
EXACT_PREFILTER_MONTHS = 36


def raw_month_prefilter(text: str | Column, start=None, end=None) -> Column:
    """A superset filter on the raw month text for ``[start, end]``, made of pushable predicates.

    For a bounded range of at most ``EXACT_PREFILTER_MONTHS`` months, a usable text of a month in
    the range is ``yyyy-MM``, ``yyyy-M`` or starts with ``yyyy-MM-``, so the filter is an ``IN`` list
    and prefix tests, which Parquet evaluates against row-group statistics.  Wider or open ranges
    use the year bound of ``raw_year_prefilter``.
    """
    s, e = to_month(start), to_month(end)
    if s is None or e is None or s > e:
        return raw_year_prefilter(text, start, end)
    months = []
    m = s
    while m <= e and len(months) <= EXACT_PREFILTER_MONTHS:
        months.append(m)
        m = add_months(m, 1)
    if len(months) > EXACT_PREFILTER_MONTHS:
        return raw_year_prefilter(text, start, end)
    t = _col(text)
    exact = []
    cond = None
    for m in months:
        exact.append(f"{m.year:04d}-{m.month:02d}")
        if m.month < 10:
            exact.append(f"{m.year:04d}-{m.month}")
        prefix = t.startswith(f"{m.year:04d}-{m.month:02d}-")
        cond = prefix if cond is None else cond | prefix
    return t.isin(exact) | cond


def month_label(c: str | Column, style: str = "long") -> Column:
    """Display label of a month date: ``'long'`` June 2025, ``'short'`` Jun 2025, ``'iso'`` 2025-06."""
    pattern = {"long": "MMMM yyyy", "short": "MMM yyyy", "iso": "yyyy-MM"}[style]
    return F.date_format(_col(c), pattern)


def trailing_start(end: Column, n: int) -> Column:
    """Start of the ``n`` calendar months that end at, and include, ``end``."""
    return F.add_months(end, -(n - 1))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
