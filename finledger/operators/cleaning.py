"""Month validation: split a raw ledger table into clean rows, set-aside rows and dropped rows.

Clean rows keep every column unchanged except ``month``, which becomes a first-of-month date.
Nothing is trimmed, case-folded or deduplicated: repeated rows are real deliveries and count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.functions import months as M


def clean(raw: DataFrame, start=None, end=None, formats: Sequence[str] = ()) -> DataFrame:
    """Rows with a usable month, ``month`` replaced by its first day.

    ``start`` and ``end`` (inclusive months) restrict the result; they are applied first as a
    raw-text prefilter that reaches the Parquet scan (the exact month texts of a short range, or a
    year bound), then exactly on the parsed month.  ``formats`` are further month patterns; texts in
    those cannot be told by their beginning, so they are only filtered once parsed.
    """
    src = raw
    if not formats and (start is not None or end is not None):
        src = src.where(M.raw_month_prefilter("month", start, end))
    cols = [M.month_start("month", formats).alias("month") if c == "month" else F.col(c) for c in raw.columns]
    out = src.select(*cols).where(F.col("month").isNotNull())
    return filter_months(out, start, end)


def filter_months(df: DataFrame, start=None, end=None, column: str = "month") -> DataFrame:
    """Keep months in ``[start, end]``; a start after the end keeps nothing."""
    s, e = M.to_month(start), M.to_month(end)
    if s is not None:
        df = df.where(F.col(column) >= F.lit(s))
    if e is not None:
        df = df.where(F.col(column) <= F.lit(e))
    return df


def quarantine(raw: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Rows whose month text is neither blank nor usable, with their raw values."""
    return raw.where(M.month_status("month", formats) == F.lit(M.INVALID))
