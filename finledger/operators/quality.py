"""Data-quality counts for the raw ledger: what the reports leave out and why.

Each table is read once: the per-row reasons (blank or invalid month, null value, missing rate) are
worked out at the scan, then a grouping on the row's id and a hash of all its columns finds repeated
rows.  Only these two and the reasons are shuffled, and copies collapse to one partial count before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.functions import months as M
from finledger.functions.measures import count_where, money_sum
from finledger.operators.fx import EXACT_USD

BLANK_MONTH = "blank_month"
INVALID_MONTH = "invalid_month"
NULL_VALUE = "null_value"
REPEATED_ROW = "repeated_row"
FX_MISSING = "fx_missing"

# The value column whose nulls are reported for each table, and the id of its rows.
VALUE_COLUMN = {"actuals": "amount", "budget": "amount", "fx": "rate_to_usd", "cash": "cash_usd"}
ID_COLUMN = {"actuals": "entry_id", "budget": "budget_line_id", "fx": "rate_id", "cash": "snapshot_id"}

# Rows of the ledger that one task groups by entry.
ROWS_PER_TASK = 250_000


def table_reasons(raw: DataFrame, table: str, lookup: DataFrame | None = None) -> DataFrame:
    """``table_name, reason, row_count`` for one raw table, in one grouped pass.

    With ``lookup`` (the FX lookup, already size-checked), clean rows without a rate key count as
    ``fx_missing``, matched on the parsed month and exact currency as in the conversion.
    """
    # Nulls are told apart by place: the hash alone would skip them.
    whole_row = F.xxhash64(*raw.columns, *[F.col(c).isNull() for c in raw.columns])
    rows = raw.select(
        F.col(ID_COLUMN[table]).alias("_id"),
        whole_row.alias("_row"),
        M.month_status("month").alias("_status"),
        F.col(VALUE_COLUMN[table]).isNull().alias("_null"),
        *([M.month_start("month").alias("_month"), F.col("currency").alias("_currency")] if lookup is not None else []),
    )
    reasons_of_row = ["_status", "_null"]
    if lookup is not None:
        side = lookup.select(
            F.col("month").alias("_lk_month"), F.col("currency").alias("_lk_currency"), F.lit(True).alias("_hit")
        )
        rows = rows.join(side, (rows["_month"] == side["_lk_month"]) & (rows["_currency"] == side["_lk_currency"]), "left")
        reasons_of_row.append("_hit")
    g = rows.groupBy("_id", "_row", *reasons_of_row).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    ok = F.col("_status") == F.lit(M.USABLE)

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    counts = [
        weighted(F.col("_status") == F.lit(M.BLANK)).alias(BLANK_MONTH),
        weighted(F.col("_status") == F.lit(M.INVALID)).alias(INVALID_MONTH),
        weighted(ok & F.col("_null")).alias(NULL_VALUE),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias(REPEATED_ROW),
    ]
    reasons = [BLANK_MONTH, INVALID_MONTH, NULL_VALUE, REPEATED_ROW]
    if lookup is not None:
        counts.append(weighted(ok & F.col("_hit").isNull()).alias(FX_MISSING))
        reasons.append(FX_MISSING)
    wide = g.agg(*counts)
    long = wide.unpivot([], reasons, "reason", "row_count")
    return long.select(F.lit(table).alias("table_name"), "reason", "row_count")


def quality_report(raw_tables: dict, lookup: DataFrame) -> DataFrame:
    """``table_name, reason, row_count`` over actuals, budget, fx and cash; only non-zero counts."""
    parts = [
        table_reasons(raw_tables[t], t, lookup if t in ("actuals", "budget") else None)
        for t in ("actuals", "budget", "fx", "cash")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("row_count") > 0)


def duplicate_entries(actuals: DataFrame) -> DataFrame:
    """Journal lines delivered more than once: copies, distinct posting times, distinct amounts.

    The rows are dealt out by entry once, to as many tasks as they need, so the memory of a task does not
    grow with the ledger.  Rows equal in (entry_id, posted_at) are copies of one version, so a first
    grouping on that pair leaves one row per version; the second grouping counts versions and their
    distinct non-null amounts per entry.
    """
    tasks = actuals.count() // ROWS_PER_TASK + 1
    rows = actuals.select("entry_id", "posted_at", "amount").repartition(tasks, "entry_id")
    versions = rows.groupBy("entry_id", "posted_at").agg(
        F.count(F.lit(1)).alias("_n"), F.max("amount").alias("amount")
    )
    per_entry = versions.groupBy("entry_id").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count_distinct("amount").cast("bigint").alias("amounts"),
    )
    return per_entry.where(F.col("copies") > 1)


def late_postings(usd_actuals: DataFrame, close_months: int = 2) -> DataFrame:
    """Per accounting month: all clean rows and those posted after the month closed.

    A row is late when its UTC posting date is on or after the first day of the ``close_months``-th
    month after its accounting month (with 2: a June line posted in August or later).  Amounts are
    exact USD sums, 0 when none.
    """
    late = M.utc_date("posted_at") >= F.add_months(F.col("month"), close_months)
    return usd_actuals.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count_where(late).alias("late_rows"),
        money_sum(EXACT_USD).alias("amount_usd"),
        money_sum(EXACT_USD, late).alias("late_amount_usd"),
    )
