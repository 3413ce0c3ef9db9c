"""Exchange-rate lookup and conversion to US dollars.

The lookup holds one rate per (month, currency): the row loaded last wins, a tie on ``loaded_at``
goes to the larger ``rate_id``.  It is built with ``max_by`` in a grouped aggregation, which
pre-aggregates on every partition before the shuffle, so repeated or revised rate rows never pile up
in one task.

Conversion is a left equi-join of the facts to the lookup.  The lookup is small (months times
currencies) and is broadcast, but only after its row count has been checked; beyond the limit the
join falls back to a shuffle join.  A fact whose key is missing is taken at rate 1 and flagged
``fx_missing``; a key whose chosen rate is null gives a null ``amount_usd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.schema import RATE

# Largest lookup broadcast to every executor: about 50 MB at roughly 100 bytes a row.
BROADCAST_LOOKUP_MAX_ROWS = 500_000

EXACT_USD = "amount_usd_exact"


def fx_rate_lookup(fx_clean: DataFrame) -> DataFrame:
    """``month, currency, rate_to_usd``: one rate per key, the last loaded row winning."""
    return fx_clean.groupBy("month", "currency").agg(
        F.max_by("rate_to_usd", F.struct("loaded_at", "rate_id")).alias("rate_to_usd")
    )


def checked_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_LOOKUP_MAX_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``max_rows``, else unchanged.

    ``bound`` is a DataFrame with at least as many rows as ``df`` (such as the raw table it is
    aggregated from); counting it proves the bound without computing ``df`` itself.
    """
    n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


def convert_to_usd(facts: DataFrame, lookup: DataFrame, on_missing: str = "one") -> DataFrame:
    """Add ``rate_to_usd``, ``amount_usd``, ``fx_missing`` and the exact product used by sums.

    ``currency`` matches exactly: case and spaces count and a null currency matches nothing.
    ``lookup`` should already be size-checked (``checked_broadcast``).  A fact without a rate key is
    taken at rate 1 (``on_missing="one"``) or fails the job (``on_missing="error"``).
    """
    if on_missing not in ("one", "error"):
        raise ValueError("on_missing must be 'one' or 'error'")
    side = lookup.select(
        F.col("month").alias("_fx_month"),
        F.col("currency").alias("_fx_currency"),
        F.col("rate_to_usd").alias("_fx_rate"),
        F.lit(True).alias("_fx_hit"),
    )
    cond = (facts["month"] == side["_fx_month"]) & (facts["currency"] == side["_fx_currency"])
    joined = facts.join(side, cond, "left")
    hit = F.col("_fx_hit").isNotNull()
    fallback = (
        F.lit(1)
        if on_missing == "one"
        else F.raise_error(F.concat(F.lit("no exchange rate for "), F.col("currency"), F.lit(" in "), F.col("month").cast("string")))
    )
    rate = F.when(hit, F.col("_fx_rate")).otherwise(fallback).cast(RATE)
    exact = F.col("amount") * F.col("rate_to_usd")
    return (
        joined.select(*[F.col(c) for c in facts.columns], rate.alias("rate_to_usd"), (~hit).alias("fx_missing"))
        .withColumn(EXACT_USD, exact)
        .withColumn("amount_usd", F.col(EXACT_USD).cast("double"))
    )


def usd_view(converted: DataFrame, columns) -> DataFrame:
    """The published columns of a converted table (drops the exact helper column)."""
    return converted.select(*columns, "rate_to_usd", "amount_usd", "fx_missing")


def rate_conflicts(fx_clean: DataFrame) -> DataFrame:
    """Keys with at least two distinct non-null rates, their extremes and the rate the lookup picks."""
    return (
        fx_clean.groupBy("month", "currency")
        .agg(
            F.count_distinct("rate_to_usd").alias("rate_count"),
            F.min("rate_to_usd").alias("min_rate"),
            F.max("rate_to_usd").alias("max_rate"),
            F.max_by("rate_to_usd", F.struct("loaded_at", "rate_id")).alias("chosen_rate"),
        )
        .where(F.col("rate_count") >= 2)
        .select(
            "month",
            "currency",
            F.col("rate_count").cast("bigint").alias("rate_count"),
            "min_rate",
            "max_rate",
            "chosen_rate",
        )
    )


def missing_rates(usd_actuals: DataFrame, usd_budget: DataFrame) -> DataFrame:
    """(month, currency) pairs taken at rate 1 for lack of a rate, per table row counts and amounts."""
    a = usd_actuals.where("fx_missing").select("month", "currency", "amount", F.lit(True).alias("_is_actual"))
    b = usd_budget.where("fx_missing").select("month", "currency", "amount", F.lit(False).alias("_is_actual"))
    is_a = F.col("_is_actual")
    return (
        a.unionByName(b)
        .groupBy("month", "currency")
        .agg(
            F.count(F.when(is_a, 1)).cast("bigint").alias("actual_rows"),
            F.count(F.when(~is_a, 1)).cast("bigint").alias("budget_rows"),
            F.coalesce(F.sum(F.when(is_a, F.col("amount"))).cast("double"), F.lit(0.0)).alias("actual_amount"),
            F.coalesce(F.sum(F.when(~is_a, F.col("amount"))).cast("double"), F.lit(0.0)).alias("budget_amount"),
        )
    )
