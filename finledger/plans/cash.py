"""Cash reports: balances, burn, runway and health ratings, consolidated or per entity.

Cash is a month-end balance already in US dollars: it adds over entities and over repeated rows of
one month, never over months.  Balances are first reduced to one value per month (and entity); the
"newest k months" windows then run on that small series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finledger.functions.labels import runway_rating
from finledger.functions.measures import money_sum, pct_if_positive
from finledger.ledger import Ledger
from finledger.operators.rollups import newest_n, series_endpoints
from finledger.plans.pnl import monthly_pnl

BURN_MONTHS = 3


def monthly_balances(ledger: Ledger, by: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """``by..., month, balance``: sum of cash over the month's rows, 0 when all are null."""
    c = ledger.clean("cash", start=start, end=end)
    return c.groupBy(*by, "month").agg(money_sum("cash_usd").alias("balance"))


def cash_trend(ledger: Ledger, start, end, by: Sequence[str] = ()) -> DataFrame:
    """Month-end balance per month (and group) over a range; no currency conversion."""
    b = monthly_balances(ledger, by, start, end)
    name = "cash_usd" if by else "cash_balance_usd"
    return b.select(*by, "month", F.col("balance").alias(name))


def current_cash_balance(ledger: Ledger) -> DataFrame:
    """One row: the balance of the newest cash month, null without cash rows."""
    return monthly_balances(ledger).agg(F.max_by("balance", "month").alias("cash_usd"))


def current_cash_by_entity(ledger: Ledger) -> DataFrame:
    """Each entity's balance in its own newest month."""
    b = monthly_balances(ledger, ["entity"])
    return b.groupBy("entity").agg(
        F.max("month").alias("month"),
        F.max_by("balance", "month").alias("cash_usd"),
    )


def latest_cash_snapshot(ledger: Ledger) -> DataFrame:
    """All clean cash rows of the newest month, unchanged."""
    c = ledger.clean("cash")
    newest = c.agg(F.max("month")).scalar()
    return c.where(F.col("month") == newest)


def burn_from_balances(balances: DataFrame, by: Sequence[str] = (), k: int = BURN_MONTHS) -> DataFrame:
    """Per group of a ``by..., month, balance`` series: ``cash_usd`` (newest balance),
    ``avg_burn_usd`` over the k newest balances and ``months_used``.

    The mean of the k-1 changes telescopes to (newest - oldest) / (n - 1); gaps count as one step.
    """
    recent = newest_n(balances, k, by)
    e = series_endpoints(recent, "balance", by)
    burn = F.when(
        F.col("n") >= 2,
        (F.col("last_value") - F.col("first_value")) / (F.col("n") - 1).cast("double"),
    )
    return e.select(
        *by,
        F.col("last_value").alias("cash_usd"),
        burn.alias("avg_burn_usd"),
        F.col("n").cast("int").alias("months_used"),
    )


def runway_from_balances(balances: DataFrame, by: Sequence[str] = (), k: int = BURN_MONTHS) -> DataFrame:
    """Cash, burn (with its sign), runway and rating from a monthly balance series."""
    b = burn_from_balances(balances, by, k)
    runway = _runway(F.col("cash_usd"), F.col("avg_burn_usd"))
    return b.select(
        *by,
        "cash_usd",
        "avg_burn_usd",
        runway.alias("runway_months"),
        runway_rating(runway).alias("status"),
    )


def _burn(ledger: Ledger, by: Sequence[str], k: int) -> DataFrame:
    return burn_from_balances(monthly_balances(ledger, by), by, k)


def _runway(cash, burn):
    return F.when((cash != 0) & (burn < 0), cash / F.abs(burn))


def average_burn_rate(ledger: Ledger, k: int = BURN_MONTHS) -> DataFrame:
    """Average monthly change of consolidated cash over the k newest balances."""
    return _burn(ledger, (), k).select("avg_burn_usd")


def burn_rate_by_entity(ledger: Ledger, k: int = BURN_MONTHS) -> DataFrame:
    """Each entity's average monthly cash change over its own k newest balances."""
    return _burn(ledger, ["entity"], k).select("entity", "avg_burn_usd", "months_used")


def runway_status(ledger: Ledger, by: Sequence[str] = (), k: int = BURN_MONTHS) -> DataFrame:
    """Cash, burn (with its sign), runway and rating; no runway unless cash is non-zero and falling."""
    return runway_from_balances(monthly_balances(ledger, by), by, k)


def cash_runway(ledger: Ledger) -> DataFrame:
    """Months of cash left at the recent burn rate (null unless cash is non-zero and falling)."""
    return runway_status(ledger).select("runway_months")


def cash_net_change(ledger: Ledger, start, end) -> DataFrame:
    """First and last balance of the range and their difference (null with fewer than two months)."""
    e = series_endpoints(monthly_balances(ledger, (), start, end), "balance")
    return e.select(
        F.col("first_value").alias("first_usd"),
        F.col("last_value").alias("last_usd"),
        F.when(F.col("n") >= 2, F.col("last_value") - F.col("first_value")).alias("net_change_usd"),
    )


def runway_history(ledger: Ledger, k: int = BURN_MONTHS) -> DataFrame:
    """Cash, burn, runway and rating as of every month-end that has a balance.

    For each month the burn uses that month and the k-1 reported months before it (a framed
    window over the monthly series, so gaps count as one step), exactly as the current runway
    does for the newest month; the last row equals ``runway_status``.
    """
    b = monthly_balances(ledger)
    w = Window.orderBy("month").rowsBetween(-(k - 1), 0)
    framed = b.select(
        "month",
        F.col("balance").alias("cash_usd"),
        F.first("balance").over(w).alias("_oldest"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    burn = F.when(F.col("_n") >= 2, (F.col("cash_usd") - F.col("_oldest")) / (F.col("_n") - 1).cast("double"))
    t = framed.select("month", "cash_usd", burn.alias("avg_burn_usd"))
    runway = _runway(F.col("cash_usd"), F.col("avg_burn_usd"))
    return t.select("month", "cash_usd", "avg_burn_usd", runway.alias("runway_months"), runway_rating(runway).alias("status"))


def cash_conversion_by_entity(ledger: Ledger) -> DataFrame:
    """Per entity and month: EBITDA against the change in cash since the previous reported month.

    The change is the month's balance less the entity's previous reported balance, and EBITDA is that
    of all months since then, so a gap in the balances compares like with like.  The first balance has
    no change and stands with its own month's EBITDA.  One row per (entity, month) holding both an
    actuals row and a cash balance; ``conversion_pct`` is change / EBITDA x 100 when EBITDA is positive.
    Both sides are reduced by (entity, month) before they meet, so the join runs on small,
    identically partitioned aggregates.
    """
    months = Window.partitionBy("entity").orderBy("month")
    change = monthly_balances(ledger, ["entity"]).withColumn("previous_balance", F.lag("balance").over(months))
    pnl = monthly_pnl(ledger, by=("entity",)).select("entity", "month", "ebitda_usd")
    both = pnl.join(change, ["entity", "month"], "full")
    next_balance = F.min(F.when(F.col("balance").isNotNull(), F.col("month"))).over(
        months.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    own_ebitda = F.max(F.when(F.col("month") == F.col("_until"), F.col("ebitda_usd")))
    steps = both.withColumn("_until", next_balance).where(F.col("_until").isNotNull()).groupBy("entity", "_until").agg(
        F.max("balance").alias("balance"),
        F.max("previous_balance").alias("previous_balance"),
        own_ebitda.alias("_own"),
        F.sum("ebitda_usd").alias("_since"),
    )
    j = steps.where(F.col("_own").isNotNull()).select(
        "entity",
        F.col("_until").alias("month"),
        "balance",
        "previous_balance",
        F.when(F.col("previous_balance").isNull(), F.col("_own")).otherwise(F.col("_since")).alias("ebitda_usd"),
    )
    cash_change = F.col("balance") - F.col("previous_balance")
    return j.select(
        "entity",
        "month",
        "ebitda_usd",
        cash_change.alias("cash_change_usd"),
        pct_if_positive(cash_change, F.col("ebitda_usd")).alias("conversion_pct"),
    )
