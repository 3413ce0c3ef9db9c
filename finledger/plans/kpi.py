"""Dashboard headline figures in one row: the newest month's revenue and gross margin, and the runway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finledger.functions import accounts as A
from finledger.functions.labels import dollars_millions, months_text, percent
from finledger.functions.measures import pct_or_zero
from finledger.functions.months import month_label
from finledger.ledger import Ledger
from finledger.operators.rollups import class_totals
from finledger.plans.cash import cash_runway
from finledger.plans.pnl import latest_month


def kpi_snapshot(ledger: Ledger) -> DataFrame:
    """``month, revenue_usd, gross_margin_pct, runway_months``.

    The newest month is found first, from the month column alone (a month holding only other accounts
    counts too); then only that month's revenue and COGS rows are read and converted.  The runway
    enters as a scalar subquery, so the row is assembled without joining one-row tables.  Revenue and
    margin are 0 when the month has no revenue or COGS rows; without actuals the month is null.
    """
    newest = latest_month(ledger).first()["month"]
    usd = ledger.usd("actuals", month=newest, accounts=[A.REVENUE, A.COGS])
    totals = class_totals(usd, [], sums=(A.REVENUE, A.COGS), counts=())
    return totals.select(
        F.lit(newest).cast("date").alias("month"),
        "revenue_usd",
        pct_or_zero(F.col("revenue_usd") - F.col("cogs_usd"), F.col("revenue_usd")).alias("gross_margin_pct"),
        cash_runway(ledger).scalar().alias("runway_months"),
    )


def kpi_tiles(ledger: Ledger) -> DataFrame:
    """The KPI row with the dashboard's display texts: '$2.3M', '73.1%', '69.4 months' or 'N/A'."""
    k = kpi_snapshot(ledger)
    return k.select(
        "month",
        month_label("month", "long").alias("month_label"),
        "revenue_usd",
        "gross_margin_pct",
        "runway_months",
        dollars_millions("revenue_usd").alias("revenue_text"),
        percent("gross_margin_pct").alias("margin_text"),
        months_text("runway_months").alias("runway_text"),
    )
