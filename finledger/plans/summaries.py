"""Profit and loss summed over several levels at once, and over the last twelve months."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finledger.functions import accounts as A
from finledger.functions.measures import pct_if_positive
from finledger.ledger import Ledger
from finledger.operators.fx import EXACT_USD

EXACT_SUM = "decimal(38,10)"
#: Stands for a missing entity, since a null entity means the group.
NO_ENTITY = "(none)"
TRAILING_MONTHS = 12


def pnl_subtotals(ledger: Ledger) -> DataFrame:
    """Contributions to EBITDA per entity and for the group (entity null), each by account, by account
    class and in total (account columns null), each by month and by calendar year (month null).

    Lines are first reduced to one row per entity, account and month; all subtotals come from that one
    small table.  Costs count negative, so every subtotal is the sum of the rows below it.
    """
    usd = ledger.usd("actuals", accounts=[A.REVENUE, A.COGS, A.OPEX])
    effect = F.when(A.is_revenue(), F.col(EXACT_USD)).otherwise(-F.col(EXACT_USD))
    finest = usd.groupBy(
        F.coalesce("entity", F.lit(NO_ENTITY)).alias("entity"),
        A.account_class().alias("account_class"),
        "account_category",
        F.year("month").alias("year"),
        "month",
    ).agg(F.sum(effect).cast(EXACT_SUM).alias("amount"), F.count(F.lit(1)).alias("lines"))
    levels = product((["entity"], []), (["account_class", "account_category"], ["account_class"], []), (["year", "month"], ["year"]))
    keys = ("entity", "account_class", "account_category", "year", "month")
    sets = [[F.col(c) for c in (*entity, *account, *period)] for entity, account, period in levels]
    return finest.groupingSets(sets, *[F.col(c) for c in keys]).agg(
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("amount_usd"), F.sum("lines").alias("line_count")
    )


def trailing_twelve_months(ledger: Ledger) -> DataFrame:
    """Revenue and EBITDA of the twelve calendar months up to each month-end, per entity and for the group.

    A row for every month from the first one with data to the ledger's newest; months without data add
    nothing but count as time.  Sums and growth are null until twelve months have passed.
    """
    usd = ledger.usd("actuals")
    effect = F.when(A.is_revenue(), F.col(EXACT_USD)).when(A.is_cogs() | A.is_opex(), -F.col(EXACT_USD))
    monthly = usd.groupBy(F.coalesce("entity", F.lit(NO_ENTITY)).alias("entity"), "month").agg(
        F.sum(F.when(A.is_revenue(), F.col(EXACT_USD))).cast(EXACT_SUM).alias("revenue"), F.sum(effect).cast(EXACT_SUM).alias("ebitda")
    )
    entity, month = F.col("entity"), F.col("month")
    reported = monthly.groupingSets([[entity, month], [month]], entity, month).agg(
        F.sum("revenue").alias("revenue"), F.sum("ebitda").alias("ebitda"), F.max(F.lit(1)).alias("reported")
    )
    newest = ledger.clean("actuals").agg(F.max("month").alias("newest")).scalar()
    calendar = reported.groupBy("entity").agg(F.min("month").alias("first")).select(
        "entity", F.explode(F.sequence("first", newest, F.make_ym_interval(F.lit(0), F.lit(1)))).alias("month")
    )
    series = reported.unionByName(calendar, allowMissingColumns=True).groupBy("entity", "month").agg(
        *[F.max(c).alias(c) for c in ("revenue", "ebitda", "reported")]
    )
    by_month = Window.partitionBy("entity").orderBy("month")
    year = by_month.rowsBetween(1 - TRAILING_MONTHS, Window.currentRow)  # the calendar has no gaps

    def trailing(value: str):
        full = F.count(F.lit(1)).over(year) == TRAILING_MONTHS
        return F.when(full, F.coalesce(F.sum(value).over(year), F.lit(0))).cast("double")

    sums = series.select(
        "entity", "month",
        trailing("revenue").alias("revenue_ttm_usd"),
        trailing("ebitda").alias("ebitda_ttm_usd"),
        F.count("reported").over(year).cast("int").alias("months_reported"),
    )
    before = F.lag("revenue_ttm_usd", TRAILING_MONTHS).over(by_month)
    growth = F.when(before.isNotNull(), pct_if_positive(F.col("revenue_ttm_usd") - before, before, 0.0))
    return sums.select("*", pct_if_positive("ebitda_ttm_usd", "revenue_ttm_usd").alias("ebitda_margin_pct"), growth.alias("revenue_growth_pct"))
