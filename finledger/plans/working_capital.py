"""Working capital: what customers owe and stock ties up, less what is owed to suppliers, per entity and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finledger.functions import accounts as A
from finledger.ledger import Ledger
from finledger.operators import cleaning, merge
from finledger.operators.fx import EXACT_USD
from finledger.plans.restatement import correct_lines, exact_sum

#: Balance-sheet accounts, exactly as stored, and the columns they fill.
ACCOUNTS = {"Receivables": "receivables_usd", "Inventory": "inventory_usd", "Payables": "payables_usd"}
KEY = ["entity", "month"]


def balance_sum(account: str) -> Column:
    """The account's balance: 0 without rows, null if no row has a value in US dollars."""
    here = F.col("account") == account
    return F.when(F.count_if(here) > 0, F.sum(F.when(here, F.col(EXACT_USD)))).otherwise(F.lit(0)).cast("decimal(34,10)")


def tied_up_days(balance: str, flow: str) -> Column:
    """Days of the month's flow that a balance stands for; null unless the flow is positive."""
    return F.when(F.col(flow) > 0, F.col(balance) / F.col(flow) * F.dayofmonth(F.last_day("month")))


def working_capital(balances: DataFrame, ledger: Ledger) -> DataFrame:
    """Receivables, inventory, payables and the days they stand for, from raw ``balances``.

    Every balance counts once.  Entities, currencies and rates are treated as in the corrected ledger,
    whose revenue and costs the days are measured by.  Both sides are summed by entity and month before
    they meet.
    """
    once = balances.dropDuplicates(["balance_id"]).withColumn("account_category", F.col("account"))
    lines = correct_lines(cleaning.clean(once), ledger.fx_lookup()).where(F.col("account").isin(*ACCOUNTS))
    sheet = lines.groupBy(*KEY).agg(*[balance_sum(account).alias(name) for account, name in ACCOUNTS.items()])
    posted = correct_lines(cleaning.clean(merge.latest_versions(ledger.table("actuals"))), ledger.fx_lookup())
    flows = posted.where(F.col("account_class").isin(A.REVENUE, A.COGS)).groupBy(*KEY).agg(
        *[exact_sum(EXACT_USD, F.col("account_class") == c).alias(f"{c}_usd") for c in (A.REVENUE, A.COGS)]
    )
    tied_up = F.col("receivables_usd") + F.col("inventory_usd") - F.col("payables_usd")
    money = [*ACCOUNTS.values(), "working_capital_usd", "revenue_usd", "cogs_usd"]
    both = sheet.join(flows, KEY, "left").fillna(0, ["revenue_usd", "cogs_usd"]).withColumn("working_capital_usd", tied_up)
    days = both.select(*KEY, *[F.col(c).cast("double").alias(c) for c in money]).withColumns(
        {
            "receivable_days": tied_up_days("receivables_usd", "revenue_usd"),
            "inventory_days": tied_up_days("inventory_usd", "cogs_usd"),
            "payable_days": tied_up_days("payables_usd", "cogs_usd"),
        }
    )
    return days.withColumn("cash_cycle_days", F.col("receivable_days") + F.col("inventory_days") - F.col("payable_days"))
