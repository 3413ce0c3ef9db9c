"""Small hand-made ledgers for exact-value tests (all entities and amounts are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from finledger.ledger import Ledger
from finledger.schema import RAW_ACTUALS, RAW_BUDGET, RAW_CASH, RAW_FX, RAW_QUESTIONS


def _d(x):
    return None if x is None else Decimal(str(x))


def make_ledger(spark, actuals=(), budget=(), fx=(), cash=(), questions=()) -> Ledger:
    """Rows are (month, entity, account, amount, currency) for facts, (month, currency, rate) for
    fx, (month, entity, cash) for cash and texts for questions."""
    posted = dt.datetime(2025, 1, 1)
    a = [(i, m, e, acc, _d(v), c, posted) for i, (m, e, acc, v, c) in enumerate(actuals)]
    b = [(i, m, e, acc, _d(v), c) for i, (m, e, acc, v, c) in enumerate(budget)]
    f = [(i, m, c, _d(r), posted + dt.timedelta(seconds=i)) for i, (m, c, r) in enumerate(fx)]
    k = [(i, m, e, _d(v)) for i, (m, e, v) in enumerate(cash)]
    q = [(i, t, posted) for i, t in enumerate(questions)]
    return Ledger(
        actuals=spark.createDataFrame(a, RAW_ACTUALS),
        budget=spark.createDataFrame(b, RAW_BUDGET),
        fx=spark.createDataFrame(f, RAW_FX),
        cash=spark.createDataFrame(k, RAW_CASH),
        questions=spark.createDataFrame(q, RAW_QUESTIONS),
    )


def two_currencies(spark) -> Ledger:
    """An orchard in USD and a harbour office in GBP, whose January revenue comes in two lines."""
    actuals = [
        ("2025-01", "Orchard", "Revenue", 42000, "USD"),
        ("2025-01", "Orchard", "COGS", 18900, "USD"),
        ("2025-01", "Harbour", "Revenue", 6400, "GBP"),
        ("2025-01", "Harbour", "Revenue", 1600, "GBP"),
        ("2025-01", "Harbour", "COGS", 2000, "GBP"),
        ("2025-02", "Orchard", "Revenue", 30000, "USD"),
        ("2025-02", "Orchard", "COGS", 21000, "USD"),
        ("2025-02", "Harbour", "Revenue", 10000, "GBP"),
        ("2025-02", "Harbour", "COGS", 4000, "GBP"),
    ]
    budget = [
        ("2025-01", "Orchard", "Revenue", 40000, "USD"),
        ("2025-01", "Harbour", "Revenue", 9000, "GBP"),
        ("2025-02", "Orchard", "Revenue", 36000, "USD"),
        ("2025-02", "Harbour", "Revenue", 8000, "GBP"),
    ]
    fx = [("2025-01", "GBP", 1.25), ("2025-02", "GBP", 1.5)]  # USD has no row and counts at 1
    cash = [("2025-01", "Orchard", 90000), ("2025-02", "Orchard", 81000), ("2025-03", "Orchard", 78000)]
    return make_ledger(spark, actuals, budget, fx, cash)


def one_kiln(spark) -> Ledger:
    """A pottery over four months; it had no travel in May."""
    lines = {
        "2025-03": {"Revenue": 20000, "COGS": 9000, "Opex:Rent": 2500, "Opex:Travel": 300},
        "2025-04": {"Revenue": 24000, "COGS": 10000, "Opex:Rent": 2500, "Opex:Travel": 1200},
        "2025-05": {"Revenue": 18000, "COGS": 9900, "Opex:Rent": 2600},
        "2025-06": {"Revenue": 30000, "COGS": 12000, "Opex:Rent": 2600, "Opex:Travel": 3400},
    }
    budget = {"2025-03": 25000, "2025-04": 24000, "2025-05": 20000, "2025-06": 24000}
    cash = {"2025-03": 64000, "2025-04": 61000, "2025-05": 52000, "2025-06": 49000}
    return make_ledger(
        spark,
        actuals=[(m, "Kiln", account, v, "USD") for m, accounts in lines.items() for account, v in accounts.items()],
        budget=[(m, "Kiln", "Revenue", v, "USD") for m, v in budget.items()],
        cash=[(m, "Kiln", v) for m, v in cash.items()],
    )
