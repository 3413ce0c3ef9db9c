"""Shortfall risk and working capital on hand-worked rows (all made up)."""

import datetime as dt
from decimal import Decimal
from itertools import product

import pytest

from finledger import jobs
from finledger.plans.cash_risk import cash_shortfall_risk
from finledger.plans.working_capital import working_capital
from finledger.schema import RAW_BALANCES
from tests.ledgers import make_ledger

MAR = dt.date(2025, 3, 1)


def test_shortfall_equals_all_futures(spark):
    """Inn's cash has moved by -30 and +20; every sequence of six such months is as likely."""
    cash = [("2025-01", "Inn", 100), ("2025-02", "Inn", 70), ("2025-03", "Inn", 90), ("2025-03", "Bar", 5), ("2025-01", "Pub", 4), ("2025-02", "Pub", 2)]
    rows = {r.entity: tuple(r)[1:] for r in cash_shortfall_risk(make_ledger(spark, cash=cash)).collect()}
    assert set(rows) == {"Inn", "Pub", None}  # Bar has one balance only
    futures = list(product((-30, 20), repeat=6))
    short = sum(any(90 + sum(f[: k + 1]) < 0 for k in range(6)) for f in futures) / len(futures) * 100
    assert rows["Inn"][:2] == (MAR, 90) and rows["Inn"][2] == pytest.approx(short, abs=1)
    assert rows["Inn"][3] > rows["Inn"][2]
    assert rows["Pub"] == (dt.date(2025, 2, 1), 2, 100, 100)  # -2 every month: below 0 from the second on


def test_working_capital(spark):
    ledger = make_ledger(
        spark,
        actuals=[("2025-03", "inn", "revenue", 620, "EUR"), ("2025-03", "Inn", "COGS", 310, "USD"), ("2025-02", "Inn", "COGS", 5, "USD")],
        fx=[("2025-01", "EUR", "0.5")],
    )
    lines = [
        (1, "2025-03", "Inn ", "Receivables", 40, "eur"), (1, "2025-03", "Inn ", "Receivables", 40, "eur"), (2, "2025-03", "Inn", "Receivables", None, "EUR"),
        (3, "2025-03-31", "Inn", "Payables", 31, "USD"), (4, "2025-03", "Bar", "Inventory", None, "USD"), (5, "2025-03", "Bar", "inventory", 7, "USD"),
        (6, "soon", "Inn", "Payables", 99, "USD"), (7, "2025-04", "Inn", "Land", 99, "USD"),
    ]
    balances = spark.createDataFrame([(*r[:4], None if r[4] is None else Decimal(r[4]), r[5]) for r in lines], RAW_BALANCES)
    rows = {r.entity: tuple(r)[1:] for r in working_capital(balances, ledger).collect()}
    assert rows == {
        "INN": (MAR, 20, 0, 31, -11, 310, 310, 2, 0, pytest.approx(3.1), pytest.approx(-1.1)),
        "BAR": (MAR, 0, None, 0, None, 0, 0, None, None, None, None),
    }


def test_working_capital_sets_invalid_months_aside(spark, sf001, tmp_path):
    found = jobs.working_capital(spark, sf001, out_dir=str(tmp_path / "capital"))
    assert found.count() == found.select("entity", "month").distinct().count() > 0
    assert "month" in spark.read.parquet(str(tmp_path / "capital" / "quarantine")).columns
