"""Rates, snapshots, months and checks of the ledger on hand-worked rows (all made up)."""

import datetime as dt
from decimal import Decimal

from finledger.operators import fx, quality
from finledger.operators.rollups import period_change
from finledger.plans import cash, pnl
from finledger.schema import RAW_ACTUALS, RAW_FX, clean_schema
from tests.ledgers import make_ledger

JAN, FEB, APR = (dt.date(2025, m, 1) for m in (1, 2, 4))
FIRST, SECOND = dt.datetime(2025, 1, 5), dt.datetime(2025, 2, 5)


def rates(spark):
    rows = [
        (1, JAN, "EUR", "1.10", FIRST), (2, JAN, "EUR", "1.20", SECOND),  # revised
        (3, JAN, "SEK", "0.10", FIRST), (4, JAN, "SEK", "0.11", FIRST),  # loaded together
        (5, JAN, "GBP", "1.30", FIRST), (6, JAN, "GBP", None, SECOND),  # withdrawn
        (7, FEB, "EUR", "1.15", FIRST), (7, FEB, "EUR", "1.15", FIRST),  # delivered twice
    ]
    return spark.createDataFrame([(*r[:3], r[3] and Decimal(r[3]), r[4]) for r in rows], clean_schema(RAW_FX))


def test_last_loaded_rate_wins(spark):
    found = {(r.month, r.currency): r.rate_to_usd for r in fx.fx_rate_lookup(rates(spark)).collect()}
    assert found == {(JAN, "EUR"): Decimal("1.2"), (JAN, "SEK"): Decimal("0.11"), (JAN, "GBP"): None, (FEB, "EUR"): Decimal("1.15")}


def test_rate_conflicts(spark):
    rows = {r.currency: tuple(r)[2:] for r in fx.rate_conflicts(rates(spark)).collect()}
    assert rows == {"EUR": (2, Decimal("1.1"), Decimal("1.2"), Decimal("1.2")), "SEK": (2, Decimal("0.1"), Decimal("0.11"), Decimal("0.11"))}


def test_missing_rates_and_unmapped_accounts(spark):
    ledger = make_ledger(
        spark,
        actuals=[("2025-01", "Inn", "Revenue", 5, "XXX"), ("2025-01", "Inn", "Tax", 2, "EUR"), ("2025-04", "Inn", "Tax", 3, "EUR"), ("2025-02", "Inn", None, None, "EUR")],
        budget=[("2025-01", "Inn", "Revenue", 7, "XXX")],
        fx=[("2025-01", "EUR", 2), ("2025-02", "EUR", 2)],
    )
    missing = {tuple(r)[:2]: tuple(r)[2:] for r in fx.missing_rates(ledger.usd("actuals"), ledger.usd("budget")).collect()}
    assert missing == {(JAN, "XXX"): (1, 1, 5, 7), (APR, "EUR"): (1, 0, 3, 0)}
    unmapped = {r.account_category: tuple(r)[1:] for r in pnl.unmapped_accounts(ledger).collect()}
    assert unmapped == {"Tax": (2, 7, JAN, APR), None: (1, 0, FEB, FEB)}


def test_newest_snapshot_and_months_in_order(spark):
    ledger = make_ledger(
        spark,
        actuals=[(m, "Inn", "Tax", 1, "USD") for m in ("2025-04", "2025-1", "soon", "2025-02-28", "2025-01")],
        cash=[("2025-02", "Inn", 1), ("2025-02-28", "Bar", None), ("2025-02", "Inn", 1), ("2025-01", "Pub", 9), ("2025-13", "Inn", 5)],
    )
    assert sorted(((r.month, r.entity, r.cash_usd) for r in cash.latest_cash_snapshot(ledger).collect()), key=str) == [(FEB, "Bar", None), (FEB, "Inn", 1), (FEB, "Inn", 1)]
    assert sorted((r.position, r.month) for r in pnl.available_months(ledger).collect()) == [(1, JAN), (2, FEB), (3, APR)]


def test_change_from_the_month_reported_before(spark):
    series = spark.createDataFrame([("a", APR, 7), ("a", JAN, 4), ("b", FEB, 1)], "k string, month date, v int")
    assert {(r.k, r.month): r.previous_value for r in period_change(series, "v", ["k"]).collect()} == {("a", JAN): None, ("a", APR): 4, ("b", FEB): None}


def test_repeats_are_told_from_corrections(spark):
    lines = [(1, 10, FIRST), (1, 10, FIRST), (2, 10, FIRST), (2, 12, SECOND), (2, 12, SECOND), (3, 5, FIRST)]
    rows = [(i, "2025-01", "Inn", "COGS", Decimal(v), "USD", t) for i, v, t in lines]
    found = {r.entry_id: (r.copies, r.versions, r.amounts) for r in quality.duplicate_entries(spark.createDataFrame(rows, RAW_ACTUALS)).collect()}
    assert found == {1: (2, 1, 1), 2: (3, 2, 2)}
