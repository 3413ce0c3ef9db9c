"""Corrections, vintages, outlook, anomalies and question terms on hand-worked rows (all made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from finledger import jobs
from finledger.ledger import Ledger
from finledger.operators import merge, questions
from finledger.plans import pnl, restatement
from finledger.schema import RAW_ACTUALS, RAW_QUESTIONS
from tests.ledgers import make_ledger

JAN, FEB, MAR, APR = (dt.date(2025, m, 1) for m in (1, 2, 3, 4))


@pytest.fixture
def revised(spark) -> Ledger:
    """A mill whose first line is delivered twice and corrected in March; the February crowns have no rate
    and, misspelt, count at 1 until corrected."""
    rows = [
        (1, "2025-01", "Mill", "Revenue", 100, "SEK", dt.datetime(2025, 1, 20)),
        (1, "2025-01", "Mill", "Revenue", 100, "SEK", dt.datetime(2025, 1, 20)),
        (1, "2025-01", "Mill", "Revenue", 150, "SEK", dt.datetime(2025, 3, 5)),
        (2, "2025-02", "mill ", " revenue", 40, " sek", dt.datetime(2025, 2, 10)),
        (3, "2025-02", "Mill", "Opex:Opex:Rent", 7, "USD", dt.datetime(2025, 1, 10)),
        (4, "soon", "Mill", "COGS", 9, "USD", dt.datetime(2025, 4, 30)),
    ]
    ledger = make_ledger(spark, fx=[("2025-01", "SEK", "0.1"), ("2025-02", "SEK", None)])
    ledger.raw["actuals"] = spark.createDataFrame([(*r[:4], Decimal(r[4]), *r[5:]) for r in rows], RAW_ACTUALS)
    return ledger


def test_corrected_lines(spark, revised):
    latest = merge.latest_versions(revised.table("actuals"))
    rows = {r.entry_id: tuple(r)[1:] for r in restatement.corrected_actuals(latest, revised.fx_lookup()).collect()}
    rate = Decimal("0.1")
    assert rows == {
        1: (JAN, "MILL", "revenue", None, 150, "SEK", rate, JAN, 15.0),
        2: (FEB, "MILL", "revenue", None, 40, "SEK", rate, JAN, 4.0),
        3: (FEB, "MILL", "opex", "rent", 7, "USD", 1, FEB, 7.0),
    }


def test_bridge(revised):
    rows = restatement.pnl_correction_bridge(revised).orderBy("month", "step").collect()
    assert [(r.month, r.ebitda_usd, r.change_ebitda_usd) for r in rows] == [
        (JAN, 35, None), (JAN, 25, -10), (JAN, 15, -10), (JAN, 15, 0), (JAN, 15, 0),
        (FEB, -7, None), (FEB, -7, 0), (FEB, -7, 0), (FEB, 33, 40), (FEB, -3, -36),
    ]


def test_vintages(revised):
    rows = restatement.pnl_vintages(revised).orderBy("month", "as_of_month").collect()
    assert [(r.month, r.as_of_month, r.revenue_usd, r.opex_usd, r.line_count) for r in rows] == [
        (JAN, JAN, 10, 0, 1), (JAN, FEB, 10, 0, 1), (JAN, MAR, 15, 0, 1), (JAN, APR, 15, 0, 1),
        (FEB, FEB, 0, 7, 2), (FEB, MAR, 0, 7, 2), (FEB, APR, 0, 7, 2),
    ]


def test_corrections_agree_on_the_shared_tables(spark, sf001):
    """The bridge starts at the monthly P&L and ends at the corrected ledger; the last vintage is its third step."""
    bridge = {(r.month, r.step): r.ebitda_usd for r in jobs.pnl_correction_bridge(spark, sf001).collect()}
    for r in jobs.monthly_pnl(spark, sf001).collect():
        assert bridge[r.month, 1] == pytest.approx(r.ebitda_usd, abs=1e-3)
    corrected = jobs.corrected_actuals(spark, sf001).groupBy("month").pivot("account_class", ["revenue", "cogs", "opex"]).sum("amount_usd")
    for r in corrected.na.fill(0).collect():
        assert bridge[r.month, 5] == pytest.approx(r.revenue - r.cogs - r.opex, abs=1e-3)
    known = {(r.month, r.as_of_month): r.ebitda_usd for r in jobs.pnl_vintages(spark, sf001).collect()}
    newest = max(as_of for _, as_of in known)
    for (month, as_of), ebitda in known.items():
        assert as_of < newest or ebitda == pytest.approx(bridge[month, 3], abs=1e-3)


def test_outlook(spark):
    ledger = make_ledger(
        spark,
        actuals=[("2025-01", "Inn", "Revenue", 90, "USD"), ("2025-11", "Inn", "Revenue", 999, "USD"), ("2025-02", "Bar", "Tax", 1, "USD")],
        budget=[("2025-01", "Inn", "Revenue", 100, "USD"), ("2025-11", "Inn", "Revenue", 50, "USD"), ("2025-11", "Inn", "COGS", 20, "USD"), ("2025-12", "Inn", "Tax", 5, "USD")],
    )
    rows = {r.entity: tuple(r)[1:] for r in pnl.full_year_outlook(ledger, "2025-10").collect()}
    assert rows == {"Inn": (140, 150, 120, 130, -10, 2), "Bar": (0, 0, 0, 0, 0, 0)}


def test_anomalies(spark):
    rent = [10, 12, 11, 13, 90]  # median 12, deviations 2 0 1 1 78: MAD 1
    post = [5, 5, 5, 6]  # MAD 0
    lines = [(f"2025-0{m}", "Inn", f"Opex:{c}", v, "USD") for c, values in (("Rent", rent), ("Post", post)) for m, v in enumerate(values, 1)]
    rows = {r.category: tuple(r)[2:] for r in pnl.opex_anomalies(make_ledger(spark, actuals=lines)).collect()}
    assert rows == {
        "Rent": (dt.date(2025, 5, 1), 90, 1, 12, 1, pytest.approx(0.6745 * 78)),
        "Post": (APR, 6, 1, 5, 0, None),
    }


def test_unanswered_terms(spark):
    asked = dt.datetime(2025, 1, 1)
    texts = [(1, "R&D pots, R&D!"), (1, "R&D pots, R&D!"), (2, "POTS"), (3, "ebitda pots"), (4, None), (5, "?")]
    rows = questions.unanswered_terms(spark.createDataFrame([(i, t, asked) for i, t in texts], RAW_QUESTIONS)).collect()
    counts = {r.term: (r.unanswered_questions, r.all_questions) for r in rows}
    assert counts == {"r": (1, 1), "d": (1, 1), "pots": (2, 3), "r d": (1, 1), "d pots": (1, 1), "pots r": (1, 1)}
