"""Laws between reports on the shared tables, and the month rule against a plain statement of it."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from finledger.functions.months import month_start
from finledger.ledger import Ledger
from finledger.plans import cash, pnl


@pytest.fixture(scope="module")
def ledger(spark, odd):
    return Ledger.from_dir(spark, odd)


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_conversion_keeps_every_clean_row(ledger):
    assert ledger.usd_table("actuals").count() == ledger.clean("actuals").count()
    assert ledger.usd_table("budget").count() == ledger.clean("budget").count()


def test_row_counts_add_up(ledger):
    counts = {r.month: r.n for r in ledger.clean("actuals").groupBy("month").count().withColumnRenamed("count", "n").collect()}
    for r in pnl.monthly_pnl(ledger).collect():
        assert r.revenue_rows + r.cogs_rows + r.opex_rows + r.other_rows == counts[r.month]


def test_breakdown_adds_up_to_trend(ledger):
    trend = {r.month: r.opex_usd for r in pnl.opex_trend(ledger, "2022-01", "2026-12").collect()}
    cats = pnl.opex_trend_by_category(ledger, "2022-01", "2026-12").collect()
    for m, total in trend.items():
        assert close(sum(c.amount_usd for c in cats if c.month == m), total)
    june = dt.date(2025, 6, 1)
    assert close(sum(r.amount_usd for r in pnl.opex_breakdown(ledger, june).collect()), trend[june])


def test_ebitda_is_gross_profit_less_opex(ledger):
    gm = {r.month: r for r in pnl.gross_margin_trend(ledger, "2022-01", "2026-12").collect()}
    op = {r.month: r.opex_usd for r in pnl.opex_trend(ledger, "2022-01", "2026-12").collect()}
    for e in pnl.ebitda_trend(ledger, "2022-01", "2026-12").collect():
        gp = gm[e.month].gross_profit_usd if e.month in gm else 0.0
        assert close(e.ebitda, gp - op.get(e.month, 0.0))


def test_entities_add_up(ledger):
    cons = {r.month: r for r in pnl.monthly_pnl(ledger).collect()}
    by_entity = pnl.monthly_pnl(ledger, by=("entity",)).collect()
    for m, r in cons.items():
        rows = [e for e in by_entity if e.month == m]
        assert close(sum(e.revenue_usd for e in rows), r.revenue_usd)
        assert sum(e.other_rows for e in rows) == r.other_rows
    trend = {r.month: r.cash_balance_usd for r in cash.cash_trend(ledger, "2022-01", "2026-12").collect()}
    ent = cash.cash_trend(ledger, "2022-01", "2026-12", by=("entity",)).collect()
    for m, total in trend.items():
        assert close(sum(e.cash_usd for e in ent if e.month == m), total)


def test_partitioning_changes_nothing(ledger):
    shuffled = Ledger(**{t: ledger.table(t).repartition(13) for t in ("actuals", "budget", "fx", "cash")})
    a = sorted(tuple(r) for r in pnl.monthly_pnl(ledger).collect())
    b = sorted(tuple(r) for r in pnl.monthly_pnl(shuffled).collect())
    assert a == b


def python_month(text):
    """The month rule stated in plain Python."""
    if text is None or text == "":
        return None
    parts = text.split("-")
    def ascii_digits(s):
        return len(s) > 0 and all("0" <= ch <= "9" for ch in s)

    if len(parts) == 2 and len(parts[0]) == 4 and ascii_digits(parts[0]) and parts[1] in [
        f"{m}" for m in range(1, 10)
    ] + [f"{m:02d}" for m in range(1, 13)]:
        return dt.date(int(parts[0]), int(parts[1]), 1)
    if len(parts) == 3 and [len(p) for p in parts] == [4, 2, 2] and all(ascii_digits(p) for p in parts):
        try:
            d = dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
        except ValueError:
            return None
        return d.replace(day=1)
    return None


MONTH_TEXTS = st.one_of(
    st.none(),
    st.from_regex(r"\A(19|20)\d\d-(0?\d|1\d)\Z"),
    st.from_regex(r"\A20\d\d-\d\d-\d\d\Z"),
    st.from_regex(r"\A[0-9 \-/a-z#!]{0,11}\Z"),
    st.sampled_from(["", "n/a", "2024-13", "#REF!", "2024-02-29", "2023-02-29", "2024-7 ", " 2024-07", "2024-07\n"]),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(MONTH_TEXTS, min_size=1, max_size=60))
def test_month_rule_matches_plain_statement(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", month_start("t").alias("m")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_month(t), repr(t)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(MONTH_TEXTS, min_size=1, max_size=40),
    st.dates(dt.date(2019, 1, 1), dt.date(2027, 12, 1)),
    st.integers(0, 40),
)
def test_prefilter_keeps_every_row_in_range(spark, texts, start, span):
    from pyspark.sql import functions as F

    from finledger.functions.months import add_months, raw_month_prefilter

    start = start.replace(day=1)
    end = add_months(start, span)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    kept = {r.i for r in df.where(raw_month_prefilter(F.col("t"), start, end)).collect()}
    for i, t in enumerate(texts):
        m = python_month(t)
        if m is not None and start <= m <= end:
            assert i in kept, (t, start, end)


def test_utc_months_do_not_depend_on_session_time_zone(spark, sf01):
    from finledger import jobs

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(
                (
                    sorted(tuple(r) for r in jobs.late_postings_by_month(spark, sf01).collect()),
                    sorted(tuple(r) for r in jobs.question_intent_mix(spark, sf01).collect()),
                )
            )
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
