"""Exact values on small hand-made ledgers, and the edge cases that decide correctness."""

import datetime as dt

import pytest
from finledger.plans import cash as C
from finledger.plans import kpi as K
from finledger.plans import pnl as P
from tests.ledgers import make_ledger, one_kiln, two_currencies

JAN, FEB, JUN = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 6, 1)


def approx(x, rel=1e-9, abs_=1e-6):
    return pytest.approx(x, rel=rel, abs=abs_)


def by_month(df):
    return {r.month: r for r in df.collect()}


def test_two_currencies(spark):
    L = two_currencies(spark)
    rvb = by_month(P.revenue_vs_budget(L, "2025-01", "2025-02"))
    assert (rvb[JAN].actual_usd, rvb[JAN].budget_usd, rvb[JAN].variance_usd) == (52000, 51250, 750)
    assert (rvb[FEB].actual_usd, rvb[FEB].budget_usd, rvb[FEB].variance_usd) == (45000, 48000, -3000)
    assert rvb[FEB].variance_pct == approx(-6.25)
    gm = by_month(P.gross_margin_trend(L, "2025-01", "2025-02"))
    assert (gm[JAN].cogs_usd, gm[FEB].cogs_usd) == (21400, 27000) and gm[FEB].gross_margin_pct == approx(40)
    eb = by_month(P.ebitda_trend(L, "2025-01", "2025-02"))
    assert (eb[JAN].ebitda, eb[FEB].ebitda) == (30600, 18000)
    rs = C.runway_status(L).first()
    assert (rs.cash_usd, rs.avg_burn_usd, rs.runway_months, rs.status) == (78000, -6000, 13, "Healthy")
    usd = {(r.entity, r.month, r.account_category): r for r in L.usd_table("actuals").collect()}
    assert usd[("Harbour", JAN, "COGS")].amount_usd == approx(2500)


def test_one_entity(spark):
    L = one_kiln(spark)
    s = P.budget_status(L, "2025-06").first()
    assert s.variance_pct == approx(25) and s.status == "Above budget"
    assert by_month(P.gross_margin_trend(L, "2025-06", "2025-06"))[JUN].gross_margin_pct == approx(60)
    assert by_month(P.opex_trend(L, "2025-06", "2025-06"))[JUN].opex_usd == approx(6000)
    em = P.ebitda_margin(L, "2025-06").first()
    assert em.ebitda == approx(12000) and em.ebitda_margin_pct == approx(40)
    assert P.revenue_growth(L, "2025-04", "2025-06").first().growth_pct == approx(25)
    assert P.revenue_growth(L, "2025-01", "2025-06").first().growth_pct == approx(50)
    assert C.cash_net_change(L, "2025-01", "2025-06").first().net_change_usd == approx(-15000)
    rs = C.runway_status(L).first()
    assert rs.avg_burn_usd == approx(-6000) and rs.runway_months == approx(49 / 6) and rs.status == "Caution"
    k = K.kpi_snapshot(L).first()
    assert k.month == JUN and k.revenue_usd == approx(30000) and k.gross_margin_pct == approx(60)


def test_month_rule(spark):
    rows = [
        ("2025-06-15", "A", "Revenue", 1, "USD"),
        ("2025-6", "A", "Revenue", 2, "USD"),
        ("", "A", "Revenue", 4, "USD"),
        (None, "A", "Revenue", 8, "USD"),
        ("junk", "A", "Revenue", 16, "USD"),
        ("2024-13", "A", "Revenue", 32, "USD"),
        ("2025-02-30", "A", "Revenue", 64, "USD"),
        ("2025-06\n", "A", "Revenue", 128, "USD"),
        ("2025-006", "A", "Revenue", 256, "USD"),
    ]
    L = make_ledger(spark, actuals=rows, fx=[("2025-06", "USD", 1)])
    assert by_month(P.revenue_trend(L))[JUN].revenue_usd == approx(3)
    assert sorted(int(r.amount) for r in L.quarantine("actuals").collect()) == [16, 32, 64, 128, 256]
    # A day-form start bound means its month.
    assert by_month(P.revenue_trend(L, "2025-06-01", "2025-06-30"))[JUN].revenue_usd == approx(3)
    assert P.revenue_trend(L, "2025-07", "2025-06").count() == 0


def test_missing_and_null_rates(spark):
    L = make_ledger(
        spark,
        actuals=[("2025-06", "A", "Revenue", 100, "GBP"), ("2025-07", "A", "Revenue", 100, "EUR")],
        fx=[("2025-06", "USD", 1), ("2025-07", "EUR", None)],
    )
    usd = {r.month: r for r in L.usd_table("actuals").collect()}
    assert usd[JUN].amount_usd == approx(100) and usd[JUN].fx_missing is True
    jul = dt.date(2025, 7, 1)
    assert usd[jul].amount_usd is None and usd[jul].fx_missing is False
    assert by_month(P.revenue_trend(L))[jul].revenue_usd == 0


def test_division_rules(spark):
    fx = [("2025-06", "USD", 1), ("2025-07", "USD", 1)]
    L = make_ledger(
        spark,
        actuals=[("2025-06", "A", "Revenue", 100, "USD"), ("2025-07", "A", "Revenue", 100, "USD")],
        budget=[("2025-06", "A", "Revenue", 0, "USD"), ("2025-07", "A", "Revenue", -50, "USD")],
        fx=fx,
    )
    rvb = by_month(P.revenue_vs_budget(L, "2025-06", "2025-07"))
    assert rvb[JUN].variance_pct == 0 and rvb[dt.date(2025, 7, 1)].variance_pct == approx(-300)
    s = P.budget_status(L, "2025-06").first()
    assert s.variance_pct == 0 and s.status == "Below budget"
    assert P.budget_status(L, "2025-07").first().variance_pct == 0
    o = make_ledger(
        spark,
        actuals=[("2025-06", "A", "Opex:X", 10, "USD"), ("2025-06", "A", "Opex:Y", -10, "USD")],
        fx=fx,
    )
    assert [r.share_pct for r in P.opex_share(o, "2025-06").collect()] == [None, None]


def test_opex_categories_and_classes(spark):
    L = make_ledger(
        spark,
        actuals=[
            ("2025-06", "A", "Opex:Opex:X", 1, "USD"),
            ("2025-06", "A", "Opex:A:B", 2, "USD"),
            ("2025-06", "A", "opex:x", 4, "USD"),
            ("2025-05", "A", "Other", 8, "USD"),
        ],
        fx=[("2025-06", "USD", 1)],
    )
    cats = {r.category: r.amount_usd for r in P.opex_breakdown(L, "2025-06").collect()}
    assert cats == {"X": 1, "A:B": 2}
    may = dt.date(2025, 5, 1)
    assert may not in by_month(P.revenue_trend(L))
    assert may not in by_month(P.gross_margin_trend(L))
    assert may not in by_month(P.opex_trend(L))
    e = by_month(P.ebitda_trend(L))[may]
    assert (e.revenue, e.cogs, e.opex, e.ebitda) == (0, 0, 0, 0)
    assert P.ebitda(L, "2030-01").first().ebitda == 0


@pytest.mark.parametrize(
    "cash_rows, cash, burn, runway, status",
    [
        ([("2025-01", "A", 10), ("2025-02", "B", 5)], 5, -5, 1, "Critical"),
        ([("2025-01", "A", 200), ("2025-02", "A", 100), ("2025-03", "A", 90), ("2025-06", "A", 60)], 60, -20, 3, "Critical"),
        ([("2025-01", "A", 200)], 200, None, None, None),
        ([("2025-01", "A", 80), ("2025-02", "A", 70), ("2025-03", "A", 60)], 60, -10, 6, "Caution"),
        ([("2025-01", "A", 140), ("2025-02", "A", 130), ("2025-03", "A", 120)], 120, -10, 12, "Healthy"),
        ([("2025-01", "A", 10), ("2025-02", "A", 20)], 20, 10, None, None),
        ([("2025-01", "A", 10), ("2025-02", "A", 0)], 0, -10, None, None),
        ([("2025-01", "A", 0), ("2025-02", "A", -10)], -10, -10, -1, "Critical"),
    ],
)
def test_runway_rules(spark, cash_rows, cash, burn, runway, status):
    r = C.runway_status(make_ledger(spark, cash=cash_rows)).first()
    assert (r.cash_usd, r.avg_burn_usd, r.runway_months, r.status) == (cash, burn, runway, status)


def test_unweighted_average_margin(spark):
    L = make_ledger(
        spark,
        actuals=[
            ("2025-01", "A", "Revenue", 100, "USD"),
            ("2025-01", "A", "COGS", 50, "USD"),
            ("2025-02", "A", "Revenue", 900, "USD"),
            ("2025-02", "A", "COGS", 90, "USD"),
        ],
    )
    assert P.average_gross_margin(L, "2025-01", "2025-02").first().avg_margin_pct == approx(70)


def test_per_entity_adds_up_to_consolidated(spark):
    L = two_currencies(spark)
    cons = by_month(P.monthly_pnl(L))
    ent = P.monthly_pnl(L, by=("entity",)).collect()
    for m, r in cons.items():
        assert sum(e.revenue_usd for e in ent if e.month == m) == approx(r.revenue_usd)
        assert sum(e.other_rows + e.revenue_rows + e.cogs_rows + e.opex_rows for e in ent if e.month == m) == {JAN: 5, FEB: 4}[m]
    shuffled = type(L)(**{t: L.table(t).repartition(7) for t in ("actuals", "budget", "fx", "cash")})
    assert by_month(P.monthly_pnl(L, by=())) == by_month(P.monthly_pnl(shuffled))


def test_missing_rate_can_fail_the_job(spark):
    L = make_ledger(spark, actuals=[("2025-06", "A", "Revenue", 100, "GBP")], fx=[("2025-06", "USD", 1)])
    L.on_missing = "error"
    with pytest.raises(Exception, match="no exchange rate for GBP"):
        L.usd_table("actuals").collect()


def test_runway_history_ends_at_current_status(spark):
    L = one_kiln(spark)
    hist = sorted(C.runway_history(L).collect())
    now = C.runway_status(L).first()
    assert (hist[-1].cash_usd, hist[-1].avg_burn_usd, hist[-1].runway_months, hist[-1].status) == tuple(now)
    assert hist[0].avg_burn_usd is None and hist[1].avg_burn_usd == approx(-3000)


def test_opex_breakdown_order(spark):
    lines = [("Training", 5), ("Fuel", 70), ("Paper", 2), ("Paper", 3)]
    L = make_ledger(spark, actuals=[("2025-01", "Depot", f"Opex:{c}", v, "USD") for c, v in lines])
    rows = P.opex_breakdown(L, "2025-01").orderBy("position").collect()
    assert [(r.category, r.amount_usd, r.position) for r in rows] == [("Fuel", 70, 1), ("Paper", 5, 2), ("Training", 5, 3)]


def test_expenses_that_cancel_out_have_no_shares(spark):
    lines = [("Rent", "0.1"), ("Post", "0.2"), ("Refund", "-0.3")]
    L = make_ledger(spark, actuals=[("2025-06", "Depot", f"Opex:{c}", v, "USD") for c, v in lines])
    rows = P.opex_share(L, "2025-06").collect()
    assert [(r.total_opex_usd, r.share_pct) for r in rows] == [(0, None)] * 3


def test_kpi_tiles_texts(spark):
    t = K.kpi_tiles(one_kiln(spark)).first()
    assert (t.month_label, t.revenue_text, t.margin_text, t.runway_text) == (
        "June 2025",
        "$0.0M",
        "60.0%",
        "8.2 months",
    )
    empty = K.kpi_tiles(make_ledger(spark, cash=[("2025-01", "A", 10)])).first()
    assert empty.runway_text == "N/A" and empty.revenue_usd == 0


def test_folder_needs_only_the_tables_a_report_reads(spark, sf001):
    import shutil
    import tempfile

    from finledger import jobs
    from finledger.sources.tables import table_path

    root = tempfile.mkdtemp(prefix="cash-only-")
    shutil.copy(table_path(sf001, "cash"), table_path(root, "cash"))
    assert jobs.runway_status(spark, root).count() == 1


def test_answers_on_one_entity(spark):
    from finledger.plans import answers as ANS
    from finledger.schema import RAW_QUESTIONS

    L = one_kiln(spark)
    # Made-up questions for the test.
    texts = ["revenue against the budget in june 2025", "runway please", "cash trend, last 6 months", "june opex breakdown", "june ebitda", "revenue trend of the last 3 months", "pots"]
    L.raw["questions"] = spark.createDataFrame([(i, t, dt.datetime(2025, 7, 1)) for i, t in enumerate(texts)], RAW_QUESTIONS)
    rows = ANS.answer_questions(L).collect()
    got = {(r.question_id, r.metric, r.month, r.category): r.value for r in rows}
    assert got[(0, "variance_pct", None, None)] == approx(25)
    assert got[(1, "runway_months", None, None)] == approx(49 / 6)
    assert got[(2, "net_change_usd", None, None)] == approx(-15000)
    assert sum(1 for k in got if k[0] == 2 and k[1] == "cash_balance_usd") == 4
    assert got[(3, "total_opex_usd", None, None)] == approx(6000)
    assert got[(3, "share_pct", JUN, "Travel")] == approx(3400 / 60)
    assert got[(4, "ebitda_margin_pct", JUN, None)] == approx(40)
    assert got[(5, "growth_pct", None, None)] == approx(25)
    assert [r for r in rows if r.question_id == 6] == [type(rows[0])(6, "general", None, None, None, None)]


def test_constant_currency_effect(spark):
    rows = {(r.entity, r.month): r for r in P.revenue_constant_currency(two_currencies(spark), "2025-01", "2025-02", "2025-01").collect()}
    feb = rows[("Harbour", FEB)]
    assert (feb.revenue_usd, feb.revenue_usd_constant, feb.fx_effect_usd) == (15000, 12500, 2500)
    assert rows[("Orchard", FEB)].fx_effect_usd == 0


def test_single_entity_forecast_equals_consolidated(spark):
    L = one_kiln(spark)
    cons = {r.month: r.forecast_usd for r in P.revenue_forecast(L).collect()}
    ent = {r.month: r.forecast_usd for r in P.revenue_forecast_by_entity(L).collect()}
    assert sorted(cons) == [dt.date(2025, 7, 1), dt.date(2025, 8, 1), dt.date(2025, 9, 1)]
    assert all(ent[m] == approx(cons[m]) for m in cons)


def test_cash_conversion(spark):
    rows = {r.month: r for r in C.cash_conversion_by_entity(one_kiln(spark)).collect()}
    assert rows[dt.date(2025, 3, 1)].cash_change_usd is None
    assert (rows[JUN].ebitda_usd, rows[JUN].cash_change_usd, rows[JUN].conversion_pct) == (12000, -3000, -25)


def test_budget_accuracy(spark):
    r = P.budget_accuracy(one_kiln(spark), "2025-01", "2025-06").first()
    # Off by -20, 0, -10 and 25 percent.
    assert (r.months_compared, r.mape_pct, r.bias_pct) == (4, approx(13.75), approx(-1.25))


def test_constant_currency_without_a_fixed_rate(spark):
    """Made-up pesos with a rate in March only, and crowns whose January rate is null."""
    L = make_ledger(
        spark,
        actuals=[("2025-03", "Mine", "Revenue", 1000, "MXN"), ("2025-03", "Mill", "Revenue", 500, "SEK"), ("2025-03", "Inn", "Revenue", 70, "USD")],
        fx=[("2025-03", "MXN", 0.05), ("2025-03", "SEK", 0.1), ("2025-01", "SEK", None)],
    )
    rows = {r.entity: r for r in P.revenue_constant_currency(L, "2025-03", "2025-03", "2025-01").collect()}
    for entity, revenue in (("Mine", 50), ("Mill", 50)):
        assert rows[entity].revenue_usd == approx(revenue) and rows[entity].fixed_rate_missing
        assert rows[entity].revenue_usd_constant is None and rows[entity].fx_effect_usd is None
    assert (rows["Inn"].revenue_usd_constant, rows["Inn"].fx_effect_usd, rows["Inn"].fixed_rate_missing) == (70, 0, False)


def test_cash_conversion_after_a_gap(spark):
    """Made-up balances of January and April: the change stands against three months of EBITDA."""
    L = make_ledger(
        spark,
        actuals=[(f"2025-0{m}", "Farm", "Revenue", 100, "USD") for m in (1, 2, 3, 4, 5)],
        cash=[("2025-01", "Farm", 1000), ("2025-04", "Farm", 1150)],
    )
    rows = {r.month.month: r for r in C.cash_conversion_by_entity(L).collect()}
    assert sorted(rows) == [1, 4]
    assert (rows[1].ebitda_usd, rows[1].cash_change_usd, rows[1].conversion_pct) == (100, None, None)
    assert (rows[4].ebitda_usd, rows[4].cash_change_usd, rows[4].conversion_pct) == (300, 150, 50)


def test_forecast_of_a_line(spark):
    """Made-up revenue of 100, 200 and 400 in months 0, 1 and 3; the newest month has costs only."""
    lines = [("2025-01", 100), ("2025-02", 200), ("2025-04", 400)]
    L = make_ledger(spark, actuals=[*((m, "Farm", "Revenue", v, "USD") for m, v in lines), ("2025-05", "Farm", "COGS", 5, "USD")])
    assert [(r.month.month, approx(r.forecast_usd)) for r in P.revenue_forecast(L).orderBy("month").collect()] == [(6, 600), (7, 700), (8, 800)]
