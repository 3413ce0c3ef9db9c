"""Subtotals, trailing sums, posting rates, reversals and differences on hand-worked rows (all made up)."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from finledger import jobs
from finledger.operators import matching
from finledger.operators.differences import row_differences
from finledger.plans import restatement, summaries, summaries_sql
from finledger.schema import RAW_ACTUALS, RAW_FX, clean_schema
from tests.compare import diff_rows, duckdb_rows
from tests.ledgers import make_ledger

JAN, FEB, MAR, APR = (dt.date(2025, m, 1) for m in (1, 2, 3, 4))


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", ["pnl_subtotals", "trailing_twelve_months", "fx_posting_effect"])
def test_report_matches_duckdb(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    cols, ref = duckdb_rows(data_dir, getattr(summaries_sql, f"{name.upper()}_SQL"))
    assert df.columns == cols and not diff_rows([tuple(r) for r in df.collect()], ref)


def test_subtotals_add_up(spark):
    lines = [
        ("2024-12", "Inn", "Revenue", 5, "USD"), ("2025-01", "Inn", "Revenue", 100, "USD"), ("2025-01", "Inn", "Opex:Rent", 30, "USD"),
        ("2025-01", "Bar", "Opex:Rent", 7, "USD"), ("2025-02", "Bar", "COGS", None, "USD"), ("2025-02", "Bar", "Tax", 99, "USD"),
        ("2025-01", None, "Revenue", 1, "USD"),
    ]
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in summaries.pnl_subtotals(make_ledger(spark, actuals=lines)).collect()}
    assert rows["Inn", None, None, 2025, JAN] == (70, 2)
    assert rows[None, "opex", "Opex:Rent", 2025, None] == (-37, 2)
    assert rows["Bar", "cogs", "COGS", 2025, FEB] == (0, 1)
    assert rows[None, None, None, 2025, None] == (64, 5) and rows[None, None, None, 2024, None] == (5, 1)
    assert rows["(none)", None, None, 2025, None] == (1, 1)  # a missing entity is not the group
    for (entity, account_class, account, year, month), (amount, count) in rows.items():
        if entity is None:  # every group row is the sum of its entities' rows
            parts = [v for k, v in rows.items() if k[0] is not None and k[1:] == (account_class, account, year, month)]
            assert (sum(a for a, _ in parts), sum(n for _, n in parts)) == (amount, count)


def test_trailing_sums_count_gaps_as_time(spark):
    months = ["2023-01", "2023-03", "2024-01", "2025-03"]  # the last one is another entity's
    lines = [(m, "Inn" if m < "2025" else "Bar", "Revenue", 10 ** k, "USD") for k, m in enumerate(months)]
    rows = {(r.entity, r.month.isoformat()[:7]): tuple(r)[2:] for r in summaries.trailing_twelve_months(make_ledger(spark, actuals=lines)).collect()}
    assert rows["Inn", "2023-11"] == (None, None, 2, None, None)
    assert rows["Inn", "2023-12"] == (11, 11, 2, 100, None)
    assert rows["Inn", "2024-01"] == (110, 110, 2, 100, None)
    assert rows["Inn", "2024-12"] == (100, 100, 1, 100, pytest.approx(89 / 11 * 100))
    assert rows["Inn", "2025-01"] == (0, 0, 0, None, -100)
    assert rows[None, "2025-03"] == (1000, 1000, 1, 100, 900)
    assert rows["Bar", "2025-03"] == (None, None, 1, None, None)
    assert len(rows) == 27 + 27 + 1


def test_posting_rates_equal_a_search_of_all_rates(spark):
    rng = random.Random(12)
    day = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randrange(120))
    rates = [(i, rng.choice([JAN, FEB, MAR]), rng.choice(["EUR", "SEK"]), rng.choice([None, Decimal(i + 1) / 8]), day()) for i in range(60)]
    lines = [(i, rng.choice([dt.date(2024, 12, 1), JAN, FEB, MAR, APR]), "Inn", "Revenue", Decimal(1), rng.choice(["EUR", "SEK", "USD", "XXX", None]), day()) for i in range(300)]
    lines += [(1000 + i, MAR, "Inn", "Revenue", Decimal(1), r[2], r[4]) for i, r in enumerate(rates)]  # posted in the very moment

    def known(month, currency, posted):
        if currency == "USD":
            return 1
        return max(((m, at, i, rate) for i, m, c, rate, at in rates if c == currency and rate and m <= month and at <= posted), default=(None,))[-1]

    found = restatement.with_posting_rate(
        spark.createDataFrame(lines, clean_schema(RAW_ACTUALS)), spark.createDataFrame(rates, clean_schema(RAW_FX))
    ).collect()
    assert {r.entry_id: r.posting_rate for r in found} == {i: known(m, c, at) for i, m, _, _, _, c, at in lines} and len(found) == len(lines)


def test_posting_effect(spark):
    ledger = make_ledger(spark, actuals=[("2025-01", "Inn", "Revenue", 100, "EUR"), ("2025-01", "Inn", "Revenue", 10, "EUR"), ("2025-01", "Inn", "COGS", 5, "USD")])
    at = dt.datetime(2025, 1, 1)  # when all lines were posted
    loads = [("0.5", at - dt.timedelta(1)), ("0.75", at + dt.timedelta(1))]
    fx = spark.createDataFrame([(i, JAN, "EUR", Decimal(r), t) for i, (r, t) in enumerate(loads)], clean_schema(RAW_FX))
    lookup = spark.createDataFrame([(JAN, "EUR", Decimal("0.75"))], "month date, currency string, rate_to_usd decimal(12,6)")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in restatement.fx_posting_effect(ledger.table("actuals"), lookup, fx).collect()}
    assert rows == {(JAN, "EUR", "revenue"): (2, 0, 55, 82.5, 27.5), (JAN, "USD", "cogs"): (1, 0, 5, 5, 0)}
    nothing_known = restatement.fx_posting_effect(ledger.table("actuals"), lookup, fx.where("rate_id = 1")).where("currency = 'EUR'")
    assert tuple(nothing_known.first())[3:] == (2, 2, 0, 0, 0)


def test_reversals_pair_one_to_one(spark):
    day = lambda d: dt.datetime(2025, 1, d)
    lines = [
        (1, JAN, "Inn", "COGS", 50, "EUR", day(3)), (2, JAN, "Inn", "COGS", 50, "EUR", day(2)), (3, FEB, "Inn", "COGS", 50, "EUR", day(9)),
        (4, MAR, "Inn", "COGS", -50, "EUR", day(1)), (5, JAN, "Inn", "COGS", -50, "EUR", day(9)),
        (6, JAN, "Inn", None, 7, None, day(4)), (7, JAN, "Inn", None, -7, None, day(4)),
        (8, JAN, "Inn", "COGS", 0, "EUR", day(1)), (9, JAN, "Inn", "COGS", None, "EUR", day(1)),
        (10, JAN, "Bar", "COGS", -50, "EUR", day(1)), (11, JAN, "Inn", "COGS", -50, "USD", day(1)),
        (12, JAN, "Bar", "COGS", 3, "EUR", day(5)), (13, JAN, "Bar", "COGS", 3, "EUR", day(5)), (14, JAN, "Bar", "COGS", -3, "EUR", day(5)),
    ]
    rows = [(*r[:4], None if r[4] is None else Decimal(r[4]), *r[5:]) for r in lines]
    pairs = matching.pair_reversals(spark.createDataFrame(rows, clean_schema(RAW_ACTUALS))).collect()
    assert {tuple(r) for r in pairs} == {(2, 4, 50, JAN, MAR, 2), (1, 5, 50, JAN, JAN, 0), (6, 7, 7, JAN, JAN, 0), (12, 14, 3, JAN, JAN, 0)}


def test_only_lines_with_a_counterpart_are_numbered(spark):
    lines = [(1, "Inn", None, "EUR", 5, True), (2, "Inn", None, "EUR", 5, False), (3, "Inn", None, "EUR", 6, True), (4, "Bar", None, "EUR", 6, False)]
    columns = "entry_id int, entity string, account_category string, currency string, size int, positive boolean"
    assert sorted(r.entry_id for r in matching.with_counterpart(spark.createDataFrame(lines, columns)).collect()) == [1, 2]


def test_row_differences_reconcile(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d")], "n int, t string")
    new = spark.createDataFrame([("a", 1), (None, 2), ("C", 3), ("d", 4)], "t string, n int")
    rows = sorted(map(tuple, row_differences(old, new).collect()))
    assert rows == [(1, "a", 2, 1, "copies"), (3, "C", 0, 1, "added"), (3, "c", 1, 0, "removed")]
    assert row_differences(old, old).collect() == []
    with pytest.raises(ValueError):
        row_differences(old, new.drop("t"))
