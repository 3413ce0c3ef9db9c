"""Physical-plan checks: the FX lookup is broadcast, filters reach the scan, no Python runs per row,
and trends read the actuals table once."""

import pytest

from finledger.ledger import Ledger
from finledger.plans import answers, cash, pnl


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def ledger(spark, sf01):
    return Ledger.from_dir(spark, sf01)


def _scans(text: str, table: str) -> int:
    """Parquet scans of ``table`` in a formatted plan (each scan node lists its location)."""
    return sum(1 for line in text.splitlines() if line.startswith("Location:") and f"/{table}.parquet" in line)


def _actuals_scans(text: str) -> int:
    return _scans(text, "actuals")


@pytest.mark.parametrize(
    "build",
    [
        lambda L: pnl.revenue_vs_budget(L, "2024-07", "2025-12"),
        lambda L: pnl.monthly_pnl(L),
        lambda L: pnl.monthly_pnl(L, by=("entity",)),
        lambda L: pnl.gross_margin_trend(L, "2024-07", "2025-12"),
        lambda L: pnl.ebitda_trend(L, "2024-07", "2025-12"),
        lambda L: pnl.opex_breakdown(L, "2025-06"),
        lambda L: cash.runway_status(L, by=("entity",)),
    ],
)
def test_broadcast_fx_and_no_python(ledger, build):
    text = plan_text(build(ledger))
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text and "FlatMapGroupsInPandas" not in text


def test_fx_join_is_broadcast(ledger):
    assert "BroadcastHashJoin" in plan_text(pnl.revenue_trend(ledger, "2024-07", "2025-12"))


def test_filters_reach_the_scan(ledger):
    text = plan_text(pnl.revenue_trend(ledger, "2024-07", "2025-12"))
    assert "EqualTo(account_category,Revenue)" in text
    assert "In(month, [2024-07,2024-08" in text and "StringStartsWith(month,2025-12-)" in text
    opex = plan_text(pnl.opex_trend(ledger, "2024-07", "2025-12"))
    assert "StringStartsWith(account_category,Opex:)" in opex


def test_column_pruning(ledger):
    text = plan_text(pnl.revenue_trend(ledger, "2024-07", "2025-12"))
    lines = text.splitlines()
    at = next(i for i, line in enumerate(lines) if line.startswith("Location:") and "/actuals.parquet" in line)
    schema = next(line for line in lines[at:] if line.startswith("ReadSchema:"))
    assert "posted_at" not in schema and "entry_id" not in schema and "entity" not in schema


@pytest.mark.parametrize(
    "build",
    [
        lambda L: pnl.gross_margin_trend(L, "2024-07", "2025-12"),
        lambda L: pnl.ebitda_trend(L, "2024-07", "2025-12"),
        lambda L: pnl.monthly_pnl(L),
        lambda L: pnl.revenue_vs_budget(L, "2024-07", "2025-12"),
    ],
)
def test_trends_scan_actuals_once(ledger, build):
    assert _actuals_scans(plan_text(build(ledger))) == 1


def test_monthly_facts_scan_each_table_once(ledger):
    text = plan_text(answers.monthly_facts(ledger))
    assert _actuals_scans(text) == 1
    assert _scans(text, "budget") == 1 and _scans(text, "cash") == 1


def test_entity_aggregation_is_partial_before_the_shuffle(ledger):
    lines = plan_text(pnl.monthly_pnl(ledger, by=("entity",))).splitlines()
    shuffle = [i for i, line in enumerate(lines) if line.startswith("Arguments: hashpartitioning(entity")]
    partial = [i for i, line in enumerate(lines) if line.startswith("Functions") and "partial_sum" in line]
    # Node details are listed from the scan upwards: the partial sums come before the entity shuffle.
    assert shuffle and partial and min(partial) < min(shuffle)
