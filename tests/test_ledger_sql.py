"""Every ledger report matches its DuckDB statement on the shared tables and the odd tables."""

import pytest

from finledger import jobs
from finledger.plans import ledger_sql
from tests.compare import diff_rows, duckdb_rows

CASES = {
    "clean_actuals": ledger_sql.CLEAN_ACTUALS_SQL,
    "clean_budget": ledger_sql.CLEAN_BUDGET_SQL,
    "clean_cash": ledger_sql.CLEAN_CASH_SQL,
    "fx_rate_lookup": ledger_sql.FX_RATE_LOOKUP_SQL,
    "usd_actuals": ledger_sql.USD_ACTUALS_SQL,
    "usd_budget": ledger_sql.USD_BUDGET_SQL,
    "monthly_pnl": ledger_sql.MONTHLY_PNL_SQL,
    "pnl_by_entity_month": ledger_sql.PNL_BY_ENTITY_MONTH_SQL,
    "revenue_vs_budget": ledger_sql.REVENUE_VS_BUDGET_SQL,
    "revenue_vs_budget_by_entity": ledger_sql.REVENUE_VS_BUDGET_BY_ENTITY_SQL,
    "budget_status": ledger_sql.BUDGET_STATUS_SQL,
    "budget_status_by_entity": ledger_sql.BUDGET_STATUS_BY_ENTITY_SQL,
    "revenue_trend": ledger_sql.REVENUE_TREND_SQL,
    "revenue_trend_by_entity": ledger_sql.REVENUE_TREND_BY_ENTITY_SQL,
    "revenue_growth": ledger_sql.REVENUE_GROWTH_SQL,
    "revenue_month_over_month": ledger_sql.REVENUE_MONTH_OVER_MONTH_SQL,
    "gross_margin_trend": ledger_sql.GROSS_MARGIN_TREND_SQL,
    "gross_margin_by_entity": ledger_sql.GROSS_MARGIN_BY_ENTITY_SQL,
    "average_gross_margin": ledger_sql.AVERAGE_GROSS_MARGIN_SQL,
    "opex_breakdown": ledger_sql.OPEX_BREAKDOWN_SQL,
    "opex_breakdown_by_entity": ledger_sql.OPEX_BREAKDOWN_BY_ENTITY_SQL,
    "opex_share": ledger_sql.OPEX_SHARE_SQL,
    "opex_trend": ledger_sql.OPEX_TREND_SQL,
    "opex_trend_by_category": ledger_sql.OPEX_TREND_BY_CATEGORY_SQL,
    "ebitda": ledger_sql.EBITDA_SQL,
    "ebitda_by_entity": ledger_sql.EBITDA_BY_ENTITY_SQL,
    "ebitda_trend": ledger_sql.EBITDA_TREND_SQL,
    "ebitda_margin": ledger_sql.EBITDA_MARGIN_SQL,
    "revenue_share_by_entity": ledger_sql.REVENUE_SHARE_BY_ENTITY_SQL,
    "unmapped_accounts": ledger_sql.UNMAPPED_ACCOUNTS_SQL,
    "latest_month": ledger_sql.LATEST_MONTH_SQL,
    "available_months": ledger_sql.AVAILABLE_MONTHS_SQL,
    "fx_missing_rates": ledger_sql.FX_MISSING_RATES_SQL,
    "fx_rate_conflicts": ledger_sql.FX_RATE_CONFLICTS_SQL,
    "cash_trend": ledger_sql.CASH_TREND_SQL,
    "cash_trend_by_entity": ledger_sql.CASH_TREND_BY_ENTITY_SQL,
    "current_cash_balance": ledger_sql.CURRENT_CASH_BALANCE_SQL,
    "current_cash_by_entity": ledger_sql.CURRENT_CASH_BY_ENTITY_SQL,
    "latest_cash_snapshot": ledger_sql.LATEST_CASH_SNAPSHOT_SQL,
    "average_burn_rate": ledger_sql.AVERAGE_BURN_RATE_SQL,
    "cash_runway": ledger_sql.CASH_RUNWAY_SQL,
    "runway_status": ledger_sql.RUNWAY_STATUS_SQL,
    "burn_rate_by_entity": ledger_sql.BURN_RATE_BY_ENTITY_SQL,
    "runway_status_by_entity": ledger_sql.RUNWAY_STATUS_BY_ENTITY_SQL,
    "cash_net_change": ledger_sql.CASH_NET_CHANGE_SQL,
    "kpi_snapshot": ledger_sql.KPI_SNAPSHOT_SQL,
    "revenue_forecast": ledger_sql.REVENUE_FORECAST_SQL,
}


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_duckdb(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    cols, ref = duckdb_rows(data_dir, CASES[name])
    assert df.columns == cols, f"columns {df.columns} vs {cols}"
    problems = diff_rows([tuple(r) for r in df.collect()], ref)
    assert not problems, "\n".join(problems)


MORE = {
    "ledger_quality_report": ledger_sql.LEDGER_QUALITY_REPORT_SQL,
    "duplicate_entries": ledger_sql.DUPLICATE_ENTRIES_SQL,
    "formatted_budget_report": ledger_sql.FORMATTED_BUDGET_REPORT_SQL,
    "report_json_roundtrip": ledger_sql.REPORT_JSON_ROUNDTRIP_SQL,
    "opex_vs_budget_by_category": ledger_sql.OPEX_VS_BUDGET_BY_CATEGORY_SQL,
    "runway_history": ledger_sql.RUNWAY_HISTORY_SQL,
    "kpi_tiles": ledger_sql.KPI_TILES_SQL,
    "late_postings_by_month": ledger_sql.LATE_POSTINGS_BY_MONTH_SQL,
    "revenue_vs_budget_ytd": ledger_sql.REVENUE_VS_BUDGET_YTD_SQL,
    "revenue_constant_currency": ledger_sql.REVENUE_CONSTANT_CURRENCY_SQL,
    "revenue_forecast_by_entity": ledger_sql.REVENUE_FORECAST_BY_ENTITY_SQL,
    "cash_conversion_by_entity": ledger_sql.CASH_CONVERSION_BY_ENTITY_SQL,
    "budget_accuracy_by_entity": ledger_sql.BUDGET_ACCURACY_BY_ENTITY_SQL,
}


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(MORE))
def test_quality_and_exports_match_duckdb(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    cols, ref = duckdb_rows(data_dir, MORE[name])
    assert df.columns == cols, f"columns {df.columns} vs {cols}"
    problems = diff_rows([tuple(r) for r in df.collect()], ref)
    assert not problems, "\n".join(problems)
