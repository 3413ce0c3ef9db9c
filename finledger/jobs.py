"""Runnable report jobs: each is a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the ledger tables as ``<name>.parquet``.  Jobs that publish a table (cleaned
ledgers, the monthly P&L, the KPI row, the answers table) write it into a fresh folder under the
session's workspace (``spark.checkpoint.dir``) and return the table read back from there.

The report window used by the range jobs is a parameter of each function; the defaults are the
standard management-report window of the ledger: July 2024 to December 2025 for P&L trends, August
2024 to January 2026 for cash, and June 2025 for single-month reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finledger.functions.months import SPREADSHEET_FORMATS
from finledger.ledger import Ledger
from finledger.operators import fx as fxops
from finledger.operators import cleaning, differences, matching, merge, neighbours, quality, sketches, suggestions
from finledger.operators import questions as Q
from finledger.plans import answers
from finledger.plans import cash as cashp
from finledger.plans import cash_risk
from finledger.plans import kpi as kpip
from finledger.plans import pack, pnl, restatement, summaries
from finledger.plans import working_capital as capital
from finledger.schema import RAW, clean_schema
from finledger.sources.csv_export import read_ledger_exports
from finledger.sources.jsonl import read_json_records, write_json_records
from finledger.sources.tables import read_table, write_table
from finledger.workspace import materialize, new_run_dir

REPORT_START = "2024-07"
REPORT_END = "2025-12"
REPORT_MONTH = "2025-06"
CASH_START = "2024-08"
CASH_END = "2026-01"
NET_CHANGE_START = "2025-08"
NET_CHANGE_END = "2026-01"
GROWTH_START = "2025-07"
GROWTH_END = "2025-12"
MARGIN_START = "2025-10"
MARGIN_END = "2025-12"
PACK_MONTH = "2025-03"
PACK_START = "2024-10"

ENTITY = ("entity",)


def _ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return Ledger.from_dir(spark, data_dir)


def publish(df: DataFrame, job: str, partition_by=None, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` to ``out_dir`` (a new folder; by default one under the workspace for this run)
    and return the written table.

    A table written in partitions is first shuffled by its partition columns, so a partition folder
    gets few files; adaptive execution splits a large partition over several tasks.
    """
    spark = df.sparkSession
    path = out_dir or f"{new_run_dir(spark, job)}/{job}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    write_table(df, path, partition_by=partition_by)
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


# ---- cleaning ---------------------------------------------------------------------------------


def _clean_and_quarantine(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``<out_dir>/clean`` (usable months) and ``<out_dir>/quarantine`` (invalid months, raw
    values) and return the clean table; ``out_dir`` defaults to a new workspace folder."""
    ledger = _ledger(spark, data_dir)
    run = out_dir or new_run_dir(spark, f"clean_{name}")
    write_table(ledger.quarantine(name), f"{run}/quarantine")
    cleaned = ledger.clean(name)
    write_table(cleaned, f"{run}/clean")
    return spark.read.schema(clean_schema(RAW[name])).parquet(f"{run}/clean")


def clean_actuals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated actuals with first-of-month dates; invalid-month rows are written aside."""
    return _clean_and_quarantine(spark, data_dir, "actuals", out_dir)


def clean_budget(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated budget lines with first-of-month dates; invalid-month rows are written aside."""
    return _clean_and_quarantine(spark, data_dir, "budget", out_dir)


def clean_cash(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated cash snapshots with first-of-month dates; invalid-month rows are written aside."""
    return _clean_and_quarantine(spark, data_dir, "cash", out_dir)


# ---- exchange rates ---------------------------------------------------------------------------


def fx_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One US-dollar rate per month and currency, the last loaded row winning."""
    return _ledger(spark, data_dir).fx_lookup()


def usd_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean actuals row with its rate, US-dollar amount and a flag for a missing rate."""
    return _ledger(spark, data_dir).usd_table("actuals")


def usd_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean budget row converted with the same rates and rules as actuals."""
    return _ledger(spark, data_dir).usd_table("budget")


def fx_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and currency pairs that facts use but that have no rate (taken at 1)."""
    ledger = _ledger(spark, data_dir)
    return fxops.missing_rates(ledger.usd("actuals"), ledger.usd("budget"))


def fx_rate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months and currencies loaded with more than one different rate, and the rate chosen."""
    return fxops.rate_conflicts(_ledger(spark, data_dir).clean("fx"))


# ---- profit and loss --------------------------------------------------------------------------


def monthly_pnl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The consolidated monthly P&L table, published for trends and KPIs to read."""
    return publish(pnl.monthly_pnl(_ledger(spark, data_dir)), "monthly_pnl", out_dir=out_dir)


def pnl_by_entity_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The P&L per entity and month, published partitioned by month for drill-down."""
    df = pnl.monthly_pnl(_ledger(spark, data_dir), by=ENTITY)
    return publish(df, "pnl_by_entity_month", partition_by=["month"], out_dir=out_dir)


def revenue_vs_budget(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Monthly consolidated revenue against budget in US dollars over a month range."""
    return pnl.revenue_vs_budget(_ledger(spark, data_dir), start, end).orderBy("month")


def revenue_vs_budget_by_entity(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Revenue against budget per entity and month over a month range."""
    return pnl.revenue_vs_budget(_ledger(spark, data_dir), start, end, by=ENTITY)


def revenue_constant_currency(
    spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END, rate_month=REPORT_MONTH
) -> DataFrame:
    """Revenue per entity and month at actual rates and at one fixed month's rates."""
    return pnl.revenue_constant_currency(_ledger(spark, data_dir), start, end, rate_month)


def revenue_vs_budget_ytd(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Year-to-date revenue against budget per entity, January through the report month."""
    return pnl.revenue_vs_budget_ytd(_ledger(spark, data_dir), month)


def budget_accuracy_by_entity(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """How closely each entity's revenue budget matched actuals over the report window."""
    return pnl.budget_accuracy(_ledger(spark, data_dir), start, end)


def budget_status(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """One month's revenue rated above or below budget."""
    return pnl.budget_status(_ledger(spark, data_dir), month)


def budget_status_by_entity(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Every entity's revenue rated against its budget for one month."""
    return pnl.budget_status(_ledger(spark, data_dir), month, by=ENTITY)


def revenue_trend(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Monthly consolidated revenue over a month range (months with revenue rows only)."""
    return pnl.revenue_trend(_ledger(spark, data_dir), start, end).orderBy("month")


def revenue_trend_by_entity(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Monthly revenue per entity over a month range."""
    return pnl.revenue_trend(_ledger(spark, data_dir), start, end, by=ENTITY)


def revenue_growth(spark: SparkSession, data_dir: str, start=GROWTH_START, end=GROWTH_END) -> DataFrame:
    """Revenue growth from the first to the last month of a range."""
    return pnl.revenue_growth(_ledger(spark, data_dir), start, end)


def revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of revenue from the previous reported month, over all history."""
    return pnl.revenue_month_over_month(_ledger(spark, data_dir))


def revenue_share_by_entity(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Each entity's share of one month's consolidated revenue."""
    return pnl.revenue_share_by_entity(_ledger(spark, data_dir), month)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line revenue forecast for the three months after the newest actuals month."""
    return pnl.revenue_forecast(_ledger(spark, data_dir))


def revenue_forecast_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line revenue forecast per entity for the three months after the newest month."""
    return pnl.revenue_forecast_by_entity(_ledger(spark, data_dir))


def gross_margin_trend(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Monthly revenue, COGS, gross profit and margin over a month range."""
    return pnl.gross_margin_trend(_ledger(spark, data_dir), start, end).orderBy("month")


def gross_margin_by_entity(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Monthly gross profit and margin per entity over a month range."""
    return pnl.gross_margin_trend(_ledger(spark, data_dir), start, end, by=ENTITY)


def average_gross_margin(spark: SparkSession, data_dir: str, start=MARGIN_START, end=MARGIN_END) -> DataFrame:
    """Unweighted mean of the monthly gross margins over a range."""
    return pnl.average_gross_margin(_ledger(spark, data_dir), start, end)


def opex_breakdown(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """One month's operating expenses per category, ranked largest first."""
    return pnl.opex_breakdown(_ledger(spark, data_dir), month)


def opex_breakdown_by_entity(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """One month's operating expenses per entity and category."""
    return pnl.opex_breakdown(_ledger(spark, data_dir), month, by=ENTITY)


def opex_share(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """One month's opex categories with the month total and each category's share."""
    return pnl.opex_share(_ledger(spark, data_dir), month)


def opex_trend(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Total operating expenses per month over a month range."""
    return pnl.opex_trend(_ledger(spark, data_dir), start, end).orderBy("month")


def opex_trend_by_category(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Operating expenses per month and category over a month range."""
    return pnl.opex_trend_by_category(_ledger(spark, data_dir), start, end)


def ebitda(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Revenue, COGS, opex and EBITDA for one month (zeros for a month without rows)."""
    return pnl.ebitda(_ledger(spark, data_dir), month)


def ebitda_by_entity(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """Revenue, COGS, opex and EBITDA per entity for one month."""
    return pnl.ebitda(_ledger(spark, data_dir), month, by=ENTITY)


def ebitda_trend(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """EBITDA for every month in a range holding any clean actuals row."""
    return pnl.ebitda_trend(_ledger(spark, data_dir), start, end).orderBy("month")


def ebitda_margin(spark: SparkSession, data_dir: str, month=REPORT_MONTH) -> DataFrame:
    """One month's EBITDA with its margin on revenue."""
    return pnl.ebitda_margin(_ledger(spark, data_dir), month)


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in no revenue, COGS or opex class, with row counts and amounts."""
    return pnl.unmapped_accounts(_ledger(spark, data_dir))


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months that have actuals, numbered in calendar order."""
    return pnl.available_months(_ledger(spark, data_dir))


def latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest actuals month, which anchors every relative period."""
    return pnl.latest_month(_ledger(spark, data_dir))


def full_year_outlook(spark: SparkSession, data_dir: str, closed=REPORT_MONTH) -> DataFrame:
    """Each entity's year from closed months plus budget for the rest, against its full-year budget."""
    return pnl.full_year_outlook(_ledger(spark, data_dir), closed)


def opex_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense lines far from their entity and category's usual monthly level, for review before close."""
    return pnl.opex_anomalies(_ledger(spark, data_dir))


def pnl_subtotals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profit and loss with every subtotal by entity, account and period, published for dashboards."""
    return publish(summaries.pnl_subtotals(_ledger(spark, data_dir)), "pnl_subtotals", out_dir=out_dir)


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and EBITDA of the last twelve months at every month-end, for the group and each entity."""
    return summaries.trailing_twelve_months(_ledger(spark, data_dir))


# ---- corrections and restatements -------------------------------------------------------------


def corrected_actuals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The corrected ledger (``<out_dir>/corrected``): each journal line once, spelt alike, rates filled.

    Latest versions with an invalid month are written to ``<out_dir>/quarantine`` as they came.
    """
    ledger = _ledger(spark, data_dir)
    run = out_dir or new_run_dir(spark, "corrected_actuals")
    latest = materialize(merge.latest_versions(ledger.table("actuals")), "latest_actuals")
    write_table(cleaning.quarantine(latest), f"{run}/quarantine")
    return publish(restatement.corrected_actuals(latest, ledger.fx_lookup()), "corrected_actuals", out_dir=f"{run}/corrected")


def pnl_correction_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far repeats, old versions, misspelt accounts and missing rates distort each month's P&L."""
    return restatement.pnl_correction_bridge(_ledger(spark, data_dir))


def fx_posting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far rates loaded or revised after posting changed the US-dollar value of what had been posted."""
    ledger = _ledger(spark, data_dir)
    latest = merge.latest_versions(ledger.table("actuals"))
    return restatement.fx_posting_effect(latest, ledger.fx_lookup(), ledger.clean("fx"))


def cost_profile_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five entities that spend their operating expenses most like each one, to compare costs with."""
    ledger = _ledger(spark, data_dir)
    lines = restatement.corrected_actuals(merge.latest_versions(ledger.table("actuals")), ledger.fx_lookup())
    spent = lines.where(F.col("account_class") == "opex").groupBy("entity", "category").agg(F.sum(F.col("amount") * F.col("rate_to_usd")).alias("usd"))
    profiles = materialize(neighbours.unit_vectors(spent.where("usd IS NOT NULL"), "entity", "category", "usd"), "cost_profiles")
    return neighbours.most_similar(profiles).withColumnsRenamed({"name": "entity", "peer": "peer_entity"})


def reversed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings paired with the postings that cancel them, to see which months both distort."""
    latest = merge.latest_versions(_ledger(spark, data_dir).table("actuals"))
    return matching.pair_reversals(cleaning.clean(latest))


def compare_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every ledger row that one of two exports holds more often than the other, with both counts."""
    return differences.row_differences(old, new)


def pnl_vintages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each month's P&L as it was known at every later month-end, published as a table."""
    return publish(restatement.pnl_vintages(_ledger(spark, data_dir)), "pnl_vintages", out_dir=out_dir)


# ---- cash -------------------------------------------------------------------------------------


def cash_trend(spark: SparkSession, data_dir: str, start=CASH_START, end=CASH_END) -> DataFrame:
    """Consolidated month-end cash per month over a month range."""
    return cashp.cash_trend(_ledger(spark, data_dir), start, end).orderBy("month")


def cash_trend_by_entity(spark: SparkSession, data_dir: str, start=CASH_START, end=CASH_END) -> DataFrame:
    """Month-end cash per entity and month over a month range."""
    return cashp.cash_trend(_ledger(spark, data_dir), start, end, by=ENTITY)


def current_cash_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cash in the newest month of the cash table."""
    return cashp.current_cash_balance(_ledger(spark, data_dir))


def current_cash_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity's cash in its own newest reported month."""
    return cashp.current_cash_by_entity(_ledger(spark, data_dir))


def latest_cash_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cash rows of the newest reported month."""
    return cashp.latest_cash_snapshot(_ledger(spark, data_dir))


def average_burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly change of consolidated cash over the three newest months."""
    return cashp.average_burn_rate(_ledger(spark, data_dir))


def burn_rate_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly cash change per entity over its three newest months."""
    return cashp.burn_rate_by_entity(_ledger(spark, data_dir))


def cash_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of cash left at the recent burn rate."""
    return cashp.cash_runway(_ledger(spark, data_dir))


def runway_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cash, burn, runway and health rating in one row."""
    return cashp.runway_status(_ledger(spark, data_dir))


def runway_status_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash, burn, runway and health rating per entity."""
    return cashp.runway_status(_ledger(spark, data_dir), by=ENTITY)


def cash_net_change(spark: SparkSession, data_dir: str, start=NET_CHANGE_START, end=NET_CHANGE_END) -> DataFrame:
    """Change in consolidated cash between the first and last months of a range."""
    return cashp.cash_net_change(_ledger(spark, data_dir), start, end)


def cash_conversion_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and month, EBITDA against the change in cash since the previous reported month."""
    return cashp.cash_conversion_by_entity(_ledger(spark, data_dir))


def cash_shortfall_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the group and each entity are to run out of cash within 6 and 12 months."""
    return cash_risk.cash_shortfall_risk(_ledger(spark, data_dir))


def working_capital(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each entity's receivables, inventory and payables per month, and the days its cash is tied up in them.

    Balances with an invalid month are written to ``<out_dir>/quarantine`` as they came.
    """
    balances = read_table(spark, data_dir, "balances")
    write_table(cleaning.quarantine(balances), f"{out_dir or new_run_dir(spark, 'working_capital')}/quarantine")
    return capital.working_capital(balances, _ledger(spark, data_dir))


def kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures with their display texts."""
    return kpip.kpi_tiles(_ledger(spark, data_dir))


def runway_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runway and rating as of every month-end, to show how the rating moved."""
    return cashp.runway_history(_ledger(spark, data_dir))


def opex_vs_budget_by_category(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Operating expenses against budget per month and category."""
    return pnl.opex_vs_budget_by_category(_ledger(spark, data_dir), start, end)


def kpi_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The one-row KPI table, published for the dashboard."""
    return publish(kpip.kpi_snapshot(_ledger(spark, data_dir)), "kpi_snapshot", out_dir=out_dir)



# ---- questions --------------------------------------------------------------------------------


def _questions(spark: SparkSession, data_dir: str):
    return _ledger(spark, data_dir).table("questions")


def label_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged question labelled with the report it asks for."""
    return Q.label_intents(_questions(spark, data_dir))


def extract_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar month each question names, matching whole month words."""
    return Q.extract_months(_questions(spark, data_dir), match="word")


def extract_months_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month each question names by the first three-letter month found anywhere."""
    return Q.extract_months(_questions(spark, data_dir), match="substring")


def extract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relative period each question names (last 3 months, year to date, ...)."""
    return Q.extract_periods(_questions(spark, data_dir))


def resolve_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's intent, month and period turned into the month range of its report."""
    ledger = _ledger(spark, data_dir)
    latest = pnl.latest_month(ledger).scalar()
    resolved = answers.resolve_questions(ledger.table("questions"), latest)
    return resolved.select(*answers.RESOLVED_COLUMNS)


def answer_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answers for the whole question log, published as a table."""
    return publish(answers.answer_questions(_ledger(spark, data_dir)), "answer_questions", out_dir=out_dir)


# ---- quality, sketches, exports ---------------------------------------------------------------


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty rows per table and reason: what the reports leave out and why."""
    ledger = _ledger(spark, data_dir)
    tables = {t: ledger.table(t) for t in ("actuals", "budget", "fx", "cash")}
    return quality.quality_report(tables, ledger.fx_side())


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines delivered more than once, telling exact repeats from corrections."""
    return quality.duplicate_entries(_ledger(spark, data_dir).table("actuals"))


def late_postings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and USD amounts of each month posted after its close (the second following month)."""
    return quality.late_postings(_ledger(spark, data_dir).usd("actuals"))


def question_intent_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per intent and UTC month of asking, to show which reports are asked for."""
    return Q.intent_mix(_questions(spark, data_dir))


def suggest_question_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report each question most likely wants, also where no keyword rule recognises it."""
    return suggestions.suggest_reports(_questions(spark, data_dir))


def unanswered_question_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pairs typical of questions that no report rule recognises."""
    return Q.unanswered_terms(_questions(spark, data_dir))


def approx_entities_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct entities reporting actuals each month."""
    return sketches.approx_entities_per_month(_ledger(spark, data_dir).clean("actuals"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of USD line amounts per account class."""
    return sketches.approx_amount_quantiles(_ledger(spark, data_dir).usd("actuals"))


def formatted_budget_report(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Revenue against budget with display labels: month names, $ millions, signed %."""
    return pnl.formatted_budget_report(_ledger(spark, data_dir), start, end)


def report_json_roundtrip(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Revenue against budget exported as JSON Lines and read back with its declared schema."""
    report = pnl.revenue_vs_budget(_ledger(spark, data_dir), start, end)
    path = f"{new_run_dir(spark, 'report_json')}/revenue_vs_budget"
    write_json_records(report, path)
    return read_json_records(spark, path, report.schema)


# ---- CSV exports ------------------------------------------------------------------------------


def _publish_clean_exports(
    spark: SparkSession, paths: dict, month_formats: Sequence[str], multi_line: bool, out_dir: str
) -> dict[str, DataFrame]:
    """Write every exported table cleaned to ``<out_dir>/<table>`` and its invalid-month rows, with their
    raw values, to ``<out_dir>/<table>_quarantine``; returns the cleaned tables read back."""
    ledger = Ledger(**read_ledger_exports(spark, paths, multi_line), month_formats=month_formats)
    for name in paths:
        write_table(ledger.clean(name), f"{out_dir}/{name}")
        write_table(ledger.quarantine(name), f"{out_dir}/{name}_quarantine")
    return {name: spark.read.schema(clean_schema(RAW[name])).parquet(f"{out_dir}/{name}") for name in paths}


def ingest_ledger_exports(
    spark: SparkSession, paths: dict, multi_line: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Read the four CSV exports, clean them under the month rule and publish the cleaned tables.

    ``paths`` maps actuals, budget, fx and cash to their CSV file or folder; ``multi_line`` allows line
    breaks inside fields.  Returns the cleaned actuals.
    """
    return _publish_clean_exports(spark, paths, (), multi_line, out_dir or new_run_dir(spark, "ingest_ledger_csv"))["actuals"]


def ingest_spreadsheet_exports(
    spark: SparkSession,
    paths: dict,
    month_formats: Sequence[str] = SPREADSHEET_FORMATS,
    multi_line: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the cleaned tables of exports whose months are spreadsheet dates or month names.

    ``month_formats`` are tried in order on months that are not in the ledger's own form.  Returns one
    row per cleaned row of any table: its table, its id and the month it was read as, for checking.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest_spreadsheet_ledger")
    cleaned = _publish_clean_exports(spark, paths, month_formats, multi_line, out_dir)
    months = [df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("row_id"), "month") for name, df in cleaned.items()]
    return reduce(DataFrame.unionByName, months)


# ---- report packs -----------------------------------------------------------------------------


def month_end_pack(
    spark: SparkSession, data_dir: str, month=PACK_MONTH, start=PACK_START, end=PACK_MONTH, out_dir: str | None = None
) -> DataFrame:
    """The report pack of a month: one headed file per report in ``out_dir`` (a new folder), and all figures.

    Trends run from ``start`` to ``end``.  Returns a row per report line and figure.
    """
    reports = pack.month_end_reports(_ledger(spark, data_dir), month, start, end)
    return pack.publish_pack(reports, out_dir or new_run_dir(spark, "month_end_pack"))


# ---- keyed merges -----------------------------------------------------------------------------


def upsert_actuals_latest(spark: SparkSession, deliveries_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge actuals deliveries (folders ``delivery=<name>``) in name order, keyed on entry_id.

    ``table_dir`` holds the merged table and its commit log; rerunning with the same folder resumes
    after the last applied delivery.  A fresh folder under the workspace is used when it is None.
    """
    if table_dir is None:
        table_dir = new_run_dir(spark, "actuals_latest")
    return merge.merge_deliveries(spark, deliveries_dir, table_dir, RAW["actuals"])
