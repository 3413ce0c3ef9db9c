"""Answering a whole log of finance questions in one job.

Every question is labelled, its months are extracted and its report range resolved in one
projection.  The reports are then computed once per distinct (intent, start_month, end_month) key,
not once per question: the ledger is reduced to four small monthly tables (P&L by month, opex by
month and category, budget revenue by month, cash balance by month), each figure is derived from
those by joining the keys to the months they cover, and the figure rows are joined back to the
questions with a null-safe broadcast join.  The broadcast side is bounded by the distinct keys,
which the question grammar limits (months of four years plus the trailing windows), and its size is
checked before it is broadcast.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finledger.functions import accounts as A
from finledger.functions.measures import money_sum, pct_if_positive, pct_or_null, pct_or_zero
from finledger.functions.months import add_months
from finledger.ledger import Ledger
from finledger.operators import questions as Q
from finledger.operators.fx import EXACT_USD, checked_broadcast
from finledger.plans.cash import runway_from_balances
from finledger.workspace import materialize

KEY = ("intent", "start_month", "end_month")
FIGURE_COLUMNS = (*KEY, "month", "category", "metric", "value")
ANSWER_COLUMNS = ("question_id", "intent", "month", "category", "metric", "value")
RESOLVED_COLUMNS = ("question_id", "intent", "specific_month", "period", "start_month", "end_month")


SOURCE_ACTUALS = "actuals"
SOURCE_BUDGET = "budget"
SOURCE_CASH = "cash"
FACT_AMOUNT = T.DecimalType(38, 10)


def monthly_facts(ledger: Ledger) -> DataFrame:
    """The ledger reduced to one small table: ``source, month, account_category, amount, rows``.

    Actuals are summed per month and account (exact USD), budget revenue per month (exact USD) and
    cash per month.  One job scans each fact table once; everything the answers need derives from
    this table, whose size is months times accounts.
    """
    exact = F.sum(EXACT_USD).cast(FACT_AMOUNT)
    rows = F.count(F.lit(1)).cast("bigint")
    actuals = (
        ledger.usd("actuals")
        .groupBy("month", "account_category")
        .agg(exact.alias("amount"), rows.alias("rows"))
        .select(F.lit(SOURCE_ACTUALS).alias("source"), "month", "account_category", "amount", "rows")
    )
    budget = (
        ledger.usd("budget", accounts=[A.REVENUE])
        .groupBy("month")
        .agg(exact.alias("amount"), rows.alias("rows"))
        .select(F.lit(SOURCE_BUDGET).alias("source"), "month", F.lit(A.REVENUE_ACCOUNT).alias("account_category"), "amount", "rows")
    )
    cash = (
        ledger.clean("cash")
        .groupBy("month")
        .agg(F.sum("cash_usd").cast(FACT_AMOUNT).alias("amount"), rows.alias("rows"))
        .select(F.lit(SOURCE_CASH).alias("source"), "month", F.lit(None).cast("string").alias("account_category"), "amount", "rows")
    )
    return actuals.unionByName(budget).unionByName(cash)


@dataclass
class MonthlyTables:
    """The ledger reduced to monthly series; every answer is computed from these."""

    pnl: DataFrame  # month, revenue_usd, cogs_usd, opex_usd, revenue_rows, cogs_rows
    opex: DataFrame  # month, category, amount_usd, exact_usd
    budget: DataFrame  # month, budget_usd (months with a budget revenue row)
    cash: DataFrame  # month, balance
    runway: DataFrame  # one row: cash_usd, avg_burn_usd, runway_months, status
    latest: DataFrame  # one row: month

    @classmethod
    def build(cls, ledger: Ledger, materialize_facts: bool = True) -> "MonthlyTables":
        facts = monthly_facts(ledger)
        if materialize_facts:
            facts = materialize(facts, "monthly_facts")
        src = F.col("source")
        act = facts.where(src == SOURCE_ACTUALS)
        is_rev, is_cogs = A.class_predicate(A.REVENUE), A.class_predicate(A.COGS)
        pnl = act.groupBy("month").agg(
            money_sum("amount", is_rev).alias("revenue_usd"),
            money_sum("amount", is_cogs).alias("cogs_usd"),
            money_sum("amount", A.class_predicate(A.OPEX)).alias("opex_usd"),
            F.coalesce(F.sum(F.when(is_rev, F.col("rows"))), F.lit(0)).alias("revenue_rows"),
            F.coalesce(F.sum(F.when(is_cogs, F.col("rows"))), F.lit(0)).alias("cogs_rows"),
        )
        opex = (
            act.where(A.is_opex("account_category"))
            .withColumn("category", A.opex_category("account_category"))
            .groupBy("month", "category")
            .agg(money_sum("amount").alias("amount_usd"), F.sum("amount").alias("exact_usd"))
        )
        budget = facts.where(src == SOURCE_BUDGET).select("month", _usd_value().alias("budget_usd"))
        cash = facts.where(src == SOURCE_CASH).select("month", _usd_value().alias("balance"))
        runway = runway_from_balances(cash)
        latest = act.agg(F.max("month").alias("month"))
        return cls(pnl, opex, budget, cash, runway, latest)


def _usd_value():
    """A one-row-per-month amount as double, 0 when its rows held only nulls."""
    return F.coalesce(F.col("amount").cast("double"), F.lit(0.0))


def resolve_questions(questions: DataFrame, latest: Column, match: str = "word") -> DataFrame:
    """Questions with their labels and the month range of the report each asks for."""
    labelled = Q.label_questions(questions, match=match)
    return Q.resolve_ranges(labelled, latest)


def report_keys(spark: SparkSession, latest: _dt.date | None, years=Q.PATTERN_YEARS) -> DataFrame:
    """Every (intent, start_month, end_month) a question can resolve to.

    Named months come from the year rule (``years`` plus the default year) and the twelve month
    names; trailing windows end at ``latest``.  The set is bounded by the grammar, not the log.
    """
    years = sorted(set(years) | {Q.DEFAULT_YEAR})
    months = [_dt.date(y, m, 1) for y in years for m in range(1, 13)]
    singles = months + ([latest] if latest else []) + ([None] if latest is None else [])
    t3 = (add_months(latest, -2), latest) if latest else (None, None)
    t6 = (add_months(latest, -5), latest) if latest else (None, None)
    rows = []
    for intent in ("revenue_vs_budget", "opex_breakdown", "ebitda", "gross_margin"):
        rows += [(intent, m, m) for m in singles]
    rows += [("revenue_trend", *t3), ("revenue_trend", *t6), ("gross_margin", *t3), ("cash_trend", *t6)]
    rows += [("cash_runway", None, None), ("general", None, None)]
    schema = "intent string, start_month date, end_month date"
    return spark.createDataFrame(sorted(set(rows), key=str), schema)


def _metrics(df: DataFrame, metrics, month: Column | None = None, category: Column | None = None) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into figure rows."""
    base = df.select(
        *KEY,
        (month if month is not None else F.lit(None).cast("date")).alias("month"),
        (category if category is not None else F.lit(None).cast("string")).alias("category"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return base.unpivot([*KEY, "month", "category"], list(metrics), "metric", "value")


def _months_of(keys: DataFrame) -> DataFrame:
    """Each key with every calendar month of its range, as ``m``."""
    return keys.withColumn("m", F.explode(F.sequence("start_month", "end_month", F.expr("interval 1 month"))))


def _endpoints(rows: DataFrame, value: str) -> DataFrame:
    return rows.groupBy(*KEY).agg(
        F.min_by(value, "m").alias("first_usd"),
        F.max_by(value, "m").alias("last_usd"),
        F.count(F.lit(1)).alias("n"),
    )


def report_figures(keys: DataFrame, t: MonthlyTables, materialize_keys: bool = True) -> DataFrame:
    """Figure rows ``intent, start_month, end_month, month, category, metric, value`` for each key.

    Keys drawn from a large table (resolved questions) are made distinct and materialised once, so
    that table is read once however many report branches use them.
    """
    keys = keys.select(*KEY).distinct()
    if materialize_keys:
        keys = materialize(keys, "report_keys")

    def of(name: str) -> DataFrame:
        return keys.where(F.col("intent") == F.lit(name))

    parts = []

    # Revenue against budget for the end month, rated with the positive-budget rule.
    actual = t.pnl.where("revenue_rows > 0").select("month", F.col("revenue_usd").alias("a"), F.lit(None).cast("double").alias("b"))
    budget = t.budget.select("month", F.lit(None).cast("double").alias("a"), F.col("budget_usd").alias("b"))
    rvb = actual.unionByName(budget).groupBy("month").agg(
        F.coalesce(F.sum("a"), F.lit(0.0)).alias("actual_usd"),
        F.coalesce(F.sum("b"), F.lit(0.0)).alias("budget_usd"),
    )
    k = of("revenue_vs_budget").join(rvb, F.col("end_month") == F.col("month"))
    k = k.withColumn(
        "variance_pct",
        pct_if_positive(F.col("actual_usd") - F.col("budget_usd"), F.col("budget_usd"), 0.0),
    )
    parts.append(_metrics(k, ("actual_usd", "budget_usd", "variance_pct")))

    # Revenue trend: each month's revenue, then growth over the range.
    rev = t.pnl.where("revenue_rows > 0").select(F.col("month").alias("m"), "revenue_usd")
    rt_keys = of("revenue_trend")
    rt = _months_of(rt_keys).join(rev, "m")
    parts.append(_metrics(rt, ("revenue_usd",), month=F.col("m")))
    g = rt_keys.join(_endpoints(rt, "revenue_usd"), list(KEY), "left")
    g = g.withColumn(
        "growth_pct",
        F.when(
            F.col("n") >= 2,
            pct_if_positive(F.col("last_usd") - F.col("first_usd"), F.col("first_usd"), 0.0),
        ),
    )
    parts.append(_metrics(g, ("first_usd", "last_usd", "growth_pct")))

    # Gross margin per month, and the unweighted average over a range.
    gm = t.pnl.where("revenue_rows + cogs_rows > 0").select(
        F.col("month").alias("m"),
        "revenue_usd",
        "cogs_usd",
        pct_or_zero(F.col("revenue_usd") - F.col("cogs_usd"), F.col("revenue_usd")).alias("gross_margin_pct"),
    )
    gm_keys = of("gross_margin")
    gmr = _months_of(gm_keys).join(gm, "m")
    parts.append(_metrics(gmr, ("revenue_usd", "cogs_usd", "gross_margin_pct"), month=F.col("m")))
    avg = gmr.groupBy(*KEY).agg(F.avg("gross_margin_pct").alias("avg_margin_pct"))
    ranged = gm_keys.where(F.col("start_month") != F.col("end_month")).join(avg, list(KEY), "left")
    parts.append(_metrics(ranged, ("avg_margin_pct",)))

    # Opex breakdown of the end month with shares, and the month total.
    ob = of("opex_breakdown").join(t.opex, F.col("end_month") == F.col("month"))
    totals = ob.groupBy(*KEY).agg(money_sum("exact_usd").alias("total_opex_usd"))
    ob = ob.join(totals, list(KEY)).withColumn(
        "share_pct", pct_or_null(F.col("amount_usd"), F.col("total_opex_usd"))
    )
    parts.append(_metrics(ob, ("amount_usd", "share_pct"), month=F.col("month"), category=F.col("category")))
    parts.append(_metrics(totals, ("total_opex_usd",)))

    # Runway: one row for every cash_runway question.
    rs = t.runway.select(
        F.lit("cash_runway").alias("intent"),
        F.lit(None).cast("date").alias("start_month"),
        F.lit(None).cast("date").alias("end_month"),
        "cash_usd",
        "avg_burn_usd",
        "runway_months",
    )
    parts.append(_metrics(rs, ("cash_usd", "avg_burn_usd", "runway_months")))

    # Cash trend per month, and the net change over the range.
    bal = t.cash.select(F.col("month").alias("m"), F.col("balance").alias("cash_balance_usd"))
    ct_keys = of("cash_trend")
    ct = _months_of(ct_keys).join(bal, "m")
    parts.append(_metrics(ct, ("cash_balance_usd",), month=F.col("m")))
    nc = ct_keys.join(_endpoints(ct, "cash_balance_usd"), list(KEY), "left").withColumn(
        "net_change_usd", F.when(F.col("n") >= 2, F.col("last_usd") - F.col("first_usd"))
    )
    parts.append(_metrics(nc, ("first_usd", "last_usd", "net_change_usd")))

    # EBITDA and its margin for the end month; a month without actuals gives zeros.
    eb = of("ebitda").join(t.pnl, F.col("end_month") == F.col("month"), "left").select(
        *KEY,
        F.coalesce(F.col("revenue_usd"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.col("cogs_usd"), F.lit(0.0)).alias("cogs"),
        F.coalesce(F.col("opex_usd"), F.lit(0.0)).alias("opex"),
    )
    eb = eb.withColumn("ebitda", F.col("revenue") - F.col("cogs") - F.col("opex")).withColumn(
        "ebitda_margin_pct", pct_if_positive(F.col("ebitda"), F.col("revenue"))
    )
    parts.append(_metrics(eb, ("revenue", "cogs", "opex", "ebitda", "ebitda_margin_pct"), month=F.col("end_month")))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*FIGURE_COLUMNS)


def attach_figures(resolved: DataFrame, figures: DataFrame) -> DataFrame:
    """Each question with its figure rows; a question without figures keeps one all-null row."""
    f = checked_broadcast(figures.select(*[F.col(c).alias(f"_f_{c}") for c in FIGURE_COLUMNS]))
    cond = (
        (resolved["intent"] == f["_f_intent"])
        & resolved["start_month"].eqNullSafe(f["_f_start_month"])
        & resolved["end_month"].eqNullSafe(f["_f_end_month"])
    )
    j = resolved.join(f, cond, "left")
    return j.select(
        "question_id",
        "intent",
        F.col("_f_month").alias("month"),
        F.col("_f_category").alias("category"),
        F.col("_f_metric").alias("metric"),
        F.col("_f_value").alias("value"),
    )


def answer_questions(ledger: Ledger, match: str = "word") -> DataFrame:
    """Answers for every question of the ledger's question log.

    The newest actuals month is read once (one value); the figures of every report key the
    question grammar allows are computed once and written; the log is then labelled, resolved and
    joined to them in a single pass.
    """
    tables = MonthlyTables.build(ledger)
    latest = tables.latest.first()["month"]
    keys = report_keys(ledger.table("questions").sparkSession, latest)
    figures = materialize(report_figures(keys, tables, materialize_keys=False), "report_figures")
    resolved = resolve_questions(ledger.table("questions"), F.lit(latest).cast("date"), match)
    return attach_figures(resolved, figures)

