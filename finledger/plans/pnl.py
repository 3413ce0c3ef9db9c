"""Profit-and-loss reports: revenue against budget, revenue and margin trends, operating expenses,
EBITDA, and their per-entity drill-downs.

Each report takes a ``Ledger`` and returns a lazy DataFrame.  ``by=("entity",)`` splits any report per
entity (entity compared as exact text); the default is the consolidated group.  Sums skip nulls and
give 0 for no values; months with no matching rows are absent, never zero-filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finledger.functions import accounts as A
from finledger.functions.measures import money_sum, pct_if_positive, pct_or_null, pct_or_zero
from finledger.functions.labels import budget_rating, dollars_millions, signed_percent
from finledger.functions.months import month_label, to_month
from finledger.ledger import Ledger
from finledger.operators.fx import EXACT_USD, checked_broadcast
from finledger.schema import RATE
from finledger.operators.rollups import (
    class_totals,
    period_change,
    positions,
    series_endpoints,
    share_of_total,
)

def monthly_pnl(ledger: Ledger, by: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """One row per month (and group) holding any clean actuals row: class sums, EBITDA, row counts."""
    usd = ledger.usd("actuals", start=start, end=end)
    t = class_totals(usd, [*by, "month"])
    return t.select(
        *by,
        "month",
        "revenue_usd",
        "cogs_usd",
        "opex_usd",
        (F.col("revenue_usd") - F.col("cogs_usd") - F.col("opex_usd")).alias("ebitda_usd"),
        "revenue_rows",
        "cogs_rows",
        "opex_rows",
        "other_rows",
    )


def revenue_vs_budget(ledger: Ledger, start, end, by: Sequence[str] = ()) -> DataFrame:
    """Monthly revenue against budget, both at the same month rates.

    Both sides are stacked and reduced by one aggregation, instead of two aggregations and a join.
    """
    a = ledger.usd("actuals", start=start, end=end, accounts=[A.REVENUE])
    b = ledger.usd("budget", start=start, end=end, accounts=[A.REVENUE])
    cols = [*by, "month", EXACT_USD]
    both = a.select(*cols, F.lit(True).alias("_actual")).unionByName(
        b.select(*cols, F.lit(False).alias("_actual"))
    )
    is_actual = F.col("_actual")
    g = both.groupBy(*by, "month").agg(
        money_sum(EXACT_USD, is_actual).alias("actual_usd"),
        money_sum(EXACT_USD, ~is_actual).alias("budget_usd"),
    )
    variance = F.col("actual_usd") - F.col("budget_usd")
    return g.select(
        *by,
        "month",
        "actual_usd",
        "budget_usd",
        variance.alias("variance_usd"),
        pct_or_zero(variance, F.col("budget_usd")).alias("variance_pct"),
    )


def budget_status(ledger: Ledger, month, by: Sequence[str] = ()) -> DataFrame:
    """One month's revenue rated against budget: the variance only counts when budget is positive."""
    rvb = revenue_vs_budget(ledger, month, month, by)
    pct = pct_if_positive(F.col("actual_usd") - F.col("budget_usd"), F.col("budget_usd"), 0.0)
    out = rvb.select(*by, "month", "actual_usd", "budget_usd", pct.alias("variance_pct"))
    out = out.withColumn("status", budget_rating("variance_pct"))
    if by:
        return out.drop("month")
    return out


def revenue_trend(ledger: Ledger, start=None, end=None, by: Sequence[str] = ()) -> DataFrame:
    """Monthly revenue for months having at least one revenue row."""
    usd = ledger.usd("actuals", start=start, end=end, accounts=[A.REVENUE])
    return usd.groupBy(*by, "month").agg(money_sum(EXACT_USD).alias("revenue_usd"))


def revenue_growth(ledger: Ledger, start, end) -> DataFrame:
    """Growth from the first to the last month of the range: 0 unless the first is positive, null
    with fewer than two months."""
    e = series_endpoints(revenue_trend(ledger, start, end), "revenue_usd")
    growth = F.when(
        F.col("n") >= 2,
        pct_if_positive(F.col("last_value") - F.col("first_value"), F.col("first_value"), 0.0),
    )
    return e.select(
        F.col("first_value").alias("first_usd"),
        F.col("last_value").alias("last_usd"),
        growth.alias("growth_pct"),
    )


def revenue_month_over_month(ledger: Ledger) -> DataFrame:
    """Change from the previous reported month over all history (a gap counts as one step)."""
    t = period_change(revenue_trend(ledger), "revenue_usd")
    change = F.col("revenue_usd") - F.col("previous_value")
    return t.select(
        "month",
        "revenue_usd",
        change.alias("change_usd"),
        pct_or_null(change, F.col("previous_value")).alias("change_pct"),
    )


def gross_margin_trend(ledger: Ledger, start=None, end=None, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, COGS, gross profit and margin for months with a revenue or COGS row."""
    usd = ledger.usd("actuals", start=start, end=end, accounts=[A.REVENUE, A.COGS])
    t = class_totals(usd, [*by, "month"], sums=(A.REVENUE, A.COGS), counts=())
    gp = F.col("revenue_usd") - F.col("cogs_usd")
    return t.select(
        *by,
        "month",
        "revenue_usd",
        "cogs_usd",
        gp.alias("gross_profit_usd"),
        pct_or_zero(gp, F.col("revenue_usd")).alias("gross_margin_pct"),
    )


def average_gross_margin(ledger: Ledger, start, end) -> DataFrame:
    """Plain mean of the monthly margins: every month weighs the same whatever its revenue."""
    return gross_margin_trend(ledger, start, end).agg(F.avg("gross_margin_pct").alias("avg_margin_pct"))


def opex_breakdown(ledger: Ledger, month, by: Sequence[str] = (), more: Sequence[Column] = ()) -> DataFrame:
    """One month's operating expenses per category, ranked largest first (ties by category).

    ``more`` are further aggregates over each category's lines.
    """
    m = to_month(month)
    usd = ledger.usd("actuals", month=m, accounts=[A.OPEX])
    g = (
        usd.withColumn("category", A.opex_category("account_category"))
        .groupBy(*by, "category")
        .agg(money_sum(EXACT_USD).alias("amount_usd"), *more)
    )
    if by:
        return g
    g = g.withColumn("month", F.lit(m))
    return positions(g, [F.col("amount_usd").desc(), F.col("category").asc()])


def opex_share(ledger: Ledger, month) -> DataFrame:
    """The breakdown with the month total and each category's share (null share for a zero total).

    The total adds the exact decimals, so categories that cancel out give a true zero.
    """
    b = opex_breakdown(ledger, month, more=[F.sum(EXACT_USD).alias("exact_usd")])
    t = share_of_total(b, "exact_usd", (), "total_opex_usd").drop("exact_usd")
    t = t.withColumn("total_opex_usd", F.coalesce(F.col("total_opex_usd").cast("double"), F.lit(0.0)))
    return t.withColumn("share_pct", pct_or_null(F.col("amount_usd"), F.col("total_opex_usd")))


def opex_trend(ledger: Ledger, start=None, end=None, by: Sequence[str] = ()) -> DataFrame:
    """Total operating expenses per month with at least one opex row."""
    usd = ledger.usd("actuals", start=start, end=end, accounts=[A.OPEX])
    return usd.groupBy(*by, "month").agg(money_sum(EXACT_USD).alias("opex_usd"))


def opex_trend_by_category(ledger: Ledger, start=None, end=None) -> DataFrame:
    """Operating expenses per month and category (every ``Opex:`` removed from the account)."""
    usd = ledger.usd("actuals", start=start, end=end, accounts=[A.OPEX])
    return (
        usd.withColumn("category", A.opex_category("account_category"))
        .groupBy("month", "category")
        .agg(money_sum(EXACT_USD).alias("amount_usd"))
    )


def _ebitda_columns(t: DataFrame, keys) -> DataFrame:
    return t.select(
        *keys,
        F.col("revenue_usd").alias("revenue"),
        F.col("cogs_usd").alias("cogs"),
        F.col("opex_usd").alias("opex"),
        (F.col("revenue_usd") - F.col("cogs_usd") - F.col("opex_usd")).alias("ebitda"),
    )


def ebitda(ledger: Ledger, month, by: Sequence[str] = ()) -> DataFrame:
    """Revenue - COGS - opex for one month, no add-backs.

    Consolidated, it is exactly one row (zeros for a month without rows).  Per entity, one row per
    entity with any clean actuals row that month.
    """
    m = to_month(month)
    if by:
        usd = ledger.usd("actuals", month=m)
        t = class_totals(usd, list(by), counts=())
        return _ebitda_columns(t, by)
    usd = ledger.usd("actuals", month=m, accounts=[A.REVENUE, A.COGS, A.OPEX])
    t = class_totals(usd, [], counts=())
    return _ebitda_columns(t, []).withColumn("month", F.lit(m))


def ebitda_trend(ledger: Ledger, start=None, end=None) -> DataFrame:
    """EBITDA for every month holding any clean actuals row, whatever its account."""
    usd = ledger.usd("actuals", start=start, end=end)
    t = class_totals(usd, ["month"], counts=())
    return _ebitda_columns(t, ["month"]).select("revenue", "cogs", "opex", "ebitda", "month")


def ebitda_margin(ledger: Ledger, month) -> DataFrame:
    """One month's EBITDA with its margin on revenue, null unless revenue is positive."""
    e = ebitda(ledger, month)
    return e.withColumn("ebitda_margin_pct", pct_if_positive(F.col("ebitda"), F.col("revenue")))


def revenue_share_by_entity(ledger: Ledger, month) -> DataFrame:
    """Each entity's share of the month's consolidated revenue.

    The total is a scalar subquery over the same rows (an exact sum), not a window that would pull
    every entity into one task.
    """
    m = to_month(month)
    usd = ledger.usd("actuals", month=m, accounts=[A.REVENUE])
    per_entity = usd.groupBy("entity").agg(money_sum(EXACT_USD).alias("revenue_usd"))
    total = usd.agg(money_sum(EXACT_USD).alias("t")).scalar()
    with_total = per_entity.withColumn("_total", total)
    return with_total.select(
        "entity", "revenue_usd", pct_or_null(F.col("revenue_usd"), F.col("_total")).alias("share_pct")
    )


def unmapped_accounts(ledger: Ledger) -> DataFrame:
    """Accounts in no class (null is one group), with row counts, USD sums and the months seen."""
    usd = ledger.usd("actuals")
    other = usd.where(A.account_class("account_category") == F.lit(A.OTHER))
    return other.groupBy("account_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        money_sum(EXACT_USD).alias("amount_usd"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def latest_month(ledger: Ledger) -> DataFrame:
    """One row: the newest clean actuals month (null without actuals)."""
    return ledger.clean("actuals").agg(F.max("month").alias("month"))


def available_months(ledger: Ledger) -> DataFrame:
    """The distinct actuals months, numbered 1, 2, ... in calendar order."""
    months = ledger.clean("actuals").select("month").distinct()
    return positions(months, [F.col("month").asc()])


def revenue_forecast(ledger: Ledger, horizon: int = 3) -> DataFrame:
    """Straight-line revenue forecast for the ``horizon`` months after the latest actuals month.

    ``revenue_usd = a + b*t`` is fitted by least squares over all monthly revenue rows, ``t`` being
    months since the earliest of them.  Actuals are read once and reduced to one row per month, which
    gives the first revenue month, the newest month and the sums of the fit.
    """
    monthly = class_totals(ledger.usd("actuals"), ["month"], sums=(A.REVENUE,), counts=(A.REVENUE,))
    revenue_month = F.when(F.col("revenue_rows") > 0, F.col("month"))
    first = F.min(revenue_month).over(Window.partitionBy())
    series = monthly.select("month", first.alias("t0"), revenue_month.alias("_m"), F.col("revenue_usd").alias("_y"))
    s = series.select(
        "month",
        "t0",
        F.months_between("_m", "t0").cast("double").alias("t"),
        F.when(F.col("_m").isNotNull(), F.col("_y")).alias("y"),
    ).agg(
        F.max("month").alias("latest"),
        F.min("t0").alias("t0"),
        F.count("t").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    n = F.col("n").cast("double")
    slope = (n * F.col("sty") - F.col("st") * F.col("sy")) / (n * F.col("stt") - F.col("st") * F.col("st"))
    fit = s.where(F.col("n") >= 2).select(
        "latest",
        "t0",
        slope.alias("b"),
        ((F.col("sy") - slope * F.col("st")) / n).alias("a"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"),
    )
    month = F.add_months("latest", F.col("k"))
    return fit.select(
        month.alias("month"),
        (F.col("a") + F.col("b") * F.months_between(month, F.col("t0")).cast("double")).alias("forecast_usd"),
    )


def revenue_forecast_by_entity(ledger: Ledger, horizon: int = 3, by: Sequence[str] = ("entity",)) -> DataFrame:
    """The straight-line forecast fitted per group on its own monthly revenue.

    ``t`` counts months from the group's first revenue month; the forecast months are the
    ``horizon`` months after the newest actuals month of the whole ledger.  A group with fewer than
    two months of revenue has no rows.  The fit needs five sums per group, so the monthly series is
    reduced once by group and never gathered.
    """
    trend = revenue_trend(ledger, by=by)
    latest = latest_month(ledger).scalar()
    series = trend.withColumn("_t0", F.min("month").over(Window.partitionBy(*by)))
    t = F.months_between(F.col("month"), F.col("_t0")).cast("double")
    s = series.select(*by, "_t0", t.alias("t"), F.col("revenue_usd").alias("y")).groupBy(*by).agg(
        F.min("_t0").alias("t0"),
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    n = F.col("n").cast("double")
    slope = (n * F.col("sty") - F.col("st") * F.col("sy")) / (n * F.col("stt") - F.col("st") * F.col("st"))
    fit = s.where(F.col("n") >= 2).select(
        *by,
        "t0",
        slope.alias("b"),
        ((F.col("sy") - slope * F.col("st")) / n).alias("a"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"),
    )
    month = F.add_months(latest, F.col("k"))
    return fit.select(
        *by,
        month.alias("month"),
        (F.col("a") + F.col("b") * F.months_between(month, F.col("t0")).cast("double")).alias("forecast_usd"),
    )


def formatted_budget_report(ledger: Ledger, start, end) -> DataFrame:
    """Revenue against budget with display labels: 'June 2025', '$1.0M', '+4.9%'."""
    rvb = revenue_vs_budget(ledger, start, end)
    return rvb.select(
        "month",
        month_label("month", "long").alias("month_label"),
        "actual_usd",
        "budget_usd",
        "variance_pct",
        dollars_millions("actual_usd").alias("actual_text"),
        dollars_millions("budget_usd").alias("budget_text"),
        signed_percent("variance_pct").alias("variance_text"),
    )


def opex_vs_budget_by_category(ledger: Ledger, start, end) -> DataFrame:
    """Operating expenses against budget per month and category (categories as in the breakdown).

    Both sides are stacked and reduced by one aggregation; a (month, category) with an opex row on
    either side appears, the missing side as 0.  variance_pct is 0 when the budget is 0.
    """
    cols = ["month", "category", EXACT_USD]

    def side(name: str, flag: bool) -> DataFrame:
        usd = ledger.usd(name, start=start, end=end, accounts=[A.OPEX])
        return usd.withColumn("category", A.opex_category("account_category")).select(
            *cols, F.lit(flag).alias("_actual")
        )

    both = side("actuals", True).unionByName(side("budget", False))
    is_actual = F.col("_actual")
    g = both.groupBy("month", "category").agg(
        money_sum(EXACT_USD, is_actual).alias("actual_usd"),
        money_sum(EXACT_USD, ~is_actual).alias("budget_usd"),
    )
    variance = F.col("actual_usd") - F.col("budget_usd")
    return g.select(
        "month",
        "category",
        "actual_usd",
        "budget_usd",
        variance.alias("variance_usd"),
        pct_or_zero(variance, F.col("budget_usd")).alias("variance_pct"),
    )


def revenue_vs_budget_ytd(ledger: Ledger, month, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Year-to-date revenue against budget as of ``month``: January of its year through the month.

    One row per group with a revenue row on either side in that window; the missing side is 0 and
    variance_pct is 0 when the budget is 0.
    """
    m = to_month(month)
    start = m.replace(month=1)
    a = ledger.usd("actuals", start=start, end=m, accounts=[A.REVENUE])
    b = ledger.usd("budget", start=start, end=m, accounts=[A.REVENUE])
    cols = [*by, EXACT_USD]
    both = a.select(*cols, F.lit(True).alias("_actual")).unionByName(b.select(*cols, F.lit(False).alias("_actual")))
    is_actual = F.col("_actual")
    agg = [
        money_sum(EXACT_USD, is_actual).alias("actual_usd"),
        money_sum(EXACT_USD, ~is_actual).alias("budget_usd"),
    ]
    g = both.groupBy(*by).agg(*agg) if by else both.agg(*agg)
    variance = F.col("actual_usd") - F.col("budget_usd")
    return g.select(
        *by,
        F.lit(start).alias("start_month"),
        F.lit(m).alias("end_month"),
        "actual_usd",
        "budget_usd",
        variance.alias("variance_usd"),
        pct_or_zero(variance, F.col("budget_usd")).alias("variance_pct"),
    )


def revenue_constant_currency(ledger: Ledger, start, end, rate_month, by: Sequence[str] = ("entity",)) -> DataFrame:
    """Revenue at actual month rates and at the rates of one fixed month, per group and month.

    ``fx_effect_usd`` (actual minus constant) is the part of the revenue change that exchange
    rates explain.  It cannot be told, and ``fixed_rate_missing`` is true, if a currency of the group
    has a rate in its own month but none, or a null one, in ``rate_month``: the constant revenue and
    the effect are null then.  A currency without a rate in either month counts at 1 in both.  The
    fixed-month lookup is one row per currency and is broadcast after a size check.
    """
    rm = to_month(rate_month)
    usd = ledger.usd("actuals", start=start, end=end, accounts=[A.REVENUE])
    fixed = ledger.fx_lookup().where(F.col("month") == F.lit(rm)).select(
        F.col("currency").alias("_c_currency"), F.col("rate_to_usd").alias("_c_rate"), F.lit(True).alias("_c_hit")
    )
    fixed = checked_broadcast(fixed, bound=ledger.table("fx"))
    j = usd.join(fixed, usd["currency"] == fixed["_c_currency"], "left")
    constant_rate = F.when(F.col("_c_hit").isNull() & F.col("fx_missing"), F.lit(1)).otherwise(F.col("_c_rate")).cast(RATE)
    g = j.withColumn("_constant", F.col("amount") * constant_rate).groupBy(*by, "month").agg(
        money_sum(EXACT_USD).alias("revenue_usd"),
        money_sum("_constant").alias("_constant_usd"),
        F.bool_or(F.col("amount").isNotNull() & F.col("_constant").isNull()).alias("fixed_rate_missing"),
    )
    constant = F.when(~F.col("fixed_rate_missing"), F.col("_constant_usd"))
    return g.select(
        *by,
        "month",
        "revenue_usd",
        constant.alias("revenue_usd_constant"),
        (F.col("revenue_usd") - constant).alias("fx_effect_usd"),
        "fixed_rate_missing",
    )


def budget_accuracy(ledger: Ledger, start, end, by: Sequence[str] = ("entity",)) -> DataFrame:
    """How well each group's revenue budget matched actuals over a range.

    Over the group's months with a positive revenue budget (a month without actual revenue counts
    as 0 actual): ``mape_pct`` is the mean absolute percentage error, ``bias_pct`` the mean signed
    error (positive: actuals above budget), ``months_compared`` the number of months.
    """
    rvb = revenue_vs_budget(ledger, start, end, by).where(F.col("budget_usd") > 0)
    err = (F.col("actual_usd") - F.col("budget_usd")) / F.col("budget_usd") * 100
    return rvb.groupBy(*by).agg(
        F.avg(F.abs(err)).alias("mape_pct"),
        F.avg(err).alias("bias_pct"),
        F.count(F.lit(1)).cast("bigint").alias("months_compared"),
    )


def full_year_outlook(ledger: Ledger, closed, by: Sequence[str] = ("entity",)) -> DataFrame:
    """The year of the last ``closed`` month: actuals up to it and budget after it, against the budget.

    ``open_months_budgeted`` counts the months after the closed one that have a budget row; fewer than
    the year has left means that the outlook is incomplete.
    """
    m = to_month(closed)
    start, end = m.replace(month=1), m.replace(month=12)
    cols = [*by, "month", "account_category", EXACT_USD]
    actuals = ledger.usd("actuals", start=start, end=m).select(*cols, F.lit(True).alias("_actual"))
    both = actuals.unionByName(ledger.usd("budget", start=start, end=end).select(*cols, F.lit(False).alias("_actual")))
    planned = ~F.col("_actual")
    ahead = planned & (F.col("month") > F.lit(m))

    def total(cls: str, where: Column) -> Column:
        value = F.sum(F.when(where & A.class_predicate(cls), F.col(EXACT_USD)))
        return F.coalesce(value, F.lit(0)).cast("decimal(34,10)")

    sums = [total(c, w).alias(f"{c}_{n}") for c in (A.REVENUE, A.COGS, A.OPEX) for n, w in (("outlook", ~planned | ahead), ("budget", planned))]
    months_ahead = F.bit_or(F.when(ahead, F.pow(F.lit(2), F.month("month")).cast("int")))  # one bit a month
    g = both.groupBy(*by).agg(*sums, F.coalesce(F.bit_count(months_ahead), F.lit(0)).cast("int").alias("open_months_budgeted"))
    outlook, budget = (F.col(f"revenue_{n}") - F.col(f"cogs_{n}") - F.col(f"opex_{n}") for n in ("outlook", "budget"))
    return g.select(
        *by,
        F.col("revenue_outlook").cast("double").alias("revenue_outlook_usd"),
        F.col("revenue_budget").cast("double").alias("revenue_budget_usd"),
        outlook.cast("double").alias("ebitda_outlook_usd"),
        budget.cast("double").alias("ebitda_budget_usd"),
        (outlook - budget).cast("double").alias("ebitda_gap_usd"),
        "open_months_budgeted",
    )


def opex_anomalies(ledger: Ledger, limit: float = 3.5) -> DataFrame:
    """Monthly expense lines far from the usual level of their entity and category.

    The usual level is the median over the months with a line, the yardstick the median absolute
    deviation (MAD); a robust z-score beyond ``limit`` stands out.  If most months are equal the MAD is
    0 and every other month stands out.  Lines are summed first, so the array of a group holds one
    entry a month.  Medians are kept as sums of the two middle values, which stay exact.
    """
    usd = ledger.usd("actuals", accounts=[A.OPEX]).withColumn("category", A.opex_category("account_category"))
    lines = usd.groupBy("entity", "category", "month").agg(
        F.coalesce(F.sum(EXACT_USD), F.lit(0)).cast("decimal(34,10)").alias("amount"), F.count("*").alias("row_count")
    )
    history = lines.groupBy("entity", "category").agg(F.collect_list(F.struct("month", "amount", "row_count")).alias("lines"))

    def middle_two(values: Column) -> Column:
        ordered, n = F.array_sort(values), F.size(values)
        return F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))

    off = F.col("amount") + F.col("amount") - F.col("median2")  # twice the distance from the median
    z = F.when(F.col("mad4") != 0, 0.6745 * 2 * off.cast("double") / F.col("mad4").cast("double"))
    return (
        history.withColumn("median2", middle_two(F.col("lines")["amount"]))
        .withColumn("mad4", middle_two(F.transform("lines", lambda x: F.abs(x["amount"] + x["amount"] - F.col("median2")))))
        .select("entity", "category", "median2", "mad4", F.inline("lines"))
        .withColumn("robust_z", z)
        .where((F.abs("robust_z") > limit) | ((F.col("mad4") == 0) & (off != 0)))
        .select(
            "entity",
            "category",
            "month",
            F.col("amount").cast("double").alias("amount_usd"),
            "row_count",
            (F.col("median2").cast("double") / 2).alias("median_usd"),
            (F.col("mad4").cast("double") / 4).alias("mad_usd"),
            "robust_z",
        )
    )
