"""The ledger with its repeats, revisions, misspellings and missing rates put right, and what that changes.

Reports read the ledger as delivered.  Here every journal line counts once, in its latest version;
accounts match whatever their case and padding; and a month without a rate takes the currency's last
earlier one.  The bridge shows the effect of each correction, the vintages how each month's figures
stood at every later month-end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finledger.functions import accounts as A
from finledger.functions import months as M
from finledger.ledger import Ledger
from finledger.operators import cleaning
from finledger.operators.fx import EXACT_USD, checked_broadcast, convert_to_usd
from finledger.schema import RATE

SPACE_AT_ENDS = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
CLASSES = (A.REVENUE, A.COGS, A.OPEX)
BRIDGE_STEPS = ("reported", "repeats removed", "latest versions", "accounts mapped", "rates filled")
CORRECTED_COLUMNS = [
    "entry_id", "month", "entity", "account_class", "category", "amount", "currency", "rate_to_usd", "rate_month", "amount_usd",
]


def versions(actuals: DataFrame) -> DataFrame:
    """Every version of every journal line once, with ``superseded_at``: when the next one was posted."""
    by_posting = Window.partitionBy("entry_id").orderBy("posted_at")
    return actuals.dropDuplicates(["entry_id", "posted_at"]).withColumn("superseded_at", F.lead("posted_at").over(by_posting))


def months_between(start: Column | str, end: Column | str) -> Column:
    """The months from ``start`` to ``end``, both included; none if the end is earlier."""
    first, last = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return F.when(first <= last, F.sequence(first, last, F.make_ym_interval(F.lit(0), F.lit(1))))


def with_nearest_rate(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """``facts`` with the rate of their month or the nearest earlier one, and the month it comes from.

    The lookup's gaps are filled up to each currency's last rate, and later facts look there, so both
    joins are equi-joins with a side of months times currencies.
    """
    in_order = Window.partitionBy("currency").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    filled = (
        lookup.where(F.col("rate_to_usd").isNotNull())
        .withColumn("until", until)
        .select(
            F.col("currency").alias("_currency"),
            F.col("month").alias("_rate_month"),
            F.col("rate_to_usd").alias("_rate"),
            F.explode(months_between("month", "until")).alias("_month"),
        )
    )
    last = filled.groupBy(F.col("_currency").alias("_known")).agg(F.max("_month").alias("_last"))
    in_dollars = F.col("currency") == "USD"
    return (
        facts.join(checked_broadcast(last), F.col("currency") == F.col("_known"), "left")
        .join(
            checked_broadcast(filled),
            (F.col("currency") == F.col("_currency")) & (F.least("month", "_last") == F.col("_month")),
            "left",
        )
        .withColumn("rate_to_usd", F.when(in_dollars, F.lit(1).cast(RATE)).otherwise(F.col("_rate")))
        .withColumn("rate_month", F.when(in_dollars, F.col("month")).otherwise(F.col("_rate_month")))
        .drop("_known", "_last", "_currency", "_month", "_rate", "_rate_month")
    )


def spelt_alike(lines: DataFrame) -> DataFrame:
    """``lines`` with tidy entity and currency, and the account class and category whatever its spelling."""
    account = F.lower(F.regexp_replace("account_category", SPACE_AT_ENDS, ""))
    prefix = A.OPEX_PREFIX.lower()
    account_class = (
        F.when(account == A.REVENUE_ACCOUNT.lower(), A.REVENUE)
        .when(account == A.COGS_ACCOUNT.lower(), A.COGS)
        .when(account.startswith(prefix), A.OPEX)
        .otherwise(A.OTHER)
    )
    return lines.withColumns(
        {
            "entity": F.upper(F.regexp_replace("entity", SPACE_AT_ENDS, "")),
            "currency": F.upper(F.regexp_replace("currency", SPACE_AT_ENDS, "")),
            "account_class": account_class,
            "category": F.when(account.startswith(prefix), F.replace(account, F.lit(prefix), F.lit(""))),
        }
    )


def correct_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """``spelt_alike`` lines of usable months with the nearest rate and the exact US-dollar amount at it."""
    return with_nearest_rate(spelt_alike(lines), lookup).withColumn(EXACT_USD, F.col("amount") * F.col("rate_to_usd"))


def corrected_actuals(latest: DataFrame, lookup: DataFrame) -> DataFrame:
    """The corrected ledger from the latest version of every journal line."""
    lines = correct_lines(cleaning.clean(latest), lookup)
    return lines.withColumn("amount_usd", F.col(EXACT_USD).cast("double")).select(CORRECTED_COLUMNS)


def exact_sum(amount: Column | str, where: Column) -> Column:
    """Sum as a decimal that leaves room for exact differences of a few such sums."""
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("decimal(34,10)")


def pnl_correction_bridge(ledger: Ledger) -> DataFrame:
    """Each month's profit and loss as reported and after each further correction.

    The reported figures come from one scan with partial sums; the four corrected steps share one
    pass over the line versions.
    """
    reported = ledger.usd("actuals").groupBy("month").agg(
        *[exact_sum(EXACT_USD, A.class_predicate(c)).alias(f"{c}_1") for c in CLASSES]
    )
    as_delivered = convert_to_usd(cleaning.clean(versions(ledger.table("actuals"))), ledger.fx_side())
    lines = correct_lines(as_delivered.withColumnRenamed(EXACT_USD, "delivered_usd"), ledger.fx_lookup())
    latest = F.col("superseded_at").isNull()
    sums = []
    for c in CLASSES:
        mapped = latest & (F.col("account_class") == c)
        sums += [
            exact_sum("delivered_usd", A.class_predicate(c)).alias(f"{c}_2"),
            exact_sum("delivered_usd", latest & A.class_predicate(c)).alias(f"{c}_3"),
            exact_sum("delivered_usd", mapped).alias(f"{c}_4"),
            exact_sum(EXACT_USD, mapped).alias(f"{c}_5"),
        ]
    months = reported.join(lines.groupBy("month").agg(*sums), "month")

    def ebitda(step: int) -> Column:
        return F.col(f"revenue_{step}") - F.col(f"cogs_{step}") - F.col(f"opex_{step}")

    steps = [
        F.struct(
            F.lit(k).alias("step"),
            F.lit(name).alias("step_name"),
            *[F.col(f"{c}_{k}").cast("double").alias(f"{c}_usd") for c in CLASSES],
            ebitda(k).cast("double").alias("ebitda_usd"),
            (ebitda(k) - ebitda(k - 1) if k > 1 else F.lit(None)).cast("double").alias("change_ebitda_usd"),
        )
        for k, name in enumerate(BRIDGE_STEPS, 1)
    ]
    return months.select("month", F.inline(F.array(*steps)))


def rates_as_known(fx_clean: DataFrame) -> DataFrame:
    """The rate known for each currency and month over time: currency, month, known_from, known_until, known_rate.

    At any moment it is the newest month's rate, up to the month asked for, of those loaded by then; a
    month's last load counts.  ``known_until`` is null for what is known now.  Months run to the newest
    one with a rate, whose row also serves later months.
    """
    rates = fx_clean.where(F.col("rate_to_usd").isNotNull())
    newest = rates.agg(F.max("month").alias("newest")).scalar()
    served = rates.withColumn("for_month", F.explode(months_between(F.col("month"), newest)))
    in_order = Window.partitionBy("currency", "for_month").orderBy("loaded_at")
    loaded_by_then = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.struct("month", "loaded_at", "rate_id", "rate_to_usd")).over(loaded_by_then)
    steps = served.select("currency", F.col("for_month").alias("month"), F.col("loaded_at").alias("known_from"), best["rate_to_usd"].alias("known_rate")).distinct()
    return steps.withColumn("known_until", F.lead("known_from").over(Window.partitionBy("currency", "month").orderBy("known_from")))


def with_posting_rate(lines: DataFrame, fx_clean: DataFrame) -> DataFrame:
    """``lines`` with ``posting_rate``: the rate known for their month when they were posted (null: none).

    Currency and month match exactly and the moment lies in one interval, so each line meets one row.
    The intervals are broadcast if few enough: a common currency's lines then stay where they are.
    """
    known = rates_as_known(fx_clean).select(*[F.col(c).alias(f"_{c}") for c in ("currency", "month", "known_from", "known_until", "known_rate")])
    newest = fx_clean.where(F.col("rate_to_usd").isNotNull()).agg(F.max("month").alias("newest")).scalar()
    then = (F.col("posted_at") >= F.col("_known_from")) & (F.col("_known_until").isNull() | (F.col("posted_at") < F.col("_known_until")))
    dated = lines.withColumn("_rate_month", F.least("month", newest))
    joined = dated.join(checked_broadcast(known), (F.col("currency") == F.col("_currency")) & (F.col("_rate_month") == F.col("_month")) & then, "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1).cast(RATE)).otherwise(F.col("_known_rate"))
    return joined.select(*lines.columns, rate.alias("posting_rate"))


def fx_posting_effect(latest: DataFrame, lookup: DataFrame, fx_clean: DataFrame) -> DataFrame:
    """What rates loaded or revised after posting changed, per month, currency and account class.

    ``latest`` holds the last version of every journal line.  Lines without a value in US dollars are
    left out; those posted before any rate was known are counted but in neither sum.
    """
    lines = correct_lines(cleaning.clean(latest), lookup).where(F.col(EXACT_USD).isNotNull())
    priced = F.col("posting_rate").isNotNull()
    sums = with_posting_rate(lines, fx_clean).groupBy("month", "currency", "account_class").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(~priced).alias("unpriced_lines"),
        exact_sum(F.col("amount") * F.col("posting_rate"), priced).alias("posted"),
        exact_sum(EXACT_USD, priced).alias("final"),
    )
    return sums.select(
        "month", "currency", "account_class", "line_count", "unpriced_lines",
        F.col("posted").cast("double").alias("posted_usd"),
        F.col("final").cast("double").alias("final_usd"),
        (F.col("final") - F.col("posted")).cast("double").alias("effect_usd"),
    )


def pnl_vintages(ledger: Ledger) -> DataFrame:
    """Each accounting month's profit and loss as known at its own and every later month-end.

    A version adds its amount at the month-end after its posting and takes it back at the one after
    the next version's.  These changes are summed by month and month-end; running totals over the
    small result give the figures.
    """
    actuals = ledger.table("actuals")
    newest = actuals.agg(F.max(M.utc_month("posted_at")).alias("newest")).scalar()
    lines = convert_to_usd(cleaning.clean(versions(actuals)), ledger.fx_side())
    replaced = F.when(F.col("superseded_at").isNotNull(), F.greatest("month", M.utc_month("superseded_at")))
    changes = F.array(
        F.struct(F.col("month").alias("as_of"), F.lit(0).alias("sign")),
        F.struct(F.greatest("month", M.utc_month("posted_at")).alias("as_of"), F.lit(1).alias("sign")),
        F.struct(replaced.alias("as_of"), F.lit(-1).alias("sign")),
    )
    signed = F.when(F.col("sign") > 0, F.col(EXACT_USD)).when(F.col("sign") < 0, -F.col(EXACT_USD))
    moves = (
        lines.select("month", "account_category", EXACT_USD, F.inline(changes))
        .where(F.col("as_of").isNotNull())
        .groupBy("month", "as_of")
        .agg(*[exact_sum(signed, A.class_predicate(c)).alias(c) for c in CLASSES], F.sum("sign").alias("lines"))
    )
    in_order = Window.partitionBy("month").orderBy("as_of")
    so_far = {c: F.sum(c).over(in_order).cast("decimal(34,10)") for c in CLASSES}
    known = moves.select(
        "month",
        "as_of",
        F.lead("as_of").over(in_order).alias("next"),
        F.sum("lines").over(in_order).alias("line_count"),
        *[total.alias(c) for c, total in so_far.items()],
    ).withColumn("until", F.coalesce(F.add_months("next", -1), newest))
    return known.select(
        "month",
        F.explode(months_between("as_of", "until")).alias("as_of_month"),
        *[F.col(c).cast("double").alias(f"{c}_usd") for c in CLASSES],
        (F.col("revenue") - F.col("cogs") - F.col("opex")).cast("double").alias("ebitda_usd"),
        "line_count",
    )
