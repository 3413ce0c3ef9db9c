"""Declared schemas of the raw ledger tables and of the cleaned and converted tables.

Raw tables are read with these schemas rather than inferred ones, so a missing or mistyped column
fails at the scan instead of deep inside a report.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(12, 6)

RAW_ACTUALS = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("account_category", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
    ]
)

RAW_BUDGET = T.StructType(
    [
        T.StructField("budget_line_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("account_category", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
    ]
)

RAW_FX = T.StructType(
    [
        T.StructField("rate_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate_to_usd", RATE),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_CASH = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("cash_usd", MONEY),
    ]
)

RAW_QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
    ]
)

RAW_BALANCES = T.StructType(
    [
        T.StructField("balance_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
    ]
)

RAW = {
    "actuals": RAW_ACTUALS,
    "budget": RAW_BUDGET,
    "fx": RAW_FX,
    "cash": RAW_CASH,
    "questions": RAW_QUESTIONS,
    "balances": RAW_BALANCES,
}


def clean_schema(raw: T.StructType) -> T.StructType:
    """The schema of a cleaned table: the raw one with ``month`` as a first-of-month date."""
    return T.StructType(
        [
            T.StructField("month", T.DateType()) if f.name == "month" else f
            for f in raw.fields
        ]
    )
