"""Structured Streaming versions of the ledger jobs.

Each job reads a table as an unbounded stream of files (``source``: a folder or a file glob) and
keeps its result current.  Progress lives in a checkpoint under ``out_dir``: calling the same job
again with the same ``out_dir`` resumes from it, so no file is processed twice or skipped.  The jobs
run with ``trigger(availableNow=True)``: everything that has arrived is processed, then the call
returns; a scheduler calls them again as files arrive (or use ``processingTime`` triggers).
``max_files`` bounds the files of one micro-batch, so a large backlog is worked off in steps, each of
which is kept if the job stops.

* Appending jobs (converted postings, labelled and answered questions) are stream-static joins
  written by the file sink, which commits each micro-batch exactly once.
* Keyed jobs (monthly P&L, FX lookup, cash runway) are streaming aggregations in update mode.
  Their state keeps one row per key (month, or month and currency) with no watermark, so postings
  that arrive months late still update their month; each micro-batch's changed keys are upserted
  into a ``SnapshotTable``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finledger.functions import months as M
from finledger.functions.measures import money_sum
from finledger.ledger import Ledger
from finledger.operators import cleaning
from finledger.operators import fx as fxops
from finledger.operators import questions as Q
from finledger.operators.rollups import class_totals
from finledger.plans import answers
from finledger.plans.cash import runway_from_balances
from finledger.schema import RAW
from finledger.sources.tables import stream_path
from finledger.streaming.closes import ALERTS, missed_closes
from finledger.streaming.snapshots import SnapshotTable
from finledger.workspace import materialize, new_run_dir

USD_ACTUALS_COLUMNS = [*RAW["actuals"].fieldNames(), "rate_to_usd", "amount_usd", "fx_missing"]
CLOSE_START, CLOSE_END = "2024-07", "2025-12"
LABEL_COLUMNS = ["question_id", "asked_at", "intent", "period", "specific_month"]


def read_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """The raw ``table`` as a file stream with its declared schema, at most ``max_files`` in a batch."""
    reader = spark.readStream.schema(RAW[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _append(df: DataFrame, out_dir: str, name: str, partition_by: Sequence[str] = ()):
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*partition_by)
        .option("path", f"{out_dir}/{name}")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
    )


def _upserting(df: DataFrame, out_dir: str, name: str, table: SnapshotTable, keys, after=None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, keys, batch_id)
        if after is not None:
            after(batch.sparkSession, batch_id)

    return (
        df.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
    )


def _fx_side(spark: SparkSession, fx_path: str) -> DataFrame:
    fx = spark.read.schema(RAW["fx"]).parquet(fx_path)
    return fxops.checked_broadcast(fxops.fx_rate_lookup(cleaning.clean(fx)), bound=fx)


# ---- converted postings -----------------------------------------------------------------------


def usd_actuals_stream(spark: SparkSession, source: str, fx_path: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Append arriving postings, converted at their month's rate, to ``out_dir/usd_actuals``.

    Rows with an invalid month are set aside in the partition ``usable=false`` of the same table, with
    the month as it came in ``month_text``, so the source is read once.  Returns the usable rows.
    """
    raw = read_stream(spark, source, "actuals", max_files).where(~M.is_blank("month"))
    parsed = raw.withColumns({"month_text": F.col("month"), "month": M.month_start("month")})
    converted = fxops.convert_to_usd(parsed, _fx_side(spark, fx_path)).select(
        *USD_ACTUALS_COLUMNS, "month_text", F.col("month").isNotNull().alias("usable")
    )
    _run(_append(converted, out_dir, "usd_actuals", partition_by=["usable"]))
    return spark.read.schema(converted.schema).parquet(f"{out_dir}/usd_actuals").where("usable").select(*USD_ACTUALS_COLUMNS)


# ---- monthly P&L ------------------------------------------------------------------------------


def monthly_pnl_stream(spark: SparkSession, source: str, fx_path: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep ``out_dir/monthly_pnl`` current: each arriving posting updates its month's totals."""
    raw = read_stream(spark, source, "actuals", max_files)
    usd = fxops.convert_to_usd(cleaning.clean(raw), _fx_side(spark, fx_path))
    t = class_totals(usd, ["month"])
    pnl = t.select(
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
    table = SnapshotTable(f"{out_dir}/monthly_pnl", pnl.schema)
    _run(_upserting(pnl, out_dir, "monthly_pnl", table, ["month"]))
    return table.read(spark)


# ---- exchange rates ---------------------------------------------------------------------------


def fx_latest_rates_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep ``out_dir/fx_lookup`` current: a later ``loaded_at`` replaces a key's rate, an earlier
    one arriving later does not."""
    fx = cleaning.clean(read_stream(spark, source, "fx", max_files))
    lookup = fxops.fx_rate_lookup(fx)
    table = SnapshotTable(f"{out_dir}/fx_lookup", lookup.schema)
    _run(_upserting(lookup, out_dir, "fx_lookup", table, ["month", "currency"]))
    return table.read(spark)


# ---- cash runway ------------------------------------------------------------------------------


def cash_runway_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep monthly balances current and replace the one-row runway status after every batch."""
    cash = cleaning.clean(read_stream(spark, source, "cash", max_files))
    balances = cash.groupBy("month").agg(money_sum("cash_usd").alias("balance"))
    balance_table = SnapshotTable(f"{out_dir}/cash_balances", balances.schema)
    status_schema = T.StructType(
        [
            T.StructField("cash_usd", T.DoubleType()),
            T.StructField("avg_burn_usd", T.DoubleType()),
            T.StructField("runway_months", T.DoubleType()),
            T.StructField("status", T.StringType()),
        ]
    )
    status_table = SnapshotTable(f"{out_dir}/runway_status", status_schema)

    def refresh_status(s: SparkSession, batch_id: int) -> None:
        status_table.commit(runway_from_balances(balance_table.read(s)), batch_id)

    _run(_upserting(balances, out_dir, "cash_balances", balance_table, ["month"], after=refresh_status))
    return status_table.read(spark)


# ---- questions --------------------------------------------------------------------------------


def label_intents_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Append every arriving question with its intent, period and month."""
    labelled = Q.with_labels(read_stream(spark, source, "questions", max_files)).select(*LABEL_COLUMNS)
    _run(_append(labelled, out_dir, "labelled_questions"))
    schema = T.StructType(
        [
            T.StructField("question_id", T.LongType()),
            T.StructField("asked_at", T.TimestampType()),
            T.StructField("intent", T.StringType()),
            T.StructField("period", T.StringType()),
            T.StructField("specific_month", T.DateType()),
        ]
    )
    return spark.read.schema(schema).parquet(f"{out_dir}/labelled_questions").select(*LABEL_COLUMNS)


def answer_questions_stream(spark: SparkSession, source: str, data_dir: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Append answers for arriving questions; the ledger tables under ``data_dir`` are fixed inputs.

    The ledger is reduced once to its monthly tables and the figures of every possible report key
    are computed once and written; each arriving question is then a stream-static broadcast join.
    """
    ledger = Ledger.from_dir(spark, data_dir, names=("actuals", "budget", "fx", "cash"))
    tables = answers.MonthlyTables.build(ledger)
    latest = tables.latest.first()["month"]
    figures = materialize(answers.report_figures(answers.report_keys(spark, latest), tables, materialize_keys=False), "report_figures")
    latest_col = F.lit(latest).cast("date")
    resolved = answers.resolve_questions(read_stream(spark, source, "questions", max_files), latest_col)
    answered = answers.attach_figures(resolved, figures)
    _run(_append(answered, out_dir, "answers"))
    schema = T.StructType(
        [
            T.StructField("question_id", T.LongType()),
            T.StructField("intent", T.StringType()),
            T.StructField("month", T.DateType()),
            T.StructField("category", T.StringType()),
            T.StructField("metric", T.StringType()),
            T.StructField("value", T.DoubleType()),
        ]
    )
    return spark.read.schema(schema).parquet(f"{out_dir}/answers").select(*answers.ANSWER_COLUMNS)


# ---- missed closes ----------------------------------------------------------------------------


def late_close_alerts_stream(
    spark: SparkSession, source: str, out_dir: str, start=CLOSE_START, end=CLOSE_END, max_files: int | None = None
) -> DataFrame:
    """Append an alert to ``out_dir/late_closes`` for every close that an entity misses, once its deadline passes."""
    alerts = missed_closes(read_stream(spark, source, "actuals", max_files), start, end)
    _run(_append(alerts, out_dir, "late_closes"))
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/late_closes")


# ---- jobs over a table folder -----------------------------------------------------------------


def stream_usd_actuals(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Convert arriving actuals postings to US dollars and append them to a converted ledger."""
    out_dir = out_dir or new_run_dir(spark, "stream_usd_actuals")
    return usd_actuals_stream(spark, stream_path(data_dir, "actuals"), f"{data_dir}/fx.parquet", out_dir, max_files)


def stream_monthly_pnl(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the monthly P&L table current as postings arrive, late ones included."""
    out_dir = out_dir or new_run_dir(spark, "stream_monthly_pnl")
    return monthly_pnl_stream(spark, stream_path(data_dir, "actuals"), f"{data_dir}/fx.parquet", out_dir, max_files)


def stream_fx_latest_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Maintain the exchange-rate lookup as rate rows and revisions arrive."""
    out_dir = out_dir or new_run_dir(spark, "stream_fx_latest_rates")
    return fx_latest_rates_stream(spark, stream_path(data_dir, "fx"), out_dir, max_files)


def stream_cash_runway(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Recompute cash, burn, runway and rating as cash snapshots arrive."""
    out_dir = out_dir or new_run_dir(spark, "stream_cash_runway")
    return cash_runway_stream(spark, stream_path(data_dir, "cash"), out_dir, max_files)


def stream_label_intents(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Label questions with intent, period and month as they are asked."""
    out_dir = out_dir or new_run_dir(spark, "stream_label_intents")
    return label_intents_stream(spark, stream_path(data_dir, "questions"), out_dir, max_files)


def stream_answer_questions(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Answer finance questions as they are asked, attaching their report figures."""
    out_dir = out_dir or new_run_dir(spark, "stream_answer_questions")
    return answer_questions_stream(spark, stream_path(data_dir, "questions"), data_dir, out_dir, max_files)


def stream_late_close_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, start=CLOSE_START, end=CLOSE_END, max_files: int | None = None
) -> DataFrame:
    """Alert when an entity misses a monthly close with its revenue, cost or expense postings."""
    out_dir = out_dir or new_run_dir(spark, "stream_late_close_alerts")
    return late_close_alerts_stream(spark, stream_path(data_dir, "actuals"), out_dir, start, end, max_files)
