"""Streaming jobs equal their batch reports, and a restart resumes without losing or repeating rows.

Arrival is simulated by writing a table's rows as two files, older postings first; the second run
uses the same output folder and must pick up only the new file.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from finledger import jobs
from finledger.ledger import Ledger
from finledger.plans import cash as cashp
from finledger.sources.tables import read_table
from finledger.streaming import jobs as S
from tests.compare import diff_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _split(spark, data_dir, table, when_col, cutoff):
    """The table as two arrival files: rows up to ``cutoff`` first, later rows second."""
    df = read_table(spark, data_dir, table)
    folder = tempfile.mkdtemp(prefix=f"arrivals-{table}-")
    early = df.where(F.col(when_col) <= F.lit(cutoff))
    late = df.where(~(F.col(when_col) <= F.lit(cutoff)))
    return folder, early, late


def test_stream_jobs_equal_batch_reports(spark, sf001):
    assert not diff_rows(_rows(S.stream_usd_actuals(spark, sf001)), _rows(jobs.usd_actuals(spark, sf001)))
    assert not diff_rows(_rows(S.stream_monthly_pnl(spark, sf001)), _rows(jobs.monthly_pnl(spark, sf001)))
    assert not diff_rows(_rows(S.stream_fx_latest_rates(spark, sf001)), _rows(jobs.fx_rate_lookup(spark, sf001)))
    assert not diff_rows(_rows(S.stream_cash_runway(spark, sf001)), _rows(jobs.runway_status(spark, sf001)))
    assert not diff_rows(
        _rows(S.stream_answer_questions(spark, sf001)), _rows(jobs.answer_questions(spark, sf001))
    )
    labelled = S.stream_label_intents(spark, sf001)
    assert labelled.count() == read_table(spark, sf001, "questions").count()


def test_keyed_streams_resume_after_stop(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-out-")
    folder, early, late = _split(spark, sf001, "fx", "loaded_at", "2024-01-01")
    early.write.parquet(os.path.join(folder, "part1"))
    S.fx_latest_rates_stream(spark, f"{folder}/*", out)
    late.write.parquet(os.path.join(folder, "part2"))
    resumed = S.fx_latest_rates_stream(spark, f"{folder}/*", out)
    assert not diff_rows(_rows(resumed), _rows(jobs.fx_rate_lookup(spark, sf001)))
    again = S.fx_latest_rates_stream(spark, f"{folder}/*", out)
    assert not diff_rows(_rows(again), _rows(resumed))


def test_cash_runway_stream_resumes_with_late_rows(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-out-")
    df = read_table(spark, sf001, "cash")
    folder = tempfile.mkdtemp(prefix="arrivals-cash-")
    # Late arrivals: the newest rows of every month come in a second file.
    df.where(F.col("snapshot_id") % 3 != 0).write.parquet(os.path.join(folder, "part1"))
    S.cash_runway_stream(spark, f"{folder}/*", out)
    df.where(F.col("snapshot_id") % 3 == 0).write.parquet(os.path.join(folder, "part2"))
    resumed = S.cash_runway_stream(spark, f"{folder}/*", out)
    expected = cashp.runway_status(Ledger(cash=df))
    assert not diff_rows(_rows(resumed), _rows(expected))


def test_append_stream_resumes_without_repeats(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-out-")
    folder, early, late = _split(spark, sf001, "actuals", "posted_at", "2024-01-01")
    early.write.parquet(os.path.join(folder, "part1"))
    fx_path = f"{sf001}/fx.parquet"
    first = S.usd_actuals_stream(spark, f"{folder}/*", fx_path, out).count()
    late.write.parquet(os.path.join(folder, "part2"))
    resumed = S.usd_actuals_stream(spark, f"{folder}/*", fx_path, out)
    assert first < resumed.count()
    assert not diff_rows(_rows(resumed), _rows(jobs.usd_actuals(spark, sf001)))


def test_monthly_pnl_stream_counts_late_postings(spark, sf001):
    out = tempfile.mkdtemp(prefix="stream-out-")
    folder, early, late = _split(spark, sf001, "actuals", "posted_at", "2024-06-01")
    # The second file carries late adjustments for months already reported.
    assert late.where(F.col("month") < F.lit("2024-05")).count() > 0
    early.write.parquet(os.path.join(folder, "part1"))
    fx_path = f"{sf001}/fx.parquet"
    S.monthly_pnl_stream(spark, f"{folder}/*", fx_path, out)
    late.write.parquet(os.path.join(folder, "part2"))
    resumed = S.monthly_pnl_stream(spark, f"{folder}/*", fx_path, out)
    assert not diff_rows(_rows(resumed), _rows(jobs.monthly_pnl(spark, sf001)))


def test_table_folder_receiving_part_files(spark, sf001):
    import shutil

    land = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    actuals = read_table(spark, sf001, "actuals")
    actuals.where(F.col("posted_at") < F.lit("2024-01-01")).write.mode("append").parquet(f"{land}/actuals.parquet")
    shutil.copy(f"{sf001}/fx.parquet", f"{land}/fx.parquet")
    first = S.stream_usd_actuals(spark, land, out_dir=out).count()
    actuals.where(F.col("posted_at") >= F.lit("2024-01-01")).write.mode("append").parquet(f"{land}/actuals.parquet")
    resumed = S.stream_usd_actuals(spark, land, out_dir=out)
    assert 0 < first < resumed.count()
    assert not diff_rows(_rows(resumed), _rows(jobs.usd_actuals(spark, sf001)))


def test_backlog_in_steps_resumes_where_it_stopped(spark, sf001):
    """With a limit of one file, the second of three files fails; the first batch stays and is not repeated."""
    folder, out = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="stream-out-")
    actuals = read_table(spark, sf001, "actuals")
    for k in range(3):
        actuals.where(F.col("entry_id") % 3 == k).coalesce(1).write.parquet(f"{folder}/{k}")
    (second,) = [f"{folder}/1/{f}" for f in os.listdir(f"{folder}/1") if f.endswith(".parquet")]
    for k in range(3):  # files are taken in the order of their age
        for f in os.listdir(f"{folder}/{k}"):
            os.utime(f"{folder}/{k}/{f}", (1_000_000 + k, 1_000_000 + k))
    with open(second, "rb") as f:
        whole = f.read()
    os.remove(second.replace("part-", ".part-") + ".crc")
    with open(second, "wb") as f:
        f.write(b"corrupted for the test")
    os.utime(second, (1_000_001, 1_000_001))
    fx_path = f"{sf001}/fx.parquet"
    with pytest.raises(Exception):
        S.usd_actuals_stream(spark, f"{folder}/*", fx_path, out, max_files=1)
    first = spark.read.parquet(f"{out}/usd_actuals")
    assert {r[0] for r in first.select(F.col("entry_id") % 3).distinct().collect()} == {0}
    with open(second, "wb") as f:
        f.write(whole)
    os.utime(second, (1_000_001, 1_000_001))
    resumed = S.usd_actuals_stream(spark, f"{folder}/*", fx_path, out, max_files=1)
    assert not diff_rows(_rows(resumed), _rows(jobs.usd_actuals(spark, sf001)))
    aside = spark.read.parquet(f"{out}/usd_actuals").where("not usable")
    invalid = Ledger(actuals=actuals).quarantine("actuals")
    assert sorted(aside.select("entry_id", "month_text").collect()) == sorted(invalid.select("entry_id", "month").collect())
