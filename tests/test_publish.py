"""Publishing jobs write to the folder they are given and never replace an existing one."""

import tempfile

import pytest

from finledger import jobs
from finledger.__main__ import main


def test_publish_to_given_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="published-") + "/monthly_pnl"
    df = jobs.monthly_pnl(spark, sf001, out_dir=out)
    assert spark.read.parquet(out).count() == df.count() > 0
    with pytest.raises(Exception):
        jobs.monthly_pnl(spark, sf001, out_dir=out)


def test_clean_job_writes_clean_and_quarantine(spark, odd):
    out = tempfile.mkdtemp(prefix="published-") + "/actuals"
    clean = jobs.clean_actuals(spark, odd, out_dir=out)
    assert spark.read.parquet(f"{out}/clean").count() == clean.count()
    assert spark.read.parquet(f"{out}/quarantine").count() > 0


def test_command_line_lists_jobs(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "revenue_vs_budget" in listed and "stream_monthly_pnl" in listed
