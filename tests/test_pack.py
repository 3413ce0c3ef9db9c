"""The month-end pack: files in reading order, and the same figures as a table."""

import csv
import datetime as dt

import pytest

from finledger import jobs
from finledger.__main__ import main

APRIL, MAY = dt.date(2025, 4, 1), dt.date(2025, 5, 1)


def test_pack_agrees_with_the_single_reports(spark, sf001):
    figures = jobs.month_end_pack(spark, sf001, month="2025-06", start="2025-01", end="2025-06").collect()
    trend = jobs.gross_margin_trend(spark, sf001, start="2025-01", end="2025-06").collect()
    assert [r.value for r in figures if r.report == "gross_margin_trend" and r.metric == "gross_margin_pct"] == [r.gross_margin_pct for r in trend]
    margin = jobs.ebitda_margin(spark, sf001, month="2025-06").first()
    assert {r.metric: r.value for r in figures if r.report == "ebitda_margin"} == {k: v for k, v in margin.asDict().items() if k != "month"}


def test_command_line(spark, sf001, tmp_path):
    out = tmp_path / "june"
    assert main(["month_end_pack", sf001, "--month", "2025-06", "--start", "2025-05", "--end", "2025-06", "--out", str(out)]) == 0
    assert len((out / "cash_trend.csv").read_text().splitlines()) == 3
