"""Counts of dirty and repeated rows on hand-worked rows (all made up)."""

from pyspark.sql import functions as F

from finledger.operators import quality
from tests.ledgers import make_ledger


def test_reasons(spark):
    lines = [
        ("2025-01", "Inn", "Revenue", 10, "USD"),
        ("2025-01", "Inn", "Revenue", None, "USD"),
        ("2025-01", "Inn", "Revenue", 10, "ZAR"),
        ("2025-13", "Inn", "Revenue", None, "ZAR"),
        ("", "Inn", "Revenue", 10, "USD"),
        (None, "Inn", "Revenue", 10, None),
    ]
    ledger = make_ledger(spark, actuals=lines, fx=[("2025-01", "USD", 1)])
    once = ledger.table("actuals")
    third = once.where("entry_id = 2")
    rows = quality.table_reasons(once.unionByName(third).unionByName(third), "actuals", ledger.fx_side()).collect()
    assert {r.reason: r.row_count for r in rows} == {
        "blank_month": 2, "invalid_month": 1, "null_value": 1, "repeated_row": 2, "fx_missing": 3,
    }


def test_only_narrow_rows_are_shuffled(spark):
    ledger = make_ledger(spark, actuals=[("2025-01", "Inn", "Revenue", 10, "USD")])
    plan = quality.table_reasons(ledger.table("actuals"), "actuals")._jdf.queryExecution().executedPlan().toString()
    exchange = next(line for line in plan.splitlines() if "hashpartitioning(_id" in line)
    assert "entity" not in exchange and "account_category" not in exchange


def test_entries_are_dealt_to_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 50, raising=False)
    line = "id % 500 entry_id", "timestamp_seconds(id) posted_at", "cast(id as decimal(18,4)) amount"
    found = quality.duplicate_entries(spark.range(1000).selectExpr(*line))
    assert found.where("copies = 2 and versions = 2 and amounts = 2").count() == 500
    by_task = found.groupBy(F.spark_partition_id()).agg(F.sum("copies").alias("n")).collect()
    assert max(r.n for r in by_task) <= 2 * 50
