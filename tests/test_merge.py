"""Keyed merges of deliveries: latest version per key, independent of grouping, resumable."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from finledger.operators.merge import latest_versions, merge_deliveries, read_log
from finledger.schema import RAW_ACTUALS


def _row(entry_id, day, amount, month="2024-01"):
    return (entry_id, month, "DE-000001", "Revenue", Decimal(amount), "EUR", dt.datetime(2024, 1, day, 12))


# Made-up journal lines: repeats, corrections, a late correction and a stale re-delivery.
DELIVERIES = {
    "2024-01": [_row(1, 1, "10.0000"), _row(1, 1, "10.0000"), _row(2, 2, "20.0000")],
    "2024-02": [_row(2, 5, "21.0000"), _row(3, 6, "30.0000", month="n/a")],
    "2024-03": [_row(1, 9, "11.0000"), _row(2, 3, "19.0000"), _row(4, 9, "40.0000", month=None)],
}


def _stage(spark, names):
    root = tempfile.mkdtemp(prefix="deliveries-")
    for n in names:
        spark.createDataFrame(DELIVERIES[n], RAW_ACTUALS).write.parquet(f"{root}/delivery={n}")
    return root


def _brute_force():
    best = {}
    for rows in DELIVERIES.values():
        for r in rows:
            if r[0] not in best or r[6] > best[r[0]][6]:
                best[r[0]] = r
    return sorted(best.values())


def test_latest_versions_matches_brute_force(spark):
    rows = [r for rs in DELIVERIES.values() for r in rs]
    df = spark.createDataFrame(rows, RAW_ACTUALS).repartition(3)
    got = sorted(tuple(r) for r in latest_versions(df).collect())
    assert got == _brute_force()


def test_waiting_deliveries_rewrite_the_table_once(spark):
    root, table = tempfile.mkdtemp(), tempfile.mkdtemp()
    for k in range(14):
        spark.createDataFrame([_row(k % 3, k + 1, k)], RAW_ACTUALS).write.parquet(f"{root}/delivery={k:02}")
    merged = merge_deliveries(spark, root, table, RAW_ACTUALS)
    assert sorted((r.entry_id, r.amount) for r in merged.collect()) == [(0, 12), (1, 13), (2, 11)]
    assert [r.seq for r in read_log(spark, table)] == list(range(1, 15))
    assert len({r.version for r in read_log(spark, table)}) == 1


def test_merge_is_independent_of_step_size_and_resumes(spark):
    names = sorted(DELIVERIES)
    one_by_one = merge_deliveries(spark, _stage(spark, names), tempfile.mkdtemp(), RAW_ACTUALS, per_step=1)
    assert sorted(tuple(r) for r in one_by_one.collect()) == _brute_force()

    all_at_once = merge_deliveries(spark, _stage(spark, names), tempfile.mkdtemp(), RAW_ACTUALS, per_step=10)
    assert sorted(tuple(r) for r in all_at_once.collect()) == _brute_force()

    # A stop after the first two deliveries, then a restart that sees all three.
    table = tempfile.mkdtemp()
    root = _stage(spark, names[:2])
    merge_deliveries(spark, root, table, RAW_ACTUALS, per_step=1)
    assert [r.delivery for r in read_log(spark, table)] == names[:2]
    spark.createDataFrame(DELIVERIES[names[2]], RAW_ACTUALS).write.parquet(f"{root}/delivery={names[2]}")
    resumed = merge_deliveries(spark, root, table, RAW_ACTUALS, per_step=1)
    assert sorted(tuple(r) for r in resumed.collect()) == _brute_force()
    log = read_log(spark, table)
    assert [r.delivery for r in log] == names and [r.seq for r in log] == [1, 2, 3]

    # Running again applies nothing twice.
    again = merge_deliveries(spark, root, table, RAW_ACTUALS, per_step=1)
    assert len(read_log(spark, table)) == 3
    assert again.where(F.col("entry_id") == 1).count() == 1
