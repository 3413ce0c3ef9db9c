"""Facts stored partitioned by their month text: range reports prune partitions and agree with
the unpartitioned table."""

import shutil
import tempfile

from finledger.ledger import Ledger
from finledger.plans import pnl
from finledger.sources.tables import read_table, table_path
from tests.compare import diff_rows
from tests.test_plans import plan_text


def test_month_partitioned_actuals_are_pruned(spark, sf001):
    root = tempfile.mkdtemp(prefix="partitioned-ledger-")
    read_table(spark, sf001, "actuals").write.partitionBy("month").parquet(table_path(root, "actuals"))
    for t in ("budget", "fx", "cash"):
        shutil.copy(table_path(sf001, t), table_path(root, t))
    part = Ledger.from_dir(spark, root, names=("actuals", "budget", "fx", "cash"))
    flat = Ledger.from_dir(spark, sf001, names=("actuals", "budget", "fx", "cash"))
    got = pnl.revenue_vs_budget(part, "2024-07", "2025-12")
    text = plan_text(got)
    assert "PartitionFilters: [" in text and "2025-12-" in text.split("PartitionFilters: [")[1].split("]")[0]
    want = pnl.revenue_vs_budget(flat, "2024-07", "2025-12")
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert not diff_rows(
        [tuple(r) for r in pnl.monthly_pnl(part).collect()], [tuple(r) for r in pnl.monthly_pnl(flat).collect()]
    )
