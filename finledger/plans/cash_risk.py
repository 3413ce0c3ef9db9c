"""How likely cash is to run out, given how it has moved so far."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finledger.ledger import Ledger
from finledger.plans.cash import monthly_balances

#: Futures drawn for each entity; the estimate is off by less than a percentage point almost always.
FUTURES = 20_000
HORIZONS = (6, 12)


def cash_shortfall_risk(ledger: Ledger) -> DataFrame:
    """Probability that cash is below 0 after any of the next 6 or 12 months, per entity and for the group.

    Future cash starts at the newest balance and moves each month by one of the past changes, all
    equally likely; a gap in the balances counts as one step.  All entities see the same draws, so
    equal histories get equal results.  Fewer than two balances give no row; the group has a null entity.
    """
    balances = monthly_balances(ledger, ("entity",)).where(F.col("entity").isNotNull()).unionByName(
        monthly_balances(ledger).withColumn("entity", F.lit(None).cast("string"))
    )
    change = F.col("balance") - F.lag("balance").over(Window.partitionBy("entity").orderBy("month"))
    histories = balances.withColumn("change", change).groupBy("entity").agg(
        F.max("month").alias("month"), F.max_by("balance", "month").alias("cash_usd"), F.sort_array(F.collect_list("change")).alias("changes")
    )

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = np.random.default_rng(2025).random((FUTURES, max(HORIZONS)))
        for batch in batches:
            short = []
            for cash, changes in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                paths = cash + np.cumsum(np.array(changes)[(draws * len(changes)).astype(int)], axis=1)
                short.append([100 * float((paths[:, :months] < 0).any(axis=1).mean()) for months in HORIZONS])
            columns = [pa.array([row[k] for row in short], pa.float64()) for k in range(len(HORIZONS))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["entity", "month", "cash_usd", "shortfall_6m_pct", "shortfall_12m_pct"])

    return histories.where(F.size("changes") > 0).mapInArrow(
        estimate, "entity string, month date, cash_usd double, shortfall_6m_pct double, shortfall_12m_pct double"
    )
