"""Keyed merges of ledger deliveries: each journal line keeps only its latest version.

A delivery is a folder of rows.  Deliveries are applied oldest first; applying one replaces a stored
row when the delivered row has a later ``posted_at`` for the same key, and an equal ``posted_at``
keeps one copy.  The merge is a ``max`` aggregation keyed on ``entry_id``: it pre-aggregates on
every partition before the shuffle, so a key with many copies never lands whole in one task.

Progress is a commit log next to the table.  Each applied delivery writes a new version folder of
the table (under a fresh name) and then one log record naming the delivery and that folder.  A
restart reads the log, skips the deliveries already recorded and continues from the recorded
version; a version written by an attempt that stopped before its log record is ignored.  Nothing is
ever deleted or overwritten.

The merge rule is associative and keeps the latest version whatever the grouping, so consecutive
deliveries may be applied together as one step, like a micro-batch: the table after the step is the
one that applying them one by one would give.  Every step rewrites the table, so by default one step
takes all deliveries that wait; ``per_step`` bounds it where a stop should cost less work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finledger.workspace import file_system

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("delivery", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)


def latest_versions(df: DataFrame, key: str = "entry_id", order: str = "posted_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (all columns kept)."""
    # The key and the order are in each aggregated row once only, which keeps the shuffle small.
    newest = F.max(F.struct(order, *[c for c in df.columns if c not in (key, order)]))
    dated = F.col(f"_row.{order}").isNotNull()
    return df.groupBy(key).agg(newest.alias("_row")).select(
        *[F.when(dated, F.col(key if c == key else f"_row.{c}")).alias(c) for c in df.columns]
    )


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_log(spark: SparkSession, table_dir: str) -> list:
    """Committed log records, oldest first (one small record per applied delivery)."""
    log_dir = f"{table_dir}/_log"
    if not list_subfolders(spark, log_dir):
        return []
    rows = spark.read.schema(LOG_SCHEMA).json(f"{log_dir}/*").collect()
    return sorted(rows, key=lambda r: r.seq)


def merge_deliveries(
    spark: SparkSession,
    deliveries_dir: str,
    table_dir: str,
    schema: T.StructType,
    key: str = "entry_id",
    order: str = "posted_at",
    partition_prefix: str = "delivery=",
    per_step: int | None = None,
) -> DataFrame:
    """Apply every delivery under ``deliveries_dir`` not yet in the log, oldest first.

    Deliveries are the folders ``<partition_prefix><name>``; their names sort in delivery order.
    Up to ``per_step`` consecutive deliveries (None: all) are merged in one step.  Returns the merged table
    after the last delivery.
    """
    if per_step is not None and per_step < 1:
        raise ValueError("per_step must be at least 1")
    log = read_log(spark, table_dir)
    applied = {r.delivery for r in log}
    seq = log[-1].seq if log else 0
    version = log[-1].version if log else None
    names = [
        n[len(partition_prefix):]
        for n in list_subfolders(spark, deliveries_dir)
        if n.startswith(partition_prefix)
    ]
    pending = [n for n in names if n not in applied]
    per_step = per_step or max(1, len(pending))
    for i in range(0, len(pending), per_step):
        step = pending[i : i + per_step]
        paths = [f"{deliveries_dir}/{partition_prefix}{n}" for n in step]
        incoming = spark.read.schema(schema).parquet(*paths)
        if version is not None:
            incoming = spark.read.schema(schema).parquet(f"{table_dir}/{version}").unionByName(incoming)
        merged = latest_versions(incoming, key, order)
        seq += len(step)
        new_version = f"v{seq:06d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(f"{table_dir}/{new_version}")
        records = [(seq - len(step) + j + 1, n, new_version) for j, n in enumerate(step)]
        log_rows = spark.createDataFrame(records, LOG_SCHEMA)
        log_rows.coalesce(1).write.mode("errorifexists").json(f"{table_dir}/_log/{new_version}")
        version = new_version
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/{version}")
