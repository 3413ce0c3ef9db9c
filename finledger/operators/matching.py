"""Pairing ledger lines that cancel each other."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finledger.functions.months import utc_date
from finledger.workspace import materialize

SAME = ("entity", "account_category", "currency", "size")


def numbered(df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group of ``keys`` 1, 2, ... by ``part``, then ``order``.

    Rows are numbered within each part and then moved on by what the earlier parts hold, so a group
    with very many rows is spread over as many tasks as it has parts.  Nulls form a group of their own.
    """
    within = Window.partitionBy(*keys, part).orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(*keys, part).count().withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    before = sizes.select(*[F.col(c).alias(f"_{c}") for c in (*keys, part)], "_before")
    alike: Column = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*keys, part)])
    rows = df.withColumn("_place", F.row_number().over(within)).join(before, alike)
    return rows.select(*df.columns, (F.col("_place") + F.col("_before")).alias(name))


def with_counterpart(lines: DataFrame) -> DataFrame:
    """The lines in whose group there are positive and negative ones (and a few more, should hashes collide).

    Groups are told apart by one hash, and two flags for each are combined before the shuffle.
    """
    lines = lines.withColumn("_group", F.xxhash64(*SAME))
    signs = lines.groupBy("_group").agg(F.max("positive").alias("some"), F.min("positive").alias("all"))
    return lines.join(signs.where(F.col("some") & ~F.col("all")), "_group", "left_semi").drop("_group")


def pair_reversals(lines: DataFrame) -> DataFrame:
    """Pairs of a positive and a negative line that cancel each other, each line in one pair at most.

    ``lines`` are cleaned journal lines, every entry once.  Lines can cancel when entity, account and
    currency are the same (exact text, null equals null) and their amounts opposite; null and zero
    amounts take no part.  The first positive one, by posting time and then id, goes with the first
    negative one, the second with the second, and so on; what is left over stays unpaired.
    """
    amount = F.col("amount")
    taking_part = lines.where(amount != 0).select(
        "entity", "account_category", "currency", F.abs(amount).alias("size"), (amount > 0).alias("positive"),
        utc_date("posted_at").alias("day"), "posted_at", "entry_id", "month",
    )
    # Few lines can cancel another; only these are numbered, and found once.
    matchable = materialize(with_counterpart(taking_part), "matchable_lines")
    in_turn = numbered(matchable, [*SAME, "positive"], "day", ["posted_at", "entry_id"], "turn")
    line = F.struct("entry_id", "month")
    pairs = in_turn.groupBy(*SAME, "turn").agg(
        F.max(F.when(F.col("positive"), line)).alias("p"), F.max(F.when(~F.col("positive"), line)).alias("n")
    )
    return pairs.where(F.col("p").isNotNull() & F.col("n").isNotNull()).select(
        F.col("p.entry_id").alias("positive_entry_id"),
        F.col("n.entry_id").alias("negative_entry_id"),
        F.col("size").alias("amount"),
        F.col("p.month").alias("positive_month"),
        F.col("n.month").alias("negative_month"),
        F.months_between("n.month", "p.month").cast("int").alias("months_apart"),
    )
