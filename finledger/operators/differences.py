"""The difference of two tables that may hold the same row several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that ``old`` and ``new`` do not hold equally often, with ``old_copies``,
    ``new_copies`` and ``change``: added, removed or copies.

    Rows are equal when all columns are; nulls equal each other.  Both tables need the same columns,
    in any order.  Copies are counted before the shuffle, so a row repeated very often costs little.
    """
    if sorted(old.columns) != sorted(new.columns):
        raise ValueError(f"the tables differ in columns: {sorted(set(old.columns) ^ set(new.columns))}")
    sides = old.withColumns({"old_copies": F.lit(1), "new_copies": F.lit(0)}).unionByName(
        new.withColumns({"old_copies": F.lit(0), "new_copies": F.lit(1)})
    )
    counted = sides.groupBy(*old.columns).agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))
    change = F.when(F.col("old_copies") == 0, "added").when(F.col("new_copies") == 0, "removed").otherwise("copies")
    return counted.where(F.col("old_copies") != F.col("new_copies")).withColumn("change", change)
