"""Reading ledger tables from Parquet and writing result tables.

A table ``name`` lives at ``<data_dir>/<name>.parquet``, either one file or a folder of part files.
It is always read with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finledger.schema import RAW


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path that a file stream source accepts for the table, whether it is a file or a folder.

    The one-character class turns the name into a glob that matches only itself; a plain file path
    is rejected by the streaming file index.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` with its declared schema."""
    return spark.read.schema(RAW[name]).parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str, names=("actuals", "budget", "fx", "cash")):
    return {n: read_table(spark, data_dir, n) for n in names}


def write_table(df: DataFrame, path: str, partition_by=None, fmt: str = "parquet") -> None:
    """Write ``df`` to a new folder; an existing folder is never replaced."""
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
