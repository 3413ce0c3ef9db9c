"""Reading ledger tables from spreadsheet-style CSV exports.

Exports arrive as headed CSV files, UTF-8 with a byte-order mark, CRLF line ends, null as an empty
field, often followed by padding lines that hold only commas.  Each table is read with its declared
schema; the header must name exactly the expected columns (``enforceSchema=false`` checks it) and a
malformed value fails the read.  Padding lines come through as rows whose every field is null and
are dropped.  An empty field reads as null, so empty text and null are not told apart.

A quote inside a quoted field is doubled.  Unless line breaks inside fields are asked for, Spark
splits large exports across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finledger.schema import RAW

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def read_ledger_csv(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """The raw ``table`` from the CSV file or folder ``path``, padding lines removed.

    ``multi_line`` allows line breaks inside quoted fields; each file is then read by one task.
    """
    df = (
        spark.read.schema(RAW[table])
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return df.dropna(how="all")


def read_ledger_exports(spark: SparkSession, paths: dict, multi_line: bool = False) -> dict:
    """``{table: raw DataFrame}`` for the given ``{table: path}``."""
    return {t: read_ledger_csv(spark, p, t, multi_line) for t, p in paths.items()}
