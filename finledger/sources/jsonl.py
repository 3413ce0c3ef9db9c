"""JSON Lines export and import of report tables.

Dates are written as ``yyyy-MM-dd`` text and read back into ``DateType`` with the declared schema,
so a report survives the round trip exactly, nulls included (a null field is omitted on write and
read back as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row, in part files under the new folder ``path``."""
    (
        df.write.mode("errorifexists")
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records under ``path`` with the declared ``schema``; malformed records fail the read."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("dateFormat", DATE_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
        .select(*schema.fieldNames())
    )


def records_from_json_column(df: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """Rows from a JSON array of records held in a text column (one output row per record).

    Each cell is parsed by ``from_json`` with the declared record schema and exploded with
    ``inline``, so a table of exported reports becomes one table of their rows, on the executors.
    """
    parsed = F.from_json(F.col(column), T.ArrayType(schema), {"dateFormat": DATE_FORMAT})
    return df.select(F.inline(parsed))
