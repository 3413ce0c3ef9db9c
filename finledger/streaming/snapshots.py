"""A small keyed table kept current by a stream: each micro-batch commits a new snapshot.

Streaming aggregations in update mode emit only the keys a micro-batch changed.  ``SnapshotTable``
upserts those rows into the previous snapshot and commits the result as a new version folder,
then appends a log record ``(batch_id, version)``.  Readers take the version of the newest record.
A micro-batch that is replayed after a stop writes a fresh version under a new name and logs it
again with the same batch id, so a replay never clobbers a committed version and never counts
twice.  Nothing is deleted.

The tables kept this way are small by construction (one row per month, or per month and
currency); the facts themselves stay in the streaming state store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finledger.operators.merge import list_subfolders

LOG_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("version", T.StringType())]
)


class SnapshotTable:
    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def current_version(self, spark: SparkSession) -> str | None:
        """The version of the newest record.  Records are named after their versions, which sort by
        batch, so older ones are not read; one whose write was cut short is empty and is passed over."""
        log_dir = f"{self.path}/_log"
        for name in reversed(list_subfolders(spark, log_dir)):
            record = spark.read.schema(LOG_SCHEMA).json(f"{log_dir}/{name}").first()
            if record is not None:
                return record.version
        return None

    def read(self, spark: SparkSession) -> DataFrame:
        v = self.current_version(spark)
        if v is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{v}")

    def commit(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        version = f"b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(f"{self.path}/{version}")
        record = spark.createDataFrame([(batch_id, version)], LOG_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.path}/_log/{version}")

    def upsert(self, changed: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Replace the rows of ``keys`` present in ``changed`` and commit the new snapshot.

        ``changed`` is used once, as a second use would compute the micro-batch and its state again.
        """
        names = self.schema.fieldNames()
        current = self.read(changed.sparkSession).select(*names, F.lit(False).alias("_changed"))
        both = current.unionByName(changed.select(*names, F.lit(True).alias("_changed")))
        newest = both.groupBy(*keys).agg(F.max_by(F.struct(*names), "_changed").alias("_row"))
        self.commit(newest.select("_row.*"), batch_id)
