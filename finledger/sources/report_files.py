"""Reports as single headed CSV files, for people to open."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finledger.workspace import file_system


def write_report_file(report: DataFrame, path: str, order: str) -> DataFrame:
    """Write ``report`` to the new file ``path``, lines sorted by ``order``, and return it as read back.

    Meant for results that people read: one task writes the file.  Null fields are left empty.  An
    existing file is not replaced.
    """
    spark = report.sparkSession
    files, target = file_system(spark, path)
    if files.exists(target):
        raise FileExistsError(path)
    parts = f"{path}.parts"
    one = report.repartition(1).sortWithinPartitions(order)
    one.write.mode("errorifexists").options(header=True, escape='"').csv(parts)
    (written,) = [f.getPath() for f in files.listStatus(file_system(spark, parts)[1]) if f.getPath().getName().endswith(".csv")]
    if not files.rename(written, target):
        raise OSError(f"could not move {written.toString()} to {path}")
    files.delete(file_system(spark, parts)[1], True)  # made above; only its marker file is left
    return spark.read.schema(report.schema).options(header=True, escape='"', enforceSchema=False, mode="FAILFAST").csv(path)
