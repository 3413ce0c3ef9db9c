"""Where jobs write their tables, checkpoints and streaming progress.

The root is the shared folder that the cluster names in ``spark.checkpoint.dir``; on a cluster every
executor must see it, so a machine-local folder is never used there.  Only a local-mode session
without that setting (a test, a laptop) gets a fresh temporary folder.

Every run of a job writes into a new folder of its own and never replaces or deletes anything, so
concurrent and repeated runs cannot clobber each other.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: Whether Spark deletes the shuffle files of a query when it ends, not when the driver next collects garbage.
FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="finledger-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` lies in, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the workspace root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace_root(spark)}/finledger/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new workspace folder and return the written table.

    This cuts the lineage in one job (an eager ``checkpoint`` would compute ``df`` twice) and the
    result lives in the shared folder, so a lost executor recomputes nothing upstream.  The shuffle
    files behind it are of no more use and freed at once, so those of a job's steps do not add up.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/{name}"
    before = spark.conf.get(FREE_SHUFFLES_KEY, None)
    spark.conf.set(FREE_SHUFFLES_KEY, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES_KEY)
        else:
            spark.conf.set(FREE_SHUFFLES_KEY, before)
    return spark.read.schema(df.schema).parquet(path)
