"""Tables that jobs write between their steps."""

import time

from finledger.workspace import materialize


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before = shuffle_files()
    written = materialize(spark.range(1000).repartition(3, "id"), "numbers")
    for _ in range(50):  # files are deleted in the background
        if not (left := {x for x in shuffle_files() - before if x.endswith(".data")}):
            break
        time.sleep(0.1)
    assert not left and written.count() == 1000
