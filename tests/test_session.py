"""Working files of long jobs."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

from starforge.llm.near_duplicates import near_duplicate_groups


def test_near_duplicates_leave_no_shuffle_files(tmp_path, spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = manager.localDirsString()

    def shuffle_files() -> set[str]:
        return {f for folder in folders for f in glob.glob(os.path.join(folder, "*", "shuffle_*.data"))}

    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", *[F.concat(F.lit(f"w{k}x"), (F.col("id") / 2).cast("long")) for k in range(30)]).alias("text"))
    before = shuffle_files()
    groups = near_duplicate_groups(docs)
    for _ in range(20):
        if not shuffle_files() - before:
            break
        time.sleep(0.5)
    assert not shuffle_files() - before
    assert groups.where("component_id = doc_id - doc_id % 2").count() == 200
