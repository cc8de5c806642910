"""Stored intermediate results and what they leave behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from pitlane.context import checkpoint

OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {f for f in files.mkString("\n").split("\n") if "/shuffle_" in f}


def test_a_checkpoint_leaves_no_shuffle_files(spark):
    before, option = shuffle_files(spark), spark.conf.get(OPTION)
    stored = checkpoint(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    for _ in range(50):  # executors delete them a little later
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and spark.conf.get(OPTION) == option
    assert stored.count() == 100
