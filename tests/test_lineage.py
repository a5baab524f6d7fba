"""Intermediate tables: same rows, and no shuffle files left behind."""

from __future__ import annotations

import glob
import time

from pyspark.sql import functions as F

from forecourt.operators.lineage import SHUFFLE_CLEANUP, materialize


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {path for folder in folders for path in glob.glob(f"{folder}/*/shuffle_*.data")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    before = shuffle_files(spark)
    counts.collect()
    held = shuffle_files(spark)
    assert held - before, "a plain query keeps its shuffle files until garbage collection"
    table = materialize(counts)
    deadline = time.time() + 20  # executors remove the files in the background
    while shuffle_files(spark) - held and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - held
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
    # The source can still be run again, and the table holds its rows.
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, counts.collect())) == [(k, 100) for k in range(100)]
