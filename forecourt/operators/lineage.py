"""Cutting lineage at small intermediates that several consumers share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.session import run_dir

# Removes the shuffle files of a query on all executors as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Used where one small intermediate feeds several consumers (a size check,
    a broadcast, a scalar), so its inputs are read once, and a lost executor
    re-reads the written table instead of recomputing the chain. One write
    job, then a lazy read with the same schema; row counts of the result come
    from Parquet footers. The shuffle files of the write are removed once the
    table is complete, so a chain of steps holds the disk of one at a time.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "intermediate")
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
