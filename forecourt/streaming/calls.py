"""The call log as a stream: calls per procedure and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.functions.procs import normalise_proc
from forecourt.streaming.feeds import hour_start

CALLS_PER_HOUR_SCHEMA = T.StructType([
    T.StructField("proc", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("n_calls", T.LongType()),
])


def calls_per_hour(calls_stream: DataFrame) -> DataFrame:
    """Distinct calls per normalised procedure and UTC hour start.

    Every CallID is remembered in the state store, so a line written twice
    counts once however late its copy comes.
    """
    return (calls_stream.dropDuplicates(["CallID"])
            .select(normalise_proc("ProcName").alias("proc"), hour_start("CalledAt").alias("hour"))
            .groupBy("proc", "hour").agg(F.count(F.lit(1)).alias("n_calls")))
