"""Streaming readers and the durable sinks the stream jobs write to.

Sources are folders of Parquet files that grow as files land; files are
taken oldest first, up to ``max_bytes`` of them per micro-batch. Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off.
Sinks are made idempotent per micro-batch without deleting anything: a batch
writes into a fresh attempt folder under its own ``batch=<id>`` folder and
then commits it with a marker naming that attempt. A batch replayed after a
failure finds the marker and writes nothing; an attempt that died before its
marker is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources import fs
from forecourt.sources.tables import SCHEMAS


BATCH_BYTES = 16 << 30


def read_stream(spark: SparkSession, source_dir: str, table: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of the Parquet files of ``table`` in ``source_dir``, in landing order.

    The table may be single files or folders of part files. A micro-batch takes
    many small files at once, so work done per batch is not repeated per file.
    """
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxBytesPerTrigger", max_bytes)
            .parquet(f"{source_dir}/{table}*.parquet"))


COMMIT_MARKER = "_COMMITTED"


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def write_once(df: DataFrame, folder: str) -> str:
    """Write ``df`` under ``folder`` once; later calls keep the committed copy.

    Returns the path of the committed data.
    """
    spark = df.sparkSession
    marker = f"{folder}/{COMMIT_MARKER}"
    if fs.exists(spark, marker):
        return f"{folder}/{fs.read_text(spark, marker).strip()}"
    attempt = f"attempt={uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{folder}/{attempt}")
    fs.write_text(spark, marker, attempt)
    return f"{folder}/{attempt}"


def committed_path(spark: SparkSession, folder: str) -> str | None:
    marker = f"{folder}/{COMMIT_MARKER}"
    if not fs.exists(spark, marker):
        return None
    return f"{folder}/{fs.read_text(spark, marker).strip()}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's output once, however often the batch is replayed."""
    return write_once(df, _batch_dir(root, batch_id))


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_dirs(spark, root):
        if name.startswith("batch=") and fs.exists(spark, f"{root}/{name}/{COMMIT_MARKER}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame | None:
    """Every committed batch under ``root`` (those before ``before`` if given), or None."""
    batches = [b for b in committed_batches(spark, root) if before is None or b < before]
    if not batches:
        return None
    paths = [committed_path(spark, _batch_dir(root, b)) for b in batches]
    return spark.read.schema(schema).parquet(*paths)


def _compactions(spark: SparkSession, root: str) -> list[int]:
    folder = f"{root}_compacted"
    out = []
    for name in fs.list_dirs(spark, folder):
        if name.startswith("upto=") and fs.exists(spark, f"{folder}/{name}/{COMMIT_MARKER}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_reduced(spark: SparkSession, root: str, schema: T.StructType, reduce, before: int | None = None):
    """``reduce`` over every committed batch under ``root`` (those before ``before``).

    Reads the latest compaction that covers only such batches plus the
    batches after it, so a long-running stream reads a few large folders
    instead of one per batch. ``reduce`` must be associative (a latest-wins
    pick, a distinct, a sum per key), which makes the result independent of
    where compaction cut.
    """
    covered = [c for c in _compactions(spark, root) if before is None or c < before]
    paths, start = [], -1
    if covered:
        start = covered[-1]
        paths.append(committed_path(spark, f"{root}_compacted/upto={start:012d}"))
    batches = [b for b in committed_batches(spark, root)
               if b > start and (before is None or b < before)]
    paths += [committed_path(spark, _batch_dir(root, b)) for b in batches]
    if not paths:
        return None
    return reduce(spark.read.schema(schema).parquet(*paths))


def compact(spark: SparkSession, root: str, schema: T.StructType, reduce) -> int | None:
    """Fold every committed batch under ``root`` into one reduced folder.

    Returns the last batch folded in. Batch folders stay in place; readers
    simply stop reading those the compaction covers.
    """
    batches = committed_batches(spark, root)
    if not batches:
        return None
    upto = batches[-1]
    data = read_reduced(spark, root, schema, reduce, before=upto + 1)
    write_once(data, f"{root}_compacted/upto={upto:012d}")
    return upto


def read_latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    batches = committed_batches(spark, root)
    if not batches:
        return None
    return spark.read.schema(schema).parquet(committed_path(spark, _batch_dir(root, batches[-1])))


def run_until_caught_up(stream_writer) -> StreamingQuery:
    """Start a stream that consumes everything available now, then stops."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def complete_aggregate(aggregated: DataFrame, work_dir: str, schema: T.StructType,
                       name: str) -> DataFrame:
    """Run a streaming aggregation to the end of its input and return its result.

    Each micro-batch writes the complete, updated result into its own batch
    folder; state and progress live in ``work_dir/checkpoint``, so a restart
    resumes from the last committed batch without losing or repeating input.
    The result is the latest committed batch.
    """
    spark = aggregated.sparkSession
    out = f"{work_dir}/{name}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    run_until_caught_up(aggregated.writeStream.outputMode("complete").foreachBatch(sink)
                        .option("checkpointLocation", f"{work_dir}/checkpoint"))
    latest = read_latest_batch(spark, out, schema)
    if latest is None:
        return spark.createDataFrame([], schema)
    return latest


def hour_start(c: str) -> F.Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(c)) / F.lit(3600)) * F.lit(3600))


def utc_day(c: str) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / F.lit(86400)).cast("int"))

