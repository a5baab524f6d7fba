"""Stream jobs: each consumes its feed to the end and returns the current result.

Each run gets a fresh working folder (checkpoint and sinks) under the shared
folder. The stream classes in ``forecourt.streaming`` take the working folder
as an argument, so a long-running deployment reuses one and resumes after a
stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import bounded_broadcast
from forecourt.plans.sqltext import CALLS_CTE, QUARANTINE_CTE, merged_sql
from forecourt.session import run_dir
from forecourt.sources.tables import read_colors, read_inventory
from forecourt.streaming import calls as call_streams
from forecourt.streaming import changes
from forecourt.streaming.counts import LiveGroupCounts
from forecourt.streaming.feeds import complete_aggregate, read_stream


def stream_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle table after streaming the whole change feed into it."""
    table = changes.ChangeFeedTable(read_inventory(spark, data_dir),
                                    run_dir(spark, "stream_inventory_changes"))
    table.run(read_stream(spark, data_dir, "inventory_changes"))
    return table.current()


STREAM_INVENTORY_CHANGES_SQL = merged_sql()


def stream_quarantine_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed changes quarantined while the feed streams in."""
    return changes.quarantine_stream(read_stream(spark, data_dir, "inventory_changes"),
                                     run_dir(spark, "stream_quarantine_changes"))


STREAM_QUARANTINE_CHANGES_SQL = (
    f"WITH {QUARANTINE_CTE} SELECT ChangeID, reason FROM quarantine WHERE reason IS NOT NULL")


def live_counts(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """(ModelName, ColorCode, Sold, n) after streaming the whole change feed."""
    live = LiveGroupCounts(read_inventory(spark, data_dir), run_dir(spark, job))
    live.run(read_stream(spark, data_dir, "inventory_changes"))
    return live.counts()


def stream_count_sold_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold vehicles per model, kept current by per-batch deltas of the change feed."""
    counts = live_counts(spark, data_dir, "stream_count_sold_by_model")
    return sold_by_model_from_counts(counts)


STREAM_COUNT_SOLD_BY_MODEL_SQL = (
    f"SELECT ModelName, count(*) AS totals FROM ({merged_sql()}) m WHERE Sold GROUP BY ModelName")


def stream_count_by_model_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per model and colour name, kept current by per-batch deltas."""
    counts = live_counts(spark, data_dir, "stream_count_by_model_color")
    return model_color_from_counts(counts, read_colors(spark, data_dir))


def stream_model_color_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each micro-batch of the change feed moved the vehicle counts.

    One row per batch and (ModelName, ColorCode, Sold) group the batch moved,
    with n the signed change in vehicles; the stored counts plus every row
    give the current counts.
    """
    live = LiveGroupCounts(read_inventory(spark, data_dir), run_dir(spark, "stream_model_color_deltas"))
    live.run(read_stream(spark, data_dir, "inventory_changes"))
    return live.deltas()


STREAM_MODEL_COLOR_DELTAS_SQL = (
    "WITH before AS (SELECT ModelName, ColorCode, Sold, count(*) AS n FROM inventory_flat "
    "GROUP BY ModelName, ColorCode, Sold), "
    f"after AS (SELECT ModelName, ColorCode, Sold, count(*) AS n FROM ({merged_sql()}) m "
    "GROUP BY ModelName, ColorCode, Sold), "
    "d AS (SELECT coalesce(a.ModelName, b.ModelName) AS ModelName, "
    "coalesce(a.ColorCode, b.ColorCode) AS ColorCode, coalesce(a.Sold, b.Sold) AS Sold, "
    "coalesce(a.n, 0) - coalesce(b.n, 0) AS n FROM after a FULL OUTER JOIN before b "
    "ON a.ModelName IS NOT DISTINCT FROM b.ModelName AND a.ColorCode IS NOT DISTINCT FROM b.ColorCode "
    "AND a.Sold IS NOT DISTINCT FROM b.Sold) "
    "SELECT 0::BIGINT AS batch, ModelName, ColorCode, Sold, n FROM d WHERE n <> 0")


def sold_by_model_from_counts(counts: DataFrame) -> DataFrame:
    return (counts.where(F.col("Sold") == F.lit(True)).groupBy("ModelName")
            .agg(F.sum("n").alias("totals")))


def model_color_from_counts(counts: DataFrame, colors: DataFrame) -> DataFrame:
    """Per model and colour name from per-code counts; a code listed twice counts twice."""
    dim = bounded_broadcast(colors.select("ColorCode", "ColorName"))
    return (counts.join(dim, "ColorCode", "inner").groupBy("ModelName", "ColorName")
            .agg(F.sum("n").alias("totals")))


STREAM_COUNT_BY_MODEL_COLOR_SQL = (
    f"SELECT m.ModelName, c.ColorName, count(*) AS totals FROM ({merged_sql()}) m "
    "JOIN vehicle_color c ON m.ColorCode = c.ColorCode GROUP BY m.ModelName, c.ColorName")


def late_changes_by_day(spark: SparkSession, data_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """How late changes arrive, per UTC day of event time."""
    stream = read_stream(spark, data_dir, "inventory_changes")
    return complete_aggregate(changes.late_arrivals_by_day(stream, threshold_seconds),
                              run_dir(spark, "late_changes_by_day"), changes.LATE_SCHEMA, "late_by_day")


_DELAY = "(epoch_us(LoadedAt) - epoch_us(ChangedAt)) / 1e6"
LATE_CHANGES_BY_DAY_SQL = (
    "WITH d AS (SELECT DISTINCT ON (ChangeID) * FROM inventory_changes) "
    "SELECT CAST(timezone('UTC', ChangedAt) AS DATE) AS day, count(*) AS n_changes, "
    f"count(*) FILTER (WHERE {_DELAY} > 3600) AS n_late, max({_DELAY}) AS max_delay_s "
    "FROM d GROUP BY 1")


def stream_calls_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls per procedure and UTC hour while the call log streams in."""
    stream = read_stream(spark, data_dir, "proc_calls")
    return complete_aggregate(call_streams.calls_per_hour(stream), run_dir(spark, "stream_calls_per_hour"),
                              call_streams.CALLS_PER_HOUR_SCHEMA, "calls_per_hour")


STREAM_CALLS_PER_HOUR_SQL = (
    f"WITH {CALLS_CTE} SELECT proc, date_trunc('hour', timezone('UTC', CalledAt)) AS hour, "
    "count(*) AS n_calls FROM calls GROUP BY 1, 2")
