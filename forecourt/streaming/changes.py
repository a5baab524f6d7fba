"""The change feed as a stream: validate, quarantine, upsert, count.

The vehicle table under a stream is merge-on-read: its base snapshot plus,
per micro-batch, the winning change of every vehicle the batch touched.
Reading the table re-selects each vehicle's latest winner across batches
(latest ChangedAt, then ChangeID), so a late change never overrides a newer
one already applied, and a redelivered copy changes nothing. ``compact``
folds the per-batch winners into one folder, and ``publish`` writes the
current table as a snapshot version recording how far into the feed it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.mutations import (IMAGE_COLUMNS, apply_winners, classify_changes,
                                           winning_changes)
from forecourt.sources.snapshots import Snapshot, SnapshotStore
from forecourt.sources.tables import CHANGES_SCHEMA
from forecourt.streaming.feeds import (committed_batches, compact, read_latest_batch,
                                       read_reduced, run_until_caught_up, utc_day, write_batch)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("ChangeID", T.LongType()),
    T.StructField("reason", T.StringType()),
])

_change_fields = {f.name: f for f in CHANGES_SCHEMA.fields}
WINNER_SCHEMA = T.StructType(
    [T.StructField("InventoryFlatID", T.LongType())]
    + [_change_fields[c] for c in ("ChangedAt", "ChangeID", "ChangeType")]
    + [_change_fields[c] for c in IMAGE_COLUMNS])


def _problems(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("_problem").isNotNull())
            .select("ChangeID", F.col("_problem").alias("reason")))


def quarantine_rows(changes: DataFrame) -> DataFrame:
    """Malformed change rows with the first reason they fail."""
    return _problems(classify_changes(changes))


class ChangeFeedTable:
    """A vehicle table kept current by a stream of changes.

    ``work_dir`` holds the stream checkpoint, the per-batch winners and the
    per-batch quarantine. Reusing the same ``work_dir`` after a stop resumes
    the stream.
    """

    def __init__(self, base: DataFrame, work_dir: str):
        self.base = base
        self.spark = base.sparkSession
        self.work_dir = work_dir.rstrip("/")
        self.winners_dir = f"{self.work_dir}/winners"
        self.quarantine_dir = f"{self.work_dir}/quarantine"
        self.views: dict[str, Callable[[DataFrame], DataFrame]] = {}

    def add_view(self, name: str, build: Callable[[DataFrame], DataFrame]) -> None:
        """Refresh ``build(current_table)`` after every batch under ``name``."""
        self.views[name] = build

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify_changes(batch).persist()
        try:
            write_batch(_problems(classified), self.quarantine_dir, batch_id)
            valid = classified.where(F.col("_problem").isNull()).drop("_problem")
            write_batch(winning_changes(valid), self.winners_dir, batch_id)
        finally:
            classified.unpersist()
        for name, build in self.views.items():
            write_batch(build(self.current()), f"{self.work_dir}/{name}", batch_id)

    def run(self, changes_stream: DataFrame) -> None:
        """Consume every change available now, batch by batch, then stop."""
        run_until_caught_up(changes_stream.writeStream.foreachBatch(self._apply)
                            .option("checkpointLocation", f"{self.work_dir}/checkpoint"))

    def winners(self) -> DataFrame | None:
        return read_reduced(self.spark, self.winners_dir, WINNER_SCHEMA, winning_changes)

    def compact(self) -> int | None:
        """Fold the per-batch winners into one latest-wins table; returns the last batch folded."""
        return compact(self.spark, self.winners_dir, WINNER_SCHEMA, winning_changes)

    def current(self) -> DataFrame:
        """The vehicle table with every applied batch merged in."""
        w = self.winners()
        return self.base if w is None else apply_winners(self.base, w)

    def publish(self, store: SnapshotStore, table: str = "inventory_flat") -> Snapshot:
        """Write the current table as the next snapshot version of ``table``.

        The manifest records the last batch it includes, so readers of the
        snapshot know how far into the feed it is.
        """
        batches = self.applied_batches()
        last = batches[-1] if batches else -1
        return store.write(self.current(), table, f"stream:{self.work_dir}@batch{last}",
                           extra={"last_batch": last})

    def quarantine(self) -> DataFrame:
        parts = read_reduced(self.spark, self.quarantine_dir, QUARANTINE_SCHEMA,
                             lambda df: df.select("ChangeID", "reason").distinct())
        if parts is None:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return parts

    def view(self, name: str, schema: T.StructType) -> DataFrame:
        latest = read_latest_batch(self.spark, f"{self.work_dir}/{name}", schema)
        return latest if latest is not None else self.views[name](self.base)

    def applied_batches(self) -> list[int]:
        return committed_batches(self.spark, self.winners_dir)


def quarantine_stream(changes_stream: DataFrame, work_dir: str) -> DataFrame:
    """Quarantine malformed changes as they stream in; one row per ChangeID.

    Deduplication keeps every seen ChangeID in the state store (no watermark,
    since a copy may come however late); the file sink commits each batch
    exactly once.
    """
    spark = changes_stream.sparkSession
    out = f"{work_dir}/quarantine"
    rows = quarantine_rows(changes_stream).dropDuplicates(["ChangeID"])
    run_until_caught_up(rows.writeStream.format("parquet").outputMode("append")
                        .option("path", out)
                        .option("checkpointLocation", f"{work_dir}/checkpoint"))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)


def late_arrivals_by_day(changes_stream: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per UTC event day: distinct changes, those later than the threshold, largest delay."""
    delay = (F.unix_micros(F.col("LoadedAt")) - F.unix_micros(F.col("ChangedAt"))) / F.lit(1e6)
    return (changes_stream.dropDuplicates(["ChangeID"])
            .select(utc_day("ChangedAt").alias("day"), delay.alias("_delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.count_if(F.col("_delay") > F.lit(threshold_seconds)).alias("n_late"),
                 F.max("_delay").alias("max_delay_s")))


LATE_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("n_changes", T.LongType()),
    T.StructField("n_late", T.LongType()),
    T.StructField("max_delay_s", T.DoubleType()),
])

MODEL_COLOR_SCHEMA = T.StructType([
    T.StructField("ModelName", T.StringType()),
    T.StructField("ColorName", T.StringType()),
    T.StructField("totals", T.LongType()),
])
