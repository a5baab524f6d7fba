"""Group counts of the vehicle table kept current by per-batch deltas.

The counts start as one grouped count of the stored table. Each micro-batch
of the change feed then contributes only deltas: for every vehicle the batch
changes, -1 for the group its current image was in and +1 for the group of
its new image (nothing when a late change loses to one already applied, or
when the group does not move). The current image of a touched vehicle comes
from the winners of earlier batches, else from the stored table; both are
read through a broadcast of the batch's vehicle ids, so neither is shuffled,
and the batch's own work follows its size. The counts at any time are the
stored counts plus the sum of the committed delta folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize
from forecourt.operators.mutations import classify_changes, winning_changes
from forecourt.streaming.changes import WINNER_SCHEMA
from forecourt.streaming.feeds import (compact, read_reduced, run_until_caught_up, write_batch,
                                       write_once)

ID = "InventoryFlatID"
GROUP = ["ModelName", "ColorCode", "Sold"]

COUNT_SCHEMA = T.StructType([
    T.StructField("ModelName", T.StringType()),
    T.StructField("ColorCode", T.StringType()),
    T.StructField("Sold", T.BooleanType()),
    T.StructField("n", T.LongType()),
])


def _group_moves(prev_present: Column, new_present: Column, prefix_prev: str, prefix_new: str) -> Column:
    same_group = F.lit(True)
    for c in GROUP:
        same_group = same_group & F.col(f"{prefix_prev}{c}").eqNullSafe(F.col(f"{prefix_new}{c}"))
    return (prev_present != new_present) | (prev_present & ~same_group)


def batch_deltas(batch_winners: DataFrame, prior_winners: DataFrame | None, stored: DataFrame) -> DataFrame:
    """(ModelName, ColorCode, Sold, n) changes that ``batch_winners`` make.

    ``prior_winners`` holds the winning change per vehicle over earlier
    batches (or None), ``stored`` the table the feed applies to.
    """
    ids = bounded_broadcast(batch_winners.select(ID))
    w = batch_winners.alias("w")
    stored_img = stored.select(ID, *GROUP).join(ids, ID, "left_semi").alias("b")
    joined = w.join(stored_img, F.col(f"w.{ID}") == F.col(f"b.{ID}"), "left")
    if prior_winners is not None:
        prior = prior_winners.join(ids, ID, "left_semi").alias("p")
        joined = joined.join(prior, F.col(f"w.{ID}") == F.col(f"p.{ID}"), "left")
        has_prior = F.col(f"p.{ID}").isNotNull()
        newer = (~has_prior) | (F.struct(F.col("w.ChangedAt"), F.col("w.ChangeID"))
                                > F.struct(F.col("p.ChangedAt"), F.col("p.ChangeID")))
        prev_present = (F.when(has_prior, F.col("p.ChangeType") != F.lit("D"))
                        .otherwise(F.col(f"b.{ID}").isNotNull()))
        prev = {c: F.when(has_prior, F.col(f"p.{c}")).otherwise(F.col(f"b.{c}")) for c in GROUP}
    else:
        newer = F.lit(True)
        prev_present = F.col(f"b.{ID}").isNotNull()
        prev = {c: F.col(f"b.{c}") for c in GROUP}
    new_present = F.when(newer, F.col("w.ChangeType") != F.lit("D")).otherwise(prev_present)
    new = {c: F.when(newer, F.col(f"w.{c}")).otherwise(prev[c]) for c in GROUP}
    images = joined.select(
        prev_present.alias("prev_present"), *[prev[c].alias(f"prev_{c}") for c in GROUP],
        new_present.alias("new_present"), *[new[c].alias(f"new_{c}") for c in GROUP])
    moved = images.where(_group_moves(F.col("prev_present"), F.col("new_present"), "prev_", "new_"))
    leaving = moved.where("prev_present").select(*[F.col(f"prev_{c}").alias(c) for c in GROUP],
                                                  F.lit(-1).cast("bigint").alias("n"))
    arriving = moved.where("new_present").select(*[F.col(f"new_{c}").alias(c) for c in GROUP],
                                                  F.lit(1).cast("bigint").alias("n"))
    return (leaving.unionByName(arriving).groupBy(*GROUP).agg(F.sum("n").alias("n"))
            .where(F.col("n") != 0))


DELTA_SCHEMA = T.StructType([T.StructField("batch", T.LongType())] + COUNT_SCHEMA.fields)


def _sum_per_group_and_batch(df: DataFrame) -> DataFrame:
    return df.groupBy("batch", *GROUP).agg(F.sum("n").alias("n")).select(*DELTA_SCHEMA.names)


def _fold_deltas(df: DataFrame) -> DataFrame:
    return (df.groupBy(*GROUP).agg(F.sum("n").alias("n"), F.max("batch").alias("batch"))
            .select(*DELTA_SCHEMA.names))


def _sum_per_group(df: DataFrame) -> DataFrame:
    return df.groupBy(*GROUP).agg(F.sum("n").alias("n")).select(*COUNT_SCHEMA.names)


class LiveGroupCounts:
    """Vehicle counts per (ModelName, ColorCode, Sold), maintained by a stream.

    ``work_dir`` holds the checkpoint, the stored counts, the per-batch
    winners and the per-batch deltas; reusing it after a stop resumes.
    """

    def __init__(self, stored: DataFrame, work_dir: str):
        self.stored = stored
        self.spark = stored.sparkSession
        self.work_dir = work_dir.rstrip("/")
        self.base_dir = f"{self.work_dir}/stored_counts"
        self.winners_dir = f"{self.work_dir}/winners"
        self.deltas_dir = f"{self.work_dir}/deltas"

    def _base_counts(self) -> str:
        counts = self.stored.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
        return write_once(counts, self.base_dir)

    def _prior_winners(self, batch_id: int) -> DataFrame | None:
        return read_reduced(self.spark, self.winners_dir, WINNER_SCHEMA, winning_changes, before=batch_id)

    def compact(self) -> None:
        """Fold per-batch winners and deltas into single reduced folders."""
        compact(self.spark, self.winners_dir, WINNER_SCHEMA, winning_changes)
        compact(self.spark, self.deltas_dir, DELTA_SCHEMA, _fold_deltas)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        valid = classify_changes(batch).where(F.col("_problem").isNull()).drop("_problem")
        winners = materialize(winning_changes(valid))
        deltas = batch_deltas(winners, self._prior_winners(batch_id), self.stored)
        write_batch(deltas.withColumn("batch", F.lit(batch_id).cast("bigint")), self.deltas_dir, batch_id)
        write_batch(winners, self.winners_dir, batch_id)

    def run(self, changes_stream: DataFrame) -> None:
        """Consume every change available now, batch by batch, then stop."""
        self._base_counts()
        run_until_caught_up(changes_stream.writeStream.foreachBatch(self._apply)
                            .option("checkpointLocation", f"{self.work_dir}/checkpoint"))

    def deltas(self) -> DataFrame:
        """(batch, ModelName, ColorCode, Sold, n): how each batch moved the counts.

        Batches folded by ``compact`` appear as one row per group, under the
        last batch that moved that group.
        """
        parts = read_reduced(self.spark, self.deltas_dir, DELTA_SCHEMA, _sum_per_group_and_batch)
        if parts is None:
            return self.spark.createDataFrame([], DELTA_SCHEMA)
        return parts.where(F.col("n") != 0)

    def counts(self) -> DataFrame:
        """Current vehicles per (ModelName, ColorCode, Sold); empty groups are absent."""
        total = self.spark.read.schema(COUNT_SCHEMA).parquet(self._base_counts())
        deltas = read_reduced(self.spark, self.deltas_dir, COUNT_SCHEMA, _sum_per_group)
        if deltas is not None:
            total = total.unionByName(deltas)
        return _sum_per_group(total).where(F.col("n") > 0)
