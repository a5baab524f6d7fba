"""The vehicle table over time: versions of each vehicle, and stock per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize
from forecourt.operators.mutations import ID, IMAGE_COLUMNS, utc_instant, well_formed_changes
from forecourt.sources.tables import INVENTORY_COLUMNS

# Columns that only the vehicle table holds, never a change.
STORED_COLUMNS = [c for c in INVENTORY_COLUMNS if c not in (ID, *IMAGE_COLUMNS)]
VERSION_COLUMNS = [ID, "valid_from", "valid_to", *INVENTORY_COLUMNS[1:]]


def vehicle_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state each vehicle had, with the time [valid_from, valid_to) it held.

    A vehicle of ``base`` starts with its stored row, valid since ever. Each valid
    change ends the version before it; an insert or update starts another. Of changes
    at the same instant only the one with the largest ChangeID counts, and a late
    change counts by its event time.

    The changes of a vehicle are put in order day by day, so one that changes all the
    time is spread over many tasks. Where a day's last version ends is looked up in a
    narrow table with one row per vehicle and day.
    """
    events = well_formed_changes(changes).withColumn("_day", F.to_date("ChangedAt"))
    by_vehicle = Window.partitionBy(ID).orderBy("_day")
    days = materialize(
        events.groupBy(ID, "_day").agg(F.min("ChangedAt").alias("_first"))
        .select(ID, "_day", F.lead("_first").over(by_vehicle).alias("_next_day"),
                F.when(F.row_number().over(by_vehicle) == 1, F.col("_first")).alias("_first_change")))
    first = materialize(days.where(F.col("_first_change").isNotNull()).select(ID, "_first_change"))
    changed = bounded_broadcast(first)
    stored = (base.join(changed, ID, "left")
              .select(ID, F.lit(None).cast("timestamp").alias("valid_from"),
                      F.col("_first_change").alias("valid_to"), *INVENTORY_COLUMNS[1:]))
    kept = base.select(ID, *STORED_COLUMNS).join(changed, ID, "left_semi")
    days = days.select(ID, "_day", "_next_day").join(kept, ID, "left")

    # Redelivered copies and changes at one instant follow each other; the last one counts.
    within_day = Window.partitionBy(ID, "_day").orderBy("ChangedAt", "ChangeID")
    counted = (events.withColumn("_next", F.lead("ChangedAt").over(within_day))
               .where(F.col("_next").isNull() | (F.col("_next") > F.col("ChangedAt")))
               .where(F.col("ChangeType") != "D"))
    started = (counted.join(days, [ID, "_day"])
               .withColumns({"valid_from": F.col("ChangedAt"), "valid_to": F.coalesce("_next", "_next_day")}))
    return stored.select(VERSION_COLUMNS).union(started.select(VERSION_COLUMNS))


def state_at(versions: DataFrame, instant) -> DataFrame:
    """The vehicle table as it stood at ``instant``, from its versions."""
    t = F.lit(utc_instant(instant))
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= t)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return versions.where(held).select(INVENTORY_COLUMNS)


def stock_by_day(versions: DataFrame, change_days: DataFrame) -> DataFrame:
    """Vehicles, sold ones and the list price of unsold ones, per model and day.

    ``change_days`` (day) holds the days to report, each as it stood at its end. A
    version adds to its model on the day it starts and takes away on the day it ends;
    these steps are summed per model and day, then added up along the days and carried
    into days on which the model did not change. No state is built anew for a day, and
    after the first sum there is at most one row per model and day.
    """
    days = change_days.agg(F.sort_array(F.collect_set("day"))).scalar()  # calendar days only
    unsold = F.when(~F.col("Sold"), F.col("MSRP"))
    measures = {"n_vehicles": F.lit(1), "n_sold": F.coalesce(F.col("Sold"), F.lit(False)).cast("int"),
                "n_priced": unsold.isNotNull().cast("int"),
                "unsold_msrp": F.coalesce(unsold, F.lit(0).cast("decimal(19,4)"))}

    def step(at: Column, sign: int) -> Column:
        return F.struct(at.alias("day"), *[(sign * value).alias(name) for name, value in measures.items()])

    start = F.coalesce(F.to_date("valid_from"), F.get(days, F.lit(0)))
    steps = versions.select("ModelName", F.inline(F.array(step(start, 1), step(F.to_date("valid_to"), -1))))
    summed = (steps.where(F.col("day").isNotNull()).groupBy("ModelName", "day")
              .agg(*[F.sum(name).alias(name) for name in measures])
              .withColumn("_place", F.array_position(F.sort_array(F.array_append(days, F.col("day"))),
                                                     F.col("day")).cast("int")))
    so_far = Window.partitionBy("ModelName").orderBy("_place")
    totals = summed.select(
        "ModelName", "_place", *[F.sum(name).over(so_far).alias(name) for name in measures],
        F.coalesce(F.lead("_place").over(so_far), F.size(days) + 1).alias("_until")).where("n_vehicles > 0")
    return totals.select(
        F.explode(F.slice(days, F.col("_place"), F.col("_until") - F.col("_place"))).alias("day"),
        "ModelName", "n_vehicles", "n_sold",
        F.when(F.col("n_priced") > 0, F.col("unsold_msrp")).cast("decimal(29,4)").alias("unsold_msrp"))


def days_with_changes(changes: DataFrame) -> DataFrame:
    """The calendar days (UTC) on which at least one valid change happened."""
    return well_formed_changes(changes).select(F.to_date("ChangedAt").alias("day")).distinct()
