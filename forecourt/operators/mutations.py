"""Bulk mutations and change-feed merges, expressed as new snapshots.

Nothing is changed in place: each function returns the table as it should
read after the mutation, and the caller writes it as a new snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import WIDE_BROADCAST_ROW_LIMIT, fits_broadcast
from forecourt.operators.lineage import materialize
from forecourt.sources.tables import INVENTORY_COLUMNS, INVENTORY_SCHEMA, NAME_LIMIT

ID = "InventoryFlatID"
# Columns a change after-image carries into the vehicle table.
IMAGE_COLUMNS = ["ModelName", "PackageName", "ColorCode", "InvoicePrice", "MSRP", "Sold"]


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def land_cruiser_without_special_edition() -> Column:
    """Land Cruisers whose package is not Special Edition, both exact."""
    return (F.col("ModelName") == F.lit("Land Cruiser")) & (
        F.col("PackageName") != F.lit("Special Edition"))


def update_set(df: DataFrame, assignments: dict[str, Column]) -> DataFrame:
    """Assign new values to columns on every row; other columns unchanged."""
    return df.withColumns(assignments)


def sold_only_land_cruisers() -> dict[str, Column]:
    """Sold is true exactly for 'Land Cruiser', false for all others."""
    return {"Sold": F.coalesce(F.col("ModelName") == F.lit("Land Cruiser"), F.lit(False))}


def skewed_inventory(df: DataFrame) -> DataFrame:
    """The vehicle table after the Land Cruiser delete and the sold update."""
    return update_set(delete_where(df, land_cruiser_without_special_edition()),
                      sold_only_land_cruisers())


def normalised_change_type() -> Column:
    return F.upper(F.regexp_replace(F.col("ChangeType"), "^\\s+|\\s+$", ""))


def change_problem() -> Column:
    """The first reason a change row is malformed, or NULL when it is valid."""
    kind = normalised_change_type()
    return (F.when(F.col(ID).isNull(), F.lit("missing_id"))
            .when(kind.isNull() | ~kind.isin("I", "U", "D"), F.lit("bad_type"))
            .when(kind.isin("I", "U") & (F.length("ModelName") > NAME_LIMIT), F.lit("model_too_long")))


def classify_changes(changes: DataFrame) -> DataFrame:
    """Change rows with ``ChangeType`` normalised and a ``_problem`` column."""
    return changes.withColumn("_problem", change_problem()).withColumn(
        "ChangeType", normalised_change_type())


def well_formed_changes(changes: DataFrame) -> DataFrame:
    """Changes without a problem, redelivered copies included."""
    return classify_changes(changes).where(F.col("_problem").isNull()).drop("_problem")


def valid_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct ChangeID among valid changes.

    Rows sharing a ChangeID are identical redelivered copies, so a distinct
    over whole rows keeps exactly one per ChangeID, as a hash aggregation
    (a first-value pick per key would fall back to sort-based aggregation).
    """
    return well_formed_changes(changes).distinct()


def quarantined_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct ChangeID of a malformed change, with its reason."""
    c = classify_changes(changes)
    return (c.where(F.col("_problem").isNotNull())
            .select("ChangeID", F.col("_problem").alias("reason"))
            .distinct())


def winning_changes(valid: DataFrame) -> DataFrame:
    """The change that decides each vehicle: latest ChangedAt, then ChangeID.

    A max over a struct ordered by (ChangedAt, ChangeID) is associative, so
    it aggregates partially on the map side and a vehicle with many changes
    never concentrates its rows in one task.
    """
    image = F.struct(F.col("ChangedAt"), F.col("ChangeID"), F.col("ChangeType"),
                     *[F.col(c) for c in IMAGE_COLUMNS])
    return (valid.groupBy(ID).agg(F.max(image).alias("_w"))
            .select(ID, "_w.*"))


def apply_winners(base: DataFrame, winners: DataFrame,
                  max_broadcast_rows: int = WIDE_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Upsert winning changes into the vehicle table.

    A D winner removes the vehicle; an I or U winner replaces the after-image
    columns and keeps VIN and DateReceived of the stored row (NULL for a
    vehicle the table does not hold). The winners are materialised once;
    when they fit a broadcast, the wide base table is never shuffled: it is
    scanned once joined to the broadcast winners, and once more, ids only, to
    find which winners are new. Otherwise one full outer join on the unique
    id does the work (no key repeats on either side, so no skew).
    """
    winners = materialize(winners)
    if fits_broadcast(winners, max_broadcast_rows):
        return _apply_broadcast(base, winners)
    return _apply_shuffled(base, winners)


def _image(has_winner: Column, base_prefix: str, winner_prefix: str) -> list[Column]:
    out = []
    for c in INVENTORY_COLUMNS:
        if c == ID:
            out.append(F.coalesce(F.col(f"{base_prefix}.{ID}"), F.col(f"{winner_prefix}.{ID}")).alias(ID))
        elif c in IMAGE_COLUMNS:
            out.append(F.when(has_winner, F.col(f"{winner_prefix}.{c}"))
                       .otherwise(F.col(f"{base_prefix}.{c}")).alias(c))
        else:
            out.append(F.col(f"{base_prefix}.{c}").alias(c))
    return out


def _apply_shuffled(base: DataFrame, winners: DataFrame) -> DataFrame:
    joined = base.alias("b").join(winners.alias("w"), F.col(f"b.{ID}") == F.col(f"w.{ID}"), "full_outer")
    has_winner = F.col(f"w.{ID}").isNotNull()
    keep = (~has_winner) | (F.col("w.ChangeType") != F.lit("D"))
    return joined.where(keep).select(*_image(has_winner, "b", "w"))


def _held_ids(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Ids of winners the base table holds: a broadcast semi-join, ids only."""
    return base.select(ID).join(F.broadcast(winners.select(ID)), ID, "left_semi")


def _apply_broadcast(base: DataFrame, winners: DataFrame) -> DataFrame:
    joined = base.alias("b").join(F.broadcast(winners).alias("w"),
                                  F.col(f"b.{ID}") == F.col(f"w.{ID}"), "left")
    has_winner = F.col(f"w.{ID}").isNotNull()
    keep = (~has_winner) | (F.col("w.ChangeType") != F.lit("D"))
    kept = joined.where(keep).select(*_image(has_winner, "b", "w"))
    new = (winners.join(_held_ids(base, winners), ID, "left_anti")
           .where(F.col("ChangeType") != F.lit("D")))
    inserted = new.select(*[F.col(c) if c == ID or c in IMAGE_COLUMNS
                            else F.lit(None).cast(INVENTORY_SCHEMA[c].dataType).alias(c)
                            for c in INVENTORY_COLUMNS])
    return kept.unionByName(inserted)


def diff_against_winners(base: DataFrame, winners: DataFrame,
                         max_broadcast_rows: int = WIDE_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Vehicles that applying ``winners`` to ``base`` adds, removes or changes.

    Only vehicles with a winning change can differ, so the diff needs the
    base rows of those vehicles alone: with broadcastable winners the base is
    scanned without a shuffle. Otherwise one join finds the stored row of each
    winner, or that there is none. (A second join of the bare ids would pack
    very many of them into one task, as they take so few bytes.) A vehicle
    whose winner restates its stored values is not changed.
    """
    winners = materialize(winners)
    image_same = F.lit(True)
    for c in IMAGE_COLUMNS:
        image_same = image_same & F.col(f"b.{c}").eqNullSafe(F.col(f"w.{c}"))
    deleted, stored = F.col("w.ChangeType") == F.lit("D"), F.col(f"b.{ID}").isNotNull()
    same_id = F.col(f"b.{ID}") == F.col(f"w.{ID}")
    status = (F.when(deleted & stored, F.lit("removed"))
              .when(~deleted & ~stored, F.lit("added"))
              .when(~deleted & ~image_same, F.lit("changed")))
    if not fits_broadcast(winners, max_broadcast_rows):
        joined = winners.alias("w").join(base.alias("b"), same_id, "left")
        return joined.select(F.col(f"w.{ID}").alias(ID), status.alias("change")).where(F.col("change").isNotNull())
    held = base.alias("b").join(F.broadcast(winners).alias("w"), same_id, "inner")
    changed = (held.select(F.col(f"b.{ID}").alias(ID), status.alias("change"))
               .where(F.col("change").isNotNull()))
    new = winners.join(_held_ids(base, winners), ID, "left_anti")
    added = new.where(F.col("ChangeType") != F.lit("D")).select(ID, F.lit("added").alias("change"))
    return changed.unionByName(added)


def merge_changes(base: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """The vehicle table after every valid change (up to ``as_of`` if given).

    Load time plays no part: a late change counts in full by its event time.
    """
    valid = valid_changes(changes)
    if as_of is not None:
        valid = valid.where(F.col("ChangedAt") <= F.lit(utc_instant(as_of)))
    return apply_winners(base, winning_changes(valid))


def utc_instant(value) -> dt.datetime:
    """An instant from a datetime or ISO text; values without a zone are UTC."""
    moment = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return moment if moment.tzinfo is not None else moment.replace(tzinfo=dt.timezone.utc)


def diff_snapshots(before: DataFrame, after: DataFrame, key: str = ID) -> DataFrame:
    """Vehicles added, removed or changed between two snapshots.

    One shuffle join on the unique key; columns compare NULL-safely.
    """
    cols = [c for c in before.columns if c != key]
    b, a = before.alias("b"), after.alias("a")
    joined = b.join(a, F.col(f"b.{key}") == F.col(f"a.{key}"), "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    change = (F.when(F.col(f"b.{key}").isNull(), F.lit("added"))
              .when(F.col(f"a.{key}").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return (joined.select(F.coalesce(F.col(f"b.{key}"), F.col(f"a.{key}")).alias(key),
                          change.alias("change"))
            .where(F.col("change").isNotNull()))
