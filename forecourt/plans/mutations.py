"""Mutations written as snapshots, and merges of the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import aggregates, layouts, mutations, standards, upkeep
from forecourt.plans.sqltext import NINE, SKEWED_CTE, merged_sql
from forecourt.session import run_dir, shared_dir
from forecourt.sources.snapshots import Snapshot, SnapshotStore, source_id
from forecourt.sources.tables import (INVENTORY_SCHEMA, read_changes, read_colors, read_inventory,
                                      table_path)


def base_store(spark: SparkSession, data_dir: str, job: str) -> tuple[SnapshotStore, Snapshot]:
    """A fresh store for one run whose version 0 is the raw vehicle table.

    Version 0 points at the input files; they are read, never copied or
    changed.
    """
    store = SnapshotStore(spark, run_dir(spark, job))
    raw = read_inventory(spark, data_dir)
    base = store.register_external("inventory_flat", table_path(data_dir, "inventory_flat"),
                                   INVENTORY_SCHEMA, source_id(spark, raw))
    return store, base


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete Land Cruisers that are not Special Edition, as a new snapshot."""
    store, base = base_store(spark, data_dir, "delete_where")
    out = mutations.delete_where(store.read_snapshot(base, INVENTORY_SCHEMA),
                                 mutations.land_cruiser_without_special_edition())
    snap = store.write(out, "inventory_flat", base.snapshot_id)
    return store.read_snapshot(snap, INVENTORY_SCHEMA)


DELETE_WHERE_SQL = (
    f"SELECT {NINE} FROM inventory_flat WHERE NOT coalesce(ModelName = 'Land Cruiser' "
    "AND PackageName <> 'Special Edition', false)")


def update_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exactly the Land Cruisers sold, as a new snapshot."""
    store, base = base_store(spark, data_dir, "update_set")
    out = mutations.update_set(store.read_snapshot(base, INVENTORY_SCHEMA),
                               mutations.sold_only_land_cruisers())
    snap = store.write(out, "inventory_flat", base.snapshot_id)
    return store.read_snapshot(snap, INVENTORY_SCHEMA)


UPDATE_SET_SQL = (
    "SELECT InventoryFlatID, VIN, ModelName, PackageName, ColorCode, InvoicePrice, MSRP, "
    "coalesce(ModelName = 'Land Cruiser', false) AS Sold, DateReceived FROM inventory_flat")


def rewrite_land_cruiser_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, delete, mark sold, write the snapshot, rebuild the Sold copy, profile again."""
    store, base = base_store(spark, data_dir, "rewrite_land_cruiser_skew")
    before = store.read_snapshot(base, INVENTORY_SCHEMA)
    store.write(aggregates.count_by_model_sold(before), "profile_model_sold", base.snapshot_id)
    rewritten = mutations.skewed_inventory(before)
    snap = store.write(rewritten, "inventory_flat", base.snapshot_id)
    current = store.read_snapshot(snap, INVENTORY_SCHEMA)
    layouts.rebuild_copy(store, "by_sold", current, ["Sold"], [], snap.snapshot_id)
    return aggregates.count_by_model_sold(current)


REWRITE_LAND_CRUISER_SKEW_SQL = (
    f"WITH {SKEWED_CTE} SELECT ModelName, Sold, count(*) AS totals FROM skewed "
    "GROUP BY ModelName, Sold")


def merge_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid change feed into the vehicle table as version 1.

    Malformed changes are written to a quarantine table; version 0 (the input)
    stays readable. The result depends only on the inputs, so a rerun writes
    the same rows.
    """
    store, base = base_store(spark, data_dir, "merge_inventory_changes")
    changes = read_changes(spark, data_dir)
    src = source_id(spark, changes)
    store.write(mutations.quarantined_changes(changes), "inventory_changes_quarantine", src)
    merged = mutations.merge_changes(store.read_snapshot(base, INVENTORY_SCHEMA), changes)
    snap = store.write(merged, "inventory_flat", f"{base.snapshot_id}+{src}")
    return store.read_snapshot(snap, INVENTORY_SCHEMA)


MERGE_INVENTORY_CHANGES_SQL = merged_sql()

def maintain_inventory(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       rows_per_bucket: int = upkeep.ROWS_PER_FILE) -> DataFrame:
    """The vehicle table kept in buckets of its id, with the change feed merged in.

    The table lives in ``store_dir``, by default a fixed place in the shared folder. It
    is dealt to buckets once; from then on a feed of any size is merged without
    shuffling it, and a feed that was merged before is not merged again. Every state
    stays readable.
    """
    store = SnapshotStore(spark, store_dir or f"{shared_dir(spark)}/forecourt/inventory")
    vehicles, changes = read_inventory(spark, data_dir), read_changes(spark, data_dir)
    stored = source_id(spark, vehicles)
    merged = f"{stored}+{source_id(spark, changes)}"
    base = upkeep.ensure_bucketed(store, "inventory_flat", vehicles, stored, rows_per_bucket)
    snap = store.find("inventory_flat", merged) or upkeep.merge_bucketed(
        store, base, mutations.winning_changes(mutations.valid_changes(changes)), merged)
    return store.read_snapshot(snap)


MAINTAIN_INVENTORY_SQL = merged_sql()

AS_OF_DEFAULT = "2025-04-01 00:00:00"


def inventory_as_of(spark: SparkSession, data_dir: str, t: str = AS_OF_DEFAULT) -> DataFrame:
    """The vehicle table as it stood at ``t`` (UTC), by event time."""
    return mutations.merge_changes(read_inventory(spark, data_dir), read_changes(spark, data_dir),
                                   as_of=t)


INVENTORY_AS_OF_SQL = merged_sql("ChangedAt <= TIMESTAMPTZ '2025-04-01 00:00:00+00'")


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles added, removed or changed by merging the change feed.

    Only vehicles with a winning change can differ, so the diff is taken
    against the winners instead of joining two full snapshots.
    """
    before = read_inventory(spark, data_dir)
    winners = mutations.winning_changes(mutations.valid_changes(read_changes(spark, data_dir)))
    return mutations.diff_against_winners(before, winners)


DIFF_SNAPSHOTS_SQL = (
    f"WITH after AS ({MERGE_INVENTORY_CHANGES_SQL}) "
    "SELECT coalesce(b.InventoryFlatID, a.InventoryFlatID) AS InventoryFlatID, "
    "CASE WHEN b.InventoryFlatID IS NULL THEN 'added' WHEN a.InventoryFlatID IS NULL THEN 'removed' "
    "ELSE 'changed' END AS change FROM inventory_flat b FULL OUTER JOIN after a "
    "ON b.InventoryFlatID = a.InventoryFlatID WHERE b.InventoryFlatID IS NULL "
    "OR a.InventoryFlatID IS NULL OR "
    + " OR ".join(f"b.{c} IS DISTINCT FROM a.{c}" for c in
                  ["VIN", "ModelName", "PackageName", "ColorCode", "InvoicePrice", "MSRP", "Sold",
                   "DateReceived"])
)


def standardise_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One spelling per model, package and colour code, written as a new snapshot.

    What was replaced by what, in how many rows, is written beside it.
    """
    store, base = base_store(spark, data_dir, "standardise_inventory")
    rewritten, report = standards.standardise(
        store.read_snapshot(base, INVENTORY_SCHEMA), ["ModelName", "PackageName"],
        {"ColorCode": read_colors(spark, data_dir).select("ColorCode")})
    store.write(report, "inventory_flat_replacements", base.snapshot_id)
    return store.read_snapshot(store.write(rewritten, "inventory_flat", base.snapshot_id), INVENTORY_SCHEMA)


def _leading_sql(column: str) -> str:
    """The leading spelling per folded value of ``column``, as a DuckDB subquery."""
    counted = (f"SELECT trim({column}, ' ') AS standard, count(*) AS n FROM inventory_flat "
               f"WHERE {column} IS NOT NULL GROUP BY trim({column}, ' ')")
    return (f"(SELECT lower(standard) AS kind, standard FROM ({counted}) "
            "QUALIFY row_number() OVER (PARTITION BY lower(standard) ORDER BY n DESC, standard) = 1)")


STANDARDISE_INVENTORY_SQL = (
    "SELECT InventoryFlatID, VIN, m.standard AS ModelName, p.standard AS PackageName, "
    "CASE WHEN i.ColorCode IN (SELECT ColorCode FROM vehicle_color) THEN i.ColorCode "
    "ELSE coalesce(c.standard, i.ColorCode) END AS ColorCode, InvoicePrice, MSRP, Sold, DateReceived "
    f"FROM inventory_flat i LEFT JOIN {_leading_sql('ModelName')} m ON m.kind = lower(trim(i.ModelName, ' ')) "
    f"LEFT JOIN {_leading_sql('PackageName')} p ON p.kind = lower(trim(i.PackageName, ' ')) "
    "LEFT JOIN (SELECT lower(trim(ColorCode, ' ')) AS kind, min(ColorCode) AS standard FROM vehicle_color "
    "GROUP BY kind) c ON c.kind = lower(trim(i.ColorCode, ' '))")
