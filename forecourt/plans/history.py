"""The vehicle table over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import history, mutations
from forecourt.plans.mutations import base_store
from forecourt.plans.sqltext import VALID_CHANGES_CTE
from forecourt.sources.snapshots import source_id
from forecourt.sources.tables import INVENTORY_SCHEMA, read_changes, read_inventory


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every vehicle with the time it was valid, written as a table.

    A past state is the versions valid at that instant. Malformed changes go to a
    quarantine table.
    """
    store, base = base_store(spark, data_dir, "vehicle_history")
    changes = read_changes(spark, data_dir)
    src = source_id(spark, changes)
    store.write(mutations.quarantined_changes(changes), "inventory_changes_quarantine", src)
    versions = history.vehicle_versions(store.read_snapshot(base, INVENTORY_SCHEMA), changes)
    return store.read_snapshot(store.write(versions, "vehicle_history", f"{base.snapshot_id}+{src}"))


_VERSIONS_CTE = (
    f"{VALID_CHANGES_CTE}, counted AS (SELECT * FROM valid QUALIFY row_number() OVER ("
    "PARTITION BY InventoryFlatID, ChangedAt ORDER BY ChangeID DESC) = 1), "
    "timed AS (SELECT *, lead(ChangedAt) OVER (PARTITION BY InventoryFlatID ORDER BY ChangedAt) AS valid_to "
    "FROM counted), versions AS ("
    "SELECT InventoryFlatID, NULL::TIMESTAMPTZ AS valid_from, "
    "(SELECT min(ChangedAt) FROM counted c WHERE c.InventoryFlatID = i.InventoryFlatID)::TIMESTAMPTZ AS valid_to, "
    "VIN, ModelName, PackageName, ColorCode, InvoicePrice, MSRP, Sold, DateReceived FROM inventory_flat i "
    "UNION ALL SELECT t.InventoryFlatID, t.ChangedAt, t.valid_to, i.VIN, t.ModelName, t.PackageName, t.ColorCode, "
    "t.InvoicePrice, t.MSRP, t.Sold, i.DateReceived FROM timed t LEFT JOIN inventory_flat i "
    "ON i.InventoryFlatID = t.InventoryFlatID WHERE t.ChangeType <> 'D')")

VEHICLE_HISTORY_SQL = f"WITH {_VERSIONS_CTE} SELECT * FROM versions"


def stock_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles present, sold, and the price of those for sale, per model at the end of each day of changes."""
    changes = read_changes(spark, data_dir)
    versions = history.vehicle_versions(read_inventory(spark, data_dir), changes)
    return history.stock_by_day(versions, history.days_with_changes(changes))


# States each day's table by its own filter over the versions.
STOCK_BY_DAY_SQL = (
    f"WITH {_VERSIONS_CTE}, days AS (SELECT DISTINCT ChangedAt::DATE AS day FROM valid) "
    "SELECT day, ModelName, count(*) AS n_vehicles, count(*) FILTER (Sold) AS n_sold, "
    "sum(MSRP) FILTER (NOT Sold)::DECIMAL(29,4) AS unsold_msrp FROM days JOIN versions "
    "ON (valid_from IS NULL OR valid_from::DATE <= day) AND (valid_to IS NULL OR valid_to::DATE > day) "
    "GROUP BY day, ModelName")
