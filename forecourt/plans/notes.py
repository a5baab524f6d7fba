"""Jobs over the free-text notes on vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import mentions
from forecourt.operators.listing import list_vehicles
from forecourt.operators.mutations import merge_changes
from forecourt.plans.mutations import base_store
from forecourt.plans.sqltext import merged_sql, proper_case_sql
from forecourt.sources.snapshots import source_id
from forecourt.sources.tables import INVENTORY_SCHEMA, read_changes, read_colors, read_inventory, read_notes


def find_model_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The models each note mentions, and whether the note's own vehicle is of that model."""
    return mentions.model_mentions(read_notes(spark, data_dir), read_inventory(spark, data_dir))


FIND_MODEL_MENTIONS_SQL = (
    "WITH models AS (SELECT DISTINCT lower(trim(ModelName, ' ')) AS model FROM inventory_flat "
    "WHERE trim(ModelName, ' ') <> '') SELECT NoteID, model, "
    "coalesce(lower(trim(i.ModelName, ' ')) = model, false) AS own FROM inventory_notes n JOIN models "
    "ON contains(lower(NoteText), model) AND regexp_matches(lower(NoteText), "
    "'(^|[^\\p{L}\\p{Nd}])' || regexp_escape(model) || '($|[^\\p{L}\\p{Nd}])') "
    "LEFT JOIN inventory_flat i ON i.InventoryFlatID = n.InventoryFlatID")


def vehicle_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable row per current vehicle, with its colour names and newest note, written as a table."""
    store, base = base_store(spark, data_dir, "vehicle_listing")
    changes, notes = read_changes(spark, data_dir), read_notes(spark, data_dir)
    current = merge_changes(store.read_snapshot(base, INVENTORY_SCHEMA), changes)
    listing = list_vehicles(current, read_colors(spark, data_dir), notes)
    source = "+".join([base.snapshot_id, source_id(spark, changes), source_id(spark, notes)])
    return store.read_snapshot(store.write(listing, "vehicle_listing", source))


VEHICLE_LISTING_SQL = (
    f"WITH merged AS ({merged_sql()}), named AS (SELECT ColorCode, "
    f"list_sort(list(DISTINCT {proper_case_sql('ColorName')}) FILTER ({proper_case_sql('ColorName')} IS NOT NULL)) "
    "AS colors FROM vehicle_color GROUP BY ColorCode), "
    "counted AS (SELECT InventoryFlatID, count(*) AS n_notes FROM inventory_notes GROUP BY InventoryFlatID), "
    "newest AS (SELECT InventoryFlatID, left(NoteText, 8000) AS note FROM inventory_notes WHERE NoteText <> '' "
    "QUALIFY row_number() OVER (PARTITION BY InventoryFlatID ORDER BY WrittenAt DESC, NoteID DESC) = 1) "
    "SELECT m.InventoryFlatID, ModelName, PackageName, MSRP, Sold, coalesce(colors, []), coalesce(n_notes, 0), "
    f"{proper_case_sql('note')} FROM merged m LEFT JOIN named USING (ColorCode) "
    "LEFT JOIN counted c ON c.InventoryFlatID = m.InventoryFlatID LEFT JOIN newest n ON n.InventoryFlatID = m.InventoryFlatID")
