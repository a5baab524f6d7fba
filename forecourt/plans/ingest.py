"""Ingestion jobs: each reads one raw table, checks it and publishes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.procs import KNOWN_PROCS
from forecourt.plans.sqltext import CALLS_CTE, NINE, VALID_CHANGES_CTE
from forecourt.session import run_dir
from forecourt.sources import ingest
from forecourt.sources.snapshots import SnapshotStore
from forecourt.sources.tables import (read_calls, read_changes, read_colors, read_inventory,
                                      read_notes)


def _store(spark: SparkSession, job: str) -> SnapshotStore:
    return SnapshotStore(spark, run_dir(spark, job))


def ingest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle table, checked and published as snapshot version 0."""
    store = _store(spark, "ingest_inventory")
    snap = ingest.ingest_inventory(read_inventory(spark, data_dir), store)
    return store.read_snapshot(snap)


INGEST_INVENTORY_SQL = f"SELECT {NINE} FROM inventory_flat"


def ingest_vehicle_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colour dimension, checked and published; repeated codes reported aside."""
    store = _store(spark, "ingest_vehicle_color")
    snap, _report = ingest.ingest_vehicle_color(read_colors(spark, data_dir), store)
    return store.read_snapshot(snap)


INGEST_VEHICLE_COLOR_SQL = "SELECT ColorCode, ColorName FROM vehicle_color"


def ingest_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid changes, one per ChangeID; malformed ones go to quarantine."""
    store = _store(spark, "ingest_inventory_changes")
    valid, _quarantine = ingest.ingest_inventory_changes(read_changes(spark, data_dir), store)
    return store.read_snapshot(valid)


INGEST_INVENTORY_CHANGES_SQL = f"WITH {VALID_CHANGES_CTE} SELECT * FROM valid"


def ingest_proc_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, one per CallID, with normalised procedure names."""
    store = _store(spark, "ingest_proc_calls")
    snap = ingest.ingest_proc_calls(read_calls(spark, data_dir), store)
    return store.read_snapshot(snap)


_KNOWN_LIST = ", ".join(f"'{p}'" for p in KNOWN_PROCS)

INGEST_PROC_CALLS_SQL = (
    f"WITH {CALLS_CTE} SELECT CallID, proc, coalesce(proc IN ({_KNOWN_LIST}), false) AS known, "
    "ModelArg, IdArg, SoldArg, CalledAt, DurationMs, LogicalReads FROM calls")


def ingest_inventory_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes unchanged, flagged when they name no known vehicle."""
    store = _store(spark, "ingest_inventory_notes")
    snap = ingest.ingest_inventory_notes(read_notes(spark, data_dir), read_inventory(spark, data_dir), store)
    return store.read_snapshot(snap)


INGEST_INVENTORY_NOTES_SQL = (
    "SELECT n.NoteID, n.InventoryFlatID, n.NoteText, n.WrittenAt, NOT EXISTS (SELECT 1 "
    "FROM inventory_flat i WHERE i.InventoryFlatID = n.InventoryFlatID) AS orphan "
    "FROM inventory_notes n")
