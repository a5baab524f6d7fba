"""Ingestion: read raw tables with declared schemas, check them, publish.

Each ingest checks the promises its later jobs rely on (unique, non-NULL
keys, declared text lengths), fails before committing anything when a check
fails, and publishes the table as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.procs import is_known_proc, normalise_proc
from forecourt.operators.joins import bounded_broadcast, fits_broadcast
from forecourt.operators.lineage import materialize
from forecourt.operators.mutations import quarantined_changes, valid_changes
from forecourt.sources.snapshots import Snapshot, SnapshotStore, source_id
from forecourt.sources.tables import NAME_LIMIT


class IngestError(ValueError):
    """A raw table breaks a promise its readers rely on."""


def check_table(df: DataFrame, key: str | None = None, not_null: tuple[str, ...] = (),
                max_lengths: dict[str, int] | None = None) -> None:
    """Fail unless the table keeps its promises, checked in one pass.

    ``key`` must be never NULL and never repeated; ``not_null`` columns never
    NULL; ``max_lengths`` columns no longer than their limit. With a key, the
    other checks ride along in the grouped count the uniqueness check needs
    anyway (partial aggregation first), so the table is read once; the
    summary that reaches the driver is a single row.
    """
    max_lengths = max_lengths or {}
    null_aggs = [F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(not_null)]
    len_aggs = [F.max(F.length(c)).alias(f"_len{i}") for i, c in enumerate(max_lengths)]
    if key is None:
        summary = df.agg(*null_aggs, *len_aggs, F.count(F.lit(1)).alias("_rows")).first()
    else:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *null_aggs, *len_aggs)
        summary = per_key.agg(
            F.max("_n").alias("_most"),
            F.count_if(F.col(key).isNull()).alias("_null_key"),
            *[F.sum(f"_null{i}").alias(f"_null{i}") for i in range(len(not_null))],
            *[F.max(f"_len{i}").alias(f"_len{i}") for i in range(len(max_lengths))]).first()
        if summary["_null_key"]:
            raise IngestError(f"{key} is NULL in some rows")
        if (summary["_most"] or 0) > 1:
            raise IngestError(f"{key} is repeated")
    for i, c in enumerate(not_null):
        if summary[f"_null{i}"]:
            raise IngestError(f"{c} is NULL in some rows")
    for i, (c, limit) in enumerate(max_lengths.items()):
        if (summary[f"_len{i}"] or 0) > limit:
            raise IngestError(f"{c} holds values longer than {limit} characters")


def ingest_inventory(raw: DataFrame, store: SnapshotStore, table: str = "inventory_flat") -> Snapshot:
    """Check ids and model lengths, then publish the vehicle table as a version."""
    check_table(raw, key="InventoryFlatID", max_lengths={"ModelName": NAME_LIMIT})
    return store.write(raw, table, source_id(raw.sparkSession, raw))


def repeated_codes(colors: DataFrame) -> DataFrame:
    return (colors.groupBy("ColorCode").agg(F.count(F.lit(1)).alias("n_listed"))
            .where(F.col("n_listed") > 1))


def ingest_vehicle_color(raw: DataFrame, store: SnapshotStore,
                         table: str = "vehicle_color") -> tuple[Snapshot, Snapshot]:
    """Check the colour dimension, report repeated codes, publish both."""
    check_table(raw, not_null=("ColorCode",), max_lengths={"ColorName": NAME_LIMIT})
    src = source_id(raw.sparkSession, raw)
    report = store.write(repeated_codes(raw), f"{table}_repeated_codes", src)
    return store.write(raw, table, src), report


def ingest_inventory_changes(raw: DataFrame, store: SnapshotStore,
                             table: str = "inventory_changes") -> tuple[Snapshot, Snapshot]:
    """Drop redelivered copies, quarantine malformed changes, publish the valid ones."""
    src = source_id(raw.sparkSession, raw)
    quarantine = store.write(quarantined_changes(raw), f"{table}_quarantine", src)
    valid = store.write(valid_changes(raw), table, src)
    return valid, quarantine


def calls_with_proc(raw: DataFrame) -> DataFrame:
    """One row per CallID with the normalised procedure name and whether it is known.

    Lines sharing a CallID are identical copies, so a distinct over whole
    rows keeps one per CallID with a hash aggregation.
    """
    proc = normalise_proc("ProcName")
    return (raw.distinct()
            .select("CallID", proc.alias("proc"), is_known_proc(proc).alias("known"),
                    "ModelArg", "IdArg", "SoldArg", "CalledAt", "DurationMs", "LogicalReads"))


def ingest_proc_calls(raw: DataFrame, store: SnapshotStore, table: str = "proc_calls") -> Snapshot:
    return store.write(calls_with_proc(raw), table, source_id(raw.sparkSession, raw))


def notes_with_orphan_flag(notes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Notes with ``orphan``: no vehicle of that id exists (or the id is NULL).

    The vehicle ids the notes name are usually far fewer than the vehicles:
    when they fit a broadcast, the vehicle table is only scanned (ids only)
    against them, never shuffled, and the notes meet the small set of known
    ids. Otherwise the notes meet the unique vehicle ids in one shuffle join
    (adaptive execution splits a vehicle with very many notes). Notes with a
    NULL id never enter a join, so they cannot pile up in one task.
    """
    cols = ["NoteID", "InventoryFlatID", "NoteText", "WrittenAt"]
    keyed = notes.where(F.col("InventoryFlatID").isNotNull())
    named = materialize(keyed.select("InventoryFlatID").distinct())
    if fits_broadcast(named):
        known = (vehicles.select("InventoryFlatID")
                 .join(F.broadcast(named), "InventoryFlatID", "left_semi"))
        ids = bounded_broadcast(materialize(known))
    else:
        ids = vehicles.select("InventoryFlatID")
    hits = ids.select(F.col("InventoryFlatID").alias("_vid"), F.lit(True).alias("_hit"))
    matched = (keyed.join(hits, F.col("InventoryFlatID") == F.col("_vid"), "left")
               .select(*cols, F.col("_hit").isNull().alias("orphan")))
    unkeyed = notes.where(F.col("InventoryFlatID").isNull()).select(*cols, F.lit(True).alias("orphan"))
    return matched.unionByName(unkeyed)


def ingest_inventory_notes(notes: DataFrame, vehicles: DataFrame, store: SnapshotStore,
                           table: str = "inventory_notes") -> Snapshot:
    check_table(notes, key="NoteID")
    return store.write(notes_with_orphan_flag(notes, vehicles), table,
                       source_id(notes.sparkSession, notes))
