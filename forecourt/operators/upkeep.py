"""Tables and read copies that are kept up to date instead of being built again.

A copy is a list of files, each sorted by the key and holding a narrow range of it.
A change rewrites only the files that hold a row it alters; all other files are
listed again as they are. Every state of the copy stays readable under the snapshot
it belongs to, so a later run finds the copy it needs and builds nothing.

The vehicle table itself is kept in buckets of its id, which a merge leaves in place.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import WIDE_BROADCAST_ROW_LIMIT, bounded_broadcast
from forecourt.operators.layouts import CopyInfo, copy_table, read_copy
from forecourt.operators.lineage import materialize
from forecourt.operators.mutations import ID, apply_winners
from forecourt.sources.snapshots import Buckets, Snapshot, SnapshotStore

# Rows in one file of a copy, the least that an altered row makes rewrite, or in one bucket.
ROWS_PER_FILE = 1_000_000


def find_copy(store: SnapshotStore, name: str, source: str) -> CopyInfo | None:
    """The copy ``name`` as it stood for the snapshot ``source``, if there is one."""
    for version in reversed(store.versions(copy_table(name))):
        snap = store.snapshot(copy_table(name), version)
        if snap.source == source:
            meta = store.meta(snap)
            if meta.get("state") == "live":
                return CopyInfo(name, snap, source, meta["layout"], tuple(meta["keys"]))
    return None


def _write_sorted(store: SnapshotStore, name: str, rows: DataFrame, keys: list[str], source: str,
                  rows_per_file: int) -> list[str]:
    """Write ``rows`` sorted by ``keys`` and the id; returns the files."""
    order = [*keys, ID]
    part = store.write(rows.repartitionByRange(*order).sortWithinPartitions(*order), f"{copy_table(name)}_rows",
                       source, options={"maxRecordsPerFile": rows_per_file})
    return [unquote(path) for path in store.read_snapshot(part).inputFiles()]


def _commit(store: SnapshotStore, name: str, files: list[str], schema: str, keys: list[str], source: str) -> CopyInfo:
    snap = store.write_manifest_only(copy_table(name), source, {
        "files": files, "schema": schema, "layout": "ordered", "keys": keys, "state": "live"})
    return CopyInfo(name, snap, source, "ordered", tuple(keys))


def ensure_copy(store: SnapshotStore, name: str, df: DataFrame, keys: list[str], include: list[str], source: str,
                rows_per_file: int = ROWS_PER_FILE) -> CopyInfo:
    """The copy of ``keys + include`` of the snapshot ``source``, written only if it is not there yet."""
    found = find_copy(store, name, source)
    if found:
        return found
    rows = df.select(ID, *keys, *include)
    return _commit(store, name, _write_sorted(store, name, rows, keys, source, rows_per_file),
                   rows.schema.json(), keys, source)


def update_copy(store: SnapshotStore, copy: CopyInfo, winners: DataFrame, source: str,
                rows_per_file: int = ROWS_PER_FILE) -> CopyInfo:
    """Bring ``copy`` in step with the snapshot ``source``, its own with ``winners`` applied.

    ``winners`` holds the deciding change of each changed vehicle. One that restates
    what the copy holds alters nothing. New and altered rows are sorted into files of
    their own, together with the rest of the files they came from; where many small
    updates leave many small files, building the copy anew tidies it up.
    """
    rows = read_copy(store, copy)
    columns = [name for name in rows.columns if name != ID]
    winners = materialize(winners.select(ID, "ChangeType", *columns))
    current = F.col("w.ChangeType") != "D"
    for name in columns:
        current = current & F.col(f"w.{name}").eqNullSafe(F.col(f"c.{name}"))
    held = materialize(
        rows.select("*", F.col("_metadata.file_name").alias("_file")).alias("c")
        .join(bounded_broadcast(winners, WIDE_BROADCAST_ROW_LIMIT).alias("w"), ID)
        .select(ID, "_file", current.alias("_current")))
    altered = held.where(~F.col("_current"))
    fresh = (winners.where("ChangeType <> 'D'")
             .join(bounded_broadcast(held.where("_current").select(ID)), ID, "left_anti").select(rows.columns))
    names = {row[0] for row in altered.select("_file").distinct().collect()}  # unique to one write
    files, touched = [], []
    for path in store.meta(copy.snapshot)["files"]:
        (touched if path.rpartition("/")[2] in names else files).append(path)
    if touched:
        rest = store.spark.read.schema(rows.schema).parquet(*touched)
        fresh = fresh.union(rest.join(bounded_broadcast(altered.select(ID)), ID, "left_anti").select(rows.columns))
    if touched or not fresh.isEmpty():
        files += _write_sorted(store, copy.name, fresh, list(copy.keys), source, rows_per_file)
    return _commit(store, copy.name, files, rows.schema.json(), list(copy.keys), source)


def answer_models(rows: DataFrame, arguments: DataFrame) -> DataFrame:
    """(model_arg, rows, msrp): vehicles of each model in ``arguments`` and the sum of their list prices."""
    asked = bounded_broadcast(arguments)
    return (rows.join(asked, F.col("ModelName") == F.col("model_arg")).groupBy("model_arg")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("MSRP").alias("msrp")))


def ensure_bucketed(store: SnapshotStore, table: str, df: DataFrame, source: str,
                    rows_per_bucket: int = ROWS_PER_FILE) -> Snapshot:
    """The version of ``table`` made from ``source``; written in buckets of the id if it is not there yet.

    The number of buckets follows the number of rows. Ids are unique, so buckets are
    about equally large.
    """
    found = store.find(table, source)
    if found:
        return found
    buckets = Buckets(ID, max(1, -(-df.count() // rows_per_bucket)))
    return store.write(df.repartition(buckets.number, ID), table, source, buckets=buckets)


def merge_bucketed(store: SnapshotStore, base: Snapshot, winners: DataFrame, source: str) -> Snapshot:
    """Apply ``winners`` to the bucketed version ``base`` and write the next one in the same buckets.

    Only the winners are shuffled, to the buckets of their ids, however many they are.
    """
    merged = apply_winners(store.read_snapshot(base), winners, max_broadcast_rows=-1)
    return store.write(merged, base.table, source, buckets=Buckets(**store.meta(base)["buckets"]))
