"""Read-optimised copies of the vehicle table.

A copy holds a few columns of a snapshot, laid out for one access path:

* ordered by a key (Parquet min/max statistics then skip files and row
  groups for an equality lookup on that key), or
* split into folders by one or more keys (a filter or a join on the key
  reads only matching folders, through static or dynamic partition pruning).
  A key with many values is dealt to a fixed number of folders by its hash, so
  the number of files does not grow with that of its values.

Folder values are encoded with a leading ``v`` so that '' and NULL stay
distinct (plain folder partitioning stores both as the default partition),
and copies are always read back with an explicit schema so no folder value
is re-typed. Each copy records the snapshot it was built from; readers
refuse a copy built from another snapshot. Copies are versioned: a rebuild
writes a new version and dropping a copy commits a marker, so nothing is
removed under a concurrent reader.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.joins import bounded_broadcast
from forecourt.sources.snapshots import Snapshot, SnapshotStore

PART_SUFFIX = "__part"


class StaleCopyError(RuntimeError):
    """A copy was built from a different snapshot than the one being read."""


@dataclass(frozen=True)
class CopyInfo:
    name: str
    snapshot: Snapshot
    source: str
    layout: str
    keys: tuple[str, ...]


def part_column(key: str) -> str:
    return f"{key}{PART_SUFFIX}"


def encode_part(c: Column) -> Column:
    """Folder value of a key: 'v' + its text; NULL stays NULL."""
    return F.concat(F.lit("v"), c.cast("string"))


def encode_hashed(c: Column, folders: int) -> Column:
    """Folder value of a key with many values: one of ``folders`` numbers; NULL stays NULL."""
    return encode_part(F.pmod(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(folders)))


def encode_value(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "v" + ("true" if value else "false")
    return f"v{value}"


def part_equals(key: str, value) -> Column:
    """Pruning filter on the folder column of ``key`` for one value."""
    enc = encode_value(value)
    if enc is None:
        return F.col(part_column(key)).isNull()
    return F.col(part_column(key)) == F.lit(enc)


def copy_table(name: str) -> str:
    return f"copy_{name}"


def write_ordered_copy(store: SnapshotStore, name: str, df: DataFrame, keys: list[str],
                       include: list[str], source: str, tie_breaker: str = "InventoryFlatID") -> CopyInfo:
    """A copy of ``keys + include`` range-partitioned and sorted by ``keys``.

    The unique ``tie_breaker`` joins the range key, so a key value holding a
    third of the rows spreads over several tasks and files instead of one,
    while every file still covers a narrow, sorted key range.
    """
    cols = list(dict.fromkeys([tie_breaker, *keys, *include]))
    order = [*keys, tie_breaker]
    laid_out = df.select(*cols).repartitionByRange(*order).sortWithinPartitions(*order)
    snap = store.write(laid_out, copy_table(name), source,
                       extra={"layout": "ordered", "keys": keys, "state": "live"})
    return CopyInfo(name, snap, source, "ordered", tuple(keys))


def write_split_copy(store: SnapshotStore, name: str, df: DataFrame, keys: list[str],
                     include: list[str], source: str, tie_breaker: str = "InventoryFlatID",
                     hashed: dict[str, int] | None = None) -> CopyInfo:
    """A copy of ``keys + include`` split into folders by ``keys``.

    ``hashed`` names keys with many values, each with the number of folders to deal them to.

    Rows are range-partitioned on the folder values plus the unique
    ``tie_breaker`` before writing, so each task writes few folders and a hot
    value is written by several tasks in parallel.
    """
    cols = list(dict.fromkeys([tie_breaker, *keys, *include]))
    hashed = hashed or {}
    parts = [(encode_hashed(F.col(k), hashed[k]) if k in hashed else encode_part(F.col(k))).alias(part_column(k))
             for k in keys]
    order = [*[part_column(k) for k in keys], tie_breaker]
    laid_out = (df.select(*cols, *parts).repartitionByRange(*order)
                .sortWithinPartitions(*order))
    snap = store.write(laid_out, copy_table(name), source,
                       partition_by=[part_column(k) for k in keys],
                       extra={"layout": "split", "keys": keys, "state": "live"})
    return CopyInfo(name, snap, source, "split", tuple(keys))


def drop_copy(store: SnapshotStore, name: str) -> bool:
    """Retire a copy if one is live; returns whether one was."""
    current = current_copy(store, name)
    if current is None:
        return False
    store.write_manifest_only(copy_table(name), current.source, {"state": "dropped"})
    return True


def current_copy(store: SnapshotStore, name: str) -> CopyInfo | None:
    snap = store.latest(copy_table(name))
    if snap is None:
        return None
    meta = store.meta(snap)
    if meta.get("state") != "live":
        return None
    return CopyInfo(name, snap, meta["source"], meta["layout"], tuple(meta["keys"]))


def read_copy(store: SnapshotStore, copy: CopyInfo, expected_source: str | None = None) -> DataFrame:
    """Read a copy, refusing it when it was built from another snapshot."""
    if expected_source is not None and copy.source != expected_source:
        raise StaleCopyError(
            f"copy {copy.name} was built from {copy.source}, not from {expected_source}")
    meta = store.meta(copy.snapshot)
    schema = T.StructType.fromJson(json.loads(meta["schema"]))
    if copy.layout == "split":
        fields = [f for f in schema.fields if not f.name.endswith(PART_SUFFIX)]
        fields += [T.StructField(part_column(k), T.StringType()) for k in copy.keys]
        schema = T.StructType(fields)
    return store.read_snapshot(copy.snapshot, schema)


def read_through_copy(store: SnapshotStore, copy: CopyInfo, base: DataFrame, base_source: str,
                      predicate: Column, columns: list[str], key: str = "InventoryFlatID") -> DataFrame:
    """Rows of ``base`` whose keys the copy selects, with columns the copy lacks.

    The predicate runs on the copy (pruned by its layout); only the matching
    keys meet the base table, in a semi-join that broadcasts them when they
    are few, so the wide base is never shuffled for a selective predicate.
    The copy must have been built from ``base_source``.
    """
    keys = read_copy(store, copy, base_source).where(predicate).select(key)
    return base.select(*dict.fromkeys([key, *columns])).join(bounded_broadcast(keys), key, "left_semi")


def rebuild_copy(store: SnapshotStore, name: str, df: DataFrame, keys: list[str],
                 include: list[str], source: str, layout: str = "split") -> CopyInfo:
    """Drop the copy if it exists and rewrite it from ``df``."""
    drop_copy(store, name)
    writer = write_split_copy if layout == "split" else write_ordered_copy
    return writer(store, name, df, keys, include, source)
