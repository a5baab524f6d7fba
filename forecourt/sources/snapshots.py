"""Immutable, versioned table snapshots.

A mutation never rewrites its input: it writes the result as the next
version of a table under a store root, and only a version whose manifest is
present counts as committed. Earlier versions stay readable. A manifest also
records the source the version was derived from, which read copies use to
refuse answering for a different snapshot than the one they were built from.

A version can be kept in buckets of a key. Spark knows the buckets when it reads
the version, so a join on the key shuffles the other side only, and its result
can be written as the next version in the same buckets.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forecourt.sources import fs

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Snapshot:
    table: str
    version: int
    path: str
    source: str
    uid: str

    @property
    def snapshot_id(self) -> str:
        """Unique to one write, also among stores that hold tables of the same name."""
        return f"{self.table}@v{self.version}-{self.uid}"


@dataclass(frozen=True)
class Buckets:
    """Rows dealt to ``number`` buckets by a hash of ``key``."""

    key: str
    number: int


def source_id(spark: SparkSession, df: DataFrame) -> str:
    """A stable identifier of the files a DataFrame reads."""
    prints = fs.file_fingerprint(spark, df.inputFiles())
    digest = hashlib.sha256(json.dumps(prints, sort_keys=True).encode()).hexdigest()[:16]
    return f"files:{digest}"


class SnapshotStore:
    """Versions of named tables below ``root``: ``root/<table>/v000000``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[int]:
        out = []
        for name in fs.list_dirs(self.spark, self._table_dir(table)):
            if name.startswith("v") and name[1:].isdigit():
                if fs.exists(self.spark, f"{self._table_dir(table)}/{name}/{MANIFEST}"):
                    out.append(int(name[1:]))
        return sorted(out)

    def latest(self, table: str) -> Snapshot | None:
        vs = self.versions(table)
        return self.snapshot(table, vs[-1]) if vs else None

    def find(self, table: str, source: str) -> Snapshot | None:
        """The latest committed version of ``table`` made from ``source``, if there is one."""
        for version in reversed(self.versions(table)):
            snap = self.snapshot(table, version)
            if snap.source == source:
                return snap
        return None

    def snapshot(self, table: str, version: int) -> Snapshot:
        path = f"{self._table_dir(table)}/v{version:06d}"
        meta = json.loads(fs.read_text(self.spark, f"{path}/{MANIFEST}"))
        return Snapshot(table, version, path, meta.get("source", ""), meta["uid"])

    def write(self, df: DataFrame, table: str, source: str,
              partition_by: list[str] | None = None,
              extra: dict | None = None, options: dict | None = None,
              buckets: Buckets | None = None) -> Snapshot:
        """Write ``df`` as the next version of ``table`` and commit it.

        The data is written with Spark's commit protocol first; the manifest
        is written last, so a failed job leaves no committed version.
        ``options`` are those of Spark's Parquet writer. With ``buckets``, every
        task writes a file for each bucket that it has rows of, so ``df`` should
        be partitioned by the bucket key already.
        """
        vs = fs.list_dirs(self.spark, self._table_dir(table))
        taken = [int(n[1:]) for n in vs if n.startswith("v") and n[1:].isdigit()]
        version = (max(taken) + 1) if taken else 0
        path = f"{self._table_dir(table)}/v{version:06d}"
        writer = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        meta = {"table": table, "version": version, "source": source, "uid": uuid.uuid4().hex,
                "schema": df.schema.json(), "written_at": time.time()}
        if buckets:
            # Spark writes buckets through its catalog only; the files stay when the entry goes.
            name = f"snapshot_{meta['uid']}"
            (writer.bucketBy(buckets.number, buckets.key).sortBy(buckets.key)
             .option("path", path).saveAsTable(name, format="parquet"))
            self.spark.sql(f"DROP TABLE {name}")
            meta["buckets"] = asdict(buckets)
        else:
            writer.parquet(path)
        meta.update(extra or {})
        fs.write_text(self.spark, f"{path}/{MANIFEST}", json.dumps(meta))
        return Snapshot(table, version, path, source, meta["uid"])

    def register_external(self, table: str, location: str, schema: T.StructType,
                          source: str) -> Snapshot:
        """Commit an existing, read-only dataset as the next version of ``table``.

        Nothing is copied: the version's manifest points at ``location``.
        """
        return self.write_manifest_only(table, source, {"location": location,
                                                        "schema": schema.json()})

    def write_manifest_only(self, table: str, source: str, fields: dict) -> Snapshot:
        """Commit a version that holds only a manifest (a pointer or a marker)."""
        vs = fs.list_dirs(self.spark, self._table_dir(table))
        taken = [int(n[1:]) for n in vs if n.startswith("v") and n[1:].isdigit()]
        version = (max(taken) + 1) if taken else 0
        path = f"{self._table_dir(table)}/v{version:06d}"
        meta = {"table": table, "version": version, "source": source, "uid": uuid.uuid4().hex,
                "written_at": time.time()}
        meta.update(fields)
        fs.write_text(self.spark, f"{path}/{MANIFEST}", json.dumps(meta))
        return Snapshot(table, version, path, source, meta["uid"])

    def meta(self, snap: Snapshot) -> dict:
        return json.loads(fs.read_text(self.spark, f"{snap.path}/{MANIFEST}"))

    def read(self, table: str, version: int | None = None,
             schema: T.StructType | None = None) -> DataFrame:
        snap = self.latest(table) if version is None else self.snapshot(table, version)
        if snap is None:
            raise FileNotFoundError(f"no committed snapshot of {table} under {self.root}")
        return self.read_snapshot(snap, schema)

    def read_snapshot(self, snap: Snapshot, schema: T.StructType | None = None) -> DataFrame:
        meta = json.loads(fs.read_text(self.spark, f"{snap.path}/{MANIFEST}"))
        if schema is None:
            schema = T.StructType.fromJson(json.loads(meta["schema"]))
        if "buckets" in meta:
            return self._read_buckets(snap, schema, Buckets(**meta["buckets"]))
        return self.spark.read.schema(schema).parquet(*meta.get("files", [meta.get("location", snap.path)]))

    def _read_buckets(self, snap: Snapshot, schema: T.StructType, buckets: Buckets) -> DataFrame:
        name = f"snapshot_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        location = snap.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{buckets.key}`) "
                       f"SORTED BY (`{buckets.key}`) INTO {buckets.number} BUCKETS LOCATION '{location}'")
        rows = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return rows
