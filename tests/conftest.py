"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from forecourt.session import build_session

TABLES = ("inventory_flat", "vehicle_color", "inventory_changes", "proc_calls", "inventory_notes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="forecourt-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf01):
    con = duck_for(sf01)
    yield con
    con.close()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str) -> None:
    got, want = rows_of(df), duck_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want


def scan_output_rows(df) -> int:
    """Run ``df`` and add up the rows its file scans produced."""
    df.collect()
    qe = df._jdf.queryExecution()
    plan = qe.executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.finalPhysicalPlan()
    total = 0
    stack = [plan]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name.startswith("Scan parquet") or "FileSourceScan" in node.getClass().getName():
            total += int(node.metrics().apply("numOutputRows").value())
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
        if name in ("ShuffleQueryStage", "BroadcastQueryStage", "TableCacheQueryStage"):
            stack.append(node.plan())
        if hasattr(node, "child") and name in ("ReusedExchange",):
            stack.append(node.child())
    return total
