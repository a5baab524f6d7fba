"""Stream jobs: same result as the batch statement, across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from forecourt.plans import streams
from forecourt.sources.tables import read_colors, read_inventory
from forecourt.streaming import calls as call_streams
from forecourt.streaming import changes
from forecourt.streaming.feeds import complete_aggregate, read_stream
from forecourt.operators import aggregates
from tests.conftest import assert_same, duck_for, rows_of

CASES = [
    (streams.stream_inventory_changes, streams.STREAM_INVENTORY_CHANGES_SQL),
    (streams.stream_quarantine_changes, streams.STREAM_QUARANTINE_CHANGES_SQL),
    (streams.stream_count_sold_by_model, streams.STREAM_COUNT_SOLD_BY_MODEL_SQL),
    (streams.stream_count_by_model_color, streams.STREAM_COUNT_BY_MODEL_COLOR_SQL),
    (streams.stream_model_color_deltas, streams.STREAM_MODEL_COLOR_DELTAS_SQL),
    (streams.late_changes_by_day, streams.LATE_CHANGES_BY_DAY_SQL),
    (streams.stream_calls_per_hour, streams.STREAM_CALLS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck, job, sql):
    assert_same(job(spark, sf01), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def _split_into_files(src_file: str, folder: str, table: str, parts: int) -> list[str]:
    """Cut one table file into ``parts`` files kept aside, in row (landing) order."""
    t = pq.read_table(src_file)
    step = (t.num_rows + parts - 1) // parts
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        staged.append(path)
    return staged


def _land(staged: list[str], feed: str, table: str, upto: int) -> None:
    for i, path in enumerate(staged[:upto]):
        target = os.path.join(feed, f"{table}-{i:03d}.parquet")
        if not os.path.exists(target):
            os.link(path, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_change_feed_survives_restarts(spark, sf01, duck):
    root = tempfile.mkdtemp(prefix="feed-")
    aside, feed, work = (os.path.join(root, n) for n in ("aside", "feed", "work"))
    for d in (aside, feed):
        os.makedirs(d)
    staged = _split_into_files(os.path.join(sf01, "inventory_changes.parquet"), aside,
                               "inventory_changes", 4)
    base = read_inventory(spark, sf01)
    colors = read_colors(spark, sf01)
    for upto in (1, 3, 4, 4):
        _land(staged, feed, "inventory_changes", upto)
        table = changes.ChangeFeedTable(base, work)
        table.add_view("model_color", lambda t: aggregates.count_by_model_color(t, colors))
        table.run(read_stream(spark, feed, "inventory_changes", max_bytes=1))
        if upto == 3:
            assert table.compact() == 2
    assert table.applied_batches() == [0, 1, 2, 3]
    assert_same(table.current(), duck, streams.STREAM_INVENTORY_CHANGES_SQL)
    from forecourt.sources.snapshots import SnapshotStore
    store = SnapshotStore(spark, os.path.join(root, "snapshots"))
    published = table.publish(store)
    assert store.meta(published)["last_batch"] == 3
    assert_same(store.read_snapshot(published), duck, streams.STREAM_INVENTORY_CHANGES_SQL)
    assert_same(table.view("model_color", changes.MODEL_COLOR_SCHEMA), duck,
                streams.STREAM_COUNT_BY_MODEL_COLOR_SQL)
    assert_same(table.quarantine(), duck, streams.STREAM_QUARANTINE_CHANGES_SQL)


def test_call_counts_survive_restarts(spark, sf01, duck):
    root = tempfile.mkdtemp(prefix="calls-")
    aside, feed, work = (os.path.join(root, n) for n in ("aside", "feed", "work"))
    for d in (aside, feed):
        os.makedirs(d)
    staged = _split_into_files(os.path.join(sf01, "proc_calls.parquet"), aside, "proc_calls", 3)
    for upto in (1, 2, 3):
        _land(staged, feed, "proc_calls", upto)
        result = complete_aggregate(call_streams.calls_per_hour(read_stream(spark, feed, "proc_calls", max_bytes=1)),
                                    work, call_streams.CALLS_PER_HOUR_SCHEMA, "calls_per_hour")
    assert_same(result, duck, streams.STREAM_CALLS_PER_HOUR_SQL)


def test_utc_results_do_not_depend_on_session_time_zone(spark, sf01, duck):
    from forecourt.plans import mutations
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(streams.late_changes_by_day(spark, sf01), duck, streams.LATE_CHANGES_BY_DAY_SQL)
        assert_same(streams.stream_calls_per_hour(spark, sf01), duck, streams.STREAM_CALLS_PER_HOUR_SQL)
        assert_same(mutations.inventory_as_of(spark, sf01), duck, mutations.INVENTORY_AS_OF_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_live_counts_survive_restarts(spark, sf01, duck):
    from forecourt.streaming.counts import LiveGroupCounts
    root = tempfile.mkdtemp(prefix="live-")
    aside, feed, work = (os.path.join(root, n) for n in ("aside", "feed", "work"))
    for d in (aside, feed):
        os.makedirs(d)
    staged = _split_into_files(os.path.join(sf01, "inventory_changes.parquet"), aside,
                               "inventory_changes", 3)
    stored = read_inventory(spark, sf01)
    for upto in (1, 2, 3, 3):
        _land(staged, feed, "inventory_changes", upto)
        live = LiveGroupCounts(stored, work)
        live.run(read_stream(spark, feed, "inventory_changes", max_bytes=1))
        if upto == 2:
            live.compact()
    counts = live.counts()
    assert_same(streams.sold_by_model_from_counts(counts), duck, streams.STREAM_COUNT_SOLD_BY_MODEL_SQL)
    moved = live.deltas()
    batches = {r[0] for r in moved.select("batch").collect()}
    assert batches <= {0, 1, 2} and 2 in batches
    net = moved.groupBy("ModelName", "ColorCode", "Sold").sum("n")
    assert_same(net.where("`sum(n)` <> 0"), duck,
                "SELECT ModelName, ColorCode, Sold, n FROM (" + streams.STREAM_MODEL_COLOR_DELTAS_SQL + ") d")
    assert_same(streams.model_color_from_counts(counts, read_colors(spark, sf01)), duck,
                streams.STREAM_COUNT_BY_MODEL_COLOR_SQL)


def test_batch_deltas_by_hand(spark):
    import datetime as dt
    from forecourt.sources.tables import INVENTORY_SCHEMA
    from forecourt.streaming.changes import WINNER_SCHEMA
    from forecourt.streaming.counts import batch_deltas

    def t(hour):
        return dt.datetime(2025, 1, 1, hour)

    # Made-up stored vehicles and changes for the test.
    stored = spark.createDataFrame(
        [(1, None, "RAV4", None, "C01", None, None, False, None),
         (2, None, "Camry", None, "C02", None, None, True, None),
         (3, None, "Esk", None, "C03", None, None, None, None)], INVENTORY_SCHEMA)

    def winners(rows):
        full = [(i, at, cid, kind, m, None, c, None, None, s) for i, at, cid, kind, m, c, s in rows]
        return spark.createDataFrame(full, WINNER_SCHEMA)

    first = winners([(1, t(5), 10, "U", "RAV4", "C01", True),    # sold flag moves
                     (2, t(5), 11, "D", None, None, None),         # deleted
                     (3, t(5), 12, "U", "Esk", "C03", None),       # same group
                     (9, t(5), 13, "I", "Vireo", "C04", False)])   # new vehicle
    got = {(r[0], r[1], r[2]): r[3] for r in batch_deltas(first, None, stored).collect()}
    assert got == {("RAV4", "C01", False): -1, ("RAV4", "C01", True): 1,
                   ("Camry", "C02", True): -1, ("Vireo", "C04", False): 1}
    late = winners([(1, t(4), 20, "U", "Corolla", "C01", False),   # older than applied
                    (9, t(6), 21, "D", None, None, None)])         # newer delete
    got = {(r[0], r[1], r[2]): r[3] for r in batch_deltas(late, first, stored).collect()}
    assert got == {("Vireo", "C04", False): -1}


def test_a_replayed_batch_keeps_its_first_output(spark):
    from forecourt.session import run_dir
    from forecourt.streaming.feeds import committed_batches, read_batches, write_batch
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("x", T.LongType())])
    root = run_dir(spark, "replay-test")
    write_batch(spark.createDataFrame([(1,)], schema), root, 0)
    write_batch(spark.createDataFrame([(2,)], schema), root, 0)
    assert committed_batches(spark, root) == [0]
    assert [r[0] for r in read_batches(spark, root, schema).collect()] == [1]


def test_small_files_share_a_batch(spark, sf01):
    root = tempfile.mkdtemp(prefix="feed-")
    aside, feed = (os.path.join(root, n) for n in ("aside", "feed"))
    for d in (aside, feed):
        os.makedirs(d)
    staged = _split_into_files(os.path.join(sf01, "inventory_changes.parquet"), aside, "inventory_changes", 12)
    _land(staged, feed, "inventory_changes", 12)
    work = os.path.join(root, "work")
    table = changes.ChangeFeedTable(read_inventory(spark, sf01), work)
    table.run(read_stream(spark, feed, "inventory_changes"))
    offsets = [os.path.join(path, name) for path, _, names in os.walk(work) for name in names
               if os.path.basename(path) == "commits" and name.isdigit()]
    assert len(offsets) == 1
