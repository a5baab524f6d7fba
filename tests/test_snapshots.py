"""Mutations, merges, staging, ingestion and read copies."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from forecourt.operators import layouts, staging
from forecourt.plans import copies, ingest, mutations, staging as staging_plans
from forecourt.session import run_dir
from forecourt.sources.ingest import IngestError, ingest_inventory
from forecourt.sources.snapshots import SnapshotStore
from forecourt.sources.tables import INVENTORY_SCHEMA, read_inventory
from tests.conftest import assert_same, duck_for, rows_of

CASES = [
    (mutations.delete_where, mutations.DELETE_WHERE_SQL),
    (mutations.update_set, mutations.UPDATE_SET_SQL),
    (mutations.rewrite_land_cruiser_skew, mutations.REWRITE_LAND_CRUISER_SKEW_SQL),
    (mutations.merge_inventory_changes, mutations.MERGE_INVENTORY_CHANGES_SQL),
    (mutations.inventory_as_of, mutations.INVENTORY_AS_OF_SQL),
    (mutations.diff_snapshots, mutations.DIFF_SNAPSHOTS_SQL),
    (staging_plans.stage_scoped, staging_plans.STAGE_SCOPED_SQL),
    (staging_plans.stage_session, staging_plans.STAGE_SESSION_SQL),
    (staging_plans.model_color_report, staging_plans.MODEL_COLOR_REPORT_SQL),
    (ingest.ingest_inventory, ingest.INGEST_INVENTORY_SQL),
    (ingest.ingest_vehicle_color, ingest.INGEST_VEHICLE_COLOR_SQL),
    (ingest.ingest_inventory_changes, ingest.INGEST_INVENTORY_CHANGES_SQL),
    (ingest.ingest_proc_calls, ingest.INGEST_PROC_CALLS_SQL),
    (ingest.ingest_inventory_notes, ingest.INGEST_INVENTORY_NOTES_SQL),
    (copies.copy_by_model, copies.COPY_BY_MODEL_SQL),
    (copies.copy_by_upper_model, copies.COPY_BY_UPPER_MODEL_SQL),
    (copies.copy_with_join_column, copies.COPY_WITH_JOIN_COLUMN_SQL),
    (copies.copy_composite, copies.COPY_COMPOSITE_SQL),
    (copies.copy_by_flag, copies.COPY_BY_FLAG_SQL),
    (copies.read_via_copy, copies.READ_VIA_COPY_SQL),
    (copies.rebuild_copy, copies.REBUILD_COPY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck, job, sql):
    assert_same(job(spark, sf01), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_mutation_leaves_input_unchanged(spark, sf01):
    path = os.path.join(sf01, "inventory_flat.parquet")
    before = os.stat(path).st_mtime
    n = read_inventory(spark, sf01).count()
    assert mutations.delete_where(spark, sf01).count() < n
    assert os.stat(path).st_mtime == before
    assert read_inventory(spark, sf01).count() == n


def test_merge_is_repeatable(spark, sf01):
    a = rows_of(mutations.merge_inventory_changes(spark, sf01))
    b = rows_of(mutations.merge_inventory_changes(spark, sf01))
    assert a == b


def test_as_of_bounds(spark, sf01):
    early = mutations.inventory_as_of(spark, sf01, "2000-01-01 00:00:00")
    assert rows_of(early) == rows_of(read_inventory(spark, sf01))
    late = mutations.inventory_as_of(spark, sf01, "2100-01-01 00:00:00")
    assert rows_of(late) == rows_of(mutations.merge_inventory_changes(spark, sf01))


def test_staging_rejects_values_that_do_not_fit(spark):
    long_name = "x" * 51
    df = spark.createDataFrame([("RAV4", long_name, 3)], "m string, c string, n bigint")
    with pytest.raises(Exception, match="too long"):
        with staging.scoped_stage(df, staging_plans.STAGED_TOTALS):
            pass
    big = spark.createDataFrame([("RAV4", "Moss", 2 ** 31)], "m string, c string, n bigint")
    folder = run_dir(spark, "staging-test") + "/t"
    with pytest.raises(Exception, match="int range"):
        staging.session_stage(big, staging_plans.STAGED_TOTALS, "too_big", folder)
    assert not spark.catalog.tableExists("too_big")


def test_scoped_stage_is_released(spark):
    df = spark.createDataFrame([("RAV4", "Moss", 3)], "m string, c string, n bigint")
    with staging.scoped_stage(df, staging_plans.STAGED_TOTALS) as staged:
        assert staged.is_cached
        assert staged.collect()[0]["totals"] == 3
    assert not staged.is_cached


def test_session_stage_is_named(spark, sf01):
    staging_plans.stage_session(spark, sf01, name="staged_counts_probe")
    assert spark.table("staged_counts_probe").count() > 0


def test_ingest_refuses_repeated_ids(spark):
    rows = [(1, "RAV4"), (1, "Camry")]
    df = spark.createDataFrame(rows, "InventoryFlatID bigint, ModelName string")
    store = SnapshotStore(spark, run_dir(spark, "ingest-test"))
    with pytest.raises(IngestError):
        ingest_inventory(df, store)
    assert store.latest("inventory_flat") is None
    too_long = spark.createDataFrame([(1, "m" * 51)], "InventoryFlatID bigint, ModelName string")
    with pytest.raises(IngestError):
        ingest_inventory(too_long, store)


def test_stale_copy_is_refused(spark, sf01):
    store, snap = copies.skewed_snapshot(spark, sf01, "stale-copy-test")
    old = store.snapshot("inventory_flat", 0)
    copy = layouts.write_split_copy(store, "by_sold", store.read_snapshot(old, INVENTORY_SCHEMA),
                                    ["Sold"], [], old.snapshot_id)
    with pytest.raises(layouts.StaleCopyError):
        copies.sold_models_via_copy(store, snap, copy)
    fresh = layouts.rebuild_copy(store, "by_sold", store.read_snapshot(snap, INVENTORY_SCHEMA),
                                 ["Sold"], [], snap.snapshot_id)
    assert copies.sold_models_via_copy(store, snap, fresh).count() == 1
    assert layouts.current_copy(store, "by_sold").source == snap.snapshot_id


def test_split_copy_keeps_empty_and_null_apart(spark):
    rows = [(1, "", "a"), (2, None, "b"), (3, "", "c")]
    df = spark.createDataFrame(rows, "InventoryFlatID bigint, ModelName string, ColorCode string")
    store = SnapshotStore(spark, run_dir(spark, "split-test"))
    copy = layouts.write_split_copy(store, "m", df, ["ModelName"], ["ColorCode"], "probe")
    back = layouts.read_copy(store, copy)
    assert back.where(layouts.part_equals("ModelName", "")).count() == 2
    assert back.where(layouts.part_equals("ModelName", None)).count() == 1
    assert sorted(back.select("ModelName").collect(), key=repr) == sorted(
        df.select("ModelName").collect(), key=repr)


def test_composite_copy_prunes_folders(spark, sf01):
    plan = copies.copy_composite(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    assert "dynamicpruning" in plan.lower()


def test_folders_do_not_grow_with_the_values_of_a_hashed_key(spark):
    df = spark.range(2000).selectExpr("id as InventoryFlatID", "format_string('m%s', id % 2) as ModelName",
                                      "if(id % 100 = 0, null, if(id % 100 = 1, '', string(id % 500))) as ColorCode")
    store = SnapshotStore(spark, run_dir(spark, "hashed-test"))
    copy = layouts.write_split_copy(store, "m", df, ["ModelName", "ColorCode"], [], "probe", hashed={"ColorCode": 4})
    back = layouts.read_copy(store, copy)
    folders = [layouts.part_column("ModelName"), layouts.part_column("ColorCode")]
    assert back.select(folders).distinct().count() <= 2 * (4 + 1)
    assert rows_of(back.select(df.columns)) == rows_of(df)
    assert back.where(F.col(folders[1]).isNull() != F.col("ColorCode").isNull()).count() == 0


def test_merge_paths_agree(spark, sf01, duck):
    from forecourt.operators import mutations as ops
    from forecourt.sources.tables import read_changes
    base = read_inventory(spark, sf01)
    winners = ops.winning_changes(ops.valid_changes(read_changes(spark, sf01)))
    assert_same(ops.apply_winners(base, winners, max_broadcast_rows=0), duck,
                mutations.MERGE_INVENTORY_CHANGES_SQL)
    assert_same(ops.apply_winners(base, winners), duck, mutations.MERGE_INVENTORY_CHANGES_SQL)
    plan = ops.apply_winners(base, winners)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_diff_paths_agree(spark, sf01, duck):
    from forecourt.operators import mutations as ops
    from forecourt.sources.tables import read_changes
    base = read_inventory(spark, sf01)
    winners = ops.winning_changes(ops.valid_changes(read_changes(spark, sf01)))
    full = ops.diff_snapshots(base, ops.apply_winners(base, winners))
    assert_same(full, duck, mutations.DIFF_SNAPSHOTS_SQL)
    assert_same(ops.diff_against_winners(base, winners, max_broadcast_rows=0), duck,
                mutations.DIFF_SNAPSHOTS_SQL)


def test_large_diff_shuffles_vehicles_once(spark, sf01):
    from forecourt.operators import mutations as ops
    from forecourt.sources.tables import read_changes
    winners = ops.winning_changes(ops.valid_changes(read_changes(spark, sf01)))
    diff = ops.diff_against_winners(read_inventory(spark, sf01), winners, max_broadcast_rows=0)
    plan = diff._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_ordered_copy_skips_row_groups(spark, sf01):
    df = copies.copy_by_upper_model(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ModelNameUpper,RAV4)" in plan


def test_better_layouts_read_fewer_rows(spark, sf01):
    from forecourt.plans import lookups
    from tests.conftest import scan_output_rows
    plain = scan_output_rows(lookups.join_model_color(spark, sf01))
    by_model = scan_output_rows(copies.copy_with_join_column(spark, sf01))
    by_pair = scan_output_rows(copies.copy_composite(spark, sf01))
    assert plain > by_model > by_pair > 0


def test_ingest_checks_each_promise(spark):
    from forecourt.sources.ingest import check_table
    ok = spark.createDataFrame([(1, "a"), (2, "bb")], "k bigint, s string")
    check_table(ok, key="k", not_null=("s",), max_lengths={"s": 2})
    check_table(ok, not_null=("k",), max_lengths={"s": 2})
    with pytest.raises(IngestError, match="longer"):
        check_table(ok, key="k", max_lengths={"s": 1})
    with pytest.raises(IngestError, match="NULL"):
        check_table(spark.createDataFrame([(None, "a")], "k bigint, s string"), key="k")
    with pytest.raises(IngestError, match="NULL"):
        check_table(spark.createDataFrame([(1, None)], "k bigint, s string"), not_null=("s",))


def test_ordered_copy_reads_fewer_rows_than_the_table(spark, sf01):
    from forecourt.plans import lookups
    from tests.conftest import scan_output_rows
    # No coalescing of the range partitions, so the sample table is written as
    # several sorted files the way a large table is.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        plain = scan_output_rows(lookups.filter_equals(spark, sf01))
        ordered = scan_output_rows(copies.copy_by_model(spark, sf01))
    finally:
        spark.conf.set(key, previous)
    assert ordered < plain / 2


def test_copy_of_another_store_is_refused(spark, sf01):
    store, snap = copies.skewed_snapshot(spark, sf01, "own-store-test")
    _, other = copies.skewed_snapshot(spark, sf01, "other-store-test")
    copy = layouts.write_split_copy(store, "by_sold", store.read_snapshot(other, INVENTORY_SCHEMA),
                                    ["Sold"], [], other.snapshot_id)
    assert other.version == snap.version
    with pytest.raises(layouts.StaleCopyError):
        copies.sold_models_via_copy(store, snap, copy)
