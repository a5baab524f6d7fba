"""Maintained copies, standard spellings and the vehicle listing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forecourt.operators import layouts, upkeep
from forecourt.operators.listing import list_vehicles
from forecourt.operators.mutations import apply_winners, valid_changes, winning_changes
from forecourt.operators.standards import standardise
from forecourt.plans import copies, mutations, notes
from forecourt.sources.snapshots import SnapshotStore
from forecourt.sources.tables import COLOR_SCHEMA, INVENTORY_SCHEMA, NOTES_SCHEMA, read_changes, read_inventory
from tests.conftest import assert_same, duck_for, rows_of

CASES = [(copies.maintain_model_copy, copies.MAINTAIN_MODEL_COPY_SQL),
         (mutations.maintain_inventory, mutations.MAINTAIN_INVENTORY_SQL),
         (mutations.standardise_inventory, mutations.STANDARDISE_INVENTORY_SQL),
         (notes.vehicle_listing, notes.VEHICLE_LISTING_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd_dir, job, sql):
    for data_dir in (sf01, odd_dir):
        assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def files_of(store, copy):
    return set(store.meta(copy.snapshot)["files"])


def test_later_run_reuses_the_copy(spark, odd_dir, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    first = rows_of(copies.maintain_model_copy(spark, odd_dir, str(tmp_path)))
    versions = store.versions("copy_by_model"), store.versions("copy_by_model_rows")
    assert rows_of(copies.maintain_model_copy(spark, odd_dir, str(tmp_path))) == first
    assert (store.versions("copy_by_model"), store.versions("copy_by_model_rows")) == versions


def test_maintained_copy_equals_a_new_one(spark, odd_dir, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    vehicles, winners = read_inventory(spark, odd_dir), winning_changes(valid_changes(read_changes(spark, odd_dir)))
    columns = ["ModelName"], ["InvoicePrice", "MSRP"]
    old = upkeep.ensure_copy(store, "m", vehicles, *columns, "old", rows_per_file=500)
    new = upkeep.update_copy(store, old, winners, "new", rows_per_file=500)
    expected = apply_winners(vehicles, winners).select("InventoryFlatID", *columns[0], *columns[1])
    assert rows_of(layouts.read_copy(store, new, "new")) == rows_of(expected)
    assert layouts.read_copy(store, old, "old").count() == vehicles.count()
    with pytest.raises(layouts.StaleCopyError):
        layouts.read_copy(store, old, "new")
    again = upkeep.update_copy(store, new, winners, "again", rows_per_file=500)
    assert files_of(store, again) == files_of(store, new)
    nothing = upkeep.update_copy(store, old, winners.where("false"), "nothing")
    assert files_of(store, nothing) == files_of(store, old)


def test_only_files_with_altered_rows_are_written_again(spark, tmp_path):
    """Made-up vehicles of 20 models in files of 50 rows, and changes to one model."""
    store = SnapshotStore(spark, str(tmp_path))
    vehicles = spark.range(1000).select(
        F.col("id").alias("InventoryFlatID"), F.format_string("m%02d", F.col("id") % 20).alias("ModelName"),
        F.lit(1).alias("MSRP"))
    old = upkeep.ensure_copy(store, "m", vehicles, ["ModelName"], ["MSRP"], "old", rows_per_file=50)
    winners = spark.createDataFrame([(7, "U", "m07", 2), (27, "D", None, None), (47, "U", "m07", 1), (5000, "I", "new", 3)],
                                    "InventoryFlatID long, ChangeType string, ModelName string, MSRP int")
    new = upkeep.update_copy(store, old, winners, "new")
    assert 1 <= len(files_of(store, old) - files_of(store, new)) <= 2 < len(files_of(store, old))
    rows = layouts.read_copy(store, new, "new")
    assert rows.count() == 1000
    assert rows_of(rows.where("InventoryFlatID in (7, 27, 47, 5000)").drop("InventoryFlatID")) == [
        ("m07", 1), ("m07", 2), ("new", 3)]


def test_bucketed_table_is_merged_without_shuffling_it(spark, odd_dir, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    vehicles, winners = read_inventory(spark, odd_dir), winning_changes(valid_changes(read_changes(spark, odd_dir)))
    n = vehicles.count()
    old = upkeep.ensure_bucketed(store, "inventory", vehicles, "old", rows_per_bucket=n // 5)
    assert upkeep.ensure_bucketed(store, "inventory", vehicles, "old") == old
    table = store.read_snapshot(old)
    assert rows_of(table) == rows_of(vehicles)
    plan = apply_winners(table, winners, max_broadcast_rows=-1)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1
    new = upkeep.merge_bucketed(store, old, winners, "new")
    assert rows_of(store.read_snapshot(new)) == rows_of(apply_winners(vehicles, winners))
    assert rows_of(store.read_snapshot(old)) == rows_of(vehicles)
    n_buckets = store.meta(old)["buckets"]["number"]
    assert n_buckets in (5, 6) and len(store.read_snapshot(new).inputFiles()) == n_buckets
    again = upkeep.merge_bucketed(store, new, winners, "again")
    assert rows_of(store.read_snapshot(again)) == rows_of(store.read_snapshot(new))
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("snapshot_")]


def test_later_run_reuses_the_merged_table(spark, odd_dir, tmp_path):
    first = rows_of(mutations.maintain_inventory(spark, odd_dir, str(tmp_path)))
    versions = SnapshotStore(spark, str(tmp_path)).versions("inventory_flat")
    assert rows_of(mutations.maintain_inventory(spark, odd_dir, str(tmp_path))) == first
    assert SnapshotStore(spark, str(tmp_path)).versions("inventory_flat") == versions == [0, 1]


def vehicle(i, model=None, package=None, code=None):
    return i, None, model, package, code, None, None, None, None


def test_spellings_ties_and_listed_codes(spark):
    """Made-up vehicles with variants of names and codes."""
    rows = [vehicle(1, "rav4", "b", "c05"), vehicle(2, "RAV4 ", "B", " C05 "), vehicle(3, " RAV4", None, "C05"),
            vehicle(4, "", "B ", "x1"), vehicle(5, "  ", "b", "X1 "), vehicle(6, None, "b b", None), vehicle(7, "Élan", "b  b", "C6")]
    df = spark.createDataFrame(rows, INVENTORY_SCHEMA)
    codes = spark.createDataFrame([("c06",), ("C05",), ("C05",), (" C05",), ("X1 ",)], "ColorCode string")
    out, report = standardise(df, ["ModelName", "PackageName"], {"ColorCode": codes})
    assert rows_of(out.select("InventoryFlatID", "ModelName", "PackageName", "ColorCode")) == sorted([
        (1, "RAV4", "B", " C05"), (2, "RAV4", "B", " C05"), (3, "RAV4", None, "C05"), (4, "", "B", "X1 "),
        (5, "", "B", "X1 "), (6, None, "b b", None), (7, "Élan", "b  b", "C6")], key=repr)
    assert ("ModelName", " RAV4", "RAV4", 1) in rows_of(report) and ("PackageName", "b", "B", 2) in rows_of(report)
    assert report.count() == 9
    twice, nothing = standardise(out, ["ModelName", "PackageName"], {"ColorCode": codes})
    assert rows_of(twice) == rows_of(out) and nothing.count() == 0


def test_listing_picks_the_newest_note_with_text(spark):
    """Made-up notes: ties, empty texts, one beyond the limit, one on no vehicle."""
    day = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    rows = [(1, 1, "old", day[0]), (2, 1, "a tie", day[1]), (3, 1, "the tie", day[1]), (4, 1, "", day[2]),
            (5, 1, None, day[2]), (6, 2, "🚗" * 7999 + "ab", day[0]), (7, 9, "gone", day[0]), (8, None, "none", day[0])]
    table = list_vehicles(
        spark.createDataFrame([vehicle(1, code="C1"), vehicle(2, code="c1"), vehicle(3)], INVENTORY_SCHEMA),
        spark.createDataFrame([("C1", "red"), ("C1", "RED"), ("C1", "blue"), ("C1", None), ("c1", "")], COLOR_SCHEMA),
        spark.createDataFrame(rows, NOTES_SCHEMA))
    assert rows_of(table.select("InventoryFlatID", "colors", "n_notes", "note")) == [
        (1, ["Blue", "Red"], 5, "The Tie"), (2, [], 1, "🚗" * 7999 + "A"), (3, [], 0, None)]
