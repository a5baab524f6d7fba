"""Read copies: build one, answer a query from it, refuse a stale one, rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import predicates as P
from forecourt.functions.text import bind_text
from forecourt.operators import aggregates, layouts, mutations, upkeep
from forecourt.operators.filters import PRICE_COLUMNS
from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize
from forecourt.plans.lookups import FILTER_EQUALS_SQL, FILTER_UPPER_SQL, JOIN_MODEL_COLOR_SQL
from forecourt.plans.mutations import base_store
from forecourt.plans.reports import COUNT_SOLD_LITERAL_SQL
from forecourt.plans.sqltext import SKEWED_CTE, merged_sql
from forecourt.plans.workload import MODEL_ARGUMENTS_CTE, model_arguments
from forecourt.session import shared_dir
from forecourt.sources.snapshots import Snapshot, SnapshotStore, source_id
from forecourt.sources.tables import INVENTORY_SCHEMA, read_calls, read_changes, read_colors, read_inventory


# Folders per model that the colour codes are dealt to.
COLOR_FOLDERS = 8


def copy_by_model(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """A model-ordered copy of model and prices, answering the equality lookup.

    The copy's files are sorted by model, so the pushed equality filter lets
    the reader skip every row group whose model range excludes the argument.
    """
    store, base = base_store(spark, data_dir, "copy_by_model")
    copy = layouts.write_ordered_copy(store, "by_model", store.read_snapshot(base, INVENTORY_SCHEMA),
                                      ["ModelName"], ["InvoicePrice", "MSRP"], base.snapshot_id)
    rows = layouts.read_copy(store, copy, base.snapshot_id)
    return rows.where(P.model_equals("ModelName", model)).select(*PRICE_COLUMNS)


COPY_BY_MODEL_SQL = FILTER_EQUALS_SQL


def copy_by_upper_model(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """A copy keyed on the upper-cased model, answering the upper-case lookup.

    Comparing ``upper(ModelName)`` defeats any ordering by the stored model;
    a copy that stores the derived key, ordered by it, turns the lookup back
    into a pushable equality on a sorted column.
    """
    store, base = base_store(spark, data_dir, "copy_by_upper_model")
    source = store.read_snapshot(base, INVENTORY_SCHEMA).withColumn("ModelNameUpper", F.upper("ModelName"))
    copy = layouts.write_ordered_copy(store, "by_upper_model", source, ["ModelNameUpper"],
                                      ["ModelName", "InvoicePrice", "MSRP"], base.snapshot_id)
    rows = layouts.read_copy(store, copy, base.snapshot_id)
    m = bind_text(model)
    wanted = F.lit(False) if m is None else F.col("ModelNameUpper") == F.lit(m)
    return rows.where(wanted).select(*PRICE_COLUMNS)


COPY_BY_UPPER_MODEL_SQL = FILTER_UPPER_SQL


def _answer_join_from_split_copy(copy_rows: DataFrame, colors: DataFrame, model: str | None,
                                 color: str | None, color_folders: int | None = None) -> DataFrame:
    m, c = bind_text(model), bind_text(color)
    facts = copy_rows.where(layouts.part_equals("ModelName", m) & P.model_equals("ModelName", m))
    dim = colors.where(P.model_equals("ColorName", c)).select("ColorCode", "ColorName")
    keys = ["ColorCode"]
    if color_folders:
        # Joining on the colour folder column too lets dynamic partition pruning
        # read only the folders of colour codes that survive the filter.
        keys.append(layouts.part_column("ColorCode"))
        dim = dim.withColumn(keys[1], layouts.encode_hashed(F.col("ColorCode"), color_folders))
    joined = facts.join(bounded_broadcast(dim), keys, "inner")
    return joined.select(facts["ModelName"], dim["ColorName"])


def copy_with_join_column(spark: SparkSession, data_dir: str, model: str | None = "RAV4",
                          color: str | None = "Super White") -> DataFrame:
    """A copy of id, model and colour code split by model, answering the colour join."""
    store, base = base_store(spark, data_dir, "copy_with_join_column")
    copy = layouts.write_split_copy(store, "by_model_with_color", store.read_snapshot(base, INVENTORY_SCHEMA),
                                    ["ModelName"], ["ColorCode"], base.snapshot_id)
    rows = layouts.read_copy(store, copy, base.snapshot_id)
    return _answer_join_from_split_copy(rows, read_colors(spark, data_dir), model, color)


COPY_WITH_JOIN_COLUMN_SQL = JOIN_MODEL_COLOR_SQL


def copy_composite(spark: SparkSession, data_dir: str, model: str | None = "RAV4",
                   color: str | None = "Super White") -> DataFrame:
    """A copy split by model and by groups of colour codes, reading only matching folders."""
    store, base = base_store(spark, data_dir, "copy_composite")
    copy = layouts.write_split_copy(store, "by_model_color", store.read_snapshot(base, INVENTORY_SCHEMA),
                                    ["ModelName", "ColorCode"], [], base.snapshot_id,
                                    hashed={"ColorCode": COLOR_FOLDERS})
    rows = layouts.read_copy(store, copy, base.snapshot_id)
    return _answer_join_from_split_copy(rows, read_colors(spark, data_dir), model, color, COLOR_FOLDERS)


COPY_COMPOSITE_SQL = JOIN_MODEL_COLOR_SQL


def skewed_snapshot(spark: SparkSession, data_dir: str, job: str) -> tuple[SnapshotStore, Snapshot]:
    """A store whose latest vehicle snapshot is the Land Cruiser rewrite."""
    store, base = base_store(spark, data_dir, job)
    rewritten = mutations.skewed_inventory(store.read_snapshot(base, INVENTORY_SCHEMA))
    return store, store.write(rewritten, "inventory_flat", base.snapshot_id)


def copy_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ids split by sold flag on the rewritten table; the sold ones."""
    store, snap = skewed_snapshot(spark, data_dir, "copy_by_flag")
    copy = layouts.write_split_copy(store, "by_sold", store.read_snapshot(snap, INVENTORY_SCHEMA),
                                    ["Sold"], [], snap.snapshot_id)
    rows = layouts.read_copy(store, copy, snap.snapshot_id)
    return rows.where(layouts.part_equals("Sold", True)).select("InventoryFlatID", "Sold")


COPY_BY_FLAG_SQL = f"WITH {SKEWED_CTE} SELECT InventoryFlatID, Sold FROM skewed WHERE Sold"


def sold_models_via_copy(store: SnapshotStore, snap: Snapshot, copy: layouts.CopyInfo) -> DataFrame:
    """Sold ids from the flag copy, models from the base snapshot, counted per model.

    The copy must come from ``snap``. The ids are semi-joined to the base
    table (no columns of the copy beyond the id are read), and the base side
    is never broadcast: only the id list is, when it is small enough.
    """
    sold = layouts.read_through_copy(store, copy, store.read_snapshot(snap, INVENTORY_SCHEMA),
                                     snap.snapshot_id, layouts.part_equals("Sold", True), ["ModelName"])
    return aggregates.count_by(sold, ["ModelName"])


def read_via_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold vehicles per model found through the flag copy of the same snapshot."""
    store, snap = skewed_snapshot(spark, data_dir, "read_via_copy")
    copy = layouts.write_split_copy(store, "by_sold", store.read_snapshot(snap, INVENTORY_SCHEMA),
                                    ["Sold"], [], snap.snapshot_id)
    return sold_models_via_copy(store, snap, copy)


READ_VIA_COPY_SQL = COUNT_SOLD_LITERAL_SQL


def rebuild_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the Sold copy, built from an older snapshot, with one of the current snapshot."""
    store, base = base_store(spark, data_dir, "rebuild_copy")
    old = store.read_snapshot(base, INVENTORY_SCHEMA)
    layouts.write_split_copy(store, "by_sold", old, ["Sold"], [], base.snapshot_id)
    current = store.write(mutations.skewed_inventory(old), "inventory_flat", base.snapshot_id)
    copy = layouts.rebuild_copy(store, "by_sold", store.read_snapshot(current, INVENTORY_SCHEMA),
                                ["Sold"], [], current.snapshot_id)
    return layouts.read_copy(store, copy, current.snapshot_id).select("InventoryFlatID", "Sold")


REBUILD_COPY_SQL = f"WITH {SKEWED_CTE} SELECT InventoryFlatID, Sold FROM skewed"


def maintain_model_copy(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every logged model looked up in a copy before and after it takes in the change feed.

    The copy lives in ``store_dir``, by default a fixed place in the shared folder, and
    is kept there for each state of its sources. A run that finds the state it needs
    writes nothing; otherwise the change feed is applied to the copy that is there.
    """
    store = SnapshotStore(spark, store_dir or f"{shared_dir(spark)}/forecourt/model_copy")
    vehicles, changes = read_inventory(spark, data_dir), read_changes(spark, data_dir)
    stored = source_id(spark, vehicles)
    merged = f"{stored}+{source_id(spark, changes)}"
    before = upkeep.ensure_copy(store, "by_model", vehicles, ["ModelName"], ["InvoicePrice", "MSRP"], stored)
    after = upkeep.find_copy(store, "by_model", merged) or upkeep.update_copy(
        store, before, mutations.winning_changes(mutations.valid_changes(changes)), merged)
    out = arguments = materialize(model_arguments(read_calls(spark, data_dir)))
    for name, copy, source in (("before", before, stored), ("after", after, merged)):
        answers = upkeep.answer_models(layouts.read_copy(store, copy, source), arguments)
        out = out.join(answers.withColumnsRenamed({"rows": f"rows_{name}", "msrp": f"msrp_{name}"}), "model_arg", "left")
    return out.fillna(0, ["rows_before", "rows_after"]).select(
        "model_arg", "rows_before", "rows_after", "msrp_before", "msrp_after")


MAINTAIN_MODEL_COPY_SQL = (
    f"WITH {MODEL_ARGUMENTS_CTE}, merged AS ({merged_sql()}), "
    "before AS (SELECT ModelName, count(*) AS n, sum(MSRP) AS msrp FROM inventory_flat GROUP BY ModelName), "
    "after AS (SELECT ModelName, count(*) AS n, sum(MSRP) AS msrp FROM merged GROUP BY ModelName) "
    "SELECT model_arg, coalesce(b.n, 0), coalesce(a.n, 0), b.msrp, a.msrp FROM args "
    "LEFT JOIN before b ON b.ModelName = model_arg LEFT JOIN after a ON a.ModelName = model_arg")
