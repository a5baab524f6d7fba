"""Versions of vehicles and stock per day, against their SQL and the states they stand for."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forecourt.operators.history import state_at, stock_by_day, vehicle_versions
from forecourt.plans import history, mutations
from forecourt.sources.tables import CHANGES_SCHEMA, INVENTORY_SCHEMA, read_changes
from tests.conftest import assert_same, duck_for, rows_of

CASES = [(history.vehicle_history, history.VEHICLE_HISTORY_SQL), (history.stock_by_day, history.STOCK_BY_DAY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd_dir, job, sql):
    for data_dir in (sf01, odd_dir):
        assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def test_versions_give_any_past_state(spark, odd_dir):
    versions = history.vehicle_history(spark, odd_dir)
    span = read_changes(spark, odd_dir).agg(F.min("ChangedAt").alias("a"), F.max("ChangedAt").alias("b")).first()
    moments = [span.a + (span.b - span.a) * share for share in (0, 0.31, 0.77, 1)]
    for moment in [*moments, span.a - dt.timedelta(days=1)]:
        utc = moment.astimezone(dt.timezone.utc)
        assert rows_of(state_at(versions, utc)) == rows_of(mutations.inventory_as_of(spark, odd_dir, utc))


def test_last_day_adds_up_to_the_merged_table(spark, sf01):
    stock = history.stock_by_day(spark, sf01)
    last = stock.agg(F.max("day")).first()[0]
    total = stock.where(F.col("day") == last).agg(F.sum("n_vehicles")).first()[0]
    assert total == mutations.merge_inventory_changes(spark, sf01).count()


def test_changes_at_one_instant_across_midnight_and_without_a_vehicle(spark):
    """Made-up changes: a tie, a redelivered copy, a delete of nothing, a day without a model's change."""
    def at(day, hour=0):
        return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)

    base = spark.createDataFrame([(1, "V1", "A", None, None, None, None, False, None)], INVENTORY_SCHEMA)
    rows = [(5, 1, "U", "B", at(1, 23)), (4, 1, "D", None, at(1, 23)), (5, 1, "U", "B", at(1, 23)),
            (6, 1, "u ", "C", at(3)), (7, 2, "D", None, at(2)), (8, 3, "I", "B", at(4)), (9, 3, "D", None, at(4, 1)),
            (10, None, "I", "B", at(9)), (11, 1, "X", "B", at(9))]
    changes = spark.createDataFrame(
        [(i, v, kind, model, None, None, None, None, False, when, when) for i, v, kind, model, when in rows],
        CHANGES_SCHEMA)
    versions = vehicle_versions(base, changes)
    day = F.date_format("valid_from", "d H"), F.date_format("valid_to", "d H")
    assert rows_of(versions.select("InventoryFlatID", *day, "VIN", "ModelName")) == sorted([
        (1, None, "1 23", "V1", "A"), (1, "1 23", "3 0", "V1", "B"), (1, "3 0", None, "V1", "C"),
        (3, "4 0", "4 1", None, "B")], key=repr)
    days = spark.createDataFrame([(at(d).date(),) for d in (1, 2, 3, 4)], "day date")
    stock = stock_by_day(versions, days)
    assert sorted((r.day.day, r.ModelName, r.n_vehicles) for r in stock.collect()) == [
        (1, "B", 1), (2, "B", 1), (3, "C", 1), (4, "C", 1)]
    assert stock_by_day(versions, days.where("false")).count() == 0
    only_second = stock_by_day(versions, days.where("day = '2025-01-02'"))
    assert [(r.ModelName, r.n_vehicles) for r in only_second.collect()] == [("B", 1)]
