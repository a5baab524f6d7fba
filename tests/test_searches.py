"""Searches with optional criteria, and models mentioned in notes."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from forecourt.operators.mentions import model_mentions
from forecourt.operators.searches import answer_requests
from forecourt.plans import notes, workload
from forecourt.sources.tables import INVENTORY_SCHEMA, read_inventory
from tests.conftest import assert_same, duck_for, rows_of

CASES = [(workload.answer_search_requests, workload.ANSWER_SEARCH_REQUESTS_SQL),
         (notes.find_model_mentions, notes.FIND_MODEL_MENTIONS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd_dir, job, sql):
    for data_dir in (sf01, odd_dir):
        assert_same(job(spark, data_dir), duck_for(data_dir), sql)


def vehicles(spark, rows):
    """Made-up vehicles from (id, model, sold, list price) tuples."""
    return spark.createDataFrame([(i, None, m, None, None, None, price, sold, None) for i, m, sold, price in rows],
                                 INVENTORY_SCHEMA)


def test_every_combination_of_criteria(spark):
    rows = [(1, "A", True, None), (2, "A", False, None), (3, None, None, None), (4, "", True, None), (5, "A", None, None)]
    asked = list(itertools.product([None, "A", "", "a"], [None, 1, 3, 9], [None, True, False]))
    requests = spark.createDataFrame(asked + asked[:5], "model string, id long, sold boolean")
    got = {(r.model, r.id, r.sold): r.n_vehicles for r in answer_requests(requests, vehicles(spark, rows)).collect()}
    assert got == {(m, i, s): sum(m in (None, model) and i in (None, key) and (s is None or s is sold)
                                  for key, model, sold, _ in rows) for m, i, s in asked}
    nothing = answer_requests(requests, vehicles(spark, []))
    assert {r.n_vehicles for r in nothing.collect()} == {0} and nothing.count() == len(asked)


def test_leaving_out_all_criteria_counts_every_vehicle(spark, sf01):
    requests = spark.createDataFrame([(None, None, None)], "model string, id long, sold boolean")
    assert workload.answer_search_requests(spark, sf01, requests).first().n_vehicles == read_inventory(spark, sf01).count()


def test_borders_of_mentions(spark):
    """Made-up notes with letters and digits of several scripts beside the models."""
    models = ["RAV4", " rav4", "Land Cruiser", "Cruiser", "!!", "C-HR+", "ÉLAN", "a.b", "x\\E", "", None, "  "]
    texts = ["a RAV4, used", "xRAV4", "RAV4s", "RAV4٣", "中RAV4", "🚗rav4🚗", "𝒜rav4", "rav4𝒜 RAV4", "land cruiser",
             "Land  Cruiser", "wow!! ", "wow !!", "!!!", "a c-hr+", "c-hr++", "c-hrs+", "élan", "aXb a.b", "x\\e", "", None,
             "rav4_", "é rav4́"]
    notes_table = spark.createDataFrame([(i, i % 4, t) for i, t in enumerate(texts)],
                                        "NoteID long, InventoryFlatID long, NoteText string")
    inventory = vehicles(spark, [(i, m, None, None) for i, m in enumerate(models)])
    names = {m.strip(" ").lower() for m in models if m and m.strip(" ")}

    def mentioned(model, text):
        low = text.lower()
        starts = (i for i in range(len(low)) if low.startswith(model, i))
        return any(not low[i - 1:i].isalnum() and not low[i + len(model):i + len(model) + 1].isalnum() for i in starts)

    own = {i: m.strip(" ").lower() for i, m in enumerate(models) if m}
    expected = [(i, m, own.get(i % 4) == m) for i, t in enumerate(texts) if t for m in names if mentioned(m, t)]
    got = rows_of(model_mentions(notes_table, inventory))
    assert got == sorted(expected, key=repr)
    shouted = model_mentions(notes_table.withColumn("NoteText", F.upper("NoteText")), inventory)
    assert rows_of(shouted) == got
