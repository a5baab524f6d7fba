"""Small hand-built tables for the cases the sample tables do not pin down."""

from __future__ import annotations

import pytest

from forecourt.operators import aggregates, filters, joins, mutations, profiles
from forecourt.sources.tables import COLOR_SCHEMA, INVENTORY_SCHEMA

FIFTY = "Grand Touring Executive Long Wheelbase Edition 4WD"
assert len(FIFTY) == 50


def vehicles(spark, rows):
    """Made-up vehicle rows from (id, model, package, code, sold) tuples; no prices."""
    full = [(i, None, m, p, c, None, None, s, None) for i, m, p, c, s in rows]
    return spark.createDataFrame(full, INVENTORY_SCHEMA)


def colors(spark, rows):
    """Made-up colour rows for the test."""
    return spark.createDataFrame(rows, COLOR_SCHEMA)


def models(df):
    return sorted((r["ModelName"] for r in df.collect()), key=repr)


def s(*values):
    return sorted(values, key=repr)


def test_case_and_trailing_space_variants(spark):
    inv = vehicles(spark, [(1, "RAV4", None, None, None), (2, "rav4", None, None, None),
                           (3, "RAV4 ", None, None, None), (4, " RAV4", None, None, None)])
    assert models(filters.filter_equals(inv, "RAV4")) == s("RAV4")
    assert models(filters.filter_upper(inv, "RAV4")) == s("RAV4", "rav4")
    assert models(filters.filter_equals_lcase_rtrim(inv, "RAV4")) == s("RAV4", "RAV4 ", "rav4")
    assert models(filters.filter_equals_lcase_rtrim(inv, "rav4   ")) == s("RAV4", "RAV4 ", "rav4")
    assert models(filters.filter_like_suffix(inv, "%AV4")) == s(" RAV4", "RAV4")
    assert models(filters.filter_upper(inv, "rav4")) == s()


def test_collation_option_matches_folded_lookup(spark):
    inv = vehicles(spark, [(1, "RAV4", None, None, None), (2, "rav4", None, None, None),
                           (3, "RAV4 ", None, None, None), (4, " RAV4", None, None, None),
                           (5, None, None, None, None)])
    under = models(filters.filter_equals(inv, "RAV4", collation="UTF8_LCASE_RTRIM"))
    assert under == models(filters.filter_equals_lcase_rtrim(inv, "RAV4")) == s("RAV4", "RAV4 ", "rav4")
    assert models(filters.filter_equals(inv, None, collation="UTF8_LCASE_RTRIM")) == []


def test_long_argument_is_cut_to_the_declared_length(spark):
    inv = vehicles(spark, [(1, FIFTY, None, None, None), (2, FIFTY[:49], None, None, None)])
    longer = FIFTY + " and more"
    assert models(filters.filter_cast_parameter(inv, longer)) == s(FIFTY)
    assert models(filters.filter_equals(inv, longer)) == s(FIFTY)
    assert models(filters.filter_cast_column(inv, longer)) == s(FIFTY)
    assert models(filters.filter_cast_column(inv, FIFTY[:49])) == s(FIFTY[:49])


def test_narrowed_column_matches_longer_stored_values(spark):
    inv = vehicles(spark, [(1, FIFTY + "XYZ", None, None, None), (2, FIFTY, None, None, None)])
    assert models(filters.filter_cast_column(inv, FIFTY)) == s(FIFTY, FIFTY + "XYZ")
    assert models(filters.filter_equals(inv, FIFTY)) == s(FIFTY)


def test_remap_and_concat(spark):
    inv = vehicles(spark, [(1, "foo", None, None, None), (2, "bar", None, None, None),
                           (3, "", None, None, None), (4, None, None, None, None)])
    assert models(filters.filter_case_remap(inv, "bar")) == s("bar", "foo")
    assert models(filters.filter_case_remap(inv, "foo")) == s()
    assert models(filters.filter_concat(inv, "")) == s("")
    assert models(filters.filter_optional_or(inv, None)) == s("", None, "bar", "foo")
    assert len(filters.filter_optional_isnull(inv, None).collect()) == 3


def test_repeated_colour_code_doubles_rows(spark):
    inv = vehicles(spark, [(1, "RAV4", None, "C10", None), (2, "RAV4", None, "C01", None),
                           (3, "RAV4", None, None, None), (4, "RAV4", None, " C01", None)])
    dim = colors(spark, [("C10", "Moss"), ("C10", "Moss"), ("C01", "Super White")])
    assert joins.join_model_color(inv, dim, "RAV4", "Moss").count() == 2
    counts = {(r[0], r[1]): r[2] for r in aggregates.count_by_model_color(inv, dim).collect()}
    assert counts == {("RAV4", "Moss"): 2, ("RAV4", "Super White"): 1}
    dup = profiles.duplicate_codes(inv, dim).collect()
    assert [(r[0], r[1], r[2]) for r in dup] == [("C10", 2, 1)]
    unmatched = {r[0]: r[1] for r in profiles.unmatched_codes(inv, dim).collect()}
    assert unmatched == {None: 1, " C01": 1}


def test_self_join_without_anchor(spark):
    inv = vehicles(spark, [(1, None, None, None, None), (2, "RAV4", None, None, None),
                           (3, "RAV4", None, None, None)])
    assert joins.self_join(inv, 1).count() == 0
    assert joins.self_join(inv, 99).count() == 0
    assert joins.self_join(inv, 2).count() == 2
    assert joins.self_join(inv, None).count() == 0


def test_null_sold_is_its_own_group(spark):
    inv = vehicles(spark, [(1, "RAV4", None, None, None), (2, "RAV4", None, None, True),
                           (3, "RAV4", None, None, False)])
    groups = {(r[0], r[1]): r[2] for r in aggregates.count_by_model_sold(inv).collect()}
    assert groups == {("RAV4", None): 1, ("RAV4", True): 1, ("RAV4", False): 1}
    assert aggregates.count_sold_parameter(inv, 1).collect()[0]["totals"] == 1
    assert aggregates.count_sold_parameter(inv, 0).collect()[0]["totals"] == 1
    assert aggregates.count_sold_parameter(inv, None).count() == 0


def test_delete_keeps_rows_with_unknown_test(spark):
    inv = vehicles(spark, [(1, "Land Cruiser", None, None, None),
                           (2, "Land Cruiser", "Base", None, None),
                           (3, "Land Cruiser", "Special Edition", None, None),
                           (4, "Land Cruiser", "special edition", None, None),
                           (5, "land cruiser", "Base", None, None),
                           (6, None, "Base", None, None)])
    kept = mutations.delete_where(inv, mutations.land_cruiser_without_special_edition())
    assert sorted(r[0] for r in kept.select("InventoryFlatID").collect()) == [1, 3, 5, 6]
    marked = mutations.update_set(kept, mutations.sold_only_land_cruisers())
    sold = {r[0]: r[1] for r in marked.select("InventoryFlatID", "Sold").collect()}
    assert sold == {1: True, 3: True, 5: False, 6: False}


def test_empty_table_keeps_schema(spark):
    inv = spark.createDataFrame([], INVENTORY_SCHEMA)
    dim = spark.createDataFrame([], COLOR_SCHEMA)
    for df in (filters.filter_equals(inv), filters.filter_like_suffix(inv), joins.self_join(inv),
               joins.join_model_color(inv, dim), aggregates.count_by_model_color(inv, dim),
               aggregates.count_by_model_sold(inv), filters.filter_column_sum(inv)):
        assert df.count() == 0
        assert len(df.columns) >= 1
    assert [f.name for f in aggregates.count_by_model_color(inv, dim).schema.fields] == \
        ["ModelName", "ColorName", "totals"]


def test_column_sum_is_exact(spark):
    from decimal import Decimal
    rows = [(1, None, "A", None, None, Decimal("1.0001"), Decimal("2.0000"), None, None),
            (2, None, "B", None, None, Decimal("2.0000"), Decimal("1.0001"), None, None),
            (3, None, "C", None, None, Decimal("3.0000"), Decimal("0.0000"), None, None),
            (4, None, "D", None, None, None, Decimal("3.0001"), None, None)]
    inv = spark.createDataFrame(rows, INVENTORY_SCHEMA)
    assert models(filters.filter_column_sum(inv)) == s("A", "B")
    assert models(filters.filter_column_sum(inv, value=Decimal("3.0000"))) == s("C")


@pytest.mark.parametrize("pattern,expected", [
    ("%AV4", ["NAV4", "RAV4"]), ("R_V4", ["RAV4"]), ("%", ["", "NAV4", "RAV4", "a\\b"]),
    ("a\\b", ["a\\b"]), ("_", []), ("", [""]),
])
def test_like_has_no_escape_character(spark, pattern, expected):
    inv = vehicles(spark, [(1, "RAV4", None, None, None), (2, "NAV4", None, None, None),
                           (3, "a\\b", None, None, None), (4, "", None, None, None),
                           (5, None, None, None, None)])
    assert models(filters.filter_like_suffix(inv, pattern)) == sorted(expected, key=repr)
