"""Lookups and joins agree with their SQL statements and with each other."""

from __future__ import annotations

import pytest

from forecourt.plans import lookups
from tests.conftest import assert_same, rows_of

CASES = [
    (lookups.scan_inventory, lookups.SCAN_INVENTORY_SQL),
    (lookups.scan_color, lookups.SCAN_COLOR_SQL),
    (lookups.filter_equals, lookups.FILTER_EQUALS_SQL),
    (lookups.filter_equals_unicode, lookups.FILTER_EQUALS_UNICODE_SQL),
    (lookups.filter_cast_parameter, lookups.FILTER_CAST_PARAMETER_SQL),
    (lookups.filter_cast_column, lookups.FILTER_CAST_COLUMN_SQL),
    (lookups.filter_upper, lookups.FILTER_UPPER_SQL),
    (lookups.filter_like_suffix, lookups.FILTER_LIKE_SUFFIX_SQL),
    (lookups.filter_case_remap, lookups.FILTER_CASE_REMAP_SQL),
    (lookups.filter_concat, lookups.FILTER_CONCAT_SQL),
    (lookups.filter_optional_or, lookups.FILTER_OPTIONAL_OR_SQL),
    (lookups.filter_optional_isnull, lookups.FILTER_OPTIONAL_ISNULL_SQL),
    (lookups.filter_equals_lcase_rtrim, lookups.FILTER_EQUALS_LCASE_RTRIM_SQL),
    (lookups.filter_equals_case, lookups.FILTER_EQUALS_CASE_SQL),
    (lookups.filter_column_sum, lookups.FILTER_COLUMN_SUM_SQL),
    (lookups.lookup_id, lookups.LOOKUP_ID_SQL),
    (lookups.lookup_id_minus, lookups.LOOKUP_ID_MINUS_SQL),
    (lookups.lookup_id_plus, lookups.LOOKUP_ID_PLUS_SQL),
    (lookups.self_join, lookups.SELF_JOIN_SQL),
    (lookups.self_join_cast, lookups.SELF_JOIN_CAST_SQL),
    (lookups.join_model_color, lookups.JOIN_MODEL_COLOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck, job, sql):
    assert_same(job(spark, sf01), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    from tests.conftest import duck_for
    con = duck_for(odd_dir)
    assert_same(job(spark, odd_dir), con, sql)


def test_equivalent_forms_for_rav4(spark, sf01):
    base = rows_of(lookups.filter_equals(spark, sf01))
    for job in (lookups.filter_equals_unicode, lookups.filter_cast_parameter,
                lookups.filter_cast_column, lookups.filter_case_remap, lookups.filter_concat,
                lookups.filter_optional_or, lookups.filter_optional_isnull):
        assert rows_of(job(spark, sf01)) == base, job.__name__


def test_divergent_forms(spark, sf01):
    assert rows_of(lookups.filter_like_suffix(spark, sf01)) != rows_of(lookups.filter_equals(spark, sf01))
    bar_remap = rows_of(lookups.filter_case_remap(spark, sf01, "bar"))
    assert len(bar_remap) > len(rows_of(lookups.filter_equals(spark, sf01, "bar")))
    assert rows_of(lookups.filter_case_remap(spark, sf01, "foo")) == []
    all_rows = lookups.filter_optional_or(spark, sf01, None).count()
    non_null = lookups.filter_optional_isnull(spark, sf01, None).count()
    assert all_rows > non_null
    assert lookups.filter_equals(spark, sf01, None).count() == 0


def test_id_arithmetic_never_overflows(spark, sf01):
    assert rows_of(lookups.lookup_id_minus(spark, sf01)) == rows_of(lookups.lookup_id(spark, sf01))
    assert rows_of(lookups.lookup_id_plus(spark, sf01)) == rows_of(lookups.lookup_id(spark, sf01))
    big = 2 ** 63 - 1
    assert lookups.lookup_id_minus(spark, sf01, offset=10, value=big).count() == 0
    assert lookups.lookup_id_plus(spark, sf01, offset=-10, value=-big).count() == 0
    assert lookups.lookup_id(spark, sf01, None).count() == 0


def test_lookup_filters_reach_the_scan(spark, sf01):
    plan = lookups.filter_equals(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ModelName), EqualTo(ModelName,RAV4)]" in plan
    assert "BatchEvalPython" not in plan
