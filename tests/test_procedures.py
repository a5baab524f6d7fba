"""The SQL table functions return what the DataFrame operators return."""

from __future__ import annotations

import pytest

from forecourt.operators import aggregates, filters, joins
from forecourt.plans.procedures import register_procedures, register_tables
from forecourt.sources.tables import read_inventory
from tests.conftest import rows_of

MODEL_CASES = [
    ("usp_modelprices", filters.filter_equals),
    ("usp_modelpricesn", filters.filter_equals_unicode),
    ("usp_modelpricescastparam", filters.filter_cast_parameter),
    ("usp_modelpricescastcol", filters.filter_cast_column),
    ("usp_modelpricesupper", filters.filter_upper),
    ("usp_modelpriceslike", filters.filter_like_suffix),
    ("usp_modelpricesremap", filters.filter_case_remap),
    ("usp_modelpricesconcat", filters.filter_concat),
    ("usp_modelpricesoptional", filters.filter_optional_or),
    ("usp_modelpricesisnull", filters.filter_optional_isnull),
]

ARGS = ["RAV4", "%AV4", "bar", "foo", "rav4", "R_V4", None, "a\\b%",
        "Grand Touring Executive Long Wheelbase Edition 4WD and more text"]


@pytest.fixture(scope="module")
def procs(spark, sf01):
    register_tables(spark, sf01)
    register_procedures(spark)
    return read_inventory(spark, sf01)


@pytest.mark.parametrize("name,op", MODEL_CASES, ids=[c[0] for c in MODEL_CASES])
def test_model_procedures(spark, procs, name, op):
    for arg in ARGS:
        got = spark.sql(f"SELECT * FROM {name}(:m)", args={"m": arg})
        assert rows_of(got) == rows_of(op(procs, arg)), (name, arg)


def test_id_and_count_procedures(spark, procs):
    for value in (1, 12, 99999999, 2 ** 63 - 1):
        got = spark.sql("SELECT * FROM usp_vehiclebyid(:v)", args={"v": value})
        assert rows_of(got) == rows_of(filters.lookup_id(procs, value))
        got = spark.sql("SELECT * FROM usp_vehiclebyidminus(:v)", args={"v": value})
        assert rows_of(got) == rows_of(filters.lookup_id_minus(procs, 1, value))
    for anchor in (1, 12):
        got = spark.sql("SELECT * FROM usp_samemodelas(:v)", args={"v": anchor})
        assert rows_of(got) == rows_of(joins.self_join(procs, anchor))
    for sold in (0, 1, 5):
        got = spark.sql("SELECT * FROM usp_soldbymodel(:v)", args={"v": sold})
        assert rows_of(got) == rows_of(aggregates.count_sold_parameter(procs, sold))


def test_procedure_filters_reach_the_scan(spark, procs):
    plan = spark.sql("SELECT * FROM usp_modelprices('RAV4')")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(ModelName,RAV4)" in plan
