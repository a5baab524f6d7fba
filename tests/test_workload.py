"""The call-log reports and replays agree with SQL and with brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forecourt.operators import advisor, workload
from forecourt.plans import workload as plans
from tests.conftest import assert_same, duck_for, rows_of

CASES = [
    (plans.slow_call_report, plans.SLOW_CALL_REPORT_SQL),
    (plans.filter_equals_many, plans.FILTER_EQUALS_MANY_SQL),
    (plans.model_variant_disagreements, plans.MODEL_VARIANT_DISAGREEMENTS_SQL),
    (plans.proc_call_batch, plans.PROC_CALL_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck, job, sql):
    assert_same(job(spark, sf01), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


def test_quantiles_are_logged_values_near_their_rank(spark, sf01, duck):
    got = {r["proc"]: r for r in plans.call_duration_quantiles(spark, sf01).collect()}
    from forecourt.plans.sqltext import CALLS_CTE
    rows = duck.execute(f"WITH {CALLS_CTE} SELECT proc, DurationMs FROM calls "
                        "WHERE DurationMs IS NOT NULL").fetchall()
    by_proc = {}
    for p, d in rows:
        by_proc.setdefault(p, []).append(d)
    assert set(got) == set(by_proc)
    for p, values in by_proc.items():
        r = got[p]
        assert r["n"] == len(values)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = r[name]
            assert v in values
            below = sum(1 for x in values if x < v) / len(values)
            at_most = sum(1 for x in values if x <= v) / len(values)
            assert below - 0.01 <= q <= at_most + 0.01
            shares = [sum(1 for x in values if x <= w) / len(values) for w in set(values)]
            if any(abs(share - q) <= 0.01 for share in shares):
                assert abs(at_most - q) <= 0.01


def test_like_counts_match_brute_force(spark):
    # Made-up model names and patterns, including wildcard-only patterns.
    models = ["RAV4", "NAV4", " RAV4", "rav4", "R_V4", "a%b", "", "ÉLAN", "AV4AV4", "x"]
    patterns = ["%AV4", "R_V4", "%", "_", "__%", "", "%A%", "a\\%b", "a%b", "_AV4%", "%4", "ÉL%"]
    vehicles = spark.createDataFrame([(m,) for m in models] + [("RAV4",), (None,)], "ModelName string")
    counts = workload.model_counts(vehicles)
    pats = spark.createDataFrame([(p,) for p in patterns], "pattern string")
    got = {r["pattern"]: r["n"] for r in workload.like_counts(pats, counts).collect()}
    import re

    def like(m, p):
        rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in p)
        return re.fullmatch(rx, m, flags=re.S) is not None

    for p in patterns:
        want = sum(1 for m in models + ["RAV4"] if like(m, p))
        assert got.get(p, 0) == want, p


def test_copy_choice_only_improves(spark, sf01):
    steps = plans.choose_copy_keys(spark, sf01).orderBy("step").collect()
    assert steps[0]["action"] == "start"
    costs = [s["rows_read"] for s in steps]
    assert all(b < a for a, b in zip(costs, costs[1:]))
    chosen = [s["copy"] for s in steps if s["action"] == "add"]
    assert "by_model" in chosen


def test_copy_choice_for_a_small_workload():
    shapes = [("filter_equals", 10, 10_000.0, 50.0), ("count_sold_parameter", 1, 1_000.0, 600.0),
              ("lookup_id", 0, 0.0, 0.0)]
    steps = advisor.choose(shapes, 1_000)
    assert [(s[1], s[2]) for s in steps] == [("start", None), ("add", "by_model"), ("add", "by_sold")]


def test_counts_by_flag_read_all_vehicles_with_the_flag(spark):
    vehicles = spark.createDataFrame([(i, "RAV4", i < 7) for i in range(10)],
                                     "InventoryFlatID long, ModelName string, Sold boolean")
    calls = spark.createDataFrame([(1, "usp_soldbymodel", None, None, 1), (2, "usp_modelprices", "RAV4", None, None)],
                                  "CallID long, proc string, ModelArg string, IdArg long, SoldArg int")
    assert {r.CallID: r.rows_read for r in workload.call_rows_read(calls, vehicles).collect()} == {1: 7, 2: 10}


def test_copy_choice_respects_build_cost(spark, sf01):
    steps = plans.choose_copy_keys(spark, sf01, build_weight=1e9).collect()
    assert [s["action"] for s in steps] == ["start"]


def test_copy_choice_is_a_local_optimum(spark, sf01):
    from itertools import combinations

    from forecourt.sources.ingest import calls_with_proc
    from forecourt.sources.tables import read_calls, read_inventory
    vehicles = read_inventory(spark, sf01)
    n_rows = vehicles.count()
    rows = workload.call_rows_read(calls_with_proc(read_calls(spark, sf01)), vehicles)
    shapes = advisor.shape_workload(rows, n_rows)
    steps = advisor.choose(shapes, n_rows)
    chosen = set()
    for s in steps[1:]:
        chosen ^= {s[2]}
    final = advisor._cost(chosen, shapes, n_rows, 1.0)
    assert final == steps[-1][5]
    names = [c.name for c in advisor.CANDIDATES]
    for name in names:
        assert advisor._cost(chosen ^ {name}, shapes, n_rows, 1.0) >= final
    best = min(advisor._cost(set(c), shapes, n_rows, 1.0)
               for k in range(len(names) + 1) for c in combinations(names, k))
    assert final <= 1.5 * best
