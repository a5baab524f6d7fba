"""Grouped counts, proper case, profiles and audits agree with their SQL."""

from __future__ import annotations

import pytest

from forecourt.functions.text import proper_case as proper_case_expr
from forecourt.plans import reports
from tests.conftest import assert_same, duck_for, rows_of

CASES = [
    (reports.count_by_model_color, reports.COUNT_BY_MODEL_COLOR_SQL),
    (reports.count_by_model_color_proper, reports.COUNT_BY_MODEL_COLOR_PROPER_SQL),
    (reports.count_by_model_proper_color, reports.COUNT_BY_MODEL_PROPER_COLOR_SQL),
    (reports.count_by_model_sold, reports.COUNT_BY_MODEL_SOLD_SQL),
    (reports.count_sold_literal, reports.COUNT_SOLD_LITERAL_SQL),
    (reports.count_sold_variable, reports.COUNT_SOLD_VARIABLE_SQL),
    (reports.count_sold_parameter, reports.COUNT_SOLD_PARAMETER_SQL),
    (reports.proper_case, reports.PROPER_CASE_SQL),
    (reports.notes_proper_case, reports.NOTES_PROPER_CASE_SQL),
    (reports.profile_skew, reports.PROFILE_SKEW_SQL),
    (reports.profile_keys, reports.PROFILE_KEYS_SQL),
    (reports.approx_profile_keys, reports.APPROX_PROFILE_KEYS_SQL),
    (reports.approx_heavy_models, reports.APPROX_HEAVY_MODELS_SQL),
    (reports.audit_conversion, reports.AUDIT_CONVERSION_SQL),
    (reports.notes_conversion_audit, reports.NOTES_CONVERSION_AUDIT_SQL),
    (reports.diff_results, reports.DIFF_RESULTS_SQL),
    (reports.audit_unmatched_colors, reports.AUDIT_UNMATCHED_COLORS_SQL),
    (reports.audit_duplicate_color_codes, reports.AUDIT_DUPLICATE_COLOR_CODES_SQL),
    (reports.model_name_collisions, reports.MODEL_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, duck, job, sql):
    assert_same(job(spark, sf01), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql)


PROPER = [
    ("SUPER WHITE", "Super White"), ("RAV4", "Rav4"), ("a", "A"),
    ("blue-grey 2tone", "Blue-Grey 2Tone"), ("4runner", "4Runner"), ("a_b.c", "A_B.C"),
    ("o'brien", "O'brien"), ("'tis", "'tis"), ("sailor's navy", "Sailor's Navy"),
    ("crème", "CrÈMe"), ("straße", "StraßE"), ("", None), (None, None),
    ("x\ny\tz", "X\nY\tZ"), ("ÉLAN", "ÉLan"), ("ŠKODA", "ŠKoda"),
]


def _model(s):
    """Plain Python statement of the proper-case rule, one position at a time."""
    if s is None or s == "":
        return None
    up = {lo: hi for lo, hi in zip(
        "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xE0, 0xFF) if c != 0xF7) + "šœžÿ",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ" + "".join(chr(c) for c in range(0xC0, 0xDF) if c != 0xD7) + "ŠŒŽŸ")}
    down = {v: k for k, v in up.items()}
    chars = [down.get(ch, ch) for ch in s]
    chars[0] = up.get(chars[0], chars[0])
    while True:
        for i in range(len(chars) - 1):
            a, b = chars[i], chars[i + 1]
            if not (("A" <= a <= "Z") or ("a" <= a <= "z") or a == "'") and "a" <= b <= "z":
                chars[i], chars[i + 1] = up.get(a, a), up.get(b, b)
                break
        else:
            return "".join(chars)


def test_proper_case_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in PROPER], "s string")
    got = [r[0] for r in df.select(proper_case_expr("s")).collect()]
    assert got == [e for _, e in PROPER]
    assert [_model(a) for a, _ in PROPER] == [e for _, e in PROPER]


def test_proper_case_matches_model_and_is_idempotent(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    alphabet = st.sampled_from(list("abzAZ'- 1_.\nçÇéÉßÿŸšŠ×÷ﬁＡ🚗𝒜"))
    texts = []

    @given(st.lists(st.text(alphabet=alphabet, max_size=12), min_size=50, max_size=50))
    @settings(max_examples=4, deadline=None)
    def collect(batch):
        texts.extend(batch)

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    once = df.select(proper_case_expr("s").alias("p"))
    got = [r[0] for r in once.collect()]
    assert got == [_model(t) for t in texts]
    twice = [r[0] for r in once.select(proper_case_expr("p")).collect()]
    assert twice == got


def test_proper_case_relabels_after_grouping(spark, sf01):
    raw = reports.count_by_model_color(spark, sf01)
    proper = reports.count_by_model_color_proper(spark, sf01)
    merged = reports.count_by_model_proper_color(spark, sf01)
    assert proper.count() == raw.count()
    assert merged.count() < proper.count()
    total = lambda df: sum(r[0] for r in df.select("totals").collect())
    assert total(merged) == total(raw) == total(proper)


def test_sold_counts_agree(spark, sf01):
    lit = rows_of(reports.count_sold_literal(spark, sf01))
    assert lit == rows_of(reports.count_sold_variable(spark, sf01))
    assert lit == rows_of(reports.count_sold_parameter(spark, sf01, 1))
    assert lit == rows_of(reports.count_sold_parameter(spark, sf01, 7))
    assert [r[0] for r in lit] == ["Land Cruiser"]
    assert reports.count_sold_parameter(spark, sf01, None).count() == 0
    assert "Land Cruiser" not in [r[0] for r in reports.count_sold_parameter(spark, sf01, 0).collect()]


def test_diff_results_swaps_sides(spark, sf01):
    from forecourt.operators.filters import filter_optional_isnull, filter_optional_or
    from forecourt.sources.tables import read_inventory
    inv = read_inventory(spark, sf01)
    a, b = filter_optional_or(inv, None), filter_optional_isnull(inv, None)
    fwd = reports.diff_results(spark, sf01, a, b)
    back = reports.diff_results(spark, sf01, b, a)
    flip = {"left": "right", "right": "left"}
    assert sorted(((r[0], r[1], r[2], flip[r[3]], r[4]) for r in fwd.collect()), key=repr) == \
        sorted((tuple(r) for r in back.collect()), key=repr)


@pytest.mark.parametrize("rsd", [None, 0.01])
def test_approx_profile_keys_within_tolerance(spark, sf01, duck, rsd):
    got = {r["key"]: r for r in reports.approx_profile_keys(spark, sf01, rsd=rsd).collect()}
    want = {r[0]: r for r in duck.execute(reports.PROFILE_KEYS_SQL).fetchall()}
    n_rows = duck.execute("SELECT count(*) FROM inventory_flat").fetchone()[0]
    assert set(got) == set(want)
    for k, w in want.items():
        assert abs(got[k]["n_values"] - w[1]) <= 0.05 * w[1]
        assert got[k]["max_rows"] == w[3]
        assert abs(got[k]["avg_rows"] - n_rows / got[k]["n_values"]) < 1e-9


def test_profile_keys_gives_a_row_for_each_order_of_the_columns(spark):
    from forecourt.operators import profiles
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "x string, y int")
    got = {tuple(r) for r in profiles.profile_keys(df, [["x", "y"], ["y", "x"], ["x"]]).collect()}
    assert got == {("x,y", 2, 1.5, 2), ("y,x", 2, 1.5, 2), ("x", 2, 1.5, 2)}
