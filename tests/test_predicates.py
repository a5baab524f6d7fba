"""Each cheap, pushable predicate selects the same rows as its literal form."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from forecourt.functions import predicates as P

ALPHABET = list("RAVNrav4 _%'-éÉßｒ") + ["foo", "bar", "RAV4", "AV4"]


def _random_text(rng: random.Random, max_parts: int = 4) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, max_parts)))


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up model names and arguments, random but repeatable."""
    rng = random.Random(7)
    values = [_random_text(rng) for _ in range(150)]
    values += ["foo", "bar", "", None, "RAV4", "RAV4 ", " RAV4", "x" * 50, "x" * 50 + "y", "x" * 49]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, m string").cache()
    args = sorted({_random_text(rng) for _ in range(12)} | {"foo", "bar", "", "RAV4", "x" * 50,
                                                           "x" * 50 + "tail", None}, key=repr)
    return df, args


def _same(df, cheap, literal):
    got = sorted(r[0] for r in df.where(cheap).select("i").collect())
    want = sorted(r[0] for r in df.where(F.coalesce(literal, F.lit(False))).select("i").collect())
    return got == want


def test_narrowed_column(texts):
    df, args = texts
    m = F.col("m")
    for a in args:
        bound = None if a is None else a[:50]
        literal = F.substring(m, 1, 50) == F.lit(bound)
        assert _same(df, P.model_equals_narrowed_column("m", a), literal), a


def test_remap(texts):
    df, args = texts
    m = F.col("m")
    for a in args:
        bound = None if a is None else a[:50]
        literal = F.when(m == F.lit("foo"), F.lit("bar")).otherwise(m) == F.lit(bound)
        assert _same(df, P.model_remapped_equals("m", a), literal), a


def test_concat(texts):
    df, args = texts
    m = F.col("m")
    for a in args:
        bound = None if a is None else a[:50]
        assert _same(df, P.model_concat_equals("m", a), F.concat(F.lit(""), m) == F.lit(bound)), a


def test_optional_forms(texts):
    df, args = texts
    m = F.col("m")
    for a in args:
        bound = F.lit(None if a is None else a[:50]).cast("string")
        assert _same(df, P.model_optional_or("m", a), (m == bound) | bound.isNull()), a
        assert _same(df, P.model_optional_coalesce("m", a), m == F.coalesce(bound, m)), a


def test_like_forms(texts):
    df, args = texts
    for a in args:
        if a is None:
            continue
        rx = "(?s)^" + "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in a[:50]) + "$"
        assert _same(df, P.model_like("m", a), F.col("m").rlike(rx)), a


def test_id_arithmetic(spark):
    ids = [-(2 ** 63), -5, 0, 1, 11, 12, 13, 2 ** 63 - 2, 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in ids], "id long")
    cases = [(1, 11), (1, 13), (-1, 2 ** 63 - 1), (2, -(2 ** 63)), (5, 2 ** 63 - 1), (0, 0)]
    for offset, value in cases:
        minus = sorted(r[0] for r in df.where(P.id_minus_equals("id", offset, value)).collect())
        plus = sorted(r[0] for r in df.where(P.id_plus_equals("id", offset, value)).collect())
        assert minus == [v for v in ids if v - offset == value]
        assert plus == [v for v in ids if v + offset == value]
