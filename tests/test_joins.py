"""The broadcast policy and its salted fallback give the same rows."""

from __future__ import annotations

import pytest

from forecourt.operators import joins
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def frames(spark):
    # One hot key holding most rows, a few cold keys, NULL keys on both sides.
    big_rows = [(i, "hot" if i % 4 else f"k{i % 7}") for i in range(400)] + [(1000, None), (1001, None)]
    big = spark.createDataFrame(big_rows, "id long, key string")
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3), ("absent", 4), (None, 5)],
                                  "key string, v int")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_fallback_matches_broadcast(spark, frames, how):
    big, small = frames
    broadcast = joins.join_small(big, small, ["key"], how, salt_column="id")
    salted = joins.join_small(big, small, ["key"], how, salt_column="id", max_rows=0)
    plain = big.join(small, ["key"], how)
    assert rows_of(broadcast) == rows_of(plain)
    assert rows_of(salted) == rows_of(plain)


def test_salted_fallback_without_salt_column(spark, frames):
    big, small = frames
    salted = joins.salted_join(big, small, ["key"], "inner", buckets=5)
    assert rows_of(salted) == rows_of(big.join(small, ["key"], "inner"))


def test_bounded_broadcast_marks_only_small_sides(spark, frames):
    big, small = frames
    marked = big.join(joins.bounded_broadcast(small, max_rows=10), "key")
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert joins.fits_broadcast(small, 5) and not joins.fits_broadcast(small, 4)
