"""Plan checks over every job: no pairing joins, no Python in the hot path."""

from __future__ import annotations

import os
import re

import pytest

from forecourt.jobs import all_jobs

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")


@pytest.mark.parametrize("name", sorted(all_jobs()))
def test_plan_has_no_pairing_join_or_python(spark, name):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = all_jobs()[name](spark, data)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.findall(plan), name
