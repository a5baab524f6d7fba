"""Choose read copies for a logged workload by repeated improvement.

Each candidate copy serves some lookup shapes: a copy ordered by model lets
an equality lookup on the model read only matching rows, one split by the
sold flag lets a count by flag read one folder, and so on. The rows a call
reads are estimated from the data itself: a served call reads the rows that
match it, an unserved one scans the table. A copy serves only lookups whose
columns it holds. The per-shape totals come from
replaying every distinct call on Spark; the search itself runs over that
small table (shapes by candidates), adding or removing one copy at a time
while the estimated rows read, plus the rows each copy costs to write, keep
falling.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators.workload import PROC_SHAPES


@dataclass(frozen=True)
class Candidate:
    name: str
    layout: str
    keys: tuple[str, ...]
    width: int  # columns held, out of the nine of the vehicle table
    serves: frozenset[str]


_MODEL_EQUALITY = frozenset({
    "filter_equals", "filter_equals_unicode", "filter_cast_parameter", "filter_cast_column",
    "filter_case_remap", "filter_concat", "filter_optional_or", "filter_optional_isnull", "self_join",
})

CANDIDATES = (
    Candidate("by_model", "ordered", ("ModelName",), 4, _MODEL_EQUALITY),
    Candidate("by_model_upper", "ordered", ("upper(ModelName)",), 4, frozenset({"filter_upper"})),
    Candidate("by_id", "ordered", ("InventoryFlatID",), 2, frozenset({"lookup_id", "lookup_id_minus"})),
    Candidate("by_sold", "split", ("Sold",), 3, frozenset({"count_sold_parameter"})),
)

RESULT_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("copy", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("keys", T.StringType()),
    T.StructField("rows_read", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
])


def shape_workload(calls_rows: DataFrame, n_rows: int) -> list[tuple[str, int, float, float]]:
    """(shape, calls, rows read by full scans, rows read through a copy) per shape.

    A bounded aggregate: one row per lookup shape.
    """
    shape_of = F.lit(None).cast("string")
    for proc, shape in PROC_SHAPES.items():
        shape_of = F.when(F.col("proc") == F.lit(proc), F.lit(shape)).otherwise(shape_of)
    agg = (calls_rows.where(F.col("rows_read").isNotNull())
           .groupBy(shape_of.alias("shape"))
           .agg(F.count(F.lit(1)).alias("calls"),
                F.sum(F.col("rows_read").cast("double")).alias("read")))
    return [(r["shape"], r["calls"], float(r["calls"]) * n_rows, float(r["read"] or 0.0))
            for r in agg.collect()]


def _cost(chosen: set[str], shapes, n_rows: int, build_weight: float) -> float:
    by_name = {c.name: c for c in CANDIDATES}
    total = 0.0
    for shape, _calls, scan_rows, served_rows in shapes:
        served = any(shape in by_name[c].serves for c in chosen)
        total += served_rows if served else scan_rows
    for c in chosen:
        total += build_weight * n_rows * by_name[c].width / 9.0
    return total


def choose(shapes, n_rows: int, build_weight: float = 1.0) -> list[tuple]:
    """Hill-climb over copy sets, one addition or removal per step."""
    chosen: set[str] = set()
    current = _cost(chosen, shapes, n_rows, build_weight)
    steps = [(0, "start", None, None, None, current, 0.0)]
    by_name = {c.name: c for c in CANDIDATES}
    for step in count(1):
        best = None
        for c in CANDIDATES:
            trial = chosen ^ {c.name}
            cost = _cost(trial, shapes, n_rows, build_weight)
            if cost < current and (best is None or cost < best[1]):
                best = (c.name, cost)
        if best is None:
            break
        name, cost = best
        action = "remove" if name in chosen else "add"
        chosen ^= {name}
        cand = by_name[name]
        steps.append((step, action, name, cand.layout, ",".join(cand.keys), cost, current - cost))
        current = cost
    return steps
