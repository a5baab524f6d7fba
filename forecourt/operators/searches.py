"""Vehicle searches with optional criteria, answered for a whole table of requests."""

from __future__ import annotations

from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import narrow
from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize

CRITERIA = ["model", "id", "sold"]


def answer_requests(requests: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Number of vehicles and range of list prices for each distinct request.

    A request (model, id, sold) matches the vehicles that equal all its criteria;
    one that is NULL is left out. The vehicles are read once: their counts per model
    and sold flag, with vehicles that a request names by id kept apart, are few rows.
    These are added up for every combination of criteria that a request can have,
    and each request finds its answer by a plain key.
    """
    requests = materialize(requests.select(narrow("model", 50).alias("model"), F.col("id").cast("long").alias("id"),
                                           F.col("sold").cast("boolean").alias("sold")).distinct())
    named = requests.where(F.col("id").isNotNull()).select("id").distinct()
    wanted = bounded_broadcast(materialize(named).withColumn("_named", F.lit(True)))
    marked = vehicles.join(wanted, vehicles["InventoryFlatID"] == wanted["id"], "left")
    counted = materialize(
        marked.groupBy(F.col("ModelName").alias("model"), "id", F.col("Sold").alias("sold"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("MSRP").alias("low"), F.max("MSRP").alias("high")))

    used = [list(some) for some in chain.from_iterable(combinations(CRITERIA, n) for n in range(4))]
    answers = counted.groupingSets(used, *CRITERIA).agg(
        F.grouping_id(*CRITERIA).alias("_left_out"), F.sum("n").alias("n"), F.min("low").alias("low"),
        F.max("high").alias("high"))
    left_out = sum(F.col(name).isNull().cast("long") * (4 >> i) for i, name in enumerate(CRITERIA))
    # A NULL in a column that counts matches no request.
    answers = answers.where(F.col("_left_out") == left_out).alias("a")
    asked = requests.withColumn("_left_out", left_out).alias("r")
    same = F.col("r._left_out") == F.col("a._left_out")
    for name in CRITERIA:
        same = same & F.col(f"r.{name}").eqNullSafe(F.col(f"a.{name}"))
    return asked.join(answers, same, "left").select(
        *[f"r.{name}" for name in CRITERIA], F.coalesce("n", F.lit(0)).cast("long").alias("n_vehicles"),
        F.col("low").alias("min_msrp"), F.col("high").alias("max_msrp"))
