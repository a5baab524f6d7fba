"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lineage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a, b), as (node, component).

    A component is named by its smallest node. Each round hangs the larger
    neighbours of every node below its smallest one, then every node below its
    smallest neighbour, until all are stars. Neighbours are never gathered in
    one row, and each round is written, so a lost executor costs one round.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        edges = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(lowest, "a")
        edges = materialize(joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(joined.select("a", "low")).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
