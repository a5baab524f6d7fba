"""Grouped counts over the vehicle table and its colour dimension.

Counts are partial-aggregated on the map side before the shuffle, so a hot
model (one value may hold a third of all rows) costs one small partial row
per task, not a skewed reduce task. The colour dimension is broadcast after
a size check, so the fact table is never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.predicates import bit_argument
from forecourt.functions.text import proper_case
from forecourt.operators.joins import bounded_broadcast


def join_colors(vehicles: DataFrame, colors: DataFrame, columns=("ModelName",)) -> DataFrame:
    """Inner join of vehicles to colours on the exact colour code."""
    facts = vehicles.select("ColorCode", *columns)
    return facts.join(bounded_broadcast(colors.select("ColorCode", "ColorName")), "ColorCode", "inner")


def count_by_model_color(vehicles: DataFrame, colors: DataFrame) -> DataFrame:
    """Joined rows per (ModelName, ColorName) as stored."""
    return (join_colors(vehicles, colors)
            .groupBy("ModelName", "ColorName")
            .agg(F.count(F.lit(1)).alias("totals")))


def count_by_model_color_proper(vehicles: DataFrame, colors: DataFrame) -> DataFrame:
    """Groups of ``count_by_model_color``, relabelled in proper case afterwards.

    Relabelling follows grouping, so labels that collide stay separate rows.
    """
    return (count_by_model_color(vehicles, colors)
            .select("ModelName", proper_case("ColorName").alias("ColorName"), "totals"))


def count_by_model_proper_color(vehicles: DataFrame, colors: DataFrame) -> DataFrame:
    """Joined rows per model and proper-cased colour name.

    The label is computed once per dimension row, before the broadcast, so
    the text function never runs over the fact table.
    """
    labelled = colors.select("ColorCode", proper_case("ColorName").alias("ColorName"))
    return (join_colors(vehicles, labelled)
            .groupBy("ModelName", "ColorName")
            .agg(F.count(F.lit(1)).alias("totals")))


def count_by(df: DataFrame, keys: list[str], name: str = "totals") -> DataFrame:
    """Rows per combination of ``keys``; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_model_sold(vehicles: DataFrame) -> DataFrame:
    return count_by(vehicles, ["ModelName", "Sold"])


def count_sold_literal(vehicles: DataFrame) -> DataFrame:
    """Sold vehicles per model, the flag written as a literal."""
    return count_by(vehicles.where(F.col("Sold") == F.lit(True)), ["ModelName"])


def count_sold_variable(vehicles: DataFrame) -> DataFrame:
    """Sold vehicles per model, the flag held in a variable.

    A literal, a variable and a parameter all fold to the same constant, so
    the plan and the result are those of the literal form.
    """
    sold_flag = True
    return count_by(vehicles.where(F.col("Sold") == F.lit(sold_flag)), ["ModelName"])


def count_sold_parameter(vehicles: DataFrame, sold: int | bool | None = 1) -> DataFrame:
    """Vehicles per model whose flag equals a ``bit`` parameter.

    0 is false, any other integer true; NULL matches nothing.
    """
    flag = bit_argument(sold)
    if flag is None:
        return count_by(vehicles.where(F.lit(False)), ["ModelName"])
    return count_by(vehicles.where(F.col("Sold") == F.lit(flag)), ["ModelName"])
