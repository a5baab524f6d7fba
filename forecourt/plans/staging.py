"""Staged model-by-colour counts: batch scope, session scope, and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import aggregates
from forecourt.operators.lineage import materialize
from forecourt.operators.staging import StagedColumn, scoped_stage, session_stage
from forecourt.plans.reports import COUNT_BY_MODEL_COLOR_PROPER_SQL, COUNT_BY_MODEL_COLOR_SQL
from forecourt.session import run_dir
from forecourt.sources.tables import NAME_LIMIT, read_colors, read_inventory

# Declared columns of the staged counts: two names of at most 50 characters
# and an int total.
STAGED_TOTALS = [
    StagedColumn("ModelName", "text", NAME_LIMIT),
    StagedColumn("ColorName", "text", NAME_LIMIT),
    StagedColumn("totals", "int"),
]


def stage_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts staged into a typed table that lives for one batch.

    The rows are read back from the staged table and written before the batch
    ends, so the result holds what was staged and computes nothing again.
    """
    counts = aggregates.count_by_model_color(read_inventory(spark, data_dir), read_colors(spark, data_dir))
    with scoped_stage(counts, STAGED_TOTALS) as staged:
        result = materialize(staged)
    return result


STAGE_SCOPED_SQL = (
    f"SELECT ModelName, ColorName, totals::INTEGER AS totals FROM ({COUNT_BY_MODEL_COLOR_SQL}) g")


def stage_session(spark: SparkSession, data_dir: str, name: str = "model_color_totals") -> DataFrame:
    """Counts staged into a typed table registered under ``name`` for the session."""
    counts = aggregates.count_by_model_color(read_inventory(spark, data_dir), read_colors(spark, data_dir))
    folder = f"{run_dir(spark, 'stage_session')}/{name}"
    return session_stage(counts, STAGED_TOTALS, name, folder)


STAGE_SESSION_SQL = STAGE_SCOPED_SQL


def model_color_report(spark: SparkSession, data_dir: str, name: str = "model_color_report") -> DataFrame:
    """Counts relabelled in proper case and staged, typed, for the session."""
    relabelled = aggregates.count_by_model_color_proper(read_inventory(spark, data_dir),
                                                        read_colors(spark, data_dir))
    folder = f"{run_dir(spark, 'model_color_report')}/{name}"
    return session_stage(relabelled, STAGED_TOTALS, name, folder)


MODEL_COLOR_REPORT_SQL = (
    f"SELECT ModelName, ColorName, totals::INTEGER AS totals FROM ({COUNT_BY_MODEL_COLOR_PROPER_SQL}) g")
