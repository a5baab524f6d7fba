"""Typed staging of intermediate results.

A staged table has declared column types: text columns with a maximum
length and integer columns with a range. Rows are inserted by position, and
a value that does not fit fails the job instead of being cut or wrapped.
Two scopes exist: a batch scope (cached for the duration of a ``with``
block) and a session scope (written to the shared folder and registered as
a named view that later queries of the session can read).
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


@dataclass(frozen=True)
class StagedColumn:
    name: str
    kind: str  # "text" or "int"
    max_len: int | None = None


def _checked(value: Column, col: StagedColumn) -> Column:
    if col.kind == "text":
        bad = F.length(value) > F.lit(col.max_len)
        msg = F.concat(F.lit(f"value too long for {col.name} ({col.max_len} characters): "), value)
        return F.when(bad, F.raise_error(msg)).otherwise(value.cast("string")).alias(col.name)
    if col.kind == "int":
        bad = (value > F.lit(INT_MAX)) | (value < F.lit(INT_MIN))
        msg = F.concat(F.lit(f"value out of int range for {col.name}: "), value.cast("string"))
        return F.when(bad, F.raise_error(msg)).otherwise(value.cast("int")).alias(col.name)
    raise ValueError(f"unknown staged column kind {col.kind}")


def typed_rows(df: DataFrame, columns: list[StagedColumn]) -> DataFrame:
    """Insert ``df``'s columns by position into the declared columns.

    Every value is checked; evaluation fails on the first one that does not
    fit, so nothing partial is ever staged.
    """
    if len(df.columns) != len(columns):
        raise ValueError(f"{len(df.columns)} columns given for {len(columns)} staged columns")
    return df.select(*[_checked(F.col(src), col) for src, col in zip(df.columns, columns)])


@contextmanager
def scoped_stage(df: DataFrame, columns: list[StagedColumn]):
    """Stage ``df`` for the duration of a ``with`` block.

    The typed rows are checked and cached on entry (an action runs, so a bad
    value fails here) and released on exit. Cached blocks lost with an
    executor are recomputed from the lineage.
    """
    staged = typed_rows(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged.count()
        yield staged
    finally:
        staged.unpersist()


def session_stage(df: DataFrame, columns: list[StagedColumn], name: str, folder: str) -> DataFrame:
    """Stage ``df`` as a named table of the session.

    The typed rows are written to ``folder`` (a write that fails on a bad
    value commits nothing), read back, and registered as the temporary view
    ``name``.
    """
    typed_rows(df, columns).write.mode("errorifexists").parquet(folder)
    schema = typed_rows(df, columns).schema
    staged = df.sparkSession.read.schema(schema).parquet(folder)
    staged.createOrReplaceTempView(name)
    return staged
