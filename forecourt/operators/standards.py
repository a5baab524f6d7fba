"""One spelling per value, so that plain equality finds all rows that mean it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import join_small
from forecourt.operators.lineage import materialize
from forecourt.operators.mutations import ID


def _folded(c: Column | str) -> Column:
    return F.lower(F.trim(c))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, n_rows): how many rows have each non-NULL value, from one pass over all columns."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    return (df.select(values).where(F.col("value").isNotNull()).groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def leading_spellings(counts: DataFrame) -> DataFrame:
    """(column, value, standard, n_rows): values that differ from the leading spelling of their kind.

    Values that differ only in case or in spaces at the ends are of one kind. Its
    spelling is the one, without these spaces, that most rows have; of equals the first
    in code point order.
    """
    spelled = counts.groupBy("column", F.trim("value").alias("spelling")).agg(F.sum("n_rows").alias("_n"))
    leading = (spelled.groupBy("column", _folded("spelling").alias("_kind"))
               .agg(F.min(F.struct(-F.col("_n"), F.col("spelling"))).getField("spelling").alias("standard")))
    return _replaced(counts.withColumn("_kind", _folded("value")).join(leading, ["column", "_kind"]))


def listed_spellings(counts: DataFrame, listed: DataFrame) -> DataFrame:
    """(column, value, standard, n_rows): values that are not in ``listed``, but alike one that is.

    ``listed`` has one column of valid values. A value becomes the first one in code
    point order that differs only in case or spaces at the ends; without such it stays.
    """
    name = listed.columns[0]
    valid = listed.select(F.col(name).alias("value")).distinct()
    kinds = valid.groupBy(_folded("value").alias("_kind")).agg(F.min("value").alias("standard"))
    unlisted = counts.join(valid, "value", "left_anti")
    return _replaced(unlisted.withColumn("_kind", _folded("value")).join(kinds, "_kind"))


def _replaced(named: DataFrame) -> DataFrame:
    return named.where("value <> standard").select("column", "value", "standard", "n_rows")


def standardise(df: DataFrame, free: list[str], listed: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``df`` with one spelling per value, and a report of what was replaced.

    ``free`` columns take the leading spelling of each kind, ``listed`` ones that of
    their list. Values are counted first, so spellings are chosen among distinct values
    and only the few replaced ones meet the rows again. NULL stays NULL.
    """
    counts = materialize(value_counts(df, [*free, *listed]))
    report = leading_spellings(counts.where(F.col("column").isin(free)))
    for column, values in listed.items():
        report = report.union(listed_spellings(counts.where(F.col("column") == column), values)
                              .select(report.columns))
    report = materialize(report)
    out = df
    for column in [*free, *listed]:
        spelling = report.where(F.col("column") == column).select(F.col("value").alias(column), "standard")
        out = (join_small(out, spelling, [column], "left", salt_column=ID)
               .withColumn(column, F.coalesce("standard", column)).drop("standard"))
    return out.select(df.columns), report
