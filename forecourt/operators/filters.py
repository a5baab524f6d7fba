"""Parameterised lookups over the vehicle table.

Each function filters a vehicle DataFrame with one predicate shape and
projects model and prices (or the id). The predicates come from
``forecourt.functions.predicates``, which already pick a pushable form, so
the Parquet scan receives the filter and reads only the projected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import predicates as P
from forecourt.functions.text import bind_text
from forecourt.operators.joins import single_row

PRICE_COLUMNS = ("ModelName", "InvoicePrice", "MSRP")
ID = "InventoryFlatID"


def prices(df: DataFrame) -> DataFrame:
    """Model and both prices of every vehicle, as stored."""
    return df.select(*PRICE_COLUMNS)


def filter_equals(df: DataFrame, model: str | None = "RAV4", column: str = "ModelName",
                  collation: str | None = None) -> DataFrame:
    """Vehicles whose model equals ``model``.

    Comparison is binary by default. A Spark collation name (for example
    ``UTF8_LCASE_RTRIM``, which ignores case and trailing spaces) compares
    under that collation instead; such comparisons are not pushed into the
    scan.
    """
    if collation is None:
        return df.where(P.model_equals(column, model)).select(*PRICE_COLUMNS)
    m = bind_text(model)
    if m is None:
        return df.where(F.lit(False)).select(*PRICE_COLUMNS)
    return df.where(F.collate(F.col(column), collation) == F.lit(m)).select(*PRICE_COLUMNS)


def filter_equals_unicode(df: DataFrame, model: str | None = "RAV4",
                          column: str = "ModelName") -> DataFrame:
    # Spark text is Unicode throughout: the argument's declared type cannot
    # change which rows match, so no conversion is applied to either side.
    return df.where(P.model_equals(column, model)).select(*PRICE_COLUMNS)


def filter_cast_parameter(df: DataFrame, model: str | None = "RAV4",
                          column: str = "ModelName") -> DataFrame:
    return df.where(P.model_equals(column, model)).select(*PRICE_COLUMNS)


def filter_cast_column(df: DataFrame, model: str | None = "RAV4", column: str = "ModelName",
                       limit: int = 50) -> DataFrame:
    return df.where(P.model_equals_narrowed_column(column, model, limit)).select(*PRICE_COLUMNS)


def filter_upper(df: DataFrame, model: str | None = "RAV4", column: str = "ModelName") -> DataFrame:
    return df.where(P.model_upper_equals(column, model)).select(*PRICE_COLUMNS)


def filter_like_suffix(df: DataFrame, pattern: str | None = "%AV4",
                       column: str = "ModelName") -> DataFrame:
    return df.where(P.model_like(column, pattern)).select(*PRICE_COLUMNS)


def filter_case_remap(df: DataFrame, model: str | None = "RAV4", column: str = "ModelName") -> DataFrame:
    return df.where(P.model_remapped_equals(column, model)).select(*PRICE_COLUMNS)


def filter_concat(df: DataFrame, model: str | None = "RAV4", column: str = "ModelName") -> DataFrame:
    return df.where(P.model_concat_equals(column, model)).select(*PRICE_COLUMNS)


def filter_optional_or(df: DataFrame, model: str | None = "RAV4", column: str = "ModelName") -> DataFrame:
    return df.where(P.model_optional_or(column, model)).select(*PRICE_COLUMNS)


def filter_optional_isnull(df: DataFrame, model: str | None = "RAV4",
                           column: str = "ModelName") -> DataFrame:
    return df.where(P.model_optional_coalesce(column, model)).select(*PRICE_COLUMNS)


def filter_equals_lcase_rtrim(df: DataFrame, model: str | None = "RAV4",
                              column: str = "ModelName") -> DataFrame:
    return df.where(P.model_equals_lcase_rtrim(column, model)).select(*PRICE_COLUMNS)


def filter_equals_case(df: DataFrame, a: str | None = "RAV4", b: str | None = "Land Cruiser",
                       cond: str = "Sold", column: str = "ModelName") -> DataFrame:
    return df.where(P.model_equals_case(column, cond, a, b)).select(*PRICE_COLUMNS)


def filter_column_sum(df: DataFrame, a: str = "InvoicePrice", b: str = "MSRP",
                      value=None, anchor_id: int = 1) -> DataFrame:
    """Vehicles whose ``a + b`` equals ``value`` exactly.

    Without a value, the target is ``a + b`` of the vehicle ``anchor_id``:
    that single row (ids are unique) is broadcast and joined on the computed
    sum, so the fact table is neither shuffled nor read twice into memory.
    """
    total = F.col(a) + F.col(b)
    if value is not None:
        return df.where(total == F.lit(value)).select(*PRICE_COLUMNS)
    target = single_row(df.where(P.id_equals(ID, anchor_id)).select(total.alias("_target")))
    return df.join(target, total == F.col("_target"), "inner").select(*PRICE_COLUMNS)


def lookup_id(df: DataFrame, value: int | None = 12) -> DataFrame:
    return df.where(P.id_equals(ID, value)).select(ID)


def lookup_id_minus(df: DataFrame, offset: int | None = 1, value: int | None = 11) -> DataFrame:
    return df.where(P.id_minus_equals(ID, offset, value)).select(ID)


def lookup_id_plus(df: DataFrame, offset: int | None = 1, value: int | None = 13) -> DataFrame:
    return df.where(P.id_plus_equals(ID, offset, value)).select(ID)
