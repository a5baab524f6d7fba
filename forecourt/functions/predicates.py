"""Model and id predicates, each returned as a Column.

Every builder takes its argument as a Python value, binds it the way a
declared parameter would (text cut to 50 characters) and emits the cheapest
equivalent predicate: one Parquet can push down and prune with, whenever the
arguments allow it. Each Column works in ``where`` and in join conditions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import bind_text, fold_lcase_rtrim, like_no_escape

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1



def _nothing() -> Column:
    return F.lit(False)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_equals(c: Column | str, model: str | None, limit: int = 50) -> Column:
    """``c = model``: exact, case- and space-sensitive; NULL matches nothing."""
    m = bind_text(model, limit)
    return _nothing() if m is None else _c(c) == F.lit(m)


def model_equals_narrowed_column(c: Column | str, model: str | None, limit: int = 50) -> Column:
    """``left(c, limit) = model``.

    An argument shorter than ``limit`` can only equal a column value that is
    itself that short, so plain equality is exact; an argument of exactly
    ``limit`` characters matches every value that starts with it. Both forms
    push down to the scan, unlike a substring of the column.
    """
    m = bind_text(model, limit)
    if m is None:
        return _nothing()
    if len(m) < limit:
        return _c(c) == F.lit(m)
    return _c(c).startswith(F.lit(m))


def model_upper_equals(c: Column | str, model: str | None, limit: int = 50) -> Column:
    """``upper(c) = model`` with the argument left as given."""
    m = bind_text(model, limit)
    return _nothing() if m is None else F.upper(_c(c)) == F.lit(m)


def model_like(c: Column | str, pattern: str | None, limit: int = 50) -> Column:
    """``c LIKE pattern`` with '%' and '_' wildcards and no escape character."""
    return like_no_escape(c, bind_text(pattern, limit))


def model_remapped_equals(c: Column | str, model: str | None, limit: int = 50) -> Column:
    """``CASE c WHEN 'foo' THEN 'bar' ELSE c END = model``.

    Emitted as the set of stored values that map to the argument: 'bar' is
    found through 'foo' and 'bar', 'foo' through nothing, anything else
    through itself.
    """
    m = bind_text(model, limit)
    if m is None or m == "foo":
        return _nothing()
    if m == "bar":
        return _c(c).isin("foo", "bar")
    return _c(c) == F.lit(m)


def model_concat_equals(c: Column | str, model: str | None, limit: int = 50) -> Column:
    """``'' + c = model``; an empty prefix changes nothing, NULL stays NULL."""
    return model_equals(c, model, limit)


def model_optional_or(c: Column | str, model: str | None, limit: int = 50) -> Column:
    """``c = model OR model IS NULL``: a NULL argument keeps every row."""
    m = bind_text(model, limit)
    return F.lit(True) if m is None else _c(c) == F.lit(m)


def model_optional_coalesce(c: Column | str, model: str | None, limit: int = 50) -> Column:
    """``c = coalesce(model, c)``: a NULL argument keeps non-NULL values."""
    m = bind_text(model, limit)
    return _c(c).isNotNull() if m is None else _c(c) == F.lit(m)


def model_equals_lcase_rtrim(c: Column | str, model: str | None, limit: int = 50) -> Column:
    """Equality ignoring case and trailing spaces (leading spaces count)."""
    m = bind_text(model, limit)
    if m is None:
        return _nothing()
    return fold_lcase_rtrim(_c(c)) == fold_lcase_rtrim(F.lit(m))


def model_equals_case(c: Column | str, cond: Column | str, a: str | None, b: str | None,
                      limit: int = 50) -> Column:
    """``c = CASE WHEN cond THEN a ELSE b END``; a NULL condition takes ``b``."""
    a, b = bind_text(a, limit), bind_text(b, limit)
    wanted = F.when(F.coalesce(_c(cond), F.lit(False)), F.lit(a)).otherwise(F.lit(b))
    exact = _c(c) == wanted
    candidates = [v for v in (a, b) if v is not None]
    if not candidates:
        return _nothing()
    # The IN list is implied by the exact test and lets the scan skip data.
    return _c(c).isin(*candidates) & exact


def _long_or_none(v: int | None) -> int | None:
    if v is None:
        return None
    return v if LONG_MIN <= v <= LONG_MAX else None


def id_equals(c: Column | str, value: int | None) -> Column:
    """``c = value`` for a 64-bit id; NULL or out-of-range finds nothing."""
    v = _long_or_none(value)
    return _nothing() if v is None else _c(c) == F.lit(v).cast("bigint")


def id_minus_equals(c: Column | str, offset: int | None, value: int | None) -> Column:
    """``c - offset = value`` in exact arithmetic, moved onto the constant."""
    if offset is None or value is None:
        return _nothing()
    return id_equals(c, value + offset)


def id_plus_equals(c: Column | str, offset: int | None, value: int | None) -> Column:
    """``c + offset = value`` (either order) in exact arithmetic."""
    if offset is None or value is None:
        return _nothing()
    return id_equals(c, value - offset)


def bit_argument(value: int | bool | None) -> bool | None:
    """A ``bit`` argument: 0 is false, any other integer true, NULL unknown."""
    if value is None:
        return None
    return bool(value)
