"""Joins of the vehicle table, and the broadcast policy they share.

A side is broadcast only when its size is bounded: either by a key promise
(one row looked up by a unique id) or by a row count checked at run time.
Beyond the bound, a join to a table with one row per key is salted (each
hot key of the large side spreads over many tasks, the small side is
replicated per salt); other joins fall back to a shuffle join that adaptive
execution splits when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions import predicates as P
from forecourt.functions.text import bind_text, narrow
from forecourt.operators.lineage import materialize

# Largest number of rows a narrow side (ids, codes, a dimension) may have and
# still be broadcast; wide rows (full change images) use the smaller limit.
BROADCAST_ROW_LIMIT = 1_000_000
WIDE_BROADCAST_ROW_LIMIT = 200_000


def single_row(df: DataFrame) -> DataFrame:
    """Broadcast a side that holds at most one row by a uniqueness promise."""
    return F.broadcast(df)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows , by one count per task."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``max_rows``.

    Otherwise ``df`` is returned unmarked and Spark plans a shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def salted_join(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                salt_column: str | None = None, buckets: int = 32) -> DataFrame:
    """Shuffle join that spreads each key of ``big`` over ``buckets`` tasks.

    ``small`` must hold at most one row per key; it is replicated once per
    bucket. The salt of a ``big`` row is a hash of ``salt_column`` (a unique
    column, or all columns), so a retried task recomputes the same salt.
    """
    salt_src = [F.col(salt_column)] if salt_column else [F.col(c) for c in big.columns]
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               salt_column: str | None = None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a large table to a computed table with one row per key.

    ``small`` is materialised once, so its size check and the join read the
    same rows without computing them twice. It is broadcast when it fits;
    otherwise the join is salted so one hot key of ``big`` cannot land in a
    single task.
    """
    small = materialize(small)
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return salted_join(big, small, on, how, salt_column)


def self_join(df: DataFrame, anchor_id: int | None = 1, narrow_match: bool = False,
              limit: int = 50) -> DataFrame:
    """The anchor vehicle's model and prices, once per vehicle of its model.

    The anchor is one row (ids are unique), broadcast to every partition of
    the fact table; only the model column of the matching side is read.
    Duplicates are the point and are kept. With ``narrow_match`` the matching
    side's model is cut to ``limit`` characters first.
    """
    anchor = single_row(
        df.where(P.id_equals("InventoryFlatID", anchor_id))
        .select(F.col("ModelName").alias("_anchor_model"), "InvoicePrice", "MSRP"))
    other_model = narrow("ModelName", limit) if narrow_match else F.col("ModelName")
    others = df.select(other_model.alias("_model"))
    return (others.join(anchor, F.col("_model") == F.col("_anchor_model"), "inner")
            .select(F.col("_anchor_model").alias("ModelName"), "InvoicePrice", "MSRP"))


def join_model_color(vehicles: DataFrame, colors: DataFrame, model: str | None = "RAV4",
                     color: str | None = "Super White") -> DataFrame:
    """Vehicles of one model in one colour name, filtered on both sides.

    The model filter reaches the fact scan; the colour filter shrinks the
    dimension before it is broadcast. Codes compare exactly, so unmatched or
    NULL codes drop out and a code listed twice yields two rows.
    """
    m, c = bind_text(model), bind_text(color)
    facts = vehicles.where(P.model_equals("ModelName", m)).select("ModelName", "ColorCode")
    dim = colors.where(P.model_equals("ColorName", c)).select("ColorCode", "ColorName")
    return facts.join(bounded_broadcast(dim), "ColorCode", "inner").select("ModelName", "ColorName")
