"""Data profiles and audits: skew, key selectivity, heavy values, text risk.

They answer, from the data itself, the questions a tuner asks before
choosing a layout: how uneven is a key, how selective is a candidate key,
which values dominate, which text a narrowing conversion would damage, and
which rows two query variants disagree on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import fold_lcase_rtrim, has_non_ascii, is_too_long
from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize


def profile_skew(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key value's row count against the count a uniform spread gives.

    uniform_rows = N / D with N rows and D distinct values (NULL a value).
    The per-value counts are materialised once; N and D come from them as a
    scalar subquery, so the table is scanned a single time.
    """
    counts = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("actual_rows")))
    uniform = counts.select(
        (F.sum("actual_rows").cast("double") / F.count(F.lit(1))).alias("uniform_rows")).scalar()
    return counts.select(*keys, "actual_rows", uniform.alias("uniform_rows"),
                         (F.col("actual_rows") / uniform).alias("ratio"))


def _key_name(cols: list[str]) -> str:
    return ",".join(cols)


def profile_keys(df: DataFrame, candidates: list[list[str]]) -> DataFrame:
    """Selectivity of candidate key sets, all from one scan.

    A grouping-sets aggregation counts rows per combination of every
    candidate in a single pass (partial aggregation keeps hot values cheap);
    a second, tiny aggregation turns the counts into n_values, avg_rows and
    max_rows per candidate. NULL counts as a value and '' stays distinct.
    Candidates of the same columns in another order share one grouping set.
    """
    columns = sorted({c for cand in candidates for c in cand})
    sets = [list(c) for c in {frozenset(cand): cand for cand in candidates}.values()]
    grouped = df.groupingSets(sets, *columns).agg(
        F.count(F.lit(1)).alias("_rows"), F.grouping_id(*columns).alias("_gid"))
    gid_to_keys: dict[int, list[str]] = {}
    for cand in candidates:
        gid = 0
        for i, c in enumerate(columns):
            if c not in cand:
                gid |= 1 << (len(columns) - 1 - i)
        gid_to_keys.setdefault(gid, []).append(_key_name(cand))
    keys = F.lit(None).cast("array<string>")
    for gid, names in gid_to_keys.items():
        keys = F.when(F.col("_gid") == gid, F.array(*map(F.lit, names))).otherwise(keys)
    stats = (grouped.groupBy("_gid")
             .agg(F.count(F.lit(1)).alias("n_values"),
                  F.sum("_rows").alias("_total"),
                  F.max("_rows").alias("max_rows")))
    return stats.select(F.explode(keys).alias("key"), "n_values",
                        (F.col("_total") / F.col("n_values")).alias("avg_rows"), "max_rows")


def approx_profile_keys(df: DataFrame, candidates: list[list[str]], rsd: float | None = None) -> DataFrame:
    """Selectivity of candidate key sets, as cheaply as an exact ``max_rows`` allows.

    An exact largest-group count needs the grouped count of every candidate,
    and that same single grouping-sets pass already yields the number of
    groups, so by default this is ``profile_keys``: one scan, partial
    aggregation, one shuffle of distinct groups. With ``rsd`` the distinct
    counts come from HyperLogLog++ sketches instead (merged per task, no
    shuffle of keys), for callers who want n_values without waiting for the
    grouped pass; ``max_rows`` still comes from it.
    """
    exact = profile_keys(df, candidates)
    if rsd is None:
        return exact
    total = F.count(F.lit(1)).alias("_n")
    sketches = [F.approx_count_distinct(F.struct(*cand), rsd).alias(f"_d{i}")
                for i, cand in enumerate(candidates)]
    approx = df.agg(total, *sketches)
    rows = F.explode(F.array(*[
        F.struct(F.lit(_key_name(c)).alias("key"), F.col(f"_d{i}").alias("n_values"))
        for i, c in enumerate(candidates)])).alias("_r")
    per_key = approx.select("_n", rows).select("_n", "_r.key", "_r.n_values")
    return (per_key.join(exact.select("key", "max_rows"), "key")
            .select("key", "n_values", (F.col("_n") / F.col("n_values")).alias("avg_rows"),
                    "max_rows"))


def heavy_values(df: DataFrame, column: str, report_share: float = 0.045) -> DataFrame:
    """Values holding at least ``report_share`` of all rows, with their row counts.

    One grouped count whose partial results leave each task, so a heavy value
    costs no more than a rare one. NULL is a value; case and spaces matter.
    """
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("est_rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counted.where(F.col("est_rows") >= report_share * total)


def audit_conversion(df: DataFrame, column: str, max_len: int) -> DataFrame:
    """Values a narrowing, single-byte text conversion would cut or alter."""
    c = F.col(column)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(c.isNotNull() & is_too_long(c, max_len)).alias("n_too_long"),
        F.count_if(c.isNotNull() & has_non_ascii(c)).alias("n_non_ascii"),
    )


def diff_results(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows on which two results disagree, duplicates counted.

    Both sides are tagged +1 and -1 and summed per distinct row (NULLs group
    together) in one partially-aggregated shuffle; the sign of the sum says
    which side has the extra copies.
    """
    cols = left.columns
    tagged = (left.select(*cols, F.lit(1).alias("_d"))
              .unionByName(right.select(*cols, F.lit(-1).alias("_d"))))
    net = tagged.groupBy(*cols).agg(F.sum("_d").alias("_net")).where(F.col("_net") != 0)
    return net.select(*cols,
                      F.when(F.col("_net") > 0, F.lit("left")).otherwise(F.lit("right")).alias("side"),
                      F.abs(F.col("_net")).cast("bigint").alias("n"))


def unmatched_codes(vehicles: DataFrame, colors: DataFrame) -> DataFrame:
    """Stored colour codes (NULL one of them) that match no colour exactly."""
    counts = vehicles.groupBy("ColorCode").agg(F.count(F.lit(1)).alias("n_rows"))
    codes = colors.select("ColorCode").distinct()
    return counts.join(bounded_broadcast(codes), "ColorCode", "left_anti")


def duplicate_codes(vehicles: DataFrame, colors: DataFrame) -> DataFrame:
    """Colour codes listed more than once, with the vehicles they multiply."""
    listed = (colors.groupBy("ColorCode").agg(F.count(F.lit(1)).alias("n_listed"))
              .where(F.col("n_listed") > 1))
    hits = (vehicles.select("ColorCode")
            .join(bounded_broadcast(listed.select("ColorCode")), "ColorCode", "inner")
            .groupBy("ColorCode").agg(F.count(F.lit(1)).alias("n_vehicles")))
    return (listed.join(hits, "ColorCode", "left")
            .select("ColorCode", "n_listed",
                    F.coalesce(F.col("n_vehicles"), F.lit(0)).cast("bigint").alias("n_vehicles")))


def name_collisions(df: DataFrame, column: str = "ModelName") -> DataFrame:
    """Distinct stored names sharing a case- and trailing-space-folded form.

    Works on the distinct-value table only: names are counted with partial
    aggregation first, so the fact table is scanned once.
    """
    names = (df.where(F.col(column).isNotNull())
             .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
             .withColumn("folded", fold_lcase_rtrim(column)))
    shared = (names.groupBy("folded").agg(F.count(F.lit(1)).alias("_variants"))
              .where(F.col("_variants") > 1).select("folded"))
    return names.join(shared, "folded", "inner").select("folded", column, "n_rows")
