"""The logged procedure workload, answered against the vehicle table.

A call log holds millions of calls but few distinct arguments. Instead of
running one lookup per call, every lookup shape is answered for every
distinct argument at once, from per-model row counts (one partially
aggregated pass over the vehicle table), and the answers are joined back to
the calls. Calls with a hot argument meet a broadcast answer table, or a
salted one when the answers are too many to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import fold_lcase_rtrim, like_to_regex, narrow
from forecourt.operators.joins import bounded_broadcast, join_small
from forecourt.operators.lineage import materialize

# Lookup shapes that compare a key derived from the stored model with a key
# derived from the argument: (model key, argument key).
EQUALITY_SHAPES: dict[str, tuple[Callable[[Column], Column], Callable[[Column], Column]]] = {
    "filter_equals": (lambda m: m, lambda a: a),
    "filter_equals_unicode": (lambda m: m, lambda a: a),
    "filter_cast_parameter": (lambda m: m, lambda a: a),
    "filter_cast_column": (lambda m: narrow(m, 50), lambda a: a),
    "filter_upper": (lambda m: F.upper(m), lambda a: a),
    "filter_case_remap": (lambda m: F.when(m == F.lit("foo"), F.lit("bar")).otherwise(m), lambda a: a),
    "filter_concat": (lambda m: F.concat(F.lit(""), m), lambda a: a),
    "filter_optional_or": (lambda m: m, lambda a: a),
    "filter_optional_isnull": (lambda m: m, lambda a: a),
    "filter_equals_lcase_rtrim": (fold_lcase_rtrim, fold_lcase_rtrim),
}
LIKE_SHAPE = "filter_like_suffix"

# Procedure (normalised name) -> lookup shape it runs.
PROC_SHAPES = {
    "usp_modelprices": "filter_equals",
    "usp_modelpricesn": "filter_equals",
    "usp_modelpricescastparam": "filter_cast_parameter",
    "usp_modelpricescastcol": "filter_cast_column",
    "usp_modelpricesupper": "filter_upper",
    "usp_modelpriceslike": LIKE_SHAPE,
    "usp_modelpricesremap": "filter_case_remap",
    "usp_modelpricesconcat": "filter_concat",
    "usp_modelpricesoptional": "filter_optional_or",
    "usp_modelpricesisnull": "filter_optional_isnull",
    "usp_vehiclebyid": "lookup_id",
    "usp_vehiclebyidminus": "lookup_id_minus",
    "usp_samemodelas": "self_join",
    "usp_soldbymodel": "count_sold_parameter",
}

# Characters of a pattern's longest literal run used to find candidate
# models: long enough that candidates are nearly always matches, short enough
# that each model is indexed under at most about 8 x 50 substrings.
ANCHOR_CHARS = 8


def model_counts(vehicles: DataFrame) -> DataFrame:
    """Rows per stored model (NULL included), one partially aggregated pass."""
    return vehicles.groupBy("ModelName").agg(F.count(F.lit(1)).alias("n"))


def shared_model_counts(vehicles: DataFrame) -> DataFrame:
    """``model_counts`` materialised once for the several answers built on it."""
    return materialize(model_counts(vehicles))


def shape_counts(counts: DataFrame, shapes: list[str] | None = None) -> DataFrame:
    """(shape, key, n): rows each equality shape finds for each model key.

    Every model row is expanded into one (shape, key) pair per shape in a
    single projection, then summed per pair.
    """
    shapes = shapes or list(EQUALITY_SHAPES)
    m = F.col("ModelName")
    pairs = F.array(*[F.struct(F.lit(name).alias("shape"), EQUALITY_SHAPES[name][0](m).alias("key"))
                      for name in shapes])
    return (counts.where(m.isNotNull())
            .select(F.explode(pairs).alias("_p"), "n")
            .groupBy(F.col("_p.shape").alias("shape"), F.col("_p.key").alias("key"))
            .agg(F.sum("n").alias("n")))


def _literal_runs(pattern: Column) -> Column:
    return F.filter(F.split(pattern, "[%_]", -1), lambda s: F.length(s) > 0)


def _substring_keys(m: Column, size: int) -> Column:
    """Keys 's:<text>' for every substring of ``m`` with ``size`` characters."""
    n = F.length(m)
    subs = F.transform(F.sequence(F.lit(1), n - size + 1),
                       lambda p: F.concat(F.lit("s:"), F.substring(m, p, F.lit(size))))
    return F.when(n >= size, subs).otherwise(F.array().cast("array<string>"))


def model_match_keys(m: Column) -> Column:
    """Every key under which a model can be found by a LIKE pattern.

    's:' keys are its distinct substrings of one to ``ANCHOR_CHARS``
    characters; 'ge:k' says it has at least k characters and 'eq:k' exactly
    k. Built per row, with no shuffle.
    """
    n = F.length(m)
    at_least = F.transform(F.sequence(F.lit(0), n), lambda k: F.concat(F.lit("ge:"), k.cast("string")))
    exactly = F.array(F.concat(F.lit("eq:"), n.cast("string")))
    parts = [_substring_keys(m, k) for k in range(1, ANCHOR_CHARS + 1)] + [at_least, exactly]
    return F.array_distinct(F.concat(*parts))


def pattern_key(p: Column) -> Column:
    """The one key a LIKE pattern looks its candidate models up by.

    A pattern with literal characters uses the first characters of its
    longest literal run (every match contains them); a pattern of wildcards
    only matches by length: at least its '_' count with a '%', exactly it
    without.
    """
    runs = _literal_runs(p)
    longest = F.aggregate(runs, F.lit(""),
                          lambda acc, s: F.when(F.length(s) > F.length(acc), s).otherwise(acc))
    anchor = F.substring(longest, 1, ANCHOR_CHARS)
    n_underscores = F.length(F.regexp_replace(p, "[^_]", "")).cast("string")
    return (F.when(F.length(anchor) > 0, F.concat(F.lit("s:"), anchor))
            .when(p.contains("%"), F.concat(F.lit("ge:"), n_underscores))
            .otherwise(F.concat(F.lit("eq:"), n_underscores)))


def like_counts(patterns: DataFrame, counts: DataFrame) -> DataFrame:
    """(pattern, n): rows whose model matches each LIKE pattern (no escape).

    Each pattern is looked up under one key (see ``pattern_key``) in an index
    of the keys every model can be found by (``model_match_keys``); the
    equi-join yields only candidate models, and the full pattern is then
    checked on those. No pattern is ever paired with every model unless it
    matches every model.
    """
    pats = (patterns.select("pattern").where(F.col("pattern").isNotNull()).distinct()
            .withColumn("_key", pattern_key(F.col("pattern"))))
    index = (counts.where(F.col("ModelName").isNotNull())
             .select("ModelName", "n", F.explode(model_match_keys(F.col("ModelName"))).alias("_key")))
    return (pats.join(index, "_key", "inner")
            .where(F.rlike(F.col("ModelName"), like_to_regex(F.col("pattern"))))
            .groupBy("pattern").agg(F.sum("n").alias("n")))


def shape_answers(arguments: DataFrame, counts: DataFrame, shapes: list[str]) -> DataFrame:
    """(model_arg, shape, n_rows) for every argument and every listed shape.

    ``counts`` holds rows per stored model, as ``model_counts`` gives.
    """
    eq = [s for s in shapes if s in EQUALITY_SHAPES]
    out = None
    if eq:
        sc = shape_counts(counts, eq)
        a = F.col("model_arg")
        pairs = F.array(*[F.struct(F.lit(name).alias("shape"), EQUALITY_SHAPES[name][1](a).alias("key"))
                          for name in eq])
        keyed = (arguments.select("model_arg", F.explode(pairs).alias("_p"))
                 .select("model_arg", "_p.shape", "_p.key"))
        out = (keyed.join(sc, ["shape", "key"], "left")
               .select("model_arg", "shape", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows")))
    if LIKE_SHAPE in shapes:
        lc = like_counts(arguments.select(F.col("model_arg").alias("pattern")), counts)
        like = (arguments.join(lc, F.col("model_arg") == F.col("pattern"), "left")
                .select("model_arg", F.lit(LIKE_SHAPE).alias("shape"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows")))
        out = like if out is None else out.unionByName(like)
    return out


def variant_disagreements(arguments: DataFrame, vehicles: DataFrame, variants: list[str]) -> DataFrame:
    """Arguments and lookup variants whose row count differs from plain equality."""
    counts = shared_model_counts(vehicles)
    answers = shape_answers(arguments, counts, sorted(set(variants) | {"filter_equals"}))
    base = answers.where(F.col("shape") == "filter_equals").select("model_arg", F.col("n_rows").alias("n_equals"))
    other = answers.where(F.col("shape").isin(*variants)).select(
        "model_arg", F.col("shape").alias("variant"), "n_rows")
    return (other.join(base, "model_arg", "inner")
            .where(F.col("n_rows") != F.col("n_equals"))
            .select("model_arg", "variant", "n_rows", "n_equals"))


def call_rows_returned(calls: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rows each logged call returns when replayed against ``vehicles``.

    ``calls`` has one row per CallID with the normalised ``proc``. Answers are
    computed once per distinct argument and shape, then joined to the calls.
    """
    shape_of = F.lit(None).cast("string")
    for proc, shape in PROC_SHAPES.items():
        shape_of = F.when(F.col("proc") == F.lit(proc), F.lit(shape)).otherwise(shape_of)
    c = calls.select("CallID", "proc", shape_of.alias("shape"),
                     narrow(F.col("ModelArg"), 50).alias("model_arg"), "IdArg", "SoldArg")

    model_shapes = sorted(set(EQUALITY_SHAPES) | {LIKE_SHAPE})
    all_counts = shared_model_counts(vehicles)
    args = (c.where(F.col("shape").isin(*model_shapes) & F.col("model_arg").isNotNull())
            .select("model_arg").distinct())
    model_answers = (shape_answers(args, all_counts, model_shapes)
                     .select("shape", F.col("model_arg").alias("key"), "n_rows"))

    ids = vehicles.select(F.col("InventoryFlatID").alias("_vid"), "ModelName")
    wanted = (c.where(F.col("shape").isin("lookup_id", "lookup_id_minus", "self_join")
                      & F.col("IdArg").isNotNull())
              .select("shape", "IdArg").distinct())
    target = (F.when(F.col("shape") == "lookup_id_minus", F.try_add(F.col("IdArg"), F.lit(1)))
              .otherwise(F.col("IdArg")))
    # The requested ids are few next to the vehicle table: broadcast them (after
    # a size check) so the vehicle scan is filtered in place, never shuffled.
    targets = materialize(wanted.withColumn("_target", target).where(F.col("_target").isNotNull()))
    found = ids.join(bounded_broadcast(targets), F.col("_vid") == F.col("_target"), "inner")
    counts = bounded_broadcast(all_counts.where(F.col("ModelName").isNotNull()))
    id_answers = (found.join(counts, "ModelName", "left")
                  .select("shape", F.col("IdArg").cast("string").alias("key"),
                          F.when(F.col("shape") == "self_join", F.coalesce(F.col("n"), F.lit(0)))
                          .otherwise(F.lit(1)).cast("bigint").alias("n_rows")))

    groups = (vehicles.where(F.col("Sold").isNotNull()).groupBy("Sold")
              .agg((F.count_distinct("ModelName")
                    + F.max(F.col("ModelName").isNull().cast("int"))).cast("bigint").alias("n_rows"))
              .select(F.lit("count_sold_parameter").alias("shape"),
                      F.col("Sold").cast("string").alias("key"), "n_rows"))

    answers = model_answers.unionByName(id_answers).unionByName(groups)

    key = (F.when(F.col("shape").isin(*model_shapes), F.col("model_arg"))
           .when(F.col("shape") == "count_sold_parameter",
                 F.when(F.col("SoldArg").isNull(), F.lit(None))
                 .otherwise((F.col("SoldArg") != 0).cast("string")))
           .otherwise(F.col("IdArg").cast("string")))
    keyed = c.withColumn("key", key)
    joined = join_small(keyed, answers, ["shape", "key"], "left", salt_column="CallID")

    total = all_counts.select(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    with_model = (all_counts.where(F.col("ModelName").isNotNull())
                  .select(F.coalesce(F.sum("n"), F.lit(0))).scalar())
    rows = (F.when(F.col("shape").isNull(), F.lit(None).cast("bigint"))
            .when((F.col("shape") == "filter_optional_or") & F.col("model_arg").isNull(), total)
            .when((F.col("shape") == "filter_optional_isnull") & F.col("model_arg").isNull(), with_model)
            .otherwise(F.coalesce(F.col("n_rows"), F.lit(0))))
    return joined.select("CallID", "proc", rows.cast("bigint").alias("rows_returned"))


def call_rows_read(calls: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rows that match each logged call, which a fitting copy has to read.

    They are the rows the call returns, but for counts by the sold flag, which
    return one row per model and read every vehicle with the flag.
    """
    counts_by_flag = F.col("proc").isin(*[p for p, shape in PROC_SHAPES.items() if shape == "count_sold_parameter"])
    by_flag = F.coalesce(counts_by_flag, F.lit(False))
    flags = vehicles.where("Sold is not null").groupBy("Sold").agg(F.count(F.lit(1)).alias("n"))
    counted = (calls.where(by_flag).select("CallID", "proc", (F.col("SoldArg") != 0).alias("Sold"))
               .join(F.broadcast(flags), "Sold", "left")  # two rows at most
               .select("CallID", "proc", F.coalesce("n", F.lit(0)).alias("rows_read")))
    returned = call_rows_returned(calls.where(~by_flag), vehicles)
    return returned.withColumnRenamed("rows_returned", "rows_read").union(counted)
