"""Reports over the procedure-call log and replays of it against the vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.text import narrow
from forecourt.operators import advisor, searches, workload
from forecourt.operators.filters import PRICE_COLUMNS
from forecourt.operators.joins import join_small
from forecourt.plans.sqltext import CALLS_CTE
from forecourt.sources.ingest import calls_with_proc
from forecourt.sources.tables import read_calls, read_inventory


def slow_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, mean and longest duration, and total reads per procedure."""
    calls = calls_with_proc(read_calls(spark, data_dir))
    return calls.groupBy("proc").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("DurationMs").alias("avg_ms"),
        F.max("DurationMs").alias("max_ms"),
        F.sum("LogicalReads").cast("bigint").alias("total_reads"))


SLOW_CALL_REPORT_SQL = (
    f"WITH {CALLS_CTE} SELECT proc, count(*) AS n_calls, avg(DurationMs) AS avg_ms, "
    "max(DurationMs) AS max_ms, sum(LogicalReads)::BIGINT AS total_reads FROM calls GROUP BY proc")


def call_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile duration per procedure.

    Each is a logged duration for which the share of calls that took at most as
    long is within 0.01 of the wanted one, the closest if there are several. If
    there is none, it is the shortest duration that reaches the wanted share.
    Calls are counted per duration first, so a busy procedure stays small.
    """
    calls = calls_with_proc(read_calls(spark, data_dir)).where(F.col("DurationMs").isNotNull())
    by_proc = Window.partitionBy("proc")
    counted = calls.groupBy("proc", "DurationMs").agg(F.count(F.lit(1)).alias("_k"))
    shares = counted.withColumn("n", F.sum("_k").over(by_proc)).withColumn(
        "_share", F.sum("_k").over(by_proc.orderBy("DurationMs")) / F.col("n"))
    nearest = []
    for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
        gap = F.abs(F.col("_share") - q)
        close = F.struct(gap > 0.01, (gap > 0.01) & (F.col("_share") < q), gap, F.col("DurationMs"))
        nearest.append(F.min_by("DurationMs", close).alias(name))
    return shares.groupBy("proc").agg(F.first("n").alias("n"), *nearest)


def model_arguments(calls: DataFrame, proc: str = "usp_modelprices") -> DataFrame:
    """(model_arg): the distinct models that ``proc`` was called with, cut to 50 characters."""
    calls = calls_with_proc(calls)
    return (calls.where((F.col("proc") == proc) & F.col("ModelArg").isNotNull())
            .select(narrow(F.col("ModelArg"), 50).alias("model_arg")).distinct())


def filter_equals_many(spark: SparkSession, data_dir: str, proc: str = "usp_modelprices") -> DataFrame:
    """The equality lookup for every distinct logged argument at once.

    The distinct arguments play the part of a table-valued parameter: one
    join answers all of them, broadcast when they are few and salted when
    they are many, so a hot model never concentrates in one task.
    """
    args = model_arguments(read_calls(spark, data_dir), proc)
    vehicles = read_inventory(spark, data_dir).select(*PRICE_COLUMNS, "InventoryFlatID")
    keyed = vehicles.withColumn("model_arg", F.col("ModelName"))
    return (join_small(keyed, args, ["model_arg"], "inner", salt_column="InventoryFlatID")
            .select("model_arg", *PRICE_COLUMNS))


MODEL_ARGUMENTS_CTE = (
    f"{CALLS_CTE}, args AS (SELECT DISTINCT left(ModelArg, 50) AS model_arg FROM calls "
    "WHERE proc = 'usp_modelprices' AND ModelArg IS NOT NULL)")

FILTER_EQUALS_MANY_SQL = (
    f"WITH {MODEL_ARGUMENTS_CTE} SELECT a.model_arg, i.ModelName, i.InvoicePrice, i.MSRP FROM args a "
    "JOIN inventory_flat i ON i.ModelName = a.model_arg")

VARIANTS = [
    "filter_equals_unicode", "filter_cast_parameter", "filter_cast_column", "filter_upper",
    "filter_like_suffix", "filter_case_remap", "filter_concat", "filter_optional_or",
    "filter_optional_isnull", "filter_equals_lcase_rtrim",
]


def model_variant_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged arguments for which a lookup variant's row count differs from equality."""
    calls = read_calls(spark, data_dir)
    args = (calls.where(F.col("ModelArg").isNotNull())
            .select(narrow(F.col("ModelArg"), 50).alias("model_arg")).distinct())
    return workload.variant_disagreements(args, read_inventory(spark, data_dir), VARIANTS)


# Each lookup variant as a SQL predicate over inventory_flat with argument a.
VARIANT_PREDICATES = {
    "filter_equals": "ModelName = a",
    "filter_equals_unicode": "ModelName = a",
    "filter_cast_parameter": "ModelName = left(a, 50)",
    "filter_cast_column": "left(ModelName, 50) = a",
    "filter_upper": "upper(ModelName) = a",
    "filter_like_suffix": "ModelName LIKE a",
    "filter_case_remap": "CASE WHEN ModelName = 'foo' THEN 'bar' ELSE ModelName END = a",
    "filter_concat": "'' || ModelName = a",
    "filter_optional_or": "ModelName = a OR a IS NULL",
    "filter_optional_isnull": "ModelName = coalesce(a, ModelName)",
    "filter_equals_lcase_rtrim": "lower(rtrim(ModelName, ' ')) = lower(rtrim(a, ' '))",
}


def _count_sql(variant: str) -> str:
    return f"(SELECT count(*) FROM inventory_flat WHERE {VARIANT_PREDICATES[variant]})"


MODEL_VARIANT_DISAGREEMENTS_SQL = (
    "WITH args AS (SELECT DISTINCT left(ModelArg, 50) AS a FROM proc_calls WHERE ModelArg IS NOT NULL), "
    "v AS (" + " UNION ALL ".join(
        f"SELECT a AS model_arg, '{v}' AS variant, {_count_sql(v)} AS n_rows, "
        f"{_count_sql('filter_equals')} AS n_equals FROM args" for v in VARIANTS)
    + ") SELECT model_arg, variant, n_rows, n_equals FROM v WHERE n_rows <> n_equals")


def proc_call_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct logged call replayed: how many rows it returns."""
    calls = calls_with_proc(read_calls(spark, data_dir))
    return workload.call_rows_returned(calls, read_inventory(spark, data_dir))


_PROC_SQL = {
    "usp_modelprices": _count_sql("filter_equals"),
    "usp_modelpricesn": _count_sql("filter_equals_unicode"),
    "usp_modelpricescastparam": _count_sql("filter_cast_parameter"),
    "usp_modelpricescastcol": _count_sql("filter_cast_column"),
    "usp_modelpricesupper": _count_sql("filter_upper"),
    "usp_modelpriceslike": _count_sql("filter_like_suffix"),
    "usp_modelpricesremap": _count_sql("filter_case_remap"),
    "usp_modelpricesconcat": _count_sql("filter_concat"),
    "usp_modelpricesoptional": _count_sql("filter_optional_or"),
    "usp_modelpricesisnull": _count_sql("filter_optional_isnull"),
    "usp_vehiclebyid": "(SELECT count(*) FROM inventory_flat WHERE InventoryFlatID = IdArg)",
    "usp_vehiclebyidminus": ("(SELECT count(*) FROM inventory_flat "
                             "WHERE CAST(InventoryFlatID AS HUGEINT) - 1 = IdArg)"),
    "usp_samemodelas": ("(SELECT count(*) FROM inventory_flat x JOIN inventory_flat y "
                        "ON x.ModelName = y.ModelName WHERE x.InventoryFlatID = IdArg)"),
    "usp_soldbymodel": ("(SELECT count(*) FROM (SELECT ModelName FROM inventory_flat "
                        "WHERE Sold = (SoldArg <> 0) GROUP BY ModelName) g)"),
}

PROC_CALL_BATCH_SQL = (
    f"WITH {CALLS_CTE}, c AS (SELECT CallID, proc, left(ModelArg, 50) AS a, IdArg, SoldArg FROM calls) "
    "SELECT CallID, proc, CASE "
    + " ".join(f"WHEN proc = '{p}' THEN {q}" for p, q in _PROC_SQL.items())
    + " ELSE NULL END::BIGINT AS rows_returned FROM c")


def choose_copy_keys(spark: SparkSession, data_dir: str, build_weight: float = 1.0) -> DataFrame:
    """Read copies worth building for the logged workload, chosen step by step."""
    vehicles = read_inventory(spark, data_dir)
    calls = calls_with_proc(read_calls(spark, data_dir))
    n_rows = vehicles.count()
    shapes = advisor.shape_workload(workload.call_rows_read(calls, vehicles), n_rows)
    steps = advisor.choose(shapes, n_rows, build_weight)
    return spark.createDataFrame(steps, advisor.RESULT_SCHEMA)


def answer_search_requests(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Vehicles and their price range for each search, whose criteria are all optional.

    ``requests`` holds a model, an id and a sold flag per search, NULL where a
    criterion is left out; by default these are the arguments of the logged calls.
    """
    if requests is None:
        requests = read_calls(spark, data_dir).select(
            F.col("ModelArg").alias("model"), F.col("IdArg").alias("id"), (F.col("SoldArg") != 0).alias("sold"))
    return searches.answer_requests(requests, read_inventory(spark, data_dir))


ANSWER_SEARCH_REQUESTS_SQL = (
    "WITH requests AS (SELECT DISTINCT left(ModelArg, 50) AS model, IdArg AS id, SoldArg <> 0 AS sold FROM proc_calls) "
    "SELECT model, id, r.sold, count(InventoryFlatID) AS n_vehicles, min(MSRP) AS min_msrp, max(MSRP) AS max_msrp "
    "FROM requests r LEFT JOIN inventory_flat i ON (model IS NULL OR ModelName = model) "
    "AND (id IS NULL OR InventoryFlatID = id) AND (r.sold IS NULL OR i.Sold = r.sold) GROUP BY model, id, r.sold")
