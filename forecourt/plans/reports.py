"""Grouped counts, proper-case relabelling, profiles and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.text import proper_case as proper_case_expr
from forecourt.functions.text import proper_case_columns
from forecourt.operators import aggregates, profiles
from forecourt.operators.filters import filter_optional_isnull, filter_optional_or
from forecourt.operators.mutations import skewed_inventory
from forecourt.plans.sqltext import SKEWED_CTE, proper_case_sql
from forecourt.sources.tables import read_calls, read_colors, read_inventory, read_notes

JOINED = ("FROM inventory_flat i JOIN vehicle_color c ON i.ColorCode = c.ColorCode")


def count_by_model_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per model and colour name after the colour join."""
    return aggregates.count_by_model_color(read_inventory(spark, data_dir), read_colors(spark, data_dir))


COUNT_BY_MODEL_COLOR_SQL = (
    f"SELECT i.ModelName, c.ColorName, count(*) AS totals {JOINED} GROUP BY i.ModelName, c.ColorName")


def count_by_model_color_proper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and raw colour name, then relabelled in proper case."""
    return aggregates.count_by_model_color_proper(read_inventory(spark, data_dir),
                                                  read_colors(spark, data_dir))


COUNT_BY_MODEL_COLOR_PROPER_SQL = (
    f"SELECT ModelName, {proper_case_sql('ColorName')} AS ColorName, totals "
    f"FROM ({COUNT_BY_MODEL_COLOR_SQL}) g")


def count_by_model_proper_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and proper-cased colour name; alike labels merge."""
    return aggregates.count_by_model_proper_color(read_inventory(spark, data_dir),
                                                  read_colors(spark, data_dir))


COUNT_BY_MODEL_PROPER_COLOR_SQL = (
    f"SELECT i.ModelName, {proper_case_sql('c.ColorName')} AS ColorName, count(*) AS totals "
    f"{JOINED} GROUP BY 1, 2")


def count_by_model_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of vehicles over model and sold flag."""
    return aggregates.count_by_model_sold(read_inventory(spark, data_dir))


COUNT_BY_MODEL_SOLD_SQL = (
    "SELECT ModelName, Sold, count(*) AS totals FROM inventory_flat GROUP BY ModelName, Sold")


def count_sold_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold vehicles per model on the rewritten (skewed) table."""
    return aggregates.count_sold_literal(skewed_inventory(read_inventory(spark, data_dir)))


COUNT_SOLD_LITERAL_SQL = (
    f"WITH {SKEWED_CTE} SELECT ModelName, count(*) AS totals FROM skewed WHERE Sold = true "
    "GROUP BY ModelName")


def count_sold_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold vehicles per model with the flag in a variable; same rows."""
    return aggregates.count_sold_variable(skewed_inventory(read_inventory(spark, data_dir)))


COUNT_SOLD_VARIABLE_SQL = COUNT_SOLD_LITERAL_SQL


def count_sold_parameter(spark: SparkSession, data_dir: str, sold: int | None = 1) -> DataFrame:
    """Vehicles per model whose flag equals a bit parameter."""
    return aggregates.count_sold_parameter(skewed_inventory(read_inventory(spark, data_dir)), sold)


COUNT_SOLD_PARAMETER_SQL = COUNT_SOLD_LITERAL_SQL


def proper_case(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("ColorName",)) -> DataFrame:
    """The colour dimension with its text columns in proper case."""
    return proper_case_columns(read_colors(spark, data_dir), list(columns))


PROPER_CASE_SQL = f"SELECT ColorCode, {proper_case_sql('ColorName')} AS ColorName FROM vehicle_color"


def notes_proper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle note in proper case, whatever its length."""
    notes = read_notes(spark, data_dir)
    return notes.select("NoteID", proper_case_expr("NoteText").alias("NoteText"))


NOTES_PROPER_CASE_SQL = (
    f"SELECT NoteID, {proper_case_sql('NoteText')} AS NoteText FROM inventory_notes")


def profile_skew(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("Sold",)) -> DataFrame:
    """Per-value counts of a key against a uniform spread, on the skewed table."""
    return profiles.profile_skew(skewed_inventory(read_inventory(spark, data_dir)), list(keys))


PROFILE_SKEW_SQL = (
    f"WITH {SKEWED_CTE}, c AS (SELECT Sold, count(*) AS actual_rows FROM skewed GROUP BY Sold) "
    "SELECT Sold, actual_rows, (SELECT sum(actual_rows)::DOUBLE / count(*) FROM c) AS uniform_rows, "
    "actual_rows / (SELECT sum(actual_rows)::DOUBLE / count(*) FROM c) AS ratio FROM c")

DEFAULT_CANDIDATES = (("ModelName",), ("ModelName", "ColorCode"), ("Sold",))


def profile_keys(spark: SparkSession, data_dir: str,
                 candidates: tuple[tuple[str, ...], ...] = DEFAULT_CANDIDATES) -> DataFrame:
    """How selective each candidate key set is."""
    return profiles.profile_keys(read_inventory(spark, data_dir), [list(c) for c in candidates])


def _profile_keys_sql(candidates) -> str:
    parts = []
    for cand in candidates:
        cols = ", ".join(cand)
        parts.append(
            f"SELECT '{','.join(cand)}' AS key, count(*) AS n_values, "
            f"sum(k)::DOUBLE / count(*) AS avg_rows, max(k) AS max_rows "
            f"FROM (SELECT {cols}, count(*) AS k FROM inventory_flat GROUP BY {cols}) g")
    return " UNION ALL ".join(parts)


PROFILE_KEYS_SQL = _profile_keys_sql(DEFAULT_CANDIDATES)


def approx_profile_keys(spark: SparkSession, data_dir: str,
                        candidates: tuple[tuple[str, ...], ...] = DEFAULT_CANDIDATES,
                        rsd: float | None = None) -> DataFrame:
    """Candidate key selectivity in one pass; distinct counts may be sketched."""
    return profiles.approx_profile_keys(read_inventory(spark, data_dir), [list(c) for c in candidates], rsd)


APPROX_PROFILE_KEYS_SQL = PROFILE_KEYS_SQL


def approx_heavy_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model values holding a large share of the vehicle table."""
    return profiles.heavy_values(read_inventory(spark, data_dir), "ModelName")


APPROX_HEAVY_MODELS_SQL = (
    "SELECT ModelName, count(*) AS est_rows FROM inventory_flat GROUP BY ModelName "
    "HAVING count(*) >= 0.045 * (SELECT count(*) FROM inventory_flat)")


def audit_conversion(spark: SparkSession, data_dir: str, column: str = "ModelArg",
                     max_len: int = 50) -> DataFrame:
    """Logged arguments a 50-character single-byte conversion would damage."""
    return profiles.audit_conversion(read_calls(spark, data_dir), column, max_len)


def _audit_sql(table: str, column: str, max_len: int) -> str:
    return (f"SELECT count(*) AS n_rows, "
            f"count(*) FILTER (WHERE length({column}) > {max_len}) AS n_too_long, "
            f"count(*) FILTER (WHERE regexp_matches({column}, '[^\\x00-\\x7F]')) AS n_non_ascii "
            f"FROM {table}")


AUDIT_CONVERSION_SQL = _audit_sql("proc_calls", "ModelArg", 50)


def notes_conversion_audit(spark: SparkSession, data_dir: str, max_len: int = 8000) -> DataFrame:
    """Notes an 8,000-character single-byte parameter would cut or alter."""
    return profiles.audit_conversion(read_notes(spark, data_dir), "NoteText", max_len)


NOTES_CONVERSION_AUDIT_SQL = _audit_sql("inventory_notes", "NoteText", 8000)


def diff_results(spark: SparkSession, data_dir: str, left=None, right=None) -> DataFrame:
    """Rows on which two query variants disagree (default: the two optional filters)."""
    inv = read_inventory(spark, data_dir)
    left = left if left is not None else filter_optional_or(inv, None)
    right = right if right is not None else filter_optional_isnull(inv, None)
    return profiles.diff_results(left, right)


DIFF_RESULTS_SQL = (
    "WITH t AS (SELECT ModelName, InvoicePrice, MSRP, 1 AS d FROM inventory_flat "
    "UNION ALL SELECT ModelName, InvoicePrice, MSRP, -1 AS d FROM inventory_flat "
    "WHERE ModelName IS NOT NULL), "
    "n AS (SELECT ModelName, InvoicePrice, MSRP, sum(d) AS net FROM t "
    "GROUP BY ModelName, InvoicePrice, MSRP) "
    "SELECT ModelName, InvoicePrice, MSRP, CASE WHEN net > 0 THEN 'left' ELSE 'right' END AS side, "
    "abs(net)::BIGINT AS n FROM n WHERE net <> 0")


def audit_unmatched_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles whose colour code finds no colour, per stored code."""
    return profiles.unmatched_codes(read_inventory(spark, data_dir), read_colors(spark, data_dir))


AUDIT_UNMATCHED_COLORS_SQL = (
    "SELECT ColorCode, count(*) AS n_rows FROM inventory_flat i WHERE NOT EXISTS "
    "(SELECT 1 FROM vehicle_color c WHERE c.ColorCode = i.ColorCode) GROUP BY ColorCode")


def audit_duplicate_color_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour codes listed more than once and the vehicles they multiply."""
    return profiles.duplicate_codes(read_inventory(spark, data_dir), read_colors(spark, data_dir))


AUDIT_DUPLICATE_COLOR_CODES_SQL = (
    "SELECT d.ColorCode, d.n_listed, (SELECT count(*) FROM inventory_flat i "
    "WHERE i.ColorCode = d.ColorCode) AS n_vehicles FROM (SELECT ColorCode, count(*) AS n_listed "
    "FROM vehicle_color GROUP BY ColorCode HAVING count(*) > 1) d")


def model_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model names a case-insensitive, trailing-space-blind collation would merge."""
    return profiles.name_collisions(read_inventory(spark, data_dir), "ModelName")


MODEL_NAME_COLLISIONS_SQL = (
    "WITH n AS (SELECT ModelName, lower(rtrim(ModelName, ' ')) AS folded, count(*) AS n_rows "
    "FROM inventory_flat WHERE ModelName IS NOT NULL GROUP BY ModelName), "
    "s AS (SELECT folded FROM n GROUP BY folded HAVING count(*) > 1) "
    "SELECT folded, ModelName, n_rows FROM n WHERE folded IN (SELECT folded FROM s)")

