"""Scans, parameterised lookups and joins of the vehicle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import filters, joins
from forecourt.sources.tables import read_colors, read_inventory

PRICES = "ModelName, InvoicePrice, MSRP"


def scan_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and prices of every vehicle."""
    return filters.prices(read_inventory(spark, data_dir))


SCAN_INVENTORY_SQL = f"SELECT {PRICES} FROM inventory_flat"


def scan_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole colour dimension as stored."""
    return read_colors(spark, data_dir).select("ColorCode", "ColorName")


SCAN_COLOR_SQL = "SELECT ColorCode, ColorName FROM vehicle_color"


def filter_equals(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """Vehicles whose model equals the argument exactly."""
    return filters.filter_equals(read_inventory(spark, data_dir), model)


FILTER_EQUALS_SQL = f"SELECT {PRICES} FROM inventory_flat WHERE ModelName = 'RAV4'"


def filter_equals_unicode(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """The equality lookup with a Unicode-typed argument: same rows."""
    return filters.filter_equals_unicode(read_inventory(spark, data_dir), model)


FILTER_EQUALS_UNICODE_SQL = FILTER_EQUALS_SQL


def filter_cast_parameter(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """The equality lookup with the argument narrowed to 50 characters."""
    return filters.filter_cast_parameter(read_inventory(spark, data_dir), model)


FILTER_CAST_PARAMETER_SQL = (
    f"SELECT {PRICES} FROM inventory_flat WHERE ModelName = left('RAV4', 50)")


def filter_cast_column(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """The equality lookup with the stored model narrowed to 50 characters."""
    return filters.filter_cast_column(read_inventory(spark, data_dir), model)


FILTER_CAST_COLUMN_SQL = (
    f"SELECT {PRICES} FROM inventory_flat WHERE left(ModelName, 50) = 'RAV4'")


def filter_upper(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """Vehicles whose upper-cased model equals the argument as given."""
    return filters.filter_upper(read_inventory(spark, data_dir), model)


FILTER_UPPER_SQL = f"SELECT {PRICES} FROM inventory_flat WHERE upper(ModelName) = 'RAV4'"


def filter_like_suffix(spark: SparkSession, data_dir: str, pattern: str | None = "%AV4") -> DataFrame:
    """Vehicles whose model matches a pattern with a leading wildcard."""
    return filters.filter_like_suffix(read_inventory(spark, data_dir), pattern)


FILTER_LIKE_SUFFIX_SQL = f"SELECT {PRICES} FROM inventory_flat WHERE ModelName LIKE '%AV4'"


def filter_case_remap(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """Vehicles whose model, with 'foo' read as 'bar', equals the argument."""
    return filters.filter_case_remap(read_inventory(spark, data_dir), model)


FILTER_CASE_REMAP_SQL = (
    f"SELECT {PRICES} FROM inventory_flat "
    "WHERE CASE WHEN ModelName = 'foo' THEN 'bar' ELSE ModelName END = 'RAV4'")


def filter_concat(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """Vehicles whose model, after an empty prefix, equals the argument."""
    return filters.filter_concat(read_inventory(spark, data_dir), model)


FILTER_CONCAT_SQL = f"SELECT {PRICES} FROM inventory_flat WHERE '' || ModelName = 'RAV4'"


def filter_optional_or(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """Optional filter: a NULL argument returns every vehicle."""
    return filters.filter_optional_or(read_inventory(spark, data_dir), model)


FILTER_OPTIONAL_OR_SQL = (
    f"SELECT {PRICES} FROM inventory_flat, (SELECT 'RAV4' AS model) p "
    "WHERE ModelName = p.model OR p.model IS NULL")


def filter_optional_isnull(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """Optional filter: a NULL argument returns vehicles with a model."""
    return filters.filter_optional_isnull(read_inventory(spark, data_dir), model)


FILTER_OPTIONAL_ISNULL_SQL = (
    f"SELECT {PRICES} FROM inventory_flat, (SELECT 'RAV4' AS model) p "
    "WHERE ModelName = coalesce(p.model, ModelName)")


def filter_equals_lcase_rtrim(spark: SparkSession, data_dir: str, model: str | None = "RAV4") -> DataFrame:
    """Equality ignoring case and trailing spaces."""
    return filters.filter_equals_lcase_rtrim(read_inventory(spark, data_dir), model)


FILTER_EQUALS_LCASE_RTRIM_SQL = (
    f"SELECT {PRICES} FROM inventory_flat "
    "WHERE lower(rtrim(ModelName, ' ')) = lower(rtrim('RAV4', ' '))")


def filter_equals_case(spark: SparkSession, data_dir: str, a: str | None = "RAV4",
                       b: str | None = "Land Cruiser") -> DataFrame:
    """Model equal to one value for sold vehicles and another otherwise."""
    return filters.filter_equals_case(read_inventory(spark, data_dir), a, b)


FILTER_EQUALS_CASE_SQL = (
    f"SELECT {PRICES} FROM inventory_flat "
    "WHERE ModelName = CASE WHEN Sold THEN 'RAV4' ELSE 'Land Cruiser' END")


def filter_column_sum(spark: SparkSession, data_dir: str, a: str = "InvoicePrice", b: str = "MSRP",
                      value=None, anchor_id: int = 1) -> DataFrame:
    """Vehicles whose two prices add up to a value (default: those of id 1)."""
    return filters.filter_column_sum(read_inventory(spark, data_dir), a, b, value, anchor_id)


FILTER_COLUMN_SUM_SQL = (
    f"SELECT {PRICES} FROM inventory_flat "
    "WHERE InvoicePrice + MSRP = (SELECT InvoicePrice + MSRP FROM inventory_flat "
    "WHERE InventoryFlatID = 1)")


def lookup_id(spark: SparkSession, data_dir: str, value: int | None = 12) -> DataFrame:
    """Point lookup of a vehicle id."""
    return filters.lookup_id(read_inventory(spark, data_dir), value)


LOOKUP_ID_SQL = "SELECT InventoryFlatID FROM inventory_flat WHERE InventoryFlatID = 12"


def lookup_id_minus(spark: SparkSession, data_dir: str, offset: int | None = 1,
                    value: int | None = 11) -> DataFrame:
    """Vehicle whose id minus ``offset`` equals ``value``."""
    return filters.lookup_id_minus(read_inventory(spark, data_dir), offset, value)


LOOKUP_ID_MINUS_SQL = (
    "SELECT InventoryFlatID FROM inventory_flat "
    "WHERE CAST(InventoryFlatID AS HUGEINT) - 1 = 11")


def lookup_id_plus(spark: SparkSession, data_dir: str, offset: int | None = 1,
                   value: int | None = 13) -> DataFrame:
    """Vehicle whose id plus ``offset`` equals ``value``."""
    return filters.lookup_id_plus(read_inventory(spark, data_dir), offset, value)


LOOKUP_ID_PLUS_SQL = (
    "SELECT InventoryFlatID FROM inventory_flat "
    "WHERE CAST(InventoryFlatID AS HUGEINT) + 1 = 13")


def self_join(spark: SparkSession, data_dir: str, anchor_id: int | None = 1) -> DataFrame:
    """The anchor's model and prices once per vehicle sharing its model."""
    return joins.self_join(read_inventory(spark, data_dir), anchor_id)


SELF_JOIN_SQL = (
    "SELECT a.ModelName, a.InvoicePrice, a.MSRP FROM inventory_flat a "
    "JOIN inventory_flat b ON a.ModelName = b.ModelName WHERE a.InventoryFlatID = 1")


def self_join_cast(spark: SparkSession, data_dir: str, anchor_id: int | None = 1) -> DataFrame:
    """The self-join with the matching side's model narrowed to 50 characters."""
    return joins.self_join(read_inventory(spark, data_dir), anchor_id, narrow_match=True)


SELF_JOIN_CAST_SQL = (
    "SELECT a.ModelName, a.InvoicePrice, a.MSRP FROM inventory_flat a "
    "JOIN inventory_flat b ON a.ModelName = left(b.ModelName, 50) WHERE a.InventoryFlatID = 1")


def join_model_color(spark: SparkSession, data_dir: str, model: str | None = "RAV4",
                     color: str | None = "Super White") -> DataFrame:
    """Vehicles of one model in one colour name."""
    return joins.join_model_color(read_inventory(spark, data_dir), read_colors(spark, data_dir),
                                  model, color)


JOIN_MODEL_COLOR_SQL = (
    "SELECT i.ModelName, c.ColorName FROM inventory_flat i "
    "JOIN vehicle_color c ON i.ColorCode = c.ColorCode "
    "WHERE i.ModelName = 'RAV4' AND c.ColorName = 'Super White'")
