"""Declared schemas of the dealership tables and their readers.

Every reader applies the declared schema instead of inferring one, so a file
that drifts in type fails loudly, and Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE = T.DecimalType(19, 4)

# Declared text limit of model, colour-name and staged columns (varchar(50)).
NAME_LIMIT = 50

INVENTORY_SCHEMA = T.StructType([
    T.StructField("InventoryFlatID", T.LongType(), False),
    T.StructField("VIN", T.StringType()),
    T.StructField("ModelName", T.StringType()),
    T.StructField("PackageName", T.StringType()),
    T.StructField("ColorCode", T.StringType()),
    T.StructField("InvoicePrice", PRICE),
    T.StructField("MSRP", PRICE),
    T.StructField("Sold", T.BooleanType()),
    T.StructField("DateReceived", T.TimestampType()),
])

INVENTORY_COLUMNS = [f.name for f in INVENTORY_SCHEMA.fields]

COLOR_SCHEMA = T.StructType([
    T.StructField("ColorCode", T.StringType(), False),
    T.StructField("ColorName", T.StringType()),
])

CHANGES_SCHEMA = T.StructType([
    T.StructField("ChangeID", T.LongType(), False),
    T.StructField("InventoryFlatID", T.LongType()),
    T.StructField("ChangeType", T.StringType()),
    T.StructField("ModelName", T.StringType()),
    T.StructField("PackageName", T.StringType()),
    T.StructField("ColorCode", T.StringType()),
    T.StructField("InvoicePrice", PRICE),
    T.StructField("MSRP", PRICE),
    T.StructField("Sold", T.BooleanType()),
    T.StructField("ChangedAt", T.TimestampType(), False),
    T.StructField("LoadedAt", T.TimestampType(), False),
])

CALLS_SCHEMA = T.StructType([
    T.StructField("CallID", T.LongType(), False),
    T.StructField("ProcName", T.StringType(), False),
    T.StructField("ModelArg", T.StringType()),
    T.StructField("IdArg", T.LongType()),
    T.StructField("SoldArg", T.IntegerType()),
    T.StructField("CalledAt", T.TimestampType(), False),
    T.StructField("DurationMs", T.IntegerType()),
    T.StructField("LogicalReads", T.LongType()),
])

NOTES_SCHEMA = T.StructType([
    T.StructField("NoteID", T.LongType(), False),
    T.StructField("InventoryFlatID", T.LongType()),
    T.StructField("NoteText", T.StringType()),
    T.StructField("WrittenAt", T.TimestampType(), False),
])

SCHEMAS = {
    "inventory_flat": INVENTORY_SCHEMA,
    "vehicle_color": COLOR_SCHEMA,
    "inventory_changes": CHANGES_SCHEMA,
    "proc_calls": CALLS_SCHEMA,
    "inventory_notes": NOTES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_flat")


def read_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_color")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_changes")


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "proc_calls")


def read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_notes")
