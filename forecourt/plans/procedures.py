"""The logged procedures as SQL table functions, for callers who write SQL.

``register_tables`` exposes the tables of a data folder as temporary views
with their declared schemas; ``register_procedures`` then defines one SQL
table function per procedure of the call log, e.g.

    SELECT * FROM usp_modelprices('RAV4')

Each body is plain Spark SQL over the views, so Catalyst inlines it into the
calling query: filters still reach the Parquet scan and only the projected
columns are read. Text arguments are cut to their declared 50 characters;
LIKE patterns have no escape character.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from forecourt.sources.tables import SCHEMAS, read_table

PRICE_TABLE = "ModelName STRING, InvoicePrice DECIMAL(19,4), MSRP DECIMAL(19,4)"
ID_TABLE = "InventoryFlatID BIGINT"
PRICES = "SELECT ModelName, InvoicePrice, MSRP FROM inventory_flat"
ARG = "left(model, 50)"
# An anchored regex equal to LIKE with no escape character.
LIKE_REGEX = ("concat('(?s)^\\\\Q', replace(replace(replace(left(model, 50), '\\\\E', "
              "'\\\\E\\\\\\\\E\\\\Q'), '%', '\\\\E.*\\\\Q'), '_', '\\\\E.\\\\Q'), '\\\\E\\\\z')")

# name -> (parameters, result columns, body)
PROCEDURES = {
    "usp_modelprices": ("model STRING", PRICE_TABLE, f"{PRICES} WHERE ModelName = {ARG}"),
    "usp_modelpricesn": ("model STRING", PRICE_TABLE, f"{PRICES} WHERE ModelName = {ARG}"),
    "usp_modelpricescastparam": ("model STRING", PRICE_TABLE, f"{PRICES} WHERE ModelName = {ARG}"),
    "usp_modelpricescastcol": ("model STRING", PRICE_TABLE,
                               f"{PRICES} WHERE left(ModelName, 50) = {ARG}"),
    "usp_modelpricesupper": ("model STRING", PRICE_TABLE, f"{PRICES} WHERE upper(ModelName) = {ARG}"),
    "usp_modelpriceslike": ("model STRING", PRICE_TABLE, f"{PRICES} WHERE ModelName RLIKE {LIKE_REGEX}"),
    "usp_modelpricesremap": ("model STRING", PRICE_TABLE,
                             f"{PRICES} WHERE CASE WHEN ModelName = 'foo' THEN 'bar' "
                             f"ELSE ModelName END = {ARG}"),
    "usp_modelpricesconcat": ("model STRING", PRICE_TABLE, f"{PRICES} WHERE '' || ModelName = {ARG}"),
    "usp_modelpricesoptional": ("model STRING", PRICE_TABLE,
                                f"{PRICES} WHERE ModelName = {ARG} OR model IS NULL"),
    "usp_modelpricesisnull": ("model STRING", PRICE_TABLE,
                              f"{PRICES} WHERE ModelName = coalesce({ARG}, ModelName)"),
    "usp_vehiclebyid": ("id BIGINT", ID_TABLE,
                        "SELECT InventoryFlatID FROM inventory_flat WHERE InventoryFlatID = id"),
    "usp_vehiclebyidminus": ("id BIGINT", ID_TABLE,
                             "SELECT InventoryFlatID FROM inventory_flat "
                             "WHERE InventoryFlatID = try_add(id, 1)"),
    "usp_samemodelas": ("id BIGINT", PRICE_TABLE,
                        "SELECT /*+ BROADCAST(a) */ a.ModelName, a.InvoicePrice, a.MSRP "
                        "FROM inventory_flat a JOIN inventory_flat b ON a.ModelName = b.ModelName "
                        "WHERE a.InventoryFlatID = id"),
    "usp_soldbymodel": ("flag INT", "ModelName STRING, totals BIGINT",
                        "SELECT ModelName, count(*) AS totals FROM inventory_flat "
                        "WHERE Sold = (flag <> 0) GROUP BY ModelName"),
}


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Temporary views of every table in ``data_dir`` under its own name."""
    for name in SCHEMAS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def register_procedures(spark: SparkSession) -> list[str]:
    """Define the procedures as temporary SQL table functions over the views."""
    for name, (params, returns, body) in PROCEDURES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                  f"RETURNS TABLE ({returns}) RETURN {body}")
    return list(PROCEDURES)
