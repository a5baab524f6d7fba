"""SQL text shared by the DuckDB statements that state what jobs return."""

from __future__ import annotations

from forecourt.functions.text import LOWER_LETTERS, UPPER_LETTERS


def proper_case_sql(expr: str) -> str:
    """DuckDB expression applying the proper-case rule to ``expr``.

    Lower-cases with the fixed letter map, splits into word starts and single
    characters, upper-cases the word starts, joins, and upper-cases the first
    character; '' and NULL give NULL.
    """
    low = f"translate({expr}, '{UPPER_LETTERS}', '{LOWER_LETTERS}')"
    tokens = f"regexp_extract_all({low}, '(?s)[^A-Za-z''][a-z]|.')"
    fixed = (f"list_transform({tokens}, lambda t: CASE WHEN length(t) = 2 "
             f"THEN translate(t, '{LOWER_LETTERS}', '{UPPER_LETTERS}') ELSE t END)")
    joined = f"array_to_string({fixed}, '')"
    first = f"translate(left({joined}, 1), '{LOWER_LETTERS}', '{UPPER_LETTERS}') || substr({joined}, 2)"
    return f"(CASE WHEN {expr} IS NULL OR {expr} = '' THEN NULL ELSE {first} END)"


# The vehicle table after deleting non-Special-Edition Land Cruisers and
# marking exactly the Land Cruisers sold, as a DuckDB common table expression.
SKEWED_CTE = (
    "skewed AS (SELECT * EXCLUDE (Sold), coalesce(ModelName = 'Land Cruiser', false) AS Sold "
    "FROM inventory_flat WHERE NOT coalesce(ModelName = 'Land Cruiser' "
    "AND PackageName <> 'Special Edition', false))"
)

# Calls with one row per CallID and the procedure name normalised.
CALLS_CTE = (
    "calls AS (SELECT DISTINCT ON (CallID) *, "
    "lower(regexp_replace(regexp_replace(ProcName, '^\\s+|\\s+$', '', 'g'), '^(?i)dbo\\.', '')) AS proc "
    "FROM proc_calls)"
)

NINE = ("InventoryFlatID, VIN, ModelName, PackageName, ColorCode, InvoicePrice, MSRP, Sold, "
        "DateReceived")

_KIND = "upper(regexp_replace(ChangeType, '^\\s+|\\s+$', '', 'g'))"

# Valid changes, one row per ChangeID, with the change type normalised.
VALID_CHANGES_CTE = (
    "valid AS (SELECT DISTINCT ON (ChangeID) ChangeID, InventoryFlatID, "
    f"{_KIND} AS ChangeType, ModelName, PackageName, ColorCode, InvoicePrice, MSRP, Sold, "
    "ChangedAt, LoadedAt FROM inventory_changes WHERE InventoryFlatID IS NOT NULL "
    f"AND {_KIND} IN ('I', 'U', 'D') "
    f"AND NOT ({_KIND} IN ('I', 'U') AND coalesce(length(ModelName), 0) > 50))"
)

# Malformed changes, one row per ChangeID, with the first failing reason.
QUARANTINE_CTE = (
    "quarantine AS (SELECT DISTINCT ON (ChangeID) ChangeID, CASE "
    "WHEN InventoryFlatID IS NULL THEN 'missing_id' "
    f"WHEN {_KIND} IS NULL OR {_KIND} NOT IN ('I', 'U', 'D') THEN 'bad_type' "
    f"WHEN {_KIND} IN ('I', 'U') AND length(ModelName) > 50 THEN 'model_too_long' END AS reason "
    "FROM inventory_changes)"
)


def merged_sql(change_filter: str = "TRUE") -> str:
    """The vehicle table after the valid changes passing ``change_filter``."""
    image = ["ModelName", "PackageName", "ColorCode", "InvoicePrice", "MSRP", "Sold"]
    picks = ", ".join(
        f"CASE WHEN w.InventoryFlatID IS NOT NULL THEN w.{c} ELSE b.{c} END AS {c}" for c in image)
    return (
        f"WITH {VALID_CHANGES_CTE}, w AS (SELECT * FROM (SELECT *, row_number() OVER ("
        "PARTITION BY InventoryFlatID ORDER BY ChangedAt DESC, ChangeID DESC) AS rn FROM valid "
        f"WHERE {change_filter}) r WHERE rn = 1) "
        "SELECT coalesce(b.InventoryFlatID, w.InventoryFlatID) AS InventoryFlatID, b.VIN, "
        f"{picks}, b.DateReceived FROM inventory_flat b FULL OUTER JOIN w "
        "ON b.InventoryFlatID = w.InventoryFlatID "
        "WHERE w.InventoryFlatID IS NULL OR w.ChangeType <> 'D'"
    )
