"""Procedure names of the call log and how they are normalised."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fourteen logged procedures, lower-cased as normalised names appear.
KNOWN_PROCS = (
    "usp_modelprices",
    "usp_modelpricesn",
    "usp_modelpricescastparam",
    "usp_modelpricescastcol",
    "usp_modelpricesupper",
    "usp_modelpriceslike",
    "usp_modelpricesremap",
    "usp_modelpricesconcat",
    "usp_vehiclebyid",
    "usp_vehiclebyidminus",
    "usp_modelpricesoptional",
    "usp_modelpricesisnull",
    "usp_samemodelas",
    "usp_soldbymodel",
)


def normalise_proc(c: Column | str) -> Column:
    """Trim surrounding white space, drop a leading 'dbo.' in any case, lower-case."""
    s = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(s, "^\\s+|\\s+$", "")
    return F.lower(F.regexp_replace(trimmed, "^(?i)dbo\\.", ""))


def is_known_proc(c: Column | str) -> Column:
    s = F.col(c) if isinstance(c, str) else c
    return F.coalesce(s.isin(*KNOWN_PROCS), F.lit(False))
