"""The readable listing of current vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import narrow, proper_case
from forecourt.operators.joins import bounded_broadcast

NOTE_LIMIT = 8_000


def list_vehicles(vehicles: DataFrame, colors: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per vehicle with all names of its colour code, its notes' number and the newest note.

    The newest note with a text is picked while the notes are counted, map-side first,
    so a vehicle with very many notes sends few on; only the picked text is cut and
    put in proper case.
    """
    named = colors.groupBy("ColorCode").agg(F.sort_array(F.collect_set(proper_case("ColorName"))).alias("colors"))
    newest = F.max(F.when(F.col("NoteText") != "", F.struct("WrittenAt", "NoteID", narrow("NoteText", NOTE_LIMIT)
                                                             .alias("text"))))
    noted = (notes.where(F.col("InventoryFlatID").isNotNull()).groupBy("InventoryFlatID")
             .agg(F.count(F.lit(1)).alias("n_notes"), newest.getField("text").alias("note")))
    return (vehicles.join(bounded_broadcast(named), "ColorCode", "left").join(noted, "InventoryFlatID", "left")
            .select("InventoryFlatID", "ModelName", "PackageName", "MSRP", "Sold",
                    F.coalesce("colors", F.array().cast("array<string>")).alias("colors"),
                    F.coalesce("n_notes", F.lit(0)).cast("long").alias("n_notes"), proper_case("note").alias("note")))
