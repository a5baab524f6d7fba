"""Which vehicle models a text mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import bounded_broadcast, join_small
from forecourt.operators.lineage import materialize

WORD = r"[\p{L}\p{Nd}]+"
# Not a letter or digit. Regular expressions see a character above U+FFFF as two
# halves; the second half alone must not pass for a character of its own.
BORDER = r"[^\p{L}\p{Nd}\uDC00-\uDFFF]"


def folded_model(c: Column | str) -> Column:
    """A model without spaces at its ends, in lower case."""
    return F.lower(F.trim(c))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _symbols(text: Column) -> Column:
    """Every character of ``text`` that is neither a letter, a digit nor a space."""
    return F.regexp_extract_all(text, F.lit(r"[^\p{L}\p{Nd} ]"), F.lit(0))


def model_keys(models: DataFrame) -> DataFrame:
    """(model, key): the distinct folded models, each with a word that any mention of it holds.

    A mention ends where letters and digits end, so every word of the model is also a
    whole word of the text. The longest word is the key; a model without words goes by
    its first character.
    """
    longest = F.aggregate(_words(F.col("model")), F.lit(""),
                          lambda best, word: F.when(F.length(word) > F.length(best), word).otherwise(best))
    return (models.select(folded_model("ModelName").alias("model")).where("model <> ''").distinct()
            .withColumn("key", F.when(F.length(longest) > 0, longest).otherwise(F.substring("model", 1, 1))))


def model_mentions(notes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """(NoteID, model, own): the models each note mentions, and whether its vehicle is of that model.

    A mention is the model in any case with neither a letter nor a digit beside it. Notes
    meet the models by the distinct words of their text, so a note is tried against
    models that share a word with it and no others; the whole model is then looked for.
    """
    keys = bounded_broadcast(materialize(model_keys(vehicles)))
    text = F.lower("NoteText")
    candidates = (notes.select("NoteID", "InventoryFlatID", text.alias("_text"))
                  .select("*", F.explode(F.array_distinct(F.concat(_words(F.col("_text")), _symbols(F.col("_text")))))
                          .alias("key"))
                  .join(keys, "key"))
    quoted = F.concat(F.lit("\\Q"), F.replace("model", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    whole = F.concat(F.lit(f"(?:\\A|{BORDER})"), quoted, F.lit(f"(?:\\z|{BORDER})"))
    one_word = (F.col("model") == F.col("key")) & F.col("key").rlike(f"^{WORD}$")
    found = materialize(candidates.where(one_word | F.rlike("_text", whole))
                        .select("NoteID", "InventoryFlatID", "model"))
    named = bounded_broadcast(materialize(found.select("InventoryFlatID").distinct()))
    own = (vehicles.join(named, "InventoryFlatID", "left_semi")
           .select("InventoryFlatID", folded_model("ModelName").alias("_own")))
    return (join_small(found, own, ["InventoryFlatID"], "left", salt_column="NoteID")
            .select("NoteID", "model", F.coalesce(F.col("_own") == F.col("model"), F.lit(False)).alias("own")))
