"""Quality rules for documents, above all how common their lines are.

A line that many documents of one host share is boilerplate: a menu, a licence,
a banner. Lines are normalised and hashed, the documents with each line are
counted per host, and lines above the limit are taken out. A document that
loses most of its words this way had little text of its own and is rejected.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize

# Documents of one host that may share a line.
LINE_LIMIT = 100
# Share of its words that a document must keep.
LEAST_KEPT = 0.5
LEAST_WORDS = 50
_SPACE = r"[\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def line_key(host: Column, line: Column) -> Column:
    """Hash of a host and a line, whatever the line's case, numbers and outer spaces."""
    return F.xxhash64(F.coalesce(host, F.lit("")), F.regexp_replace(F.lower(F.trim(line)), r"[0-9]+", "0"))


def word_count(text: Column) -> Column:
    """Number of runs of anything but spaces."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def line_keys(documents: DataFrame, host: str = "source") -> DataFrame:
    """Per document the (key, words) of its lines that have a word, in order."""
    lines = F.filter(F.split(_text(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return documents.select("doc_id", F.transform(lines, lambda line: F.struct(
        line_key(F.col(host), line).alias("key"), word_count(line).alias("words"))).alias("lines"))


def frequent_lines(lines: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """Keys of lines that more than ``limit`` documents of a host hold."""
    return (lines.select(F.explode(F.array_distinct("lines.key")).alias("key"))
            .groupBy("key").agg(F.count("*").alias("documents")).where(F.col("documents") > limit))


def boilerplate(documents: DataFrame, host: str = "source", limit: int = LINE_LIMIT) -> DataFrame:
    """Documents with frequent lines: (doc_id, keys of these lines, words in them).

    Rows that share a ``doc_id`` count as documents of their own in the limit and
    together in the result. A null host is a host of its own.
    """
    lines = materialize(line_keys(documents, host))
    common = materialize(frequent_lines(lines, limit).select("key"))
    return (lines.select("doc_id", F.inline("lines")).join(bounded_broadcast(common), "key")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys"), F.sum("words").alias("boilerplate_words")))


def remove_boilerplate(documents: DataFrame, host: str = "source", limit: int = LINE_LIMIT,
                       least_kept: float = LEAST_KEPT) -> DataFrame:
    """Take frequent lines out of ``text``, and drop documents that keep too few words.

    Null and empty texts lose nothing and stay.
    """
    found = boilerplate(documents, host, limit).toDF("doc_id", "_keys", "_boilerplate_words")
    own = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_keys", line_key(F.col(host), line)))
    kept = F.col("_boilerplate_words") <= (1 - least_kept) * word_count(_text())
    return (documents.join(found, "doc_id", "left").where(F.col("_keys").isNull() | kept)
            .withColumn("text", F.when(F.col("_keys").isNull(), F.col("text")).otherwise(F.array_join(own, "\n")))
            .select(documents.columns))


def _same_words(words: str, a: Column, b: Column) -> Column:
    return F.slice(words, a, 3) == F.slice(words, b, 3)


def _repeated_places(words: str, windows: str) -> Column:
    """First words of the windows that occur twice or more, ascending; ``windows`` has their hashes."""
    # Hash bits above the place make one number, so sorting puts equal windows side by side.
    below = (F.pow(F.lit(2), F.length(F.bin(F.size(windows)))) - 1).cast("long")
    placed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(below)).bitwiseOR(i)))

    def both(a: Column, b: Column) -> Column:
        first, second = (x.bitwiseAND(below).cast("int") for x in (a, b))
        same = F.slice(words, first + 1, 3) == F.slice(words, second + 1, 3)
        return F.when((a.bitwiseXOR(b) >= 0) & (a.bitwiseXOR(b) <= below) & same, F.array(first, second))

    # The inner transform hands the sorted array on as a variable, so it is sorted once.
    pairs = F.flatten(F.transform(F.array(placed), lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), both)))
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))


def text_measures(documents: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every document.

    A null text has no words. ``n_dup_lines`` counts lines equal to an earlier
    one, ``n_repeat_words`` words in three-word windows that occur again.
    """
    text = _text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Arrays that later steps use more than once pass through explode, which computes them once.
    split = documents.select(
        "doc_id", F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.explode(F.array(F.struct(lines.alias("lines"),
                                   F.array_remove(F.split(text, _SPACE + "+"), "").alias("words")))).alias("t"))
    hashes = F.transform(F.slice("t.words", 1, F.greatest(F.size("t.words") - 2, F.lit(0))), lambda word, i: F.xxhash64(
        word, F.get("t.words", i + 1), F.get("t.words", i + 2)))
    places = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_places("t.words", "windows"))
    counted = split.select("*", F.explode(F.array(hashes)).alias("windows")).select(
        "doc_id", F.size("t.words").cast("long").alias("n_words"),
        F.length(F.array_join("t.words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("t.lines") - F.size(F.array_distinct("t.lines"))).cast("long").alias("n_dup_lines"),
        F.explode(F.array(places)).alias("places"))
    fresh = F.zip_with("places", F.slice("places", 2, F.size("places")),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    total = F.aggregate(fresh, F.lit(0), lambda a, b: a + b)
    return counted.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("places")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    found = boilerplate(documents).drop("keys")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = F.coalesce("boilerplate_words", F.lit(0))
    return (text_measures(documents).join(found, "doc_id", "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (lost <= (1 - LEAST_KEPT) * F.col("n_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", lost.cast("long").alias("boilerplate_words")))
