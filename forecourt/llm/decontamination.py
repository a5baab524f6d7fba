"""Finding benchmark passages in training documents with a positional inverted index.

The index stores where each benchmark term stands in each document. A passage
is looked up from its rarest terms: their posting lists, each shifted by the
term's place in the item, must meet at the same start. Only the few places
where they do are compared word by word. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize

WINDOW = 10
# Posting lists intersected per window, those of its rarest terms.
RAREST = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Most item words, over all starts, that are sent to every task to confirm matches.
BROADCAST_WORDS = 2_000_000
# Posted behind the last word of each document, so the index knows every length.
END = " "
# Whether joined tables must be shuffled by all columns of the join. If not, they may also be by document alone.
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def words(text: str) -> Column:
    """Runs of digits, ASCII letters (in lower case) and all characters beyond ASCII."""
    lowered = lower_ascii(F.coalesce(F.col(text), F.lit("")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


@dataclass(frozen=True)
class Index:
    """Where the terms of a set of items stand in a corpus.

    ``postings`` has a row (term, doc_id, place) for every place, and one for
    the end of every document under term 0. ``items`` has (item, item_id,
    words), ``item`` being a key of its own for every row, and ``terms`` has
    (term, word).
    """

    postings: DataFrame
    items: DataFrame
    terms: DataFrame

    def lengths(self) -> DataFrame:
        """Words of every document; rows that share a ``doc_id`` count as one document."""
        return (self.postings.where("term = 0").groupBy("doc_id")
                .agg(F.sum("place").alias("n_words")))

    def item_terms(self) -> DataFrame:
        """Every place of every item: (item, place, term, documents' places with that term)."""
        counts = self.postings.where("term <> 0").groupBy("term").agg(F.count("*").alias("n"))
        places = self.items.select("item", F.posexplode("words").alias("place", "word"))
        return (places.join(self.terms, "word").join(counts, "term", "left")
                .select("item", "place", "term", F.coalesce("n", F.lit(0)).alias("n")))


def build_index(documents: DataFrame, items: DataFrame) -> Index:
    """Post every place in ``documents`` (doc_id, text) of every term of ``items`` (item_id, text).

    Null texts have no words, and items without words are left out.
    """
    numbered = (items.select(F.monotonically_increasing_id().alias("item"), "item_id", words("text").alias("words"))
                .where(F.size("words") > 0))
    numbered = materialize(numbered)
    vocabulary = numbered.select(F.explode("words").alias("word")).distinct()
    end = documents.sparkSession.createDataFrame([(0, END)], "term long, word string")
    terms = materialize(vocabulary.select(F.xxhash64("word").alias("term"), "word").union(end))
    places = documents.select("doc_id", F.posexplode(F.array_append(words("text"), END)).alias("place", "word"))
    postings = places.join(bounded_broadcast(terms), "word").select("term", "doc_id", "place")
    return Index(materialize(postings), numbered, terms)


def _windows(index: Index, size: int, rarest: int) -> DataFrame:
    """Per item its windows, each as the places of its ``rarest`` terms (``windows``)."""
    terms = F.sort_array(F.collect_list(F.struct("place", "n")))
    items = index.item_terms().groupBy("item").agg(terms.alias("terms"))
    last = F.greatest(F.size("terms") - size, F.lit(0))

    def anchors(start: Column) -> Column:
        ranked = F.array_sort(F.transform(F.slice("terms", start + 1, size),
                                          lambda t: F.struct(t["n"].alias("n"), t["place"].alias("place"))))
        return F.transform(F.slice(ranked, 1, rarest), lambda t: t["place"])

    return items.select("item", F.transform(F.sequence(F.lit(0), last), anchors).alias("windows"))


def candidates(index: Index, size: int = WINDOW, rarest: int = RAREST) -> DataFrame:
    """Where items may start in documents: (doc_id, item, start).

    Each posting of a window's rarest terms votes for the start it implies.
    A start stays if all lists of some window meet there. It is negative
    when the item's beginning would lie before the document.
    """
    windows = materialize(_windows(index, size, rarest))
    anchors = windows.select("item", F.explode(F.array_distinct(F.flatten("windows"))).alias("at"))
    anchors = anchors.join(index.item_terms().select("item", F.col("place").alias("at"), "term"), ["item", "at"])
    starts = (index.postings.join(bounded_broadcast(materialize(anchors)), "term")
              .groupBy("doc_id", "item", (F.col("place") - F.col("at")).alias("start"))
              .agg(F.collect_set("at").alias("found")))
    met = F.exists("windows", lambda places: F.size(F.array_except(places, F.col("found"))) == 0)
    return starts.join(bounded_broadcast(windows), "item").where(met).select("doc_id", "item", "start")


def exact_matches(documents: DataFrame, index: Index, size: int = WINDOW) -> DataFrame:
    """Windows of ``size`` item words that occur in documents.

    An item with fewer words is one window. Returns (doc_id, item_id, places)
    per item and start, with the places of all document words that lie in such
    an occurrence.
    """
    starts = (candidates(index, size).join(bounded_broadcast(index.items), "item")
              .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "start", "words")).alias("starts")))
    # The array in explode keeps the words from being computed again for each start.
    starts = materialize(starts)
    # A row can have as many starts as its text has words, so these are counted, not the rows.
    n_words = starts.select(F.sum(F.aggregate("starts", F.lit(0), lambda n, s: n + F.size(s["words"]) + 1))).first()[0]
    texts = (documents.join(F.broadcast(starts) if (n_words or 0) <= BROADCAST_WORDS else starts, "doc_id")
             .select("doc_id", "starts", F.explode(F.array(words("text"))).alias("held")))

    def occurrences(s: Column) -> Column:
        n = F.least(F.size(s["words"]), F.lit(size))

        def occurs(at: Column) -> Column:
            inside = (s["start"] + at >= 0) & (s["start"] + at + n <= F.size("held"))
            here = F.slice("held", F.greatest(s["start"] + at, F.lit(0)) + 1, n)
            return inside & (here == F.slice(s["words"], at + 1, n))

        windows = F.filter(F.sequence(F.lit(0), F.size(s["words"]) - n), occurs)
        places = F.flatten(F.transform(windows, lambda at: F.sequence(s["start"] + at, s["start"] + at + n - 1)))
        return F.struct(s["item_id"].alias("item_id"), F.array_distinct(places).alias("places"))

    return (texts.select("doc_id", F.explode(F.transform("starts", occurrences)).alias("found"))
            .select("doc_id", "found.*").where(F.size("places") > 0))


def _rare_terms(index: Index, size: int, rarest: int) -> DataFrame:
    """Per window of an item its ``rarest`` different terms that stand in documents: (item, terms).

    There is one row more for each of them that is replaced by the next in
    rarity, as one may be edited. A window with fewer terms in documents is left
    out, unless it has no more different words.
    """
    placed = F.sort_array(F.collect_list(F.struct("place", "n", "term")))
    items = index.item_terms().groupBy("item").agg(placed.alias("placed"))
    last = F.greatest(F.size("placed") - size, F.lit(0))

    def rare(start: Column) -> Column:
        different = F.array_distinct(F.transform(F.slice("placed", start + 1, size),
                                                 lambda t: F.struct(t["n"].alias("n"), t["term"].alias("term"))))
        posted = F.slice(F.array_sort(F.filter(different, lambda t: t["n"] > 0)), 1, rarest + 1)
        terms = F.transform(posted, lambda t: t["term"])
        without_one = F.transform(terms, lambda left_out: F.filter(terms, lambda t: t != left_out))
        return F.when(F.size(terms) > rarest, without_one).when(
            F.size(terms) == F.least(F.size(different), F.lit(rarest)), F.array(terms)).otherwise(F.array())

    windows = F.transform(F.sequence(F.lit(0), last), rare)
    return items.select("item", F.explode(F.array_distinct(F.flatten(windows))).alias("terms"))


def near_matches(index: Index, within: int = 2 * WINDOW, rarest: int = 3, size: int = WINDOW) -> DataFrame:
    """Documents that hold the rarest terms of an item's window close together, in any order.

    Words of the item that no document has are passed over, and one window is
    enough, so a passage edited in places is found too. It is missed if every
    window lost two of its rarest terms. Returns (doc_id, item_id, start) with the first word
    from which all ``rarest`` different terms of some window of ``size`` words
    stand in at most ``within`` words. The posting lists are met from the rarest
    on, and only near the places found so far. They are shuffled once, by
    document, and all meet there.
    """
    windows = materialize(_rare_terms(index, size, rarest))
    first = windows.withColumn("term", F.get("terms", F.lit(0)))
    alone = (index.postings.join(bounded_broadcast(first.where(F.size("terms") == 1)), "term")
             .select("doc_id", "item", F.col("place").alias("low")))

    several = first.where(F.size("terms") > 1)
    needed = several.select(F.explode("terms").alias("term")).distinct()
    # A task sorts its lists for every rank, with what they are to meet, so partitions are that much smaller than usual.
    partitions = 2 * rarest * int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Places are joined by stretches of ``within`` words, so a frequent word meets only its surroundings. The joins ask
    # for stretches that are not null; asked here, all ranks read the same lists and Spark shuffles them once.
    stretch = F.floor(F.col("place") / within)
    postings = (index.postings.where(F.col("doc_id").isNotNull() & stretch.isNotNull())
                .join(bounded_broadcast(needed), "term")
                .select("doc_id", "term", "place").repartition(partitions, "doc_id"))
    reach = (postings.join(bounded_broadcast(several), "term")
             .select("doc_id", "item", "terms", F.col("place").alias("low"), F.col("place").alias("high")))
    for rank in range(1, rarest):
        stretches = F.sequence(F.floor((F.col("high") - within + 1) / within),
                               F.floor((F.col("low") + within - 1) / within))
        # A window with fewer terms meets its first one again, which is always near.
        wanted = ((reach.distinct() if rank > 1 else reach)
                  .withColumn("term", F.coalesce(F.get("terms", F.lit(rank)), F.get("terms", F.lit(0))))
                  .withColumn("stretch", F.explode(stretches)))
        reach = (postings.withColumn("stretch", stretch)
                 .join(wanted, ["doc_id", "term", "stretch"])
                 .select("doc_id", "item", "terms", F.least("low", "place").alias("low"),
                         F.greatest("high", "place").alias("high"))
                 .where(F.col("high") - F.col("low") < within))
    spark = reach.sparkSession
    before = spark.conf.get(ALL_KEYS)
    spark.conf.set(ALL_KEYS, "false")
    try:
        together = materialize(reach.select("doc_id", "item", "low"))
    finally:
        spark.conf.set(ALL_KEYS, before)
    return (alone.union(together)
            .groupBy("doc_id", "item").agg(F.min("low").alias("start"))
            .join(bounded_broadcast(index.items.select("item", "item_id")), "item")
            .select("doc_id", "item_id", "start"))


def contamination(documents: DataFrame, items: DataFrame, size: int = WINDOW, near: bool = False) -> DataFrame:
    """Per document the words inside item passages, and the items they come from.

    Returns one row per ``doc_id`` with ``n_words``, ``n_hit`` and ``items``
    (item ids as strings, in order). Rows that share a ``doc_id`` count as one
    document. Without items nothing is hit. With ``near``, ``near_items`` has the
    items whose rarest terms stand close together in the document.
    """
    index = build_index(documents.select("doc_id", "text"), items)
    found = (exact_matches(documents.select("doc_id", "text"), index, size).groupBy("doc_id")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_hit"),
                  F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    none = F.array().cast("array<string>")
    measured = (index.lengths().join(found, "doc_id", "left")
                .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                        F.coalesce("items", none).alias("items")))
    if not near:
        return measured
    close = (near_matches(index, size=size).groupBy("doc_id")
             .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("near_items")))
    return measured.join(close, "doc_id", "left").withColumn("near_items", F.coalesce("near_items", none))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, from which items, and which items it holds nearly."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"), near=True)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"),
                        F.array_join("near_items", ",").alias("near_items"))
