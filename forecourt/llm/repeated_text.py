"""Removing long strings that occurred earlier in a corpus.

Suffixes of all texts are sampled so that every string of ``LENGTH`` bytes
contains the start of one, at the same offset wherever the string stands. The
sorted arrays of these suffixes form a family of levels: a new batch of
documents is merge-scanned with the levels before it, equal suffixes of either
side stand next to each other, and two levels of one size become one of the
next. Suffixes are sorted by a hash of their first ``HEAD`` bytes, which puts
equal ones together as their text would.

The strings that share a sampled suffix form a stretch. Stretches around
repeated suffixes are hashed whole, and each one with an earlier equal is
removed. Single strings are hashed only in new stretches whose suffix also
stands in a different stretch, as around an edit. Equal texts skip all this:
every one after the first is removed as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.texts import SpanHashes, pieces
from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize

LENGTH = 100
# Bytes of a sampled suffix that must agree, and the offsets it may have in a string.
HEAD = 55
OFFSETS = LENGTH - HEAD + 1
# Short strings whose hashes choose the suffix; HEAD modulo OFFSETS keeps the sample sparse (one in 30 bytes).
CHOOSER = HEAD % OFFSETS
BATCHES = 2
# Rows of one hash are first compared in so many groups, so a frequent one is spread over tasks.
GROUPS = 64
SUFFIX_SCHEMA = "head long, doc_id long, earlier boolean, met boolean"


def sampled_suffixes(data: np.ndarray, ends: np.ndarray, hashes: SpanHashes) -> tuple[np.ndarray, np.ndarray]:
    """Start of every string of ``LENGTH`` bytes within a text, and of the suffix it selects.

    The smallest hash of ``CHOOSER`` bytes inside the string, the first if
    several are equal, points to the suffix, so equal strings agree on it.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.arange(len(data) - CHOOSER + 1)
    bits = np.uint64(int(len(data)).bit_length())
    lowest = hashes(places, places + CHOOSER) >> bits << bits | places.astype(np.uint64)
    width, wanted = 1, LENGTH - CHOOSER + 1
    while 2 * width <= wanted:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:n], lowest[wanted - width:wanted - width + n])
    starts = np.arange(n)
    chosen = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.searchsorted(ends, starts, "right") == np.searchsorted(ends, starts + LENGTH - 1, "right")
    return starts[inside], (starts + (chosen - starts) % OFFSETS)[inside]


def _rows_of(places: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.searchsorted(ends, places, "right") - 1


def _compare_equal(keys: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of ``keys`` sorted by key and ``order``; which of them have an equal key before them, and beside them."""
    places = np.lexsort((*reversed(order), keys))
    equal = keys[places[1:]] == keys[places[:-1]]
    earlier, later = np.append(False, equal)[:len(keys)], np.append(equal, False)[:len(keys)]
    return places, earlier, earlier | later


def suffix_array(documents: DataFrame) -> DataFrame:
    """The sampled suffixes of every document; ``head`` orders them.

    Equal suffixes of one batch of texts are found at once: all are marked ``met``, and
    all but the first ``earlier``. So a frequent one is represented by few rows.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            heads, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for first, data, ends in pieces(batch.column(1)):
                hashes = SpanHashes(data)
                chosen = np.zeros(len(data) + 1, bool)
                chosen[sampled_suffixes(data, ends, hashes)[1]] = True
                places = np.flatnonzero(chosen)
                heads.append(hashes(places, places + HEAD))
                rows.append(first + _rows_of(places, ends))
            heads, ids = np.concatenate(heads), ids[np.concatenate(rows)]
            order, earlier, met = _compare_equal(heads, ids)
            yield pa.RecordBatch.from_arrays([pa.array(heads[order].view(np.int64)), pa.array(ids[order]),
                                              pa.array(earlier), pa.array(met)], ["head", "doc_id", "earlier", "met"])

    return documents.select("doc_id", "text").mapInArrow(sample, SUFFIX_SCHEMA)


def with_neighbours(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Mark rows with an equal ``key`` before them in ``earlier``, and before or after them in ``met``.

    Rows are compared within groups of documents, then the first of each group
    with one another, so no task receives all rows of a frequent key.
    """
    grouped = rows.withColumn("_group", _group()).withColumns(
        {"earlier": _beside(1, key, *order), "met": _beside(1, key, *order) | _beside(-1, key, *order)}).drop("_group")
    return _compare_firsts(grouped, key, *order)


def _group() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)).cast("int")


def _beside(step: int, key: str, *order: str) -> Column:
    return F.lag(key, step).over(Window.partitionBy(key, "_group").orderBy(*order)).isNotNull()


def _compare_firsts(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Complete ``earlier`` and ``met`` by comparing the rows of a key that have no earlier one so far."""
    grouped = rows.withColumn("_group", F.when(F.col("earlier"), _group()).otherwise(-1))
    before, after = _beside(1, key, *order), _beside(-1, key, *order)
    return grouped.withColumns({"earlier": F.col("earlier") | before, "met": F.col("met") | before | after}).drop("_group")


def merge_scan(*levels: DataFrame) -> DataFrame:
    """Merge sorted suffix arrays and mark in ``met`` the suffixes with an equal neighbour."""
    merged = levels[0]
    for level in levels[1:]:
        merged = merged.union(level)
    return _compare_firsts(merged, "head", "doc_id")


class SuffixLevels:
    """Suffix arrays of growing size, and the suffixes found to be repeated."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}  # by the power of two of batches held
        self.repeated: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Scan a new batch of suffixes against all levels and take it in."""
        for rank, level in self.levels.items():
            if any(below not in self.levels for below in range(rank)):
                self._note(materialize(merge_scan(batch, level).where("met")))
        rank, carried = 0, [batch]
        while rank in self.levels:
            carried.append(self.levels.pop(rank))
            rank += 1
        self.levels[rank] = materialize(merge_scan(*carried))
        self._note(self.levels[rank].where("met"))

    def finish(self, batch: DataFrame) -> None:
        """Scan the last batch against all levels at once; no level is built for more to come."""
        self._note(materialize(merge_scan(batch, *self.levels.values()).where("met")))

    def _note(self, met: DataFrame) -> None:
        self.repeated.append(met.select("doc_id", "head"))

    def repeated_heads(self) -> DataFrame:
        """Per document the heads of its suffixes that occur elsewhere or twice in it."""
        rows = self.repeated[0]
        for more in self.repeated[1:]:
            rows = rows.union(more)
        return rows.groupBy("doc_id").agg(F.collect_set("head").alias("heads"))


def _stretches(documents: DataFrame) -> DataFrame:
    """Hash and place of every stretch around the repeated ``heads`` of a document.

    Equal stretches of one run of texts are compared at once, as in ``suffix_array``.
    """

    def hash_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            heads = batch.column(2)
            for first, data, ends in pieces(batch.column(1)):
                hashes = SpanHashes(data)
                starts, suffixes = sampled_suffixes(data, ends, hashes)
                new = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(suffixes, prepend=-1) != 0))
                last = starts[np.append(new[1:], len(starts))[:len(new)] - 1]
                starts, suffixes = starts[new], suffixes[new]
                known = np.sort(heads.slice(first, len(ends) - 1).flatten().to_numpy().view(np.uint64))
                own = hashes(suffixes, suffixes + HEAD)
                kept = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
                starts, last = starts[kept], last[kept]
                stretches = hashes(starts, last + LENGTH)
                order, earlier, met = _compare_equal(stretches, ids[first + _rows_of(starts, ends)], starts)
                starts, last = starts[order], last[order]
                rows = _rows_of(starts, ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array(own[kept][order].view(np.int64)), pa.array(stretches[order].view(np.int64)),
                    pa.array(ids[first + rows]), pa.array((starts - ends[rows]).astype(np.int32)),
                    pa.array((last + LENGTH - ends[rows]).astype(np.int32)), pa.array(earlier), pa.array(met)],
                    ["head", "stretch", "doc_id", "begin", "end", "earlier", "met"])

    return documents.mapInArrow(hash_stretches, "head long, stretch long, doc_id long, begin int, end int, "
                                                "earlier boolean, met boolean")


def _strings(documents: DataFrame) -> DataFrame:
    """Hash and place of every string of ``LENGTH`` bytes in the ``spans`` of a document.

    Equal strings of one run of texts are compared at once, as in ``suffix_array``.
    """

    def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            spans = batch.column(2)
            for first, data, ends in pieces(batch.column(1)):
                hashes = SpanHashes(data)
                wanted = spans.slice(first, len(ends) - 1)
                rows = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
                begin, end = (column.to_numpy().astype(np.int64) for column in wanted.flatten().flatten())
                counts = end - begin - LENGTH + 1
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                rows, places = np.repeat(rows, counts), np.repeat(begin, counts) + within
                starts = ends[rows] + places
                strings, owners = hashes(starts, starts + LENGTH), ids[first + rows]
                order, earlier, met = _compare_equal(strings, owners, places)
                yield pa.RecordBatch.from_arrays([
                    pa.array(strings[order].view(np.int64)), pa.array(owners[order]),
                    pa.array(places[order].astype(np.int32)), pa.array(earlier), pa.array(met)],
                    ["string", "doc_id", "begin", "earlier", "met"])

    return documents.mapInArrow(hash_strings, "string long, doc_id long, begin int, earlier boolean, met boolean")


def _merged(spans: DataFrame) -> DataFrame:
    """Merge the ``spans`` of a document, sorted by begin, where they touch or overlap."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = [], []
            for row in range(batch.num_rows):
                begin, end = (column.to_numpy() for column in batch.column(1).slice(row, 1).flatten().flatten())
                reach = np.maximum.accumulate(end)
                gap = np.flatnonzero(begin[1:] > reach[:-1])
                begins.append(begin[np.append(0, gap + 1)])
                ends.append(reach[np.append(gap, len(reach) - 1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(begins, pa.list_(pa.int32())),
                                              pa.array(ends, pa.list_(pa.int32()))], ["doc_id", "begins", "ends"])

    return spans.mapInArrow(merge, "doc_id long, begins array<int>, ends array<int>")


def _spans_by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))


def repeated_spans(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Byte spans of every document that earlier text repeats: (doc_id, begins, ends).

    A byte is in a span if a string of ``LENGTH`` bytes over it starts earlier:
    in a document with a smaller ``doc_id``, or before in the same one. ``doc_id``
    must be unique and not null; a null text is empty.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = documents.select("doc_id", F.octet_length("text").alias("n"), F.md5("text").alias("digest")).where(
        F.col("n") >= LENGTH)
    first = known.groupBy("n", "digest").agg(F.min("doc_id").alias("first"))
    copies = materialize(known.join(first, ["n", "digest"]).where("doc_id <> first").select("doc_id", "n"))
    single = documents.join(bounded_broadcast(copies.select("doc_id")), "doc_id", "left_anti")

    family = SuffixLevels()
    for i in range(batches):
        batch = suffix_array(single.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i))
        (family.add if i < batches - 1 else family.finish)(batch)
    # One row of these lists can be as long as its text, so no count of rows bounds them for a broadcast.
    heads = materialize(family.repeated_heads())
    stretches = materialize(_compare_firsts(
        _stretches(single.join(heads, "doc_id").select("doc_id", "text", "heads")),
        "stretch", "doc_id", "begin").select("head", "doc_id", "begin", "end", "earlier"))
    new = with_neighbours(stretches.where("not earlier").drop("earlier"), "head", "doc_id", "begin").where("met")
    mixed = materialize(_spans_by_document(new))
    strings = _strings(single.join(mixed, "doc_id").select("doc_id", "text", "spans"))
    repeated = (_compare_firsts(strings, "string", "doc_id", "begin").where("earlier")
                .select("doc_id", "begin", (F.col("begin") + LENGTH).alias("end")))
    removed = stretches.where("earlier").select("doc_id", "begin", "end").union(repeated)
    whole = copies.select("doc_id", F.array(F.lit(0)).alias("begins"), F.array("n").alias("ends"))
    return _merged(_spans_by_document(removed)).union(whole)


def cut_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``kept``, the bytes of ``text`` outside the spans, and the spans, to every document.

    Columns of these names (``kept``, ``begins``, ``ends``) are replaced.
    """
    held = documents.drop("kept", "begins", "ends").withColumn("_bytes", F.coalesce("text", F.lit("")).cast("binary")).join(
        materialize(spans), "doc_id", "left")
    # Every kept part runs from the end of a span to the begin of the next.
    froms = F.concat(F.array(F.lit(0)), F.coalesce("ends", F.array().cast("array<int>")))
    to = F.concat(F.coalesce("begins", F.array().cast("array<int>")), F.array(F.octet_length("_bytes")))
    parts = F.zip_with(froms, to, lambda a, b: F.substring("_bytes", a + 1, b - a))
    kept = F.aggregate(parts, F.lit(b"").cast("binary"), lambda all_, part: F.concat(all_, part))
    return held.withColumn("kept", F.when(F.col("begins").isNull(), F.col("_bytes")).otherwise(kept)).drop("_bytes")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    n = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut_spans(documents, repeated_spans(documents)).select(
        "doc_id", n.alias("n_bytes"), (n - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("begins"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
