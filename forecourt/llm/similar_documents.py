"""Exact search for documents with similar word shingles.

Two documents are linked when the Jaccard similarity of their sets of shingles
reaches a threshold. Under any fixed order of all shingles, linked documents
share one among the first few of each, their prefixes. This is used with two
orders: documents that meet in the first order's prefixes become candidates,
and only those that also meet in the second order's are compared. The more
documents hold a shingle, the later it comes in both orders, so common lines
are hardly ever in a prefix.

Only the components of the links are wanted, so pairs within one component
need no comparison: each document is first compared with the smallest one it
meets most often, and then only pairs from different components are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm.components import connected_components
from forecourt.llm.texts import SpanHashes, mix, pieces, slices
from forecourt.operators.joins import bounded_broadcast
from forecourt.operators.lineage import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# About how many shingles, the most common ones, have counts that shape the orders. All others
# come first, as if unique. Any order finds all links; a good one compares fewer pairs.
FREQUENT_SHINGLES = 500_000
# Part of its prefix that a document must share with another to be compared with it at once.
# It only decides which links are found first, not which are found.
FIRST_SHARE = 0.3
# Documents with the same shingle in their prefixes above which pairs are filtered within the join.
CROWD = 32
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F], np.uint64)
_ORDERS = np.array([0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes, ascending.

    Words are runs of anything but ASCII spaces, with A to Z in lower case. A
    text of fewer words than a shingle has them all as one; without words the
    set is empty.
    """
    for _, data, ends in pieces(column):
        rows = len(ends) - 1
        word = ~_IS_SPACE[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        held = np.flatnonzero(np.diff(ends))
        first[ends[held]] = word[ends[held]]
        last[ends[held + 1] - 1] = word[ends[held + 1] - 1]
        starts = np.flatnonzero(first)
        hashes = SpanHashes(data, lower=True)(starts, np.flatnonzero(last) + 1)
        bounds = np.searchsorted(starts, ends)
        n = max(len(hashes) - SHINGLE_WORDS + 1, 0)
        shingles = np.zeros(n, np.uint64)
        for k, factor in enumerate(_PLACES):
            shingles += hashes[k:k + n] * factor
        shingles = mix(shingles)
        for row in range(rows):
            a, b = bounds[row], bounds[row + 1]
            if b - a >= SHINGLE_WORDS:
                found = np.sort(shingles[a:b - SHINGLE_WORDS + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                short = (hashes[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


@dataclass(frozen=True)
class Frequencies:
    """Frequent shingles, ascending, with the power of two their count reaches."""

    shingles: np.ndarray
    classes: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shingles):
            return np.zeros(len(shingles), np.uint64)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.classes[at], np.uint64(0))


def prefix(shingles: np.ndarray, frequencies: Frequencies, order: int, percent: int) -> np.ndarray:
    """The shingles of which similar sets share at least one, under one of the orders."""
    n = len(shingles)
    size = n - -(-percent * n // 100) + 1
    if not n or size >= n:
        return shingles
    keys = mix(shingles ^ _ORDERS[order]) >> np.uint64(6) | frequencies.of(shingles) << np.uint64(58)
    return shingles[np.argpartition(keys, size - 1)[:size]]


def _survey(documents: DataFrame) -> DataFrame:
    """The size and a hash of every document's set: (doc_id, n, hash)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), mix(s).sum(dtype=np.uint64)) for s in shingle_sets(batch.column(1))]
            n, totals = zip(*sets, strict=True) if sets else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(np.array(totals, np.uint64).view(np.int64))],
                ["doc_id", "n", "hash"])

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, n long, hash long")


def shingle_counts(documents: DataFrame) -> DataFrame:
    """In how many documents every shingle is: (shingle, n).

    Nearly all shingles are unique, so a task that merged its own before the
    shuffle would hold them all for little gain. They are counted in short runs
    of texts instead, which is enough to keep common ones from crowding one task.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in slices(batch, 0):
                shingles, n = np.unique(np.concatenate(list(shingle_sets(run.column(0)))), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], ["shingle", "n"])

    # Behind the shuffle Spark aggregates in two steps that hold a partition's shingles at once, so partitions are half
    # as large as usual.
    partitions = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (documents.select("text").mapInArrow(split, "shingle long, n long").repartition(partitions, "shingle")
            .groupBy("shingle").agg(F.sum("n").alias("n")))


def frequent_shingles(documents: DataFrame, most: int = FREQUENT_SHINGLES) -> Frequencies:
    """About ``most`` shingles that the most documents hold, counted over all documents."""
    repeated = materialize(
        shingle_counts(documents).where("n > 1").select("shingle", F.floor(F.log2("n")).alias("class")))
    chosen, room = F.lit(False), most
    for power, held in repeated.groupBy("class").count().orderBy(F.desc("class")).collect():
        # Shingles are hashes, spread evenly over all integers, so a bound cuts off the part that fits.
        bound = min(int((room / held - 0.5) * 2**64), 2**63 - 1)
        chosen |= (F.col("class") == power) & (F.col("shingle") <= bound)
        room -= held
        if room <= 0:
            break
    rows = repeated.where(chosen).toArrow()
    shingles = rows.column(0).to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return Frequencies(shingles[order], rows.column(1).to_numpy()[order].astype(np.uint64))


def _sets(documents: DataFrame, frequencies: Frequencies, percent: int, whole: bool) -> DataFrame:
    """Per document its prefix in the first order, or its whole set and the prefix in the second."""
    shared = documents.sparkSession.sparkContext.broadcast(frequencies)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in slices(batch, 1):
                sets = list(shingle_sets(run.column(1)))
                lists = [[prefix(s, shared.value, int(whole), percent) for s in sets]] + [sets] * whole
                yield pa.RecordBatch.from_arrays(
                    [run.column(0), *(_lists(part) for part in lists)], ["doc_id", "prefix", "shingles"][:2 + whole])

    schema = "doc_id long, prefix array<long>" + ", shingles array<long>" * whole
    return documents.select("doc_id", "text").mapInArrow(find, schema)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts).view(np.int64)))


def _similar(pairs: DataFrame, documents: DataFrame, frequencies: Frequencies, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that share a second prefix and then prove similar enough."""
    pairs = materialize(pairs)
    needed = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    sets = materialize(_sets(documents.join(bounded_broadcast(needed), "doc_id"), frequencies, percent, whole=True))
    left, right = (sets.select(F.col("doc_id").alias(side), F.col("prefix").alias(f"{side}_prefix"),
                               F.col("shingles").alias(f"{side}_shingles")) for side in "ab")
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - common
    return (pairs.join(left, "a").join(right, "b").where(F.arrays_overlap("a_prefix", "b_prefix"))
            .where(100 * common >= percent * union).select("a", "b"))


def _pairs_across(met: DataFrame, groups: DataFrame, sizes: DataFrame, documents: DataFrame,
                  frequencies: Frequencies, percent: int) -> DataFrame:
    """Pairs (a, b) from different groups that share enough of their prefixes to be similar."""
    rows = (met.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(sizes, "doc_id")
            .select("shingle", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")))
    mixed = (rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("held"))
             .where("low <> high").select("shingle", (F.col("held") > CROWD).alias("crowded")))
    rows = materialize(rows.join(mixed, "shingle"))
    crowded = materialize(rows.where("crowded").groupBy("doc_id").agg(F.count("*").alias("n_crowded")))

    def sides(held: DataFrame) -> list[DataFrame]:
        names = [c for c in held.columns if c != "shingle"]
        return [held.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in names)) for side in "ab"]

    def enough(common: Column) -> Column:
        rest = F.greatest(*[F.ceil(percent * F.col(n) / 100) - 1 for n in ("n_a", "n_b")])
        return common + rest >= F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))

    apart = ((F.col("component_a") != F.col("component_b"))
             & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    ordered = F.col("doc_id_a") < F.col("doc_id_b")
    a, b = sides(rows.where("not crowded").drop("crowded").join(crowded, "doc_id", "left"))
    few = (a.join(b, "shingle").where(apart & ordered).groupBy("doc_id_a", "doc_id_b", "n_a", "n_b")
           .agg((F.count("*") + F.least(F.coalesce(F.first("n_crowded_a"), F.lit(0)),
                                        F.coalesce(F.first("n_crowded_b"), F.lit(0)))).alias("common"))
           .where(enough(F.col("common"))))
    # Where many documents meet, rows bring their whole prefix, and only pairs that pass leave the join, once each.
    # Most of them are often in one group already. These need no comparison with each other, so one side is the rest.
    prefixes = materialize(_sets(documents.join(bounded_broadcast(crowded.select("doc_id")), "doc_id"), frequencies,
                                 percent, whole=False))
    meeting = rows.where("crowded").drop("crowded")
    largest = (meeting.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max(F.struct("count", "component")).alias("most"))
               .select("shingle", F.col("most.component").alias("largest")))
    meeting = materialize(meeting.join(largest, "shingle").withColumn("rest", F.col("component") != F.col("largest"))
                          .drop("largest"))
    (a, _), (_, b) = sides(meeting.where("rest").join(prefixes, "doc_id")), sides(meeting.join(prefixes, "doc_id"))
    shared = F.array_intersect("prefix_a", "prefix_b")
    many = (a.join(b, (a.shingle == b.shingle) & (~F.col("rest_b") | ordered) & apart & enough(F.size(shared))
                   & (F.array_min(shared) == a.shingle))
            .select(F.least("doc_id_a", "doc_id_b"), F.greatest("doc_id_a", "doc_id_b")))
    pairs = few.select("doc_id_a", "doc_id_b").union(many)
    return pairs.distinct().toDF("a", "b")


def similar_groups(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of every document: (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included. Documents without words are linked with nothing. Rows that share
    a ``doc_id`` are one document if their texts are equal; otherwise their
    groups are joined and the larger ``n_shingles`` is shown. A null id stays alone.
    """
    documents = documents.select("doc_id", "text")
    known = materialize(_survey(documents))
    # Equal sets are one document from here on, the smallest of them.
    copies = (known.where("n > 0 and doc_id is not null").groupBy("n", "hash").agg(F.min("doc_id").alias("kept")))
    copies = materialize(known.join(copies, ["n", "hash"]).where("doc_id <> kept").select("doc_id", "kept"))
    single = documents.where("doc_id is not null").join(
        bounded_broadcast(copies.select("doc_id").distinct()), "doc_id", "left_anti")
    frequencies = frequent_shingles(single)

    met = _sets(single, frequencies, percent, whole=False).select("doc_id", F.explode("prefix").alias("shingle"))
    order = Window.partitionBy("shingle").orderBy("doc_id")
    met = materialize(
        met.withColumn("lowest", F.min("doc_id").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next", F.lead("doc_id").over(order))
        .where("doc_id <> lowest or next is not null").drop("next"))

    sizes = known.where("doc_id is not null").groupBy("doc_id").agg(F.max("n").alias("n"))
    # Worth a first comparison: documents that share a good part of a prefix with a smaller one.
    likely = F.col("count") >= FIRST_SHARE * (100 - percent) / 100 * F.col("n")
    best = (met.where("doc_id <> lowest").groupBy("doc_id", "lowest").count()
            .groupBy("doc_id").agg(F.max("count").alias("count"),
                                   F.max_by("lowest", F.struct("count", -F.col("lowest"))).alias("b"))
            .join(sizes, "doc_id").where(likely).select(F.col("doc_id").alias("a"), "b"))
    links = materialize(_similar(best, single, frequencies, percent))
    groups = materialize(connected_components(links))

    across = _pairs_across(met, groups, sizes, single, frequencies, percent)
    more = _similar(across, single, frequencies, percent)
    all_links = links.union(more).union(copies.select(F.col("doc_id").alias("a"), F.col("kept").alias("b")))
    groups = connected_components(all_links).withColumnRenamed("node", "doc_id")
    counted = known.groupBy("doc_id").agg(F.max("n").alias("n_shingles"))
    return (counted.join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are alike, over the whole corpus."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
