"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector over hashed three-byte letter sequences.
Every language is described by a few centroids, found by clustering a bounded
sample of its labelled texts, so one language may hold several styles. A text
gets the language of the centroid with the largest cosine. It is rejected when
its cosine distance exceeds what texts of that language and length show.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.llm.texts import pieces

FEATURES = 4096
CENTROIDS = 4
# Texts per language the centroids are clustered from; document frequencies use all labelled texts.
SAMPLE_PER_LANGUAGE = 1000
# A text is rejected when its cosine is so many times below that of the most distant sampled texts.
REJECTION_MARGIN = 1.15
REJECTION_QUANTILE = 0.999
# A language with fewer sampled texts of a length takes the limit that frequent languages show there.
LEAST_TEXTS_PER_LENGTH = 30
LENGTH_CLASSES = 11
# Parts of a sample that are each measured by centroids of the other parts.
FOLDS = 5
UNKNOWN = "und"

# Letters keep their (lower-case) byte, all other ASCII counts as a space.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def count_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Counts of hashed letter trigrams, as (first row, rows x FEATURES) for runs of rows."""
    for first, data, ends in pieces(column):
        rows = len(ends) - 1
        letters = _LETTERS[data]
        codes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)
        codes >>= np.uint32(32 - (FEATURES.bit_length() - 1))
        row = np.repeat(np.arange(rows), np.diff(ends))
        same = row[:-2] == row[2:]
        same &= (letters[:-2] != 32) | (letters[1:-1] != 32)
        cells = row[:-2][same] * FEATURES + codes[same]
        yield first, np.bincount(cells, minlength=rows * FEATURES).reshape(rows, FEATURES)


def normalised(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without features stays at zero."""
    vectors = np.sqrt(counts, dtype=np.float32) * weights
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(norms, 1e-9)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and per feature the number of texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for _, counts in count_features(batch.column(0)):
                held[:-1] += np.count_nonzero(counts, axis=0)
            held[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(held)], ["feature", "n"])

    held = np.zeros(FEATURES + 1)
    found = texts.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n"))
    for feature, n in found.collect():
        held[feature] = n
    return int(held[-1]), held[:-1]


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means: centroids of length one, the first seed being the first vector."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        farthest = int(np.argmin((vectors @ centroids.T).max(axis=1)))
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centroids)
    return centroids.astype(np.float32)


def length_class(n_features: np.ndarray) -> np.ndarray:
    """Short texts are far from any centroid, so limits hold per power of two of the length."""
    return np.minimum(np.log2(np.maximum(n_features, 1)).astype(int), LENGTH_CLASSES - 1)


def held_out_distances(vectors: np.ndarray, k: int) -> np.ndarray:
    """Distance of each text to centroids learned without it; a single text has none (NaN)."""
    distances = np.full(len(vectors), np.nan)
    fold = np.arange(len(vectors)) % FOLDS
    for i in range(min(FOLDS, len(vectors)) if len(vectors) > 1 else 0):
        centroids = cluster(vectors[fold != i], k)
        distances[fold == i] = 1.0 - (vectors[fold == i] @ centroids.T).max(axis=1)
    return distances


def distance_limits(distances: list[np.ndarray], lengths: list[np.ndarray]) -> np.ndarray:
    """Largest accepted distance per language and length class, from the sampled texts of each language.

    Where a language has too few texts of a length, the texts of all frequent
    languages count, and where these have none, those of the next shorter
    length. If no distance is known at all, nothing is too far.
    """
    known = [~np.isnan(d) for d in distances]
    distances = [d[k] for d, k in zip(distances, known, strict=True)]
    lengths = [n[k] for n, k in zip(lengths, known, strict=True)]
    if not sum(map(len, distances)):
        return np.ones((len(distances), LENGTH_CLASSES))
    frequent = [i for i, d in enumerate(distances) if len(d) >= LEAST_TEXTS_PER_LENGTH] or range(len(distances))
    all_distances = np.concatenate([distances[i] for i in frequent])
    all_lengths = np.concatenate([lengths[i] for i in frequent])
    limits, shared = np.zeros((len(distances), LENGTH_CLASSES)), 0.0
    for c in range(LENGTH_CLASSES):
        if np.any(all_lengths == c):
            shared = np.quantile(all_distances[all_lengths == c], REJECTION_QUANTILE)
        for i, (d, n) in enumerate(zip(distances, lengths, strict=True)):
            enough = np.count_nonzero(n == c) >= LEAST_TEXTS_PER_LENGTH
            limits[i, c] = np.quantile(d[n == c], REJECTION_QUANTILE) if enough else shared
    # The limit of a length never undercuts that of longer texts, which lie closer.
    limits = np.maximum.accumulate(limits[:, ::-1], axis=1)[:, ::-1]
    return 1.0 - (1.0 - limits) / REJECTION_MARGIN


class LanguageModel:
    """Centroids with their languages, feature weights and distance limits per language and length."""

    def __init__(self, languages: list[str], centroids: np.ndarray, owners: np.ndarray,
                 weights: np.ndarray, limits: np.ndarray):
        self.languages, self.centroids, self.owners = languages, centroids, owners
        self.weights, self.limits = weights, limits

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language index, cosine and whether the text is too far away, for each row."""
        cosines = normalised(counts, self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        cosine = np.clip(cosines[np.arange(len(best)), best], 0.0, 1.0)
        owner = self.owners[best]
        return owner, cosine, 1.0 - cosine > self.limits[owner, length_class(counts.sum(axis=1))]


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
        centroids_per_language: int = CENTROIDS) -> LanguageModel:
    """Learn centroids from rows of ``doc_id``, ``text`` and ``lang``.

    Document frequencies cover all rows. The centroids and distance limits come
    from at most ``sample_per_language`` texts of each language, those with the
    smallest hash of their id. Null texts and languages teach nothing; if no others
    are there, the model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    n_texts, held = document_frequencies(labelled)
    if not n_texts:
        return LanguageModel([], np.zeros((0, FEATURES)), np.zeros(0, int), held, np.zeros((0, LENGTH_CLASSES)))
    weights = (np.log((1 + n_texts) / (1 + held)) + 0.1).astype(np.float32)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_per_language).select("doc_id").distinct())
    sample = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def learn(key: tuple, texts: pa.Table) -> pa.Table:
        column = texts.column("text").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        vectors, sizes = [], []
        for _, counts in count_features(column):
            vectors.append(normalised(counts, weights))
            sizes.append(counts.sum(axis=1))
        vectors, sizes = np.vstack(vectors), length_class(np.concatenate(sizes))
        return pa.table({"lang": [key[0].as_py()],
                         "centroids": [cluster(vectors, centroids_per_language).tobytes()],
                         "distances": [held_out_distances(vectors, centroids_per_language)], "lengths": [sizes]})

    rows = sorted(sample.groupBy("lang").applyInArrow(
        learn, "lang string, centroids binary, distances array<double>, lengths array<long>").collect(),
        key=lambda row: row.lang)
    centroids = [np.frombuffer(row.centroids, np.float32).reshape(-1, FEATURES) for row in rows]
    owners = np.repeat(np.arange(len(rows)), [len(c) for c in centroids])
    limits = distance_limits([np.array(row.distances, float) for row in rows],
                             [np.array(row.lengths) for row in rows])
    return LanguageModel([row.lang for row in rows], np.vstack(centroids), owners, weights, limits)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every document.

    ``score`` is the cosine with the nearest centroid. A null text or one
    without a letter gets ``und``, score 0 and is rejected. A model that knows no
    language gives every text ``und`` and score 0, but rejects no text with letters.
    Columns of these names that the documents already have are replaced.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)
    added = ["lang_pred", "score", "rejected"]
    kept = documents.drop(*added)
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return kept.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), (~known).alias("rejected"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(counts) for _, counts in count_features(batch.column(text))]
            if not found:
                continue
            owner, score, far = (np.concatenate(part) for part in zip(*found, strict=True))
            names = np.array(model.languages, object)[owner]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(far)],
                [*batch.schema.names, *added])

    columns = kept.columns
    text = columns.index("text")
    schema = StructType([*kept.schema, *StructType.fromDDL("lang_pred string, score double, rejected boolean")])
    out = kept.mapInArrow(predict, schema)
    return out.select(*columns, F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                      F.when(known, F.col("score")).otherwise(0.0).alias("score"),
                      (F.col("rejected") | ~known).alias("rejected"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by the CRC-32 of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(documents.where(~is_held_out()))
    return (identify(documents.select("doc_id", "text"), model)
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"))
