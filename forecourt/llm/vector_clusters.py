"""K-means clustering of vectors in exact integer arithmetic.

Every vector's distances to a few fixed pivots are measured once and stored
beside it. By Ptolemy's inequality, any two pivots p and q bound the distance of
a vector x to a centroid c from below:

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|

In each round a vector is measured against the centroid with the smallest bound,
then only against those whose bound does not exceed that distance. Bounds are
rounded down, so the result is the same as measuring every distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.lineage import materialize

COMPONENTS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
# Components beyond this would give squared distances that no long can hold.
LARGEST_COMPONENT = float(1 << 17)
# Far above the relative error of a product or quotient of two square roots.
ROUNDING = 2.0 ** -45


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, vector): every usable embedding with its components as integers.

    A component x becomes floor(1024 * x). Vectors that are null, of another
    length, or with a component that is null, not finite or beyond 131,072 are
    left out.
    """
    limit = F.lit(LARGEST_COMPONENT)
    x = F.col("embedding").cast("array<double>")
    usable = (F.size(x) == components) & F.forall(x, lambda v: F.coalesce(F.abs(v) < limit, F.lit(False)))
    return vectors.where(usable).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * SCALE).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids hash lowest, in ascending order of the hash."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.select("vector", order.alias("hash")).orderBy("hash", "vector").limit(clusters).collect()
    return np.array([row.vector for row in chosen], np.int64)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row to ``point``."""
    gaps = vectors - point
    return np.einsum("ij,ij->i", gaps, gaps)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared lower bounds of every vector's distance to every centroid.

    ``to_pivots`` holds the squared distances of the vectors to the pivots. Each
    pivot is paired with the next one, so a centroid that still lies on its pivot
    gets its exact distance. Pairs of equal pivots say nothing and are skipped.
    """
    bounds = np.zeros((len(to_pivots), len(centroids)))
    near = np.sqrt(to_pivots.astype(float))
    of_centroids = np.sqrt(np.array([squared_distances(centroids, p) for p in pivots], float))
    for i in range(len(pivots)):
        j = (i + 1) % len(pivots)
        apart = float(np.sqrt(float(squared_distances(pivots[i:i + 1], pivots[j])[0])))
        if apart:
            left = near[:, i, None] * of_centroids[j]
            right = near[:, j, None] * of_centroids[i]
            np.maximum(bounds, (np.abs(left - right) - ROUNDING * (left + right)) / apart, out=bounds)
    return bounds * bounds * (1 - ROUNDING)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first one on a tie, and its squared distance."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(1)
    gaps = vectors - centroids[cluster]
    best = np.einsum("ij,ij->i", gaps, gaps)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, c] <= best) & (cluster != c))
        found = squared_distances(vectors[rows], centroid)
        closer = (found < best[rows]) | ((found == best[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], best[rows[closer]] = c, found[closer]
    return cluster, best


def _matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype).reshape(len(column), -1)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with ``to_pivots``, the squared distances to all pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("vector"))
                apart = np.column_stack([squared_distances(points, p) for p in pivots])
                ends = np.arange(0, apart.size + 1, len(pivots), dtype=np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(apart.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], ["vec_id", "vector", "to_pivots"])

    return vectors.mapInArrow(measure, "vec_id long, vector array<int>, to_pivots array<long>")


def assign(measured: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector, the distance squared."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, best = nearest(_matrix(batch.column("vector")), _matrix(batch.column("to_pivots")),
                                        centroids, pivots)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(best)],
                    ["vec_id", "cluster", "distance"])

    return measured.mapInArrow(place, "vec_id long, cluster int, distance long")


def moved_centroids(measured: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; one without vectors stays.

    Tasks add up their own vectors, so only a row per task, cluster and component
    is shuffled, and a row per cluster and component reaches the driver.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("vector"))
                cluster, _ = nearest(points, _matrix(batch.column("to_pivots")), centroids, pivots)
                counts += np.bincount(cluster, minlength=len(centroids))
                for c in range(len(centroids)):
                    sums[c] += points[cluster == c].sum(0)
        c, i = np.indices(centroids.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c.ravel().astype(np.int32)), pa.array(i.ravel().astype(np.int32)), pa.array(sums.ravel()),
             pa.array(np.repeat(counts, centroids.shape[1]))], ["cluster", "component", "total", "n"])

    parts = measured.select("vector", "to_pivots").mapInArrow(add_up, "cluster int, component int, total long, n long")
    moved = centroids.copy()
    for row in (parts.groupBy("cluster", "component")
                .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
                .where("n > 0").collect()):
        moved[row.cluster, row.component] = int(row.total) // row.n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    components: int = COMPONENTS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (vec_id, embedding); returns the assignments and the centroids.

    Assignments are (vec_id, cluster, distance), one per usable row (see
    ``whole_vectors``), so repeated rows are clustered each for itself; other
    columns are ignored. The first centroids, which also serve as pivots, are the
    vectors whose ids hash lowest; with fewer vectors than ``clusters`` there are
    fewer centroids, and an empty table gives no rows. The vectors are stored
    with their pivot distances and read once per round; only centroids and their
    sums pass through the driver.
    """
    whole = whole_vectors(vectors, components)
    pivots = centroids = first_centroids(whole, clusters, seed)
    if not len(pivots):
        none = whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return none.where("false"), centroids
    measured = materialize(with_pivot_distances(whole, pivots))
    for _ in range(rounds):
        centroids = moved_centroids(measured, centroids, pivots)
    return assign(measured, centroids, pivots), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and squared distance, the sums of distances, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    assigned = materialize(assigned)
    digests = [(c, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for c, centroid in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.join(F.broadcast(named), "cluster")  # one row per cluster
    inertia = assigned.agg(F.sum("distance")).scalar()
    return assigned.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256")
