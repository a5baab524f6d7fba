"""Clustering of vectors against plain k-means in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from forecourt.llm import vector_clusters as clusters
from tests.conftest import rows_of

SCHEMA = "vec_id long, embedding array<float>, cluster string"
N = 64


def vectors(seed: int = 1) -> list[tuple]:
    """Vectors around a few centres, with copies and ties; then unusable ones."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(N)] for _ in range(5)]
    rows = [[x + rng.gauss(0, 0.2) for x in rng.choice(centres)] for _ in range(120)]
    rows += rows[:30] + [[0.0] * N, [1.0] * N, [-1.0] * N, [-1e-9] * N, [90_000.0] * N]
    rows += [None, [], [0.5] * (N - 1), [0.5] * (N + 1), [None] + [0.5] * (N - 1),
             [math.nan] + [0.5] * (N - 1), [math.inf] + [0.5] * (N - 1), [3e38] * N]
    return [(i, row, "clash") for i, row in enumerate(rows)] + [(7, rows[7], "clash")]


def plain_clusters(rows, k, rounds):
    kept = []
    for vec_id, row, _ in rows:
        if row and len(row) == N and all(x is not None and abs(x) < 1 << 17 for x in row):
            kept.append((vec_id, [math.floor(1024 * float(np.float32(x))) for x in row]))
    kept.sort(key=lambda v: (hashlib.sha256(f"3:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [row for _, row in kept[:k]]

    def place(row):
        return min((sum((a - b) ** 2 for a, b in zip(row, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        placed = [place(row)[1] for _, row in kept]
        for c in range(len(centroids)):
            held = [row for (_, row), at in zip(kept, placed, strict=True) if at == c]
            if held:
                centroids[c] = [sum(column) // len(held) for column in zip(*held, strict=True)]
    return sorted((vec_id, place(row)[1], place(row)[0]) for vec_id, row in kept), centroids


@pytest.mark.parametrize("k", [1, 2, 8])
def test_matches_plain_clustering(spark, k):
    rows = vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assigned, centroids = clusters.cluster_vectors(table, clusters=k, rounds=3)
    expected, expected_centroids = plain_clusters(rows, k, 3)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert centroids.tolist() == expected_centroids


def test_bounds_never_exceed_the_distance_and_rule_some_out():
    rng = np.random.default_rng(4)
    points = rng.integers(-1 << 27, 1 << 27, (300, N))
    centres = np.concatenate([points[:4], points[:4] + rng.integers(-9, 9, (4, N))])
    pivots = np.concatenate([points[:4], points[:1]])
    to_pivots = np.column_stack([clusters.squared_distances(points, p) for p in pivots])
    exact = np.column_stack([clusters.squared_distances(points, c) for c in centres])
    bounds = clusters.lower_bounds(to_pivots, centres, pivots)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(1)[:, None]).mean() > 0.2


def test_few_and_no_vectors(spark, tmp_path):
    table = spark.createDataFrame(vectors()[:3], SCHEMA)
    assigned, centroids = clusters.cluster_vectors(table)
    assert sorted(row.distance for row in assigned.collect()) == [0, 0, 0]
    assert len(centroids) == 3
    assert clusters.cluster_vectors(table.where("false"))[0].count() == 0
    table.where("false").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert clusters.clustered_embeddings(spark, str(tmp_path)).count() == 0


def test_sums_and_digests(spark, tmp_path):
    rows = vectors()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assigned, centroids = plain_clusters(rows, 8, 10)
    sums = [sum(distance for _, at, distance in assigned if at == c) for c in range(8)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert rows_of(clusters.clustered_embeddings(spark, str(tmp_path))) == sorted(
        ((v, c, distance, sums[c], sum(sums), digests[c]) for v, c, distance in assigned), key=repr)
