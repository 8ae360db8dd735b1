"""Clusters against plain rounds over whole numbers, on vectors made for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from strata.llm.walsh_clusters import cluster_vectors, nearest_centroids, walsh_hadamard

SCHEMA = "vec_id long, v array<double>, cluster string"


def test_transform_keeps_distances_and_orders_coefficients():
    rows = np.random.default_rng(1).integers(-99, 99, (20, 64))
    changed = walsh_hadamard(rows)
    assert (((changed[0] - changed[1:]) ** 2).sum(1) == 64 * ((rows[0] - rows[1:]) ** 2).sum(1)).all()
    signs = walsh_hadamard(np.eye(64, dtype=int)).T
    assert [(np.diff(row) != 0).sum() for row in signs] == list(range(64))


@pytest.mark.parametrize("kind", [np.int64, object])
def test_nearest_centroid_is_the_first_of_the_closest(kind):
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 3, (300, 64)).astype(kind)
    centroids = np.concatenate([points[:9], points[:9], rng.integers(-3, 3, (9, 64))]).astype(kind)
    away = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster, distance = nearest_centroids(points, centroids)
    assert (distance == away.min(axis=1)).all()
    assert (cluster == away.argmin(axis=1)).all()


def plain(vectors, clusters, rounds):
    points = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    start = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [points[i] for i in start[:clusters]]

    def assign():
        found = {}
        for i, p in points.items():
            away = [sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centroids]
            found[i] = (away.index(min(away)), min(away))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [points[i] for i in points if found[i][0] == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = assign()
    out = {}
    for i, (c, distance) in found.items():
        digest = hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
        own = sum(d for other, d in found.values() if other == c)
        out[i] = (c, distance, own, sum(d for _, d in found.values()), digest)
    return out


@pytest.mark.parametrize("large", [1.0, 1e5])
def test_clusters_match_plain_rounds(spark, large):
    rng = np.random.default_rng(3)
    vectors = {int(i): (v * large).tolist() for i, v in enumerate(rng.normal(size=(90, 64)))}
    vectors |= {100 + i: vectors[7] for i in range(20)}
    odd = [None, [], [1.0] * 63, [None] * 64, [float("nan")] * 64, [float("inf")] * 64]
    rows = [(i, v, "x") for i, v in vectors.items()] + [(900 + i, v, "x") for i, v in enumerate(odd)]
    rows.append((None, vectors[1], None))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = cluster_vectors(df, "vec_id", "v", clusters=7, rounds=3).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain(vectors, 7, 3)
    few = df.where("vec_id < 3")
    assert {r.distance for r in cluster_vectors(few, "vec_id", "v").collect()} == {0}
    assert cluster_vectors(df.where("vec_id >= 900"), "vec_id", "v").count() == 0
