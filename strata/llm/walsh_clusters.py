"""Clusters of integer vectors around centroids, found by Walsh-Hadamard search.

The Walsh-Hadamard transform only adds and subtracts, so it is exact on whole
numbers, and it multiplies every squared distance by the vector's length.  It
gathers what neighbouring components have in common in its first coefficients.
The search adds up squared differences from these coarse coefficients to the fine
ones.  The sum can only grow, so a centroid drops out once its part of the sum is
more than the whole distance to another centroid.  Those that remain are
compared over all coefficients; nothing is rounded anywhere.

Vectors never move between tasks: each round sends the centroids to the vectors
and brings back one sum per centroid and batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import write_once

STEPS = (4, 8, 16, 32)  # coefficients summed before each look at the centroids
FITS_LONG = 1 << 24  # components up to this keep every sum of squares within 64 bits
LARGEST = (1 << 63) - 1


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of every row, coarse coefficients first.

    The length must be a power of two.  Coefficients are ordered by how often
    their pattern of signs changes.
    """
    length = rows.shape[1]
    out = rows.copy()
    half = 1
    while half < length:
        pairs = out.reshape(len(rows), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    index = np.arange(length)
    gray = index ^ (index >> 1)
    bits = length.bit_length() - 1
    order = sum(((gray >> bit) & 1) << (bits - 1 - bit) for bit in range(bits))
    return out.reshape(rows.shape)[:, order]


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (of equals the first) and the squared distance."""
    length = points.shape[1]
    fine, coarse = walsh_hadamard(points), walsh_hadamard(centroids)

    def gap(row: np.ndarray, centroid: np.ndarray, part: slice) -> np.ndarray:
        return ((fine[row, part] - coarse[centroid, part]) ** 2).sum(axis=1)

    rows = np.arange(len(points))
    row, centroid = (index.ravel() for index in np.indices((len(points), len(centroids))))
    sums = gap(row, centroid, slice(0, STEPS[0]))
    likely = sums.reshape(len(points), -1).argmin(axis=1)
    limit = gap(rows, likely, slice(0, length))
    for start, end in zip(STEPS, [*STEPS[1:], length], strict=True):
        left = sums <= limit[row]
        row, centroid, sums = row[left], centroid[left], sums[left]
        sums = sums + gap(row, centroid, slice(start, end))
    # Rows are in order, and so are the centroids of each: the first least sum wins.
    first = np.searchsorted(row, rows)
    least = np.minimum.reduceat(sums, first)
    hits = np.flatnonzero(sums == least[row])
    best = hits[np.searchsorted(row[hits], rows)]
    return centroid[best], least // length


def _stack(vectors: pd.Series, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and centroids as integers that can't overflow: of 64 bits if all are small."""
    points, centres = np.stack(vectors.to_numpy()), np.array(centroids, dtype=object)
    small = np.abs(centres).max() <= FITS_LONG
    small = small and -FITS_LONG <= points.min() and points.max() <= FITS_LONG
    kind = np.int64 if small else object
    return points.astype(kind), centres.astype(kind)


def _sums(centroids: list[list[int]]):
    """Per batch and centroid: number of its vectors and their sum, as text of any length."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            points, centres = _stack(batch["vector"], centroids)
            cluster, _ = nearest_centroids(points, centres)
            found = np.unique(cluster)
            totals = [points[cluster == c].sum(axis=0).tolist() for c in found]
            yield pd.DataFrame(
                {
                    "cluster": found,
                    "n": [int((cluster == c).sum()) for c in found],
                    "total": [[str(value) for value in total] for total in totals],
                }
            )

    return add_up


def _assign(centroids: list[list[int]]):
    """Nearest centroid and squared distance of every vector."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            cluster, distance = nearest_centroids(*_stack(batch["vector"], centroids))
            distance = np.minimum(distance, LARGEST).astype(np.int64)
            yield pd.DataFrame({"id": batch["id"], "cluster": cluster, "distance": distance})

    return assign


def cluster_vectors(
    df: DataFrame,
    key: str,
    vector: str,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    length: int = 64,
    seed: int = 2,
) -> DataFrame:
    """Cluster the vectors of ``length`` components (a power of two above 32).

    Each component is multiplied by ``scale`` and rounded down.  The first
    centroids are the vectors with the least SHA-256 of ``seed:key``.  Each round
    assigns all vectors to their nearest centroid (of equals the first) and moves
    every centroid that has vectors to their mean, rounded down.

    Returns one row per vector: ``key``, ``cluster`` (from 0), ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid_sha256`` (of the centroid's components,
    joined by commas).  Left out are rows without a key and vectors that are NULL,
    of another length, or hold a NULL, NaN or infinite component.  With fewer
    vectors than ``clusters`` each starts a cluster; without any there are no
    rows.  Scaled components stop at the limits of 64 bits, and so do distances
    and their sums.
    """
    values = F.col(vector).cast("array<double>")
    usable = (F.size(values) == length) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )

    def whole(x):
        limit = float(1 << 62)
        return F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), x * scale)))

    points = df.where(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(key).alias("id"), F.transform(values, whole).alias("vector")
    )
    points = write_once(points, "whole_vectors")

    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = [r["vector"] for r in points.orderBy(lot, "id", "vector").limit(clusters).collect()]
    kind = df.schema[key].dataType.simpleString()
    shape = f"id {kind}, cluster int, distance long"
    if not centroids:
        assigned = points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    else:
        for _ in range(rounds):
            sums = points.select("vector").mapInPandas(
                _sums(centroids), "cluster int, n long, total array<string>"
            )
            parts = sums.select("cluster", "n", F.posexplode("total").alias("place", "value"))
            means = parts.groupBy("cluster", "place").agg(
                F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")
            )
            for mean in means.collect():  # one row per centroid and component
                centroids[mean["cluster"]][mean["place"]] = int(mean["total"]) // mean["n"]
        assigned = write_once(points.mapInPandas(_assign(centroids), shape), "assigned_vectors")

    by_cluster = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")))
    inertia = dict(by_cluster.collect())  # one row per centroid
    total = min(LARGEST, int(sum(inertia.values())))
    reports = df.sparkSession.createDataFrame(
        [
            (
                cluster,
                min(LARGEST, int(own)),
                total,
                hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest(),
            )
            for cluster, own in inertia.items()
        ],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(reports), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
