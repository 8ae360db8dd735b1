"""Nearest neighbours against all distances, on vectors made for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm.neighbour_graph import nearest_neighbours

SCHEMA = "vec_id long, v array<double>, rank string"


def exact(ids, vectors, query, k=10):
    away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, away)) if i != query][:k]
    return [(int(ids[i]), float(away[i])) for i in order]


def search(df, is_query):
    found = {}
    for row in nearest_neighbours(df, "vec_id", "v", is_query).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    return found


def test_recall_of_spread_out_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(20, 24)), 300, axis=0) + rng.normal(size=(6000, 24))
    ids = rng.permutation(6000)
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, vectors, strict=True)]
    found = search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 40 == 0)
    assert len(found) == 150
    hits = 0
    for query, near in found.items():
        true = dict(exact(ids, vectors, int(np.flatnonzero(ids == query)[0])))
        hits += len(true.keys() & dict(near).keys())
        assert all(abs(score - true[i]) < 1e-12 for i, score in near if i in true)
    assert hits >= 0.95 * 1500


def test_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(size=(60, 8)))
    vectors[10:40] = vectors[3]
    vectors[:, 0] = 1
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(100 + i, v, "x") for i, v in enumerate(odd)] + [(None, vectors[3].tolist(), None)]
    df = spark.createDataFrame(rows + rows[:2], SCHEMA)
    found = search(df, F.lit(True))
    assert found.keys() == set(range(60))
    for query, near in found.items():
        true = exact(np.arange(60), vectors, query)
        assert [i for i, _ in near] == [i for i, _ in true]
        assert np.allclose([s for _, s in near], [s for _, s in true], atol=1e-12)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(5, [1.0, 0.0], ""), (6, [1.0, 2.0], "")], SCHEMA)
    assert search(df, F.lit(True)) == {5: [(6, 2.0)], 6: [(5, 2.0)]}
    assert search(df.where("vec_id = 5"), F.lit(True)) == {}
    assert search(df.where("vec_id < 5"), F.lit(True)) == {}
