"""Linked vectors against all pairs, on clusters of several widths made for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.cover_tree import link_close_vectors


@pytest.mark.parametrize("width", [0.02, 0.1, 0.3])
def test_links_match_all_pairs(spark, width):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(5, 12)), 40, 0) + width * rng.normal(size=(200, 12))
    vectors[5] = vectors[6]
    ids = rng.permutation(200)
    rows = [(int(i), v.tolist(), 0) for i, v in zip(ids, vectors, strict=True)]
    odd = [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, n_links int")
    found = {r.vec_id: r for r in link_close_vectors(df, "vec_id", "v", block_rows=64).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    group = ids.copy()
    for _ in ids:
        group = np.array([min([g, *group[c]]) for g, c in zip(group, close, strict=True)])
    for i, n, g in zip(ids.tolist(), close.sum(axis=1), group, strict=True):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (n, g, i == g)
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert link_close_vectors(df.where("vec_id < 0"), "vec_id", "v").count() == 0
