"""Near-duplicate vectors by a dual traversal of cover trees.

Vectors are scaled to length one, where a cosine threshold is a distance.  A
cover tree nests groups of vectors in levels; a group on the next level lies
within half the radius around its centre.  Two groups whose centres are
further apart than both radii and the threshold hold no close pair, and all
that is below them is left out.  Two groups so close that even their far ends
are within the threshold are linked as a whole and counted without looking
inside.  The remaining pairs of vectors are compared in double precision, so
the result is exact.

Vectors are dealt into blocks around sampled centres.  Each block is held as a
few trees, built once and stored, and every pair of blocks that their radii
can't rule out is one group of work for Spark.  Equal vectors are one point
with a count.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components, spanning_links
from strata.sources.storage import write_once

SLACK = 1e-7  # more than the rounding error of any distance here
LEVELS = 5  # radii 1, 1/2, ... below the root
CENTRES = 1_024  # most sampled centres; they steer how vectors are grouped, not what is found
PAIRS_AT_ONCE = 1_000_000
SCREEN_ROWS = 256
SCREEN_SLACK = 1e-4  # more than single precision can be wrong by
TREES = 4  # trees of a block; larger blocks are sent less often, smaller trees need less memory


@dataclass
class Level:
    """Groups of one level: points ``start[i]`` to ``start[i+1]`` lie in group ``i``."""

    start: np.ndarray
    centre: np.ndarray
    radius: np.ndarray


@dataclass
class Tree:
    ids: np.ndarray
    counts: np.ndarray
    points: np.ndarray
    levels: list[Level]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small numbers."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2 - 2 * cosine))


def build_tree(ids: np.ndarray, counts: np.ndarray, points: np.ndarray) -> Tree:
    """A cover tree; points are put in an order in which every group is contiguous."""
    order = np.arange(len(points))
    bounds = [0, len(points)]
    cuts = [bounds]
    for depth in range(LEVELS):
        radius = 0.5**depth
        new_order, starts = [], [0]
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            rest = order[low:high]
            while len(rest):
                near = distance(points[rest] @ points[rest[0]]) <= radius
                near[0] = True
                new_order.append(rest[near])
                starts.append(starts[-1] + int(near.sum()))
                rest = rest[~near]
        order, bounds = np.concatenate(new_order), starts
        cuts.append(bounds)
    # Later levels only reorder inside a group, so every cut holds in the final order.
    points = points[order]
    levels = []
    for cut in cuts:
        start = np.array(cut)
        centre = start[:-1]
        away = distance(np.einsum("ij,ij->i", points, np.repeat(points[centre], np.diff(start), 0)))
        levels.append(Level(start, centre, np.maximum.reduceat(away, centre)))
    return Tree(ids[order], counts[order], points, levels)


def stored_tree(row) -> Tree:
    """The tree in one row of the table of trees."""
    levels = [Level(start, start[:-1], radius) for start, radius in zip(row.starts, row.radii, strict=True)]
    return Tree(row.ids, row.counts, np.frombuffer(row.points).reshape(len(row.ids), -1), levels)


def expand(
    a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of members of groups ``a[i]`` and ``b[i]``, given each group's first member."""
    size_b = first_b[b + 1] - first_b[b]
    sizes = (first_a[a + 1] - first_a[a]) * size_b
    pair = np.repeat(np.arange(len(a)), sizes)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return first_a[a[pair]] + k // size_b[pair], first_b[b[pair]] + k % size_b[pair]


def close_pairs(one: Tree, two: Tree, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two trees, or inside one if both are the same object.

    Returns how many vectors each point of ``one`` and then of ``two`` is
    linked to, and links ``(a, b)`` that connect the same points as all do.
    """
    same = one is two
    reach = float(distance(np.array(threshold)))
    n, shift = len(one.ids), 0 if same else len(one.ids)
    links = np.zeros(shift + len(two.ids), dtype=np.int64)
    edges: list[tuple[np.ndarray, np.ndarray]] = []
    before = [np.concatenate([[0], np.cumsum(t.counts)]) for t in (one, two)]

    def whole(level: Level, group: np.ndarray, other: np.ndarray, offset: int) -> None:
        """Give every point of the groups the count of the groups they are linked to."""
        first, last = level.start[group], level.start[group + 1]
        change = np.zeros(len(links) + 1, dtype=np.int64)
        np.add.at(change, first + offset, other)
        np.add.at(change, last + offset, -other)
        links[:] += np.cumsum(change)[:-1]
        member, centre = expand(group, np.arange(len(group)), level.start, np.arange(len(group) + 1))
        edges.append((member + offset, level.centre[group][centre] + offset))

    def descend(depth: int, a: np.ndarray, b: np.ndarray) -> None:
        """Follow pairs of groups of one level; split them so that their children fit in memory."""
        if same:
            a, b = a[a <= b], b[a <= b]
        if not len(a):
            return
        la, lb = one.levels[depth], two.levels[depth]
        dense = len(la.centre) * len(lb.centre) < 8 * len(a)
        if dense:
            cosine = (one.points[la.centre] @ two.points[lb.centre].T)[a, b]
        else:
            cosine = np.einsum("ij,ij->i", one.points[la.centre[a]], two.points[lb.centre[b]])
        apart, spread = distance(cosine), la.radius[a] + lb.radius[b]
        inside = (apart + spread < reach - SLACK) & ~(same & (a == b))
        if inside.any():
            ia, ib = a[inside], b[inside]
            weight_a = before[0][la.start[ia + 1]] - before[0][la.start[ia]]
            weight_b = before[1][lb.start[ib + 1]] - before[1][lb.start[ib]]
            whole(la, ia, weight_b, 0)
            whole(lb, ib, weight_a, shift)
            edges.append((la.centre[ia], lb.centre[ib] + shift))
        left = (apart <= reach + spread + SLACK) & ~inside
        a, b = a[left], b[left]
        last = depth + 1 == len(one.levels)
        next_a = la.start if last else np.searchsorted(one.levels[depth + 1].start, la.start)
        next_b = lb.start if last else np.searchsorted(two.levels[depth + 1].start, lb.start)
        work = np.cumsum((next_a[a + 1] - next_a[a]) * (next_b[b + 1] - next_b[b]))
        cuts = np.flatnonzero(np.diff(work // PAIRS_AT_ONCE, prepend=0)) if len(work) else []
        for part_a, part_b in zip(np.split(a, cuts), np.split(b, cuts), strict=True):
            if len(part_a):
                pairs = expand(part_a, part_b, next_a, next_b)
                compare(*pairs) if last else descend(depth + 1, *pairs)

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        if same:
            a, b = a[a < b], b[a < b]
        for i in range(0, len(a), 200_000):
            p, q = a[i : i + 200_000], b[i : i + 200_000]
            close = np.einsum("ij,ij->i", one.points[p], two.points[q]) >= threshold
            p, q = p[close], q[close]
            np.add.at(links, p, two.counts[q])
            np.add.at(links, q + shift, one.counts[p])
            edges.append((p, q + shift))

    def screen(depth: int) -> None:
        """Rule out pairs of groups of one level in single precision, with room for its error."""
        la, lb = one.levels[depth], two.levels[depth]
        far_b, radius_b = two.points[lb.centre].astype(np.float32), lb.radius.astype(np.float32)
        for i in range(0, len(la.centre), SCREEN_ROWS):
            rows, skip = slice(i, i + SCREEN_ROWS), i if same else 0
            near = one.points[la.centre[rows]].astype(np.float32) @ far_b[skip:].T
            limit = np.add.outer((la.radius[rows] + reach).astype(np.float32), radius_b[skip:])
            limit *= limit
            near *= 2
            near += limit
            a, b = np.divmod(np.flatnonzero(near >= 2 - SCREEN_SLACK), near.shape[1])
            descend(depth, a + i, b + skip)

    # Deeper groups are tighter: start at the deepest level that has hardly more pairs to look at.
    sizes = [len(a.centre) * len(b.centre) for a, b in zip(one.levels, two.levels, strict=True)]
    screen(max(depth for depth, size in enumerate(sizes) if depth and size <= 1.25 * sizes[1]))
    none = np.zeros(0, dtype=np.int64)
    a = np.concatenate([none, *(e[0] for e in edges)])
    b = np.concatenate([none, *(e[1] for e in edges)])
    return links, *spanning_links(a, b, n if same else n + len(two.ids))


def link_close_vectors(
    df: DataFrame, key: str, vector: str, threshold: float = 0.9, block_rows: int = 8_192
) -> DataFrame:
    """Link all vectors with a cosine of at least ``threshold``.

    Returns one row per input row: ``key`` (long), ``n_links`` (other rows
    linked directly), ``component_id`` (smallest key that links lead to,
    itself included) and ``kept`` (whether that is the row's own key).
    Vectors that are NULL, empty, all zero, or hold a NULL, NaN or infinite
    component link with nothing, nor do vectors of different lengths.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists(values, lambda x: x != 0)
    rows = df.select(
        F.col(key).alias("key"), F.when(F.coalesce(usable, F.lit(False)), values).alias("vector")
    )
    rows = write_once(rows, "vectors")
    distinct = rows.where(F.col("vector").isNotNull()).groupBy("vector").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("n")
    )
    distinct = write_once(distinct.withColumn("size", F.size("vector")), "distinct_vectors")

    total = distinct.count()
    wanted = min(CENTRES, 1 + total // block_rows)
    sample = distinct.orderBy(F.xxhash64("first")).limit(wanted).collect()
    centres = {
        size: unit(np.array([r["vector"] for r in sample if r["size"] == size]))
        for size in {r["size"] for r in sample}
    }

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        out = np.zeros(len(vectors), dtype=np.int32)
        sizes = vectors.map(len).to_numpy()
        for size in set(sizes.tolist()) & set(centres):
            own = sizes == size
            points = unit(np.stack(vectors[own].to_numpy()))
            out[own] = (points @ centres[size].T).argmax(axis=1)
        return pd.Series(out)

    cells = write_once(distinct.withColumn("cell", nearest("vector")), "cells")
    counted = cells.groupBy("size", "cell").count().withColumn(
        "parts", F.ceil(F.col("count") / block_rows)
    )
    part = F.pmod(F.xxhash64("first"), F.col("parts"))
    block = F.struct("size", "cell", part.alias("part"))
    blocks = cells.join(counted, ["size", "cell"]).select(
        block.alias("block"), "first", "n", "vector"
    )

    def plant(frame: pd.DataFrame) -> pd.DataFrame:
        points = unit(np.stack(frame["vector"].to_numpy()))
        middle = unit(points.sum(axis=0, keepdims=True) + 1e-9 * points[:1])[0]
        ids, counts = frame["first"].to_numpy(), frame["n"].to_numpy()
        trees = [
            build_tree(ids[part], counts[part], points[part])
            for part in np.array_split(np.arange(len(ids)), min(TREES, len(ids)))
        ]
        return pd.DataFrame(
            {
                "block": frame["block"].iloc[0],
                "size": points.shape[1],
                "middle": [middle] * len(trees),
                "radius": float(distance(points @ middle).max()),
                "ids": [tree.ids for tree in trees],
                "counts": [tree.counts for tree in trees],
                "points": [tree.points.tobytes() for tree in trees],
                "starts": [[level.start for level in tree.levels] for tree in trees],
                "radii": [[level.radius for level in tree.levels] for tree in trees],
            }
        )

    shape = "block string, size int, middle array<double>, radius double"
    payload = (
        "ids array<long>, counts array<long>, points binary, "
        "starts array<array<long>>, radii array<array<double>>"
    )
    named = blocks.withColumn("block", F.to_json("block"))
    trees = write_once(
        named.groupBy("block").applyInPandas(plant, f"{shape}, {payload}"), "vector_trees"
    )

    # Roots only: one small row per block.  Blocks of equal vector length meet once.
    tops = trees.select("block", "size", "middle", "radius").dropDuplicates(["block"])
    other = tops.select([F.col(c).alias(f"other_{c}") for c in tops.columns])
    cosine = F.aggregate(
        F.zip_with("middle", "other_middle", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x
    )
    apart = F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * cosine))
    reach = float(distance(np.array(threshold))) + SLACK
    pairs = (
        tops.join(other, (F.col("size") == F.col("other_size")) & (F.col("block") <= F.col("other_block")))
        .where(apart <= F.col("radius") + F.col("other_radius") + reach)
        .select(F.col("block").alias("a"), F.col("other_block").alias("b"))
    )
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        first = frame["block"] == frame["a"]
        one = [stored_tree(row) for row in frame[first].itertuples()]
        two = [stored_tree(row) for row in frame[~first].itertuples()]
        meetings = product(one, two) if two else combinations_with_replacement(one, 2)
        out = []
        for left, right in meetings:
            links, a, b = close_pairs(left, right, threshold)
            ids = left.ids if left is right else np.concatenate([left.ids, right.ids])
            some = np.flatnonzero(links)
            out.append((ids[some], links[some], ids[some]))
            out.append((ids[a], np.zeros(len(a), dtype=np.int64), ids[b]))
        node, links, other = (np.concatenate(column) for column in zip(*out, strict=True))
        return pd.DataFrame({"node": node, "links": links, "other": other})

    found = (
        sides.join(trees.drop("size", "middle", "radius"), "block")
        .groupBy("a", "b")
        .applyInPandas(compare, "node long, links long, other long")
    )
    found = write_once(found, "vector_links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    degree = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(degree, distinct["first"] == degree["node"], "left")
        .drop("node")
        .join(groups, F.col("first") == groups["node"], "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    classes = write_once(classes, "vector_classes")
    component = F.coalesce("component_id", "key")
    return rows.join(classes, "vector", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("key") == component).alias("kept"),
    )
