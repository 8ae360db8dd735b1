"""Nearest neighbours by a graph that is refined by NN-descent.

Every vector keeps a list of its nearest neighbours found so far.  A neighbour of
a neighbour is likely a neighbour too: each round brings together all vectors
that one vector links with, in either direction, and compares those that have not
met.  The lists get closer to the true ones until few entries change.  A search
then walks the graph: it looks at the neighbours of the nearest vectors found so
far until none of these is left unexplored.

The lists start from several random orders of the space.  In each, vectors are
sorted by which of two sampled vectors is closer, for many such pairs, and neighbours in that order
are compared in blocks.  A vector that very many others link with is dealt over
several meetings by lot, anew in each round, so no meeting grows with the data.

Graph and search use one byte per component.  The results are ranked by distances
between the vectors as given, in double precision.  Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import write_once

NEIGHBOURS = 32  # length of each node's list
ORDERS = 4  # random orders that the lists start from
BLOCK = 512  # vectors compared with each other in an order
MEETING = 64  # vectors that meet at once, on average at most
AT_ONCE = 256  # meetings compared at once
SETTLED = 0.25  # the graph is done once so few of its entries are new
POOL = 200  # nearest nodes a search keeps
PLANES = 60  # sides that make up a vector's place in an order
SAMPLE = 256  # vectors that the planes lie between; they steer where the lists start



LINK = "node long, other long, distance double"
STATE = (
    "query long, code binary, step double, ids array<long>, distances array<double>, "
    "explored array<boolean>, seen array<long>"
)


def points(codes: list[bytes], steps: np.ndarray) -> np.ndarray:
    """Vectors of equal length from their codes of one signed byte per component."""
    rows = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1)
    return rows * np.asarray(steps, dtype=np.float64)[:, None]


def squared_distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``one`` and ``two`` (or of stacks of such)."""
    squares = (one**2).sum(axis=-1)[..., :, None] + (two**2).sum(axis=-1)[..., None, :]
    return np.maximum(squares - 2 * (one @ two.swapaxes(-1, -2)), 0)


def _describe(sample: np.ndarray):
    """Code of every vector, and its place in each of the random orders."""
    rng = np.random.default_rng(len(sample))
    one, two = sample[rng.integers(0, len(sample), (2, ORDERS * PLANES))]
    normal, middle = (one - two).T, ((one**2).sum(axis=1) - (two**2).sum(axis=1)) / 2
    weight = 1 << np.arange(PLANES)[::-1]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            vectors = np.stack(batch["vector"].to_numpy())
            steps = np.abs(vectors).max(axis=1) / 127
            codes = np.rint(vectors / steps[:, None]).astype(np.int8)
            sides = (vectors @ normal > middle).reshape(len(vectors), ORDERS, PLANES)
            yield pd.DataFrame(
                {
                    "node": batch["node"],
                    "code": [code.tobytes() for code in codes],
                    "step": steps,
                    "places": list((sides * weight).sum(axis=2)),
                }
            )

    return describe


def _compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each vector's nearest ones among those next to it in the order."""
    for batch in batches:
        for block in np.array_split(np.arange(len(batch)), -(-len(batch) // BLOCK)):
            if len(block) < 2:
                continue
            rows = batch.iloc[block]
            ids, vectors = rows["node"].to_numpy(), points(rows["code"].tolist(), rows["step"])
            away = squared_distances(vectors, vectors)
            np.fill_diagonal(away, np.inf)
            most = min(NEIGHBOURS, len(ids) - 1)
            near = np.argpartition(away, most - 1, axis=1)[:, :most]
            yield pd.DataFrame(
                {
                    "node": np.repeat(ids, most),
                    "other": ids[near].ravel(),
                    "distance": np.take_along_axis(away, near, axis=1).ravel(),
                }
            )


def _hold_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that meet for the first time and are closer than the far end of a list."""
    for batch in batches:
        members = batch.column("members")
        start = members.offsets.to_numpy()
        fields = members.values
        node, reach, new = (
            fields.field(name).to_numpy(zero_copy_only=False) for name in ("node", "reach", "new")
        )
        vectors = points(fields.field("code").to_pylist(), fields.field("step").to_numpy())
        by_size = np.argsort(np.diff(start))
        for some in np.array_split(by_size, -(-len(by_size) // AT_ONCE) or 1):
            if not len(some):
                continue
            size = start[some + 1] - start[some]
            place = np.arange(size.max())
            present = place < size[:, None]
            at = np.where(present, start[some, None] + place, 0)
            away = squared_distances(vectors[at], vectors[at])
            meet = (new[at][:, :, None] | new[at][:, None, :]) & (away < reach[at][:, :, None])
            meet &= present[:, :, None] & present[:, None, :] & ~np.eye(len(place), dtype=bool)
            meeting, one, two = np.nonzero(meet)
            yield pa.RecordBatch.from_pydict(
                {
                    "node": node[at[meeting, one]],
                    "other": node[at[meeting, two]],
                    "distance": away[meeting, one, two],
                }
            )


def _nearest(links: DataFrame) -> DataFrame:
    """The nearest links of each node; one that was known before is not new."""
    links = links.groupBy("node", "other").agg(
        F.min("distance").alias("distance"), F.min("new").alias("new")
    )
    near = Window.partitionBy("node").orderBy("distance", "other")
    ranked = links.withColumn("place", F.row_number().over(near)).where(f"place <= {NEIGHBOURS}")
    return write_once(ranked, "neighbour_lists")


def build_graph(nodes: DataFrame) -> DataFrame:
    """Neighbour lists of ``nodes`` (``node``, ``code``, ``step``, ``places``) by NN-descent."""
    parts = max(1, nodes.count() // (8 * BLOCK))
    links = None
    for order in range(ORDERS):
        place = F.col("places")[order]
        row = nodes.select("node", "code", "step", place.alias("place"))
        row = row.repartitionByRange(parts, "place", "node").sortWithinPartitions("place", "node")
        found = row.select("node", "code", "step").mapInPandas(_compare_blocks, LINK)
        links = found if links is None else links.unionByName(found)
    links = _nearest(links.withColumn("new", F.lit(True)))
    meeting_no = 0
    while (links.agg(F.avg(F.col("new").cast("int"))).first()[0] or 0) > SETTLED:
        meeting_no += 1
        far = F.when(F.count("*") == NEIGHBOURS, F.max("distance")).otherwise(float("inf"))
        reach = links.groupBy("node").agg(far.alias("reach"))
        back = links.select(F.col("other").alias("node"), F.col("node").alias("other"), "new")
        both = links.select("node", "other", "new").unionByName(back)
        both = both.groupBy(F.col("node").alias("host"), F.col("other").alias("node")).agg(
            F.max("new").alias("new")
        )
        crowd = both.groupBy("host").agg(F.ceil(F.count("*") / MEETING).alias("rooms"))
        room = F.pmod(F.xxhash64("node", F.lit(meeting_no)), F.col("rooms")).alias("room")
        guests = (
            both.join(crowd, "host")
            .select("host", room, "node", "new")
            .join(nodes.select("node", "code", "step"), "node")
            .join(reach, "node")
        )
        meetings = guests.groupBy("host", "room").agg(
            F.collect_list(F.struct("node", "new", "reach", "step", "code")).alias("members")
        )
        met = meetings.where(F.exists("members", lambda m: m["new"])).select("members")
        found = met.mapInArrow(_hold_meetings, LINK).withColumn("new", F.lit(True))
        known = links.select("node", "other", "distance").withColumn("new", F.lit(False))
        links = _nearest(known.unionByName(found))
    return links


def _explore(state: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """Look at the neighbours of a search's unexplored nodes; keep the nearest of all."""
    if found.empty:  # done, or a node that nothing links with
        return state.assign(explored=[np.ones(len(state["ids"].iloc[0]), dtype=bool)])
    row = state.iloc[0]
    others = np.concatenate(found["others"].to_numpy())
    others, first = np.unique(others, return_index=True)
    fresh = ~np.isin(others, row["seen"])
    others, first = others[fresh], first[fresh]
    codes = np.concatenate([np.asarray(codes, dtype=object) for codes in found["codes"]])[first]
    steps = np.concatenate(found["steps"].to_numpy())[first]
    away = np.empty(0)
    if len(others):
        query = points([row["code"]], np.array([row["step"]]))
        away = squared_distances(query, points(codes.tolist(), steps))[0]
    ids, distances = np.concatenate([row["ids"], others]), np.concatenate([row["distances"], away])
    explored = np.arange(len(ids)) < len(row["ids"])
    near = np.lexsort((ids, distances))[:POOL]
    return pd.DataFrame(
        {
            "query": [row["query"]],
            "code": [row["code"]],
            "step": [row["step"]],
            "ids": [ids[near]],
            "distances": [distances[near]],
            "explored": [explored[near]],
            "seen": [np.concatenate([row["seen"], others])],
        }
    )


def search_graph(links: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """Up to ``POOL`` nodes near each node of ``queries``: (``query``, ``node``).

    A search starts at its own node, which is among the results.
    """
    known = nodes.select(F.col("node").alias("other"), "code", "step")
    neighbour = F.collect_list(F.struct("other", "step", "code"))
    graph = links.select("node", "other").join(known, "other").groupBy("node").agg(neighbour.alias("n"))
    graph = graph.select(
        "node", F.col("n.other").alias("others"), F.col("n.step").alias("steps"), F.col("n.code").alias("codes")
    )
    graph = write_once(graph, "neighbour_graph")
    start = nodes.join(queries, "node", "left_semi").select(
        F.col("node").alias("query"),
        "code",
        "step",
        F.array("node").alias("ids"),
        F.array(F.lit(0.0)).alias("distances"),
        F.array(F.lit(False)).alias("explored"),
        F.array("node").alias("seen"),
    )
    state = write_once(start, "searches")
    while True:
        pairs = F.explode(F.arrays_zip("ids", "explored")).alias("p")
        open_nodes = (
            state.select(F.col("query").alias("search"), pairs)
            .where("NOT p.explored")
            .select("search", F.col("p.ids").alias("node"))
        )
        if open_nodes.isEmpty():
            break
        found = open_nodes.join(graph, "node").select("search", "others", "steps", "codes")
        step = state.groupBy("query").cogroup(found.groupBy("search")).applyInPandas(_explore, STATE)
        state = write_once(step, "searches")
    return state.select("query", F.explode("ids").alias("node"))


def nearest_neighbours(
    df: DataFrame, key: str, vector: str, is_query: Column, k: int = 10
) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``df`` for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller key), ``key`` and
    ``score``, the Euclidean distance.  A row is never its own neighbour.  Rows
    without a key take no part, nor do vectors that are NULL, empty, all zero,
    hold a NULL, NaN or infinite component, or differ in length from most others.
    Rows equal in key and vector count once.  With no more than ``k`` other
    vectors all are returned; an empty table gives no rows.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists(values, lambda x: x != 0)
    rows = df.where(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(key).cast("long").alias("key"), values.alias("vector"), is_query.alias("asked")
    )
    rows = write_once(rows, "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (common["length"] if common else 0))

    # Of equal vectors the smallest keys are enough: no more can be among the nearest.
    same = Window.partitionBy("vector").orderBy("key")
    few = rows.withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= k + 1)
    distinct = few.groupBy("vector").agg(F.min("key").alias("node"), F.collect_set("key").alias("keys"))
    distinct = write_once(distinct, "distinct_vectors")
    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").collect()
    planes = np.array([row["vector"] for row in sample]) if sample else np.zeros((1, 1))
    nodes = distinct.select("node", "vector").mapInPandas(
        _describe(planes), "node long, code binary, step double, places array<long>"
    )
    nodes = write_once(nodes, "vector_codes")

    asked = rows.where("asked").select("key", "vector").join(
        distinct.select("vector", "node"), "vector"
    )
    asked = write_once(asked.select(F.col("key").alias("query_id"), F.col("node").alias("query")).distinct(), "queries")
    near = search_graph(build_graph(nodes), nodes, asked.select(F.col("query").alias("node")))

    origin = distinct.select(F.col("node").alias("query"), F.col("vector").alias("origin"))
    squares = F.zip_with("origin", "vector", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    scored = near.join(distinct, "node").join(origin, "query").select(
        "query", distance.alias("score"), F.explode("keys").alias("key")
    )
    best = Window.partitionBy("query").orderBy("score", "key")
    ranked = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = ranked.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "key"))).alias("found"))
    others = F.filter("found", lambda hit: hit["key"] != F.col("query_id"))
    hits = asked.join(lists, "query").select(
        "query_id", F.posexplode(F.slice(others, 1, k)).alias("place", "hit")
    )
    return hits.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("hit.key").alias(key),
        F.col("hit.score").alias("score"),
    )
