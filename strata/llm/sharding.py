"""Uniform shuffle into shards of exact size.

A shuffle that hashes rows to shards gives sizes that only come out equal on
average, and sorting the whole table by a random key needs sampled range
bounds.  Here the number of rows that go from every input block to every
output piece is drawn first, from the distribution that a uniformly random
permutation of all rows implies (multivariate hypergeometric in both
directions).  Then each block deals its rows out at random in exactly those
numbers, the rows are exchanged once, and each piece is put into random order.
The result is a uniformly random permutation, cut into shards whose sizes
differ by one row at most.

The matrix of counts is never built.  Its rows are found by halving the list
of blocks again and again, each half being drawn with a generator seeded by
its place in the list, so a task draws only the way down to its own block and
any task that runs again draws the same.  The driver holds one row count per
block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import write_once

# Above this population numpy's own hypergeometric generator loses precision.
EXACT_POPULATION = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` taken without replacement from ``good + bad``."""
    if good + bad < EXACT_POPULATION:
        return int(rng.hypergeometric(good, bad, draws)) if draws else 0
    low, high = max(0, draws - bad), min(draws, good)
    total = good + bad
    middle = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    spread = int(12 * (draws * good / total * (bad / total) + 1) ** 0.5) + 12
    k = np.arange(max(low, middle - spread), min(high, middle + spread) + 1, dtype=np.float64)
    step = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log(
        (k[1:]) * (bad - draws + k[1:])
    )
    weight = np.concatenate([[0.0], np.cumsum(step)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[min(len(k) - 1, np.searchsorted(chance, rng.random() * chance[-1]))])


def split_counts(rng: np.random.Generator, counts: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` random rows come from each piece holding ``counts`` rows."""
    if counts.sum() < EXACT_POPULATION:
        return rng.multivariate_hypergeometric(counts, draws, method="marginals")
    out, rest = np.zeros_like(counts), int(counts.sum())
    for i, n in enumerate(counts.tolist()):
        rest -= n
        out[i] = hypergeometric(rng, n, rest, draws)
        draws -= int(out[i])
    return out


def block_counts(before: np.ndarray, pieces: np.ndarray, block: int, seed: int) -> np.ndarray:
    """Rows that ``block`` sends to each piece.

    ``before[i]`` is the number of rows in the blocks before block ``i``
    (with the total at the end) and ``pieces`` the size of every piece.
    """
    low, high, counts = 0, len(before) - 1, pieces
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = split_counts(rng, counts, int(before[middle] - before[low]))
        if block < middle:
            high, counts = middle, left
        else:
            low, counts = middle, counts - left
    return counts


def shard_rows(
    df: DataFrame, n_shards: int, seed: int = 0, piece_rows: int = 50_000
) -> DataFrame:
    """Shuffle ``df`` uniformly into ``n_shards`` shards and return every row.

    Adds ``shard`` (int, from 0) and ``slot`` (long, the row's place in its
    shard, gapless from 0).  Shard sizes differ by one row at most.  A shard
    is put together from pieces of about ``piece_rows`` rows, so one task
    never needs a whole shard.  No column's value decides where a row goes:
    equal rows, NULLs and hot keys spread like all others.  An input column
    called ``shard`` or ``slot`` is replaced; an empty input gives an empty
    result.
    """
    rows = df.drop("shard", "slot").select(F.struct("*").alias("row"))
    numbered = rows.withColumn("block", F.spark_partition_id()).withColumn(
        "place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    )
    stored = write_once(numbered, "shard_rows")
    found = {r["block"]: r["count"] for r in stored.groupBy("block").count().collect()}
    order = {block: i for i, block in enumerate(sorted(found))}
    before = np.concatenate([[0], np.cumsum([found[b] for b in order], dtype=np.int64)])
    total = int(before[-1])

    per_shard = -(-total // n_shards)
    split = max(1, -(-per_shard // piece_rows))
    shards = np.full(n_shards, total // n_shards) + (np.arange(n_shards) < total % n_shards)
    part = np.arange(split)
    pieces = (shards[:, None] // split + (part[None, :] < shards[:, None] % split)).ravel()

    def deal(block: int) -> tuple[np.ndarray, np.ndarray]:
        i = order[block]
        to = np.repeat(np.arange(len(pieces)), block_counts(before, pieces, i, seed))
        rng = np.random.default_rng([seed, i])
        rng.shuffle(to)
        return to, rng.integers(0, 2**62, len(to))

    @F.pandas_udf("piece int, turn long")
    def target(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        dealt: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for block, place in batches:
            numbers, places = block.to_numpy(), place.to_numpy()
            present = np.unique(numbers).tolist()
            dealt = {b: dealt[b] if b in dealt else deal(b) for b in present}
            piece = np.empty(len(block), dtype=np.int32)
            turn = np.empty(len(block), dtype=np.int64)
            for b in present:
                own = numbers == b
                to, key = dealt[b]
                piece[own], turn[own] = to[places[own]], key[places[own]]
            yield pd.DataFrame({"piece": piece, "turn": turn})

    dealt = stored.withColumn("to", target("block", "place"))
    in_piece = Window.partitionBy("to.piece").orderBy("to.turn", "block", "place")
    shard = F.floor(F.col("to.piece") / split)
    k = F.col("to.piece") % split
    size = F.lit(total // n_shards) + (shard < total % n_shards).cast("long")
    start = k * F.floor(size / split) + F.least(k, size % split)
    return dealt.withColumn("rank", F.row_number().over(in_piece) - 1).select(
        "row.*", shard.cast("int").alias("shard"), (start + F.col("rank")).cast("long").alias("slot")
    )
