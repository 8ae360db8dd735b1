"""Batches of similar length with the least padding.

Rows of a batch are padded to a common length.  The lengths of all rows are
counted once; dynamic programming over that histogram finds the bucket
boundaries with the least padding in total, and every bucket is cut into
batches that fill a token budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import write_once

GROUP_ROWS = 50_000  # rows numbered together in one task


def best_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets with the least padding.

    ``lengths`` rise; ``counts[i]`` rows have length ``lengths[i]``.  With
    ``before[i]`` rows shorter than ``lengths[i]``, a bucket over lengths i to
    j-1 stores ``lengths[j-1] * (before[j] - before[i])`` tokens.  For a fixed
    i that is a line in ``lengths[j-1]`` whose slope falls as i grows, so the
    best i for each j is read off the lower hull of the lines, and each
    further bucket costs one pass over the histogram.
    """
    n = len(lengths)
    before = [0]
    for c in counts:
        before.append(before[-1] + c)
    cost: list[float] = [0, *[float("inf")] * n]
    starts: list[list[int]] = []
    for _ in range(min(buckets, n)):
        hull: list[int] = []
        first = 0
        new: list[float] = [0] * (n + 1)
        start = [0] * (n + 1)
        for j in range(1, n + 1):
            i = j - 1
            if cost[i] != float("inf"):
                while len(hull) - first >= 2:
                    a, b = hull[-2], hull[-1]
                    # b is never best if the line of i meets a's no later than b's does.
                    if (cost[i] - cost[a]) * (before[b] - before[a]) > (cost[b] - cost[a]) * (
                        before[i] - before[a]
                    ):
                        break
                    hull.pop()
                hull.append(i)
            x = lengths[j - 1]
            while len(hull) - first >= 2 and (
                cost[hull[first + 1]] - x * before[hull[first + 1]]
                <= cost[hull[first]] - x * before[hull[first]]
            ):
                first += 1
            start[j] = hull[first]
            new[j] = cost[start[j]] + x * (before[j] - before[start[j]])
        starts.append(start)
        cost = [0, *new[1:]]
    bounds, j = [], n
    for start in reversed(starts):
        if j:
            bounds.append(lengths[j - 1])
            j = start[j]
    return bounds[::-1]


def rounded_up(length: Column, step: int = 8) -> Column:
    """Lengths rounded up to ``step``, and to 1/256 of their own size if that is more.

    Keeps the histogram to some 256 values for each doubling of the length,
    however many rows there are.
    """
    coarse = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 8)
    unit = F.greatest(F.lit(step).cast("double"), coarse)
    return (F.ceil(F.greatest(length, F.lit(1)) / unit) * unit).cast("long")


def pack_by_length(
    df: DataFrame, length: Column, buckets: int = 16, batch_tokens: int = 262_144
) -> DataFrame:
    """Put every row of ``df`` into a batch of rows of similar length.

    Adds ``n_tokens`` (long, the length; NULL and negative count as 0),
    ``bucket`` (int, from 0 for the shortest), ``padded_length`` (long),
    ``batch`` (long, from 0 in each bucket) and ``place`` (int, in the batch).
    ``batch_tokens`` bounds ``padded_length`` times the rows of a batch; a row
    longer than that is a batch of its own.  Only the last batch of a bucket
    can be short.  Rows of a batch come from anywhere in the input.  Input
    columns of these names are replaced; an empty input gives an empty result.
    """
    added = ("n_tokens", "bucket", "padded_length", "batch", "place")
    size = F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0))
    rows = df.select(F.struct("*").alias("row"), size.alias("size")).withColumn(
        "turn", F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id())
    )
    stored = write_once(rows.withColumn("rounded", rounded_up(F.col("size"))), "pack_by_length")
    histogram = stored.groupBy("rounded").count().orderBy("rounded").collect()
    bounds = best_boundaries(
        [r["rounded"] for r in histogram], [r["count"] for r in histogram], buckets
    )
    groups = 1 + sum(r["count"] for r in histogram) // GROUP_ROWS

    limits = F.array(*[F.lit(b).cast("long") for b in bounds or [0]])
    bucket = F.size(F.filter(limits, lambda b: b < F.col("rounded")))
    placed = stored.withColumn("in_bucket", bucket).withColumn("part", F.pmod("turn", F.lit(groups)))
    # Rows before each part of a bucket: one row for each part, not for each input row.
    earlier = Window.partitionBy("in_bucket").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = placed.groupBy("in_bucket", "part").count().select(
        "in_bucket", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")
    )
    in_part = Window.partitionBy("in_bucket", "part").orderBy("turn")
    numbered = placed.withColumn("number", F.row_number().over(in_part) - 1).join(
        offsets, ["in_bucket", "part"]
    )
    padded = F.get(limits, F.col("in_bucket"))
    number = F.col("offset") + F.col("number")
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / padded), F.lit(1))
    kept = [F.col(f"row.`{c}`") for c in df.columns if c.lower() not in added]
    return numbered.select(
        *kept,
        F.col("size").alias("n_tokens"),
        F.col("in_bucket").alias("bucket"),
        padded.alias("padded_length"),
        F.floor(number / per_batch).cast("long").alias("batch"),
        (number % per_batch).cast("int").alias("place"),
    )
