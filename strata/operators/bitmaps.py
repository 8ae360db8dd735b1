"""Exact distinct counts that can be added up, held as bitmaps of whole-number ids.

A plain distinct count of two loads can't be derived from the count of each.  Bitmaps
can be merged: the ids of a group are cut into ranges of 32,768, and each range that
occurs is stored as 4 KB with one bit per id.  Merging the same load twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_bitmaps(df: DataFrame, groups: Sequence[str], ids: str) -> DataFrame:
    """The values of ``ids`` in each group: ``bucket`` (range of ids) and ``bitmap``.

    NULL ids are left out; a NULL group is a group.
    """
    return (
        df.where(F.col(ids).isNotNull())
        .groupBy(*groups, F.bitmap_bucket_number(ids).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(ids)).alias("bitmap"))
    )


def merged_bitmaps(bitmaps: DataFrame, groups: Sequence[str]) -> DataFrame:
    """One bitmap per group and range, with the ids of all bitmaps given for them."""
    return bitmaps.groupBy(*groups, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))


def distinct_ids(bitmaps: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    """How many different ids each group holds, as column ``name``."""
    merged = merged_bitmaps(bitmaps, groups)
    return merged.groupBy(*groups).agg(F.sum(F.bitmap_count("bitmap")).alias(name))
