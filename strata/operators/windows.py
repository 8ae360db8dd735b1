"""Window operators: newest row per key and validity ranges of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
) -> DataFrame:
    """Keep one whole row per key: the first in ``order``.

    ``order`` should end with tie-breakers that make it total.  Spark plans
    ``row_number() = 1`` as a window group limit that already keeps only the
    best row per key inside each input partition before the shuffle, so a
    key with very many rows is reduced map-side.
    """
    part = [F.col(k) if isinstance(k, str) else k for k in keys]
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def validity_ranges(
    df: DataFrame,
    key: Column,
    start: str,
    tie_break: Sequence[str],
    end_name: str,
) -> DataFrame:
    """Derive each version's inclusive end date from the next version's start.

    Versions of a key (NULL keys form one group) are ordered by ``start``
    then ``tie_break``, NULLs first.  The end is the next version's start
    date minus one day and NULL for the newest version, so a tied start
    ends one day before it begins.

    A ``lead`` window partitioned by the key alone would put every version of
    a key into one task.  Here the window also splits a key by the year of its
    start.  The last version of a year takes the first start of the key's next
    year, which comes from a table with one row per key and year.
    """
    keyed = df.withColumn("_vr_key", key).withColumn("_vr_year", F.year(start))
    order = [F.col(c).asc_nulls_first() for c in (start, *tie_break)]
    in_year = Window.partitionBy("_vr_key", "_vr_year").orderBy(*order)
    next_year = Window.partitionBy("_vr_key").orderBy(F.col("_vr_year").asc_nulls_first())
    years = (
        keyed.groupBy("_vr_key", "_vr_year")
        .agg(F.min(start).alias("_vr_first"))
        .select(
            F.col("_vr_key").alias("_vr_k"),
            F.col("_vr_year").alias("_vr_y"),
            F.lead("_vr_first").over(next_year).alias("_vr_carry"),
        )
    )
    versions = keyed.withColumn("_vr_next", F.lead(start).over(in_year)).withColumn(
        "_vr_last", F.lead(F.lit(1)).over(in_year).isNull()
    )
    same = F.col("_vr_key").eqNullSafe(F.col("_vr_k")) & F.col("_vr_year").eqNullSafe(F.col("_vr_y"))
    following = F.when(F.col("_vr_last"), F.col("_vr_carry")).otherwise(F.col("_vr_next"))
    end = F.date_sub(following.cast("date"), 1)
    return versions.join(years, same, "left").select(*df.columns, end.alias(end_name))
