"""Building blocks of data-quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import match_key


def violations(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is true (unknown counts as false)."""
    return df.where(F.coalesce(condition, F.lit(False)))


def duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    count_name: str = "duplicate_count",
    flag_null: bool = True,
) -> DataFrame:
    """Key values seen more than once and, when ``flag_null``, the NULL key.

    Partial aggregation counts each key inside every input partition before
    the shuffle, so a key holding a large share of rows costs one row per
    partition in the exchange.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if flag_null:
        for k in keys:
            cond = cond | F.col(k).isNull()
    return counted.where(cond)


def distinct_values(df: DataFrame, col: str, fold: bool = True) -> DataFrame:
    """Distinct values of ``col``; NULL counts as a value.

    With ``fold``, values equal in their :func:`match_key` form (trailing
    spaces and case ignored) count as one, represented by the smallest.
    """
    if not fold:
        return df.select(col).distinct()
    return df.groupBy(match_key(col).alias("_fold")).agg(F.min(col).alias(col)).select(col)
