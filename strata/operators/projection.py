"""Row filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows without a business key (the filter reaches the Parquet scan)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Keep the open versions of a versioned table (no end date)."""
    return df.where(F.col(end).isNull())
