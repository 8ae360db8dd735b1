"""Lookups on text and number keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from strata.functions.text import match_key


def _key(df: DataFrame, c: str, text: bool) -> Column:
    return match_key(df[c]) if text else df[c]


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    text: bool = True,
) -> DataFrame:
    """Join ``right`` to ``left`` on one key, keeping both sides' columns.

    Text keys compare in their :func:`match_key` form (trailing spaces and
    case ignored, leading space significant, NULL never matches).  Several
    matching rows on the right multiply the left row.
    """
    cond = _key(left, left_key, text) == _key(right, right_key, text)
    return left.join(right, cond, how)

