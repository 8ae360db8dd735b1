"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A lambda over an array may refer to ``value`` for every element; written
    out in place, an expensive expression would run again each time.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pieces(text: Column, gap: str) -> Column:
    """The non-empty parts of ``text`` between matches of ``gap``."""
    return F.array_remove(F.split(text, gap), "")


def any_of(conditions: list[Column]) -> Column:
    """Whether one condition holds; later ones are only tried if earlier ones don't."""
    out = F.lit(False)
    for condition in conditions:
        out = out | F.coalesce(condition, F.lit(False))
    return out
