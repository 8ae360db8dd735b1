"""String cleansing expressions.

All of them are plain ``pyspark.sql.functions`` compositions, so they stay
inside whole-stage code generation.  "Space" always means the ASCII space
character: Spark's ``trim``/``rtrim`` remove exactly that and nothing else,
which is what the warehouse's cleaning rules mean by trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnOrName) -> Column:
    """Remove spaces at both ends; NULL stays NULL."""
    return F.trim(_col(c))


def strip_cr(c: ColumnOrName) -> Column:
    """Remove every carriage return (and nothing else)."""
    return F.replace(_col(c), F.lit("\r"), F.lit(""))


def remove_chars(c: ColumnOrName, chars: str) -> Column:
    """Delete every occurrence of ``chars`` from the value."""
    return F.replace(_col(c), F.lit(chars), F.lit(""))


def match_key(c: ColumnOrName) -> Column:
    """Comparison form of a string key.

    Two keys are equal when they are equal after removing trailing spaces
    and ignoring letter case.  A leading space is significant and NULL stays
    NULL, so it never matches anything in an equi-join.  Joins, grouping and
    window partitions on text keys use this form; output columns keep the
    original value.
    """
    return F.upper(F.rtrim(_col(c)))


def split_key(c: ColumnOrName, width: int = 5) -> tuple[Column, Column]:
    """Split a composite product key into (category id, product number).

    The head is the first ``width`` characters with ``-`` turned into ``_``;
    the tail starts after the separator at ``width + 1`` and is empty when the
    key is shorter.
    """
    col = _col(c)
    head = F.replace(F.substring(col, 1, width), F.lit("-"), F.lit("_"))
    tail = F.substr(col, F.lit(width + 2))
    return head, tail


def strip_prefix(c: ColumnOrName, max_len: int = 10, n: int = 3) -> Column:
    """Drop an ``n``-character prefix from keys that are too long.

    When the length without trailing spaces exceeds ``max_len``, the value is
    trimmed and its first ``n`` characters are dropped, whatever they are.
    Otherwise the value is returned unchanged and untrimmed.
    """
    col = _col(c)
    return F.when(
        F.length(F.rtrim(col)) > max_len, F.substr(F.trim(col), F.lit(n + 1))
    ).otherwise(col)


def has_outer_spaces(c: ColumnOrName, edges: str = "leading") -> Column:
    """True when the value carries unwanted outer spaces.

    ``edges="leading"`` follows the padded-comparison rule of the source
    system's checks: trailing spaces are ignored when comparing a value with
    its trimmed form, so only a leading space flags it.  ``edges="both"`` is
    the stricter variant that flags leading and trailing spaces alike.
    NULL never flags.
    """
    col = _col(c)
    if edges == "leading":
        return F.coalesce(F.rtrim(col) != F.trim(col), F.lit(False))
    if edges == "both":
        return F.coalesce(col != F.trim(col), F.lit(False))
    raise ValueError(f"edges must be 'leading' or 'both', not {edges!r}")


def prefer(master: ColumnOrName, fallback: ColumnOrName, unknown: str = "n/a") -> Column:
    """Take ``master`` unless it is ``unknown`` or NULL, then ``fallback``, then ``unknown``."""
    m = _col(master)
    return F.coalesce(F.nullif(m, F.lit(unknown)), _col(fallback), F.lit(unknown))
