"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col


def int_to_date(c: Column | str, on_invalid: str = "error") -> Column:
    """Read an integer written as ``yyyymmdd``.

    NULL when the value is NULL, not positive or not exactly eight digits.
    An eight-digit value that is no calendar date (``20230231``) fails the
    query under ``on_invalid="error"`` (in any SQL mode), or becomes NULL
    under ``on_invalid="null"``.
    """
    col = _col(c)
    year, month, day = (col / 10_000).cast("int"), (col % 10_000 / 100).cast("int"), col % 100
    # Counted on from the year's first day, which is several times faster than reading text.
    # A month or day that the calendar lacks ends up as another one.
    counted = F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1)
    parsed = F.when((F.month(counted) == month) & (F.day(counted) == day), counted)
    if on_invalid == "error":
        wrong = F.concat(F.lit("not a calendar date: "), col.cast("string"))
        parsed = parsed.otherwise(F.raise_error(wrong).cast("date"))
    elif on_invalid != "null":
        raise ValueError(f"on_invalid must be 'error' or 'null', not {on_invalid!r}")
    return F.when(col.between(10_000_000, 99_999_999), parsed)


def as_date(c: Column | str) -> Column:
    """Drop the time of day."""
    return _col(c).cast("date")


def null_after(c: Column | str, as_of: Column | dt.datetime | dt.date) -> Column:
    """NULL for dates later than ``as_of``; there is no lower bound."""
    col = _col(c)
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.when(col <= bound, col)
