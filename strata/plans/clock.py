"""The load clock that stamps clean rows and bounds plausible dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load clock of the shipped extracts; every load takes ``as_of`` explicitly so
# that reruns stamp and filter identically instead of reading the wall clock.
DEFAULT_AS_OF = "2026-01-01 00:00:00"

AsOf = str | dt.datetime | dt.date


def as_of_text(as_of: AsOf) -> str:
    """``as_of`` as ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(as_of, dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(as_of, dt.date):
        return as_of.strftime("%Y-%m-%d 00:00:00")
    return str(as_of)


def as_of_timestamp(as_of: AsOf) -> Column:
    """``as_of`` as a TIMESTAMP_NTZ literal (no session time zone involved)."""
    return F.to_timestamp_ntz(F.lit(as_of_text(as_of)))
