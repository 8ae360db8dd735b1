"""Reusable DataFrame operators: they take column names and know no schema."""

from strata.operators.bitmaps import distinct_ids, id_bitmaps, merged_bitmaps
from strata.operators.checks import distinct_values, duplicate_keys, violations
from strata.operators.joins import lookup
from strata.operators.keys import add_surrogate_key, rows_below, sort_order
from strata.operators.projection import current_versions, drop_null_keys
from strata.operators.windows import latest_per_key, validity_ranges

__all__ = [
    "add_surrogate_key",
    "current_versions",
    "distinct_ids",
    "distinct_values",
    "drop_null_keys",
    "duplicate_keys",
    "id_bitmaps",
    "latest_per_key",
    "lookup",
    "merged_bitmaps",
    "rows_below",
    "sort_order",
    "validity_ranges",
    "violations",
]
