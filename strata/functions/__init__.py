"""Column -> Column building blocks for cleansing and standardisation."""

from strata.functions.amounts import repair_amount, repair_price
from strata.functions.codes import (
    COUNTRY_NAMES,
    GENDER_CODES,
    MARITAL_CODES,
    PRODUCT_LINES,
    SPELLED_GENDERS,
    map_codes,
)
from strata.functions.dates import as_date, int_to_date, null_after
from strata.functions.text import (
    has_outer_spaces,
    match_key,
    prefer,
    remove_chars,
    split_key,
    strip_cr,
    strip_prefix,
    trim_text,
)

__all__ = [
    "COUNTRY_NAMES",
    "GENDER_CODES",
    "MARITAL_CODES",
    "PRODUCT_LINES",
    "SPELLED_GENDERS",
    "as_date",
    "has_outer_spaces",
    "int_to_date",
    "map_codes",
    "match_key",
    "null_after",
    "prefer",
    "remove_chars",
    "repair_amount",
    "repair_price",
    "split_key",
    "strip_cr",
    "strip_prefix",
    "trim_text",
]
