"""Code tables of the source systems and the lookup expression that applies them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col, strip_cr

# CRM marital status codes -> label.
MARITAL_CODES = {"M": "Married", "S": "Single"}

# CRM gender codes -> label.
GENDER_CODES = {"M": "Male", "F": "Female"}

# CRM product line codes -> label.
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender spellings -> label.
SPELLED_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country codes and spellings -> country name.
COUNTRY_NAMES = {
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
    "DE": "Germany",
    "GERMANY": "Germany",
    "FRANCE": "France",
    "AUSTRALIA": "Australia",
    "UNITED KINGDOM": "United Kingdom",
    "CANADA": "Canada",
}

UNKNOWN = "n/a"


def map_codes(
    c: Column | str,
    mapping: Mapping[str, str],
    default: str = UNKNOWN,
    remove_cr: bool = False,
) -> Column:
    """Translate a code through ``mapping``.

    The lookup value is the code with outer spaces removed and upper-cased
    (carriage returns are removed first when ``remove_cr``).  NULL, empty and
    unknown codes give ``default``.  Codes that share a label are folded into
    one ``isin`` branch, so the expression stays a short ``CASE``.
    """
    value = _col(c)
    if remove_cr:
        value = strip_cr(value)
    norm = F.upper(F.trim(value))
    by_label: dict[str, list[str]] = {}
    for code, label in mapping.items():
        by_label.setdefault(label, []).append(code)
    expr = None
    for label, codes in by_label.items():
        cond = norm == codes[0] if len(codes) == 1 else norm.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
