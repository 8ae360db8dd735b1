"""Repair rules for sales amounts and unit prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero, as INT; NULL when ``b`` is 0 or NULL."""
    return F.call_function("div", a, F.nullif(b, F.lit(0))).cast("int")


def repair_amount(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Recompute a missing or wrong line amount.

    When the amount is NULL, not positive, or differs from quantity times the
    absolute price, it becomes quantity times absolute price (NULL if either
    is NULL).  Otherwise it is kept, so a positive amount survives a NULL
    price or quantity.  All inputs are the raw values.
    """
    s, q, p = _col(sales), _col(qty), _col(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def repair_price(
    sales: Column | str,
    qty: Column | str,
    price: Column | str,
    rule: str = "as_written",
) -> Column:
    """Repair a missing or non-positive unit price.

    ``rule="as_written"`` is the standard cleaning rule: a NULL or
    non-positive price becomes the *price* divided by the quantity,
    truncated toward zero (NULL when quantity is 0 or NULL), which leaves
    most bad prices bad.  ``rule="derive"`` derives the price from the raw
    amount instead: a NULL or zero price becomes amount div quantity, a
    negative one its absolute value.
    """
    s, q, p = _col(sales), _col(qty), _col(price)
    if rule == "as_written":
        return F.when(p.isNull() | (p <= 0), int_div(p, q)).otherwise(p)
    if rule == "derive":
        return F.when(p.isNull() | (p == 0), int_div(s, q)).when(p < 0, F.abs(p)).otherwise(p)
    raise ValueError(f"rule must be 'as_written' or 'derive', not {rule!r}")
