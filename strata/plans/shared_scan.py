"""Checks of the clean layer that share one scan of each table.

A rule states which rows of a table a check is about and what it keeps of them.
:func:`findings` applies all rules of a table in one pass: each row is copied to
every check that it concerns, with that check's columns only, and equal copies are
counted before they are shuffled.  :func:`rows_of` gives the rows of one check
back, the same that its function in :mod:`strata.plans.quality` returns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import has_outer_spaces
from strata.operators import distinct_values
from strata.plans import quality
from strata.plans.clock import DEFAULT_AS_OF, AsOf


# Equal rows restored at a time.
PORTION = 10_000


class Rule(NamedTuple):
    """One check of the table ``source``.

    ``keep`` says what it returns: offending ``rows``, each ``distinct`` one once,
    ``repeated`` or NULL keys with their counts, or the ``values`` of a column for
    review.  ``columns`` are those returned (all if empty), from the rows that meet
    ``condition`` (every row if None), in the form ``shown`` if there is one.  ``sorted``
    results carry their position.
    """

    name: str
    source: str
    keep: str
    columns: tuple[str, ...] = ()
    condition: Callable[[AsOf], Column] | None = None
    shown: Callable[[], Column] | None = None
    sorted: bool = False

    @property
    def kind(self) -> str:
        """``values`` for listings to review, ``violation`` for checks that should find nothing."""
        return "values" if self.keep == "values" else "violation"


CUSTOMERS, PRODUCTS = "silver/crm_cust_info", "silver/crm_prd_info"
SALES, RAW_SALES = "silver/crm_sales_details", "bronze/crm_sales_details"
DEMOGRAPHICS, LOCATIONS = "silver/erp_cust_az12", "silver/erp_loc_a101"
CATEGORIES = "silver/erp_px_cat_g1v2"

SILVER_RULES = (
    Rule("dq_customer_id", CUSTOMERS, "repeated", ("cst_id",)),
    Rule("dq_customer_key_spaces", CUSTOMERS, "rows", ("cst_key",),
         lambda _: has_outer_spaces("cst_key")),
    Rule("dq_marital_values", CUSTOMERS, "values", ("cst_marital_status",)),
    Rule("dq_product_id", PRODUCTS, "repeated", ("prd_id",)),
    Rule("dq_product_name_spaces", PRODUCTS, "rows", ("prd_nm",),
         lambda _: has_outer_spaces("prd_nm")),
    Rule("dq_product_cost", PRODUCTS, "rows", ("prd_cost",), lambda _: quality.bad_cost()),
    Rule("dq_product_line_values", PRODUCTS, "values", ("prd_line",)),
    Rule("dq_product_date_order", PRODUCTS, "rows", (), lambda _: quality.ends_before_start()),
    Rule("dq_raw_due_date", RAW_SALES, "rows", ("sls_due_dt",),
         lambda _: quality.implausible_due_date(), quality.shown_due_date),
    Rule("dq_sales_date_order", SALES, "rows", (), lambda _: quality.ordered_too_late()),
    Rule("dq_sales_consistency", SALES, "distinct", ("sls_sales", "sls_quantity", "sls_price"),
         lambda _: quality.inconsistent_amounts(), sorted=True),
    Rule("dq_birthdate_range", DEMOGRAPHICS, "distinct", ("bdate",), quality.implausible_birthdate),
    Rule("dq_gender_values", DEMOGRAPHICS, "values", ("gen",)),
    Rule("dq_country_values", LOCATIONS, "values", ("cntry",), sorted=True),
    Rule("dq_category_spaces", CATEGORIES, "rows", (), lambda _: quality.category_with_spaces()),
    Rule("dq_maintenance_values", CATEGORIES, "values", ("maintenance",)),
)


def findings(df: DataFrame, rules: Sequence[Rule], as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """What all ``rules`` find in their table ``df``, read once.

    One row per check and distinct finding: the columns of ``df`` that some rule
    returns (NULL where this one doesn't), ``row_count`` and ``check_name``.
    """
    columns = [c for c in df.columns if any(c in r.columns or not r.columns for r in rules)]

    def finding(rule: Rule) -> Column:
        kept = [
            (F.col(c) if c in (rule.columns or columns) else F.lit(None).cast(df.schema[c].dataType))
            .alias(c)
            for c in columns
        ]
        found = F.struct(*kept, F.lit(rule.name).alias("check_name"))
        return F.when(rule.condition(as_of), found) if rule.condition else found

    found = F.filter(F.array(*[finding(r) for r in rules]), lambda x: x.isNotNull())
    counted = (
        df.select(F.inline(found))
        .groupBy(*columns, "check_name")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    single = F.lit(False)
    for rule in rules:
        if rule.keep == "repeated":
            known = F.col(rule.columns[0]).isNotNull()
            single |= (F.col("check_name") == rule.name) & (F.col("row_count") == 1) & known
    return counted.where(~single).select(*columns, "row_count", "check_name")


def count_of(found: DataFrame, rule: Rule) -> DataFrame:
    """One row: ``check_name``, ``kind`` and how many rows ``rule`` returns."""
    if rule.keep == "rows":
        own, total = found.where(F.col("check_name") == rule.name), F.sum("row_count")
    else:
        own, total = rows_of(found, rule._replace(sorted=False)), F.count(F.lit(1))
    return own.agg(
        F.lit(rule.name).alias("check_name"),
        F.lit(rule.kind).alias("kind"),
        F.coalesce(total, F.lit(0)).cast("bigint").alias("returned_rows"),
    )


def rows_of(found: DataFrame, rule: Rule) -> DataFrame:
    """The rows that ``rule`` returns, from the findings of its table."""
    own = found.where(F.col("check_name") == rule.name)
    columns = rule.columns or [c for c in found.columns if c not in ("row_count", "check_name")]
    if rule.keep == "repeated":
        return own.select(*columns, F.col("row_count").alias("duplicate_count"))
    if rule.keep == "values":
        rows = distinct_values(own, columns[0])
    elif rule.keep == "distinct":
        rows = own.select(*columns)
    else:
        # In portions: one value may stand in very many rows.
        portions = F.explode(F.sequence(F.lit(0), F.col("row_count") - 1, F.lit(PORTION)))
        rows = own.select("*", portions.alias("before"))
        rest = F.least(F.col("row_count") - F.col("before"), F.lit(PORTION))
        copies = F.explode(F.array_repeat(F.lit(True), rest.cast("int")))
        rows = rows.select(*columns, copies.alias("copy")).select(*columns)
    if rule.shown:
        rows = rows.select(rule.shown())
    return quality.with_position(rows, list(columns)) if rule.sorted else rows
