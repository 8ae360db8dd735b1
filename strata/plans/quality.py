"""Data-quality checks of the silver and gold layers.

Each check is a function from DataFrames to the offending rows (or, for
review listings, the distinct values).  Checks that should return nothing
after a correct load are ``violation`` checks; the listings are ``values``
checks.  All of them are built from the shared rules in
:mod:`strata.operators.checks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import has_outer_spaces, match_key
from strata.operators import (
    add_surrogate_key,
    current_versions,
    distinct_values,
    duplicate_keys,
    violations,
)
from strata.plans.clock import DEFAULT_AS_OF, AsOf, as_of_timestamp
from strata.plans.gold import unmatched_sales

# Earliest plausible birth date.
OLDEST_BIRTHDATE = "1924-01-01"

# Plausible range of yyyymmdd due dates in the raw sales extract.
RAW_DATE_MIN = 19000101
RAW_DATE_MAX = 20500101


def with_position(df: DataFrame, order: list[str], name: str = "row_pos") -> DataFrame:
    """Add the 1-based position of each row in ascending, NULLs-first order."""
    return add_surrogate_key(df, order, name)


# ---- silver customers -------------------------------------------------------


def dq_customer_id(customers: DataFrame) -> DataFrame:
    """Repeated or NULL customer ids with their row counts."""
    return duplicate_keys(customers, ["cst_id"])


def dq_customer_key_spaces(customers: DataFrame) -> DataFrame:
    """Customer numbers with a leading space (trailing spaces are ignored)."""
    return violations(customers, has_outer_spaces("cst_key")).select("cst_key")


def dq_marital_values(customers: DataFrame) -> DataFrame:
    """Distinct marital status labels, for review."""
    return distinct_values(customers, "cst_marital_status")


# ---- silver products --------------------------------------------------------


def dq_product_id(products: DataFrame) -> DataFrame:
    """Repeated or NULL product version ids with their row counts."""
    return duplicate_keys(products, ["prd_id"])


def dq_product_name_spaces(products: DataFrame) -> DataFrame:
    """Product names with a leading space."""
    return violations(products, has_outer_spaces("prd_nm")).select("prd_nm")


def bad_cost() -> Column:
    c = F.col("prd_cost")
    return (c < 0) | c.isNull()


def dq_product_cost(products: DataFrame) -> DataFrame:
    """Negative or missing costs; zero passes."""
    return violations(products, bad_cost()).select("prd_cost")


def dq_product_line_values(products: DataFrame) -> DataFrame:
    """Distinct product line labels, for review."""
    return distinct_values(products, "prd_line")


def ends_before_start() -> Column:
    return F.col("prd_end_dt") < F.col("prd_start_dt")


def dq_product_date_order(products: DataFrame) -> DataFrame:
    """Versions that end before they start."""
    return violations(products, ends_before_start())


def dq_open_versions(products: DataFrame) -> DataFrame:
    """Product numbers without exactly one open version."""
    grouped = products.groupBy(match_key("prd_key").alias("_k")).agg(
        F.min("prd_key").alias("prd_key"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("open_versions"),
        F.count(F.lit(1)).alias("versions"),
    )
    return grouped.where(F.col("open_versions") != 1).select("prd_key", "open_versions", "versions")


def dq_product_category_orphans(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products whose category id is missing from the lookup."""
    ids = categories.select(match_key("id").alias("_id")).distinct()
    cur = current_versions(products, "prd_end_dt")
    return cur.join(ids, match_key(cur["cat_id"]) == ids["_id"], "left_anti").select(
        "prd_id", "cat_id", "prd_key"
    )


# ---- sales ------------------------------------------------------------------


def implausible_due_date() -> Column:
    d = F.col("sls_due_dt")
    return (
        (d <= 0)
        | (F.length(d.cast("string")) != 8)
        | (d > RAW_DATE_MAX)
        | (d < RAW_DATE_MIN)
    )


def shown_due_date() -> Column:
    """The raw due date, 0 as NULL."""
    return F.nullif(F.col("sls_due_dt"), F.lit(0)).alias("sls_due_dt")


def dq_raw_due_date(raw_sales: DataFrame) -> DataFrame:
    """Raw due dates that are not plausible ``yyyymmdd`` values (0 shown as NULL)."""
    return violations(raw_sales, implausible_due_date()).select(shown_due_date())


def ordered_too_late() -> Column:
    o = F.col("sls_order_dt")
    return (o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt"))


def dq_sales_date_order(sales: DataFrame) -> DataFrame:
    """Lines ordered after their ship or due date."""
    return violations(sales, ordered_too_late())


def inconsistent_amounts() -> Column:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return (
        (s != q * p)
        | s.isNull()
        | q.isNull()
        | p.isNull()
        | (s <= 0)
        | (q <= 0)
        | (p <= 0)
    )


def dq_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct inconsistent (amount, quantity, price) triples, numbered in sorted order."""
    bad = violations(sales, inconsistent_amounts())
    triples = bad.select("sls_sales", "sls_quantity", "sls_price").distinct()
    return with_position(triples, ["sls_sales", "sls_quantity", "sls_price"])


# ---- ERP tables -------------------------------------------------------------


def implausible_birthdate(as_of: AsOf) -> Column:
    b = F.col("bdate")
    return (b < F.to_date(F.lit(OLDEST_BIRTHDATE))) | (b > as_of_timestamp(as_of))


def dq_birthdate_range(demographics: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Distinct birth dates before the oldest plausible one or in the future."""
    return violations(demographics, implausible_birthdate(as_of)).select("bdate").distinct()


def dq_gender_values(demographics: DataFrame) -> DataFrame:
    """Distinct gender labels, for review."""
    return distinct_values(demographics, "gen")


def dq_country_values(locations: DataFrame) -> DataFrame:
    """Distinct country names, numbered in sorted order, for review."""
    return with_position(distinct_values(locations, "cntry"), ["cntry"])


def category_with_spaces() -> Column:
    return has_outer_spaces("cat") | has_outer_spaces("sub_cat") | has_outer_spaces("maintenance")


def dq_category_spaces(categories: DataFrame) -> DataFrame:
    """Category rows whose category, subcategory or maintenance has a leading space."""
    return violations(categories, category_with_spaces())


def dq_maintenance_values(categories: DataFrame) -> DataFrame:
    """Distinct maintenance flags, for review."""
    return distinct_values(categories, "maintenance")


def dq_whitespace_both_edges(
    customers: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per text column, how many values have a leading or trailing space.

    One aggregation per table counts every checked column in a single pass;
    the counts are then unpivoted to one row per (table, column).
    """
    checked = [
        ("crm_cust_info", customers, ["cst_key", "cst_firstname", "cst_lastname"]),
        ("crm_prd_info", products, ["prd_nm"]),
        ("erp_px_cat_g1v2", categories, ["cat", "sub_cat", "maintenance"]),
    ]
    parts = []
    for table, df, cols in checked:
        counts = df.agg(
            *[F.count_if(has_outer_spaces(c, "both")).alias(c) for c in cols]
        )
        long = counts.unpivot([], cols, "column_name", "offending_rows")
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name", "offending_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_customer_lookup_gaps(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Customers with no demographics row or no location row after key alignment.

    Each lookup is reduced to its distinct keys before the join, so repeated
    lookup rows cannot multiply customers.
    """
    d = demographics.select(match_key("cid").alias("_dk")).distinct().withColumn("_d", F.lit(True))
    loc = locations.select(match_key("cid").alias("_lk")).distinct().withColumn("_l", F.lit(True))
    j = customers.join(d, match_key(customers["cst_key"]) == d["_dk"], "left")
    j = j.join(loc, match_key(j["cst_key"]) == loc["_lk"], "left")
    out = j.select(
        "cst_id",
        "cst_key",
        F.col("_d").isNull().alias("missing_demographics"),
        F.col("_l").isNull().alias("missing_location"),
    )
    return out.where(F.col("missing_demographics") | F.col("missing_location"))


# ---- gold -------------------------------------------------------------------


def dq_dim_customer_key(customers: DataFrame) -> DataFrame:
    """Repeated customer surrogate keys (never any: keys are 1..N)."""
    return duplicate_keys(customers, ["customer_key"], flag_null=False)


def dq_dim_product_key(products: DataFrame) -> DataFrame:
    """Repeated product surrogate keys (never any: keys are 1..N)."""
    return duplicate_keys(products, ["product_key"], flag_null=False)


def dq_dim_customer_id_repeats(customers: DataFrame) -> DataFrame:
    """Customers multiplied in the dimension by repeated lookup rows."""
    return duplicate_keys(customers, ["customer_id"], flag_null=False)


def dq_dim_product_number_repeats(products: DataFrame) -> DataFrame:
    """Product numbers matching more than one current product row."""
    grouped = products.groupBy(match_key("product_number").alias("_k")).agg(
        F.min("product_number").alias("product_number"),
        F.count(F.lit(1)).alias("duplicate_count"),
    )
    return grouped.where(F.col("duplicate_count") > 1).select("product_number", "duplicate_count")


def dq_fact_orphans(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales facts missing their customer or their product, with both dimensions' columns."""
    return unmatched_sales(sales, products, customers)


def dq_fact_row_balance(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing silver line count with fact row count.

    Both inputs are reduced to counters in one global aggregation over
    their union, so no join is needed.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    s = sales.select(one.alias("s"), zero.alias("f"), zero.alias("up"), zero.alias("uc"))
    f = fact.select(
        zero.alias("s"),
        one.alias("f"),
        F.col("product_key").isNull().cast("bigint").alias("up"),
        F.col("customer_key").isNull().cast("bigint").alias("uc"),
    )
    total = s.unionByName(f).agg(
        F.coalesce(F.sum("s"), zero).alias("silver_rows"),
        F.coalesce(F.sum("f"), zero).alias("fact_rows"),
        F.coalesce(F.sum("up"), zero).alias("unmatched_product"),
        F.coalesce(F.sum("uc"), zero).alias("unmatched_customer"),
    )
    return total.select(
        "silver_rows",
        "fact_rows",
        (F.col("fact_rows") - F.col("silver_rows")).alias("extra_rows"),
        "unmatched_product",
        "unmatched_customer",
    )
