"""Gold builders: the star schema over the silver tables.

Dimensions are numbered with gap-free surrogate keys (see
:mod:`strata.operators.keys`) after their lookups; the fact swaps its
business keys for those surrogate keys.  Text keys are compared in their
:func:`strata.functions.match_key` form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key, prefer
from strata.operators import add_surrogate_key, current_versions, lookup
from strata.sources.storage import write_once

DIM_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]

DIM_PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
]

FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]


def dim_customers_unkeyed(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Customers enriched with ERP demographics and location, before numbering.

    Both lookups join on the customer number; unmatched attributes stay NULL
    and several matching lookup rows multiply the customer.  The CRM gender
    wins unless it is unknown.
    """
    d = demographics.select(F.col("cid").alias("_d_cid"), "bdate", F.col("gen").alias("_gen"))
    loc = locations.select(F.col("cid").alias("_l_cid"), "cntry")
    j = lookup(customers, d, "cst_key", "_d_cid")
    j = lookup(j, loc, "cst_key", "_l_cid")
    return j.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension keyed 1..N by customer id (then every other column)."""
    rows = dim_customers_unkeyed(customers, demographics, locations)
    return add_surrogate_key(rows, DIM_CUSTOMER_COLUMNS, "customer_key")


def dim_products_unkeyed(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category, before numbering."""
    cats = categories.select(
        F.col("id").alias("_k_id"), "cat", "sub_cat", F.col("maintenance").alias("_maint")
    )
    j = lookup(current_versions(products, "prd_end_dt"), cats, "cat_id", "_k_id")
    return j.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("sub_cat").alias("subcategory"),
        F.col("_maint").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension keyed 1..N by product id (then every other column)."""
    return add_surrogate_key(
        dim_products_unkeyed(products, categories), DIM_PRODUCT_COLUMNS, "product_key"
    )


def _sales_columns(sales: DataFrame) -> list:
    return [
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    ]


def _with_dimensions(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Sales lines left-joined to the dimensions on their business keys.

    The product number is a text key; the customer id is numeric.  Old sales
    point to the current product version: the order date plays no part.
    Adaptive execution broadcasts a dimension measured small at run time and
    splits a skewed sales key (a product with a large share of lines) when it
    has to shuffle.
    """
    p = products.withColumn("_pk", match_key("product_number"))
    j = sales.join(p, match_key(sales["sls_prd_key"]) == p["_pk"], "left")
    return j.join(customers, j["sls_cust_id"] == customers["customer_id"], "left")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every clean sales line with product and customer surrogate keys."""
    p = products.select("product_key", "product_number")
    c = customers.select("customer_key", "customer_id")
    j = _with_dimensions(sales, p, c)
    out = _sales_columns(j)
    return j.select(
        out[0], F.col("product_key"), F.col("customer_key"), *out[1:]
    )


def unmatched_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows that found no customer or no product, with both dimensions' columns.

    Customer columns start with ``c_``, product columns with ``p_``.  The keys that
    no dimension has are found first, from the distinct keys of the lines, and
    written.  So Spark knows how few they are, and only lines with such a key, or
    with none, meet the dimensions.
    """
    product, customer = match_key("sls_prd_key"), F.col("sls_cust_id")
    numbers = products.select(match_key("product_number").alias("lost_product"))
    ids = customers.select(F.col("customer_id").alias("lost_customer"))
    lines = sales
    for key, known in ((product, numbers), (customer, ids)):
        name = known.columns[0]
        used = sales.select(key.alias(name)).distinct()
        lost = write_once(used.join(known, name, "left_anti"), name)
        lost = lost.withColumn(f"is_{name}", F.lit(True))
        lines = lines.join(lost, key.eqNullSafe(F.col(name)), "left")
    suspects = lines.where("is_lost_product OR is_lost_customer").select(sales.columns)
    j = _with_dimensions(suspects, products.select("product_key", "product_number"), customers)
    order_number, *others = _sales_columns(j)
    orphans = j.where(F.col("customer_key").isNull() | F.col("product_key").isNull()).select(
        order_number,
        "product_key",
        "customer_key",
        *others,
        *[F.col(c).alias(f"c_{c}") for c in customers.columns],
    )
    found = products.select([F.col(c).alias(f"p_{c}") for c in products.columns])
    return orphans.join(found, F.col("product_key") == F.col("p_product_key"), "left")


def sales_flat(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Each fact row with every customer and product attribute.

    Joining the dimensions' full rows on the business keys gives the same
    rows as resolving the fact and joining it back on surrogate keys (each
    fact row carries exactly the dimension row it matched), with one pass
    of joins instead of two.
    """
    c = customers.drop("create_date")
    j = _with_dimensions(sales, products, c)
    out = _sales_columns(j)
    return j.select(
        *out,
        "customer_key",
        *[col for col in DIM_CUSTOMER_COLUMNS if col != "create_date"],
        "product_key",
        *DIM_PRODUCT_COLUMNS,
    )
