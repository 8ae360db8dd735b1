"""Silver builders: clean each raw extract into its silver table.

Each builder is one ``select`` (plus a window where rows must be ranked),
reads the raw values only, and stamps ``dwh_create_date`` with the load
clock.  None of them drops rows except the customer deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    COUNTRY_NAMES,
    GENDER_CODES,
    MARITAL_CODES,
    PRODUCT_LINES,
    SPELLED_GENDERS,
    as_date,
    int_to_date,
    map_codes,
    match_key,
    null_after,
    remove_chars,
    repair_amount,
    repair_price,
    split_key,
    strip_cr,
    strip_prefix,
    trim_text,
)
from strata.operators import drop_null_keys, latest_per_key, validity_ranges
from strata.plans.clock import DEFAULT_AS_OF, AsOf, as_of_timestamp

STAMP = "dwh_create_date"

CUSTOMER_TIE_BREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def silver_customers(raw: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One cleaned row per CRM customer id.

    NULL ids are dropped; per id the row with the latest creation date wins
    (NULL dates last), ties going to the smallest remaining values.  Names
    are trimmed, marital status and gender codes mapped to labels; the
    customer number is kept as sent.
    """
    ranked = latest_per_key(
        drop_null_keys(raw, ["cst_id"]),
        ["cst_id"],
        [F.col("cst_create_date").desc_nulls_last()]
        + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIE_BREAK],
    )
    return clean_customer_columns(ranked, as_of_timestamp(as_of))


def clean_customer_columns(df: DataFrame, stamp) -> DataFrame:
    """The column cleaning of CRM customer rows, shared by batch and delta loads."""
    return df.select(
        "cst_id",
        "cst_key",
        trim_text("cst_firstname").alias("cst_firstname"),
        trim_text("cst_lastname").alias("cst_lastname"),
        map_codes("cst_marital_status", MARITAL_CODES).alias("cst_marital_status"),
        map_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        stamp.alias(STAMP),
    )


def silver_products(raw: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Product versions with split keys and derived validity ranges.

    The source end date is discarded: a version ends the day before the
    next version of the same raw key starts (NULL for the newest).  The raw
    key is split into category id and product number, a missing cost
    becomes 0 and the product line code is mapped to its label.
    """
    ranged = validity_ranges(
        raw, match_key("prd_key"), "prd_start_dt", ["prd_id"], "_end"
    )
    cat_id, number = split_key("prd_key")
    return ranged.select(
        "prd_id",
        cat_id.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0).cast("bigint")).alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINES).alias("prd_line"),
        as_date("prd_start_dt").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
        as_of_timestamp(as_of).alias(STAMP),
    )


def silver_sales(
    raw: DataFrame,
    as_of: AsOf = DEFAULT_AS_OF,
    price_rule: str = "as_written",
    on_invalid_date: str = "error",
) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts; no row dropped.

    ``price_rule`` selects how a bad price is repaired (see
    :func:`strata.functions.repair_price`); ``on_invalid_date`` whether an
    impossible eight-digit date fails the load or becomes NULL.  Amount and
    price repairs both read the raw values, in one projection.
    """
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt", on_invalid_date).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", on_invalid_date).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", on_invalid_date).alias("sls_due_dt"),
        repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price", price_rule).alias("sls_price"),
        as_of_timestamp(as_of).alias(STAMP),
    )


def silver_demographics(raw: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics aligned to CRM customer numbers; future birth dates nulled."""
    return raw.select(
        strip_prefix("cid").alias("cid"),
        null_after("bdate", as_of_timestamp(as_of)).alias("bdate"),
        map_codes("gen", SPELLED_GENDERS, remove_cr=True).alias("gen"),
        as_of_timestamp(as_of).alias(STAMP),
    )


def silver_locations(raw: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """ERP locations with hyphen-free customer numbers and country names."""
    return raw.select(
        remove_chars("cid", "-").alias("cid"),
        map_codes("cntry", COUNTRY_NAMES, remove_cr=True).alias("cntry"),
        as_of_timestamp(as_of).alias(STAMP),
    )


def silver_categories(raw: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The ERP category lookup with carriage returns removed from the maintenance flag."""
    return raw.select(
        "id",
        "cat",
        "sub_cat",
        strip_cr("maintenance").alias("maintenance"),
        as_of_timestamp(as_of).alias(STAMP),
    )
