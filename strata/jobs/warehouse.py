"""Jobs over the batch warehouse: silver tables, star schema, reports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import quality, reports, silver
from strata.plans.model import SalesWarehouse
from strata.sources.storage import write_once


def _wh(spark: SparkSession, source_dir: str) -> SalesWarehouse:
    return SalesWarehouse.from_parquet(spark, source_dir)


# ---- silver -----------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM customers: newest row per id, trimmed names, mapped codes."""
    return _wh(spark, source_dir).silver_customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean product versions with split keys and derived validity ranges."""
    return _wh(spark, source_dir).silver_products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales lines with parsed dates and repaired amounts and prices."""
    return _wh(spark, source_dir).silver_sales


def silver_sales_derived_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales cleaning that derives a bad price from the line amount."""
    wh = _wh(spark, source_dir)
    return silver.silver_sales(wh.raw("crm_sales_details"), wh.as_of, price_rule="derive")


def silver_sales_lenient_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales cleaning that turns impossible eight-digit dates into NULL."""
    wh = _wh(spark, source_dir)
    return silver.silver_sales(wh.raw("crm_sales_details"), wh.as_of, on_invalid_date="null")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP demographics aligned to CRM customer numbers."""
    return _wh(spark, source_dir).silver_demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP locations with country names."""
    return _wh(spark, source_dir).silver_locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP category lookup."""
    return _wh(spark, source_dir).silver_categories


# ---- gold -------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with gap-free surrogate keys."""
    return _wh(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension (current versions) with gap-free surrogate keys."""
    return _wh(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with product and customer surrogate keys."""
    return _wh(spark, source_dir).fact_sales


def sales_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with every customer and product attribute."""
    return _wh(spark, source_dir).sales_flat


# ---- reports ----------------------------------------------------------------


def report_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly amount, units, distinct orders and customers."""
    return reports.report_sales_monthly(_wh(spark, source_dir).fact_sales)


def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer orders, amount, units and first/last order dates."""
    wh = _wh(spark, source_dir)
    return reports.report_customers(wh.dim_customers, wh.fact_sales)


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product orders, customers, amount, units and last order date."""
    wh = _wh(spark, source_dir)
    return reports.report_products(wh.dim_products, wh.fact_sales)


def sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline report: sales by customer country and product category."""
    return reports.sales_by_country_category(_wh(spark, source_dir).sales_flat)


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers and orders per order month."""
    return reports.approx_monthly_distinct_customers(_wh(spark, source_dir).fact_sales)


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate line-amount percentiles per product category."""
    return reports.approx_sales_quantiles(_wh(spark, source_dir).sales_flat)


def sales_forecast_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-month sales forecast per category from the monthly history."""
    monthly = reports.monthly_category_sales(_wh(spark, source_dir).sales_flat)
    # Written, as the forecast reads the history several times.
    return reports.sales_forecast_monthly(write_once(monthly, "monthly_category_sales"))


# ---- quality checks -----------------------------------------------------------


def dq_customer_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_customer_id(_wh(spark, source_dir).silver_customers)


def dq_customer_key_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_customer_key_spaces(_wh(spark, source_dir).silver_customers)


def dq_marital_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_marital_values(_wh(spark, source_dir).silver_customers)


def dq_product_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_product_id(_wh(spark, source_dir).silver_products)


def dq_product_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_product_name_spaces(_wh(spark, source_dir).silver_products)


def dq_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_product_cost(_wh(spark, source_dir).silver_products)


def dq_product_line_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_product_line_values(_wh(spark, source_dir).silver_products)


def dq_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_product_date_order(_wh(spark, source_dir).silver_products)


def dq_open_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_open_versions(_wh(spark, source_dir).silver_products)


def dq_product_category_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.dq_product_category_orphans(wh.silver_products, wh.silver_categories)


def dq_raw_due_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_raw_due_date(_wh(spark, source_dir).raw("crm_sales_details"))


def dq_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_sales_date_order(_wh(spark, source_dir).silver_sales)


def dq_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_sales_consistency(_wh(spark, source_dir).silver_sales)


def dq_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.dq_birthdate_range(wh.silver_demographics, wh.as_of)


def dq_gender_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_gender_values(_wh(spark, source_dir).silver_demographics)


def dq_country_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_country_values(_wh(spark, source_dir).silver_locations)


def dq_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_category_spaces(_wh(spark, source_dir).silver_categories)


def dq_maintenance_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_maintenance_values(_wh(spark, source_dir).silver_categories)


def dq_whitespace_both_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.dq_whitespace_both_edges(
        wh.silver_customers, wh.silver_products, wh.silver_categories
    )


def dq_customer_lookup_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.dq_customer_lookup_gaps(
        wh.silver_customers, wh.silver_demographics, wh.silver_locations
    )


def dq_dim_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_dim_customer_key(_wh(spark, source_dir).dim_customers)


def dq_dim_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_dim_product_key(_wh(spark, source_dir).dim_products)


def dq_dim_customer_id_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_dim_customer_id_repeats(_wh(spark, source_dir).dim_customers)


def dq_dim_product_number_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_dim_product_number_repeats(_wh(spark, source_dir).dim_products)


def dq_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.dq_fact_orphans(wh.silver_sales, wh.dim_customers, wh.dim_products)


def dq_fact_row_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.dq_fact_row_balance(wh.silver_sales, wh.fact_sales)
