"""Every query with reference SQL matches it exactly, on clean and odd data."""

from __future__ import annotations

import pytest

from strata.jobs import warehouse as jobs
from strata.plans import gold_sql, quality_sql, silver_sql
from tests.oracle import assert_same

CASES = {
    "silver_customers": (jobs.silver_customers, silver_sql.SILVER_CUSTOMERS),
    "silver_products": (jobs.silver_products, silver_sql.SILVER_PRODUCTS),
    "silver_sales": (jobs.silver_sales, silver_sql.SILVER_SALES),
    "silver_sales_derived_price": (
        jobs.silver_sales_derived_price,
        silver_sql.SILVER_SALES_DERIVED_PRICE,
    ),
    "silver_sales_lenient_dates": (
        jobs.silver_sales_lenient_dates,
        silver_sql.SILVER_SALES_LENIENT_DATES,
    ),
    "silver_demographics": (jobs.silver_demographics, silver_sql.SILVER_DEMOGRAPHICS),
    "silver_locations": (jobs.silver_locations, silver_sql.SILVER_LOCATIONS),
    "silver_categories": (jobs.silver_categories, silver_sql.SILVER_CATEGORIES),
    "dim_customers": (jobs.dim_customers, gold_sql.DIM_CUSTOMERS),
    "dim_products": (jobs.dim_products, gold_sql.DIM_PRODUCTS),
    "fact_sales": (jobs.fact_sales, gold_sql.FACT_SALES),
    "sales_flat": (jobs.sales_flat, gold_sql.SALES_FLAT),
    "report_sales_monthly": (jobs.report_sales_monthly, gold_sql.REPORT_SALES_MONTHLY),
    "report_customers": (jobs.report_customers, gold_sql.REPORT_CUSTOMERS),
    "report_products": (jobs.report_products, gold_sql.REPORT_PRODUCTS),
    "sales_by_country_category": (
        jobs.sales_by_country_category,
        gold_sql.SALES_BY_COUNTRY_CATEGORY,
    ),
}

DQ = [
    "dq_customer_id",
    "dq_customer_key_spaces",
    "dq_marital_values",
    "dq_product_id",
    "dq_product_name_spaces",
    "dq_product_cost",
    "dq_product_line_values",
    "dq_product_date_order",
    "dq_open_versions",
    "dq_product_category_orphans",
    "dq_raw_due_date",
    "dq_sales_date_order",
    "dq_sales_consistency",
    "dq_birthdate_range",
    "dq_gender_values",
    "dq_country_values",
    "dq_category_spaces",
    "dq_maintenance_values",
    "dq_whitespace_both_edges",
    "dq_customer_lookup_gaps",
    "dq_dim_customer_key",
    "dq_dim_product_key",
    "dq_dim_customer_id_repeats",
    "dq_dim_product_number_repeats",
    "dq_fact_orphans",
    "dq_fact_row_balance",
]
for _name in DQ:
    CASES[_name] = (getattr(jobs, _name), getattr(quality_sql, _name.upper()))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)
