"""Jobs that analyse sales: margins, cohorts, baskets and late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import analysis, repurchase, reports
from strata.plans.model import SalesWarehouse
from strata.sources.storage import write_once
from strata.sources.tables import read_parquet_table


def report_category_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount, units and lines per product category and order month."""
    return analysis.report_category_monthly(
        SalesWarehouse.from_parquet(spark, source_dir).sales_flat
    )


def sales_margin_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per order month and category id."""
    wh = SalesWarehouse.from_parquet(spark, source_dir)
    return analysis.sales_margin_monthly(wh.silver_sales, wh.silver_products)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returning customers per first-order month."""
    return analysis.customer_cohort_retention(
        SalesWarehouse.from_parquet(spark, source_dir).silver_sales
    )


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together in one order."""
    return analysis.product_pairs(read_parquet_table(spark, source_dir, "crm_sales_details"))


def dq_late_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dated before the month of their order number."""
    sales = SalesWarehouse.from_parquet(spark, source_dir).silver_sales
    return analysis.dq_late_sales_lines(sales, read_parquet_table(spark, source_dir, "crm_ord_series"))


def late_sales_share_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of late lines per month of order numbers."""
    sales = SalesWarehouse.from_parquet(spark, source_dir).silver_sales
    return analysis.late_sales_share_monthly(
        sales, read_parquet_table(spark, source_dir, "crm_ord_series")
    )


def customer_repurchase_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of each customer to order again within three months."""
    return repurchase.customer_repurchase_score(
        SalesWarehouse.from_parquet(spark, source_dir).silver_sales
    )


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and money scores of every customer with a dated order."""
    wh = SalesWarehouse.from_parquet(spark, source_dir)
    report = reports.report_customers(wh.dim_customers, wh.fact_sales)
    # Written, as each score ranks all customers.
    return reports.customer_rfm_scores(write_once(report, "customer_report"))
