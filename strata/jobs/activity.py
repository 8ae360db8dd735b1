"""Active customers per month, kept up to date without reading old sales again.

The stored table holds which customers ordered in which month, as bitmaps.  A new load
adds its own; counts over any number of months follow from the bitmaps alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import int_to_date
from strata.jobs.incremental import extract_sales_ingest
from strata.operators import distinct_ids, id_bitmaps, merged_bitmaps
from strata.sources.storage import TableStore, shared_root
from strata.sources.tables import read_parquet_table

CUSTOMER_MONTHS = "gold/customer_months"


def add_customer_months(store: TableStore, lines: DataFrame) -> None:
    """Add the customers and order months of raw sales ``lines`` to the stored ones.

    Lines without a customer or a valid order date don't count.  Adding the same lines
    again changes nothing.  A correction adds its month but doesn't take the old one away.
    """
    month = F.trunc(int_to_date("sls_order_dt", "null"), "month").alias("order_month")
    dated = lines.select(month, "sls_cust_id").where("order_month IS NOT NULL")
    bitmaps = id_bitmaps(dated, ["order_month"], "sls_cust_id")
    if store.exists(CUSTOMER_MONTHS):
        both = store.read(CUSTOMER_MONTHS).unionByName(bitmaps)
        bitmaps = merged_bitmaps(both, ["order_month"])
    store.replace(CUSTOMER_MONTHS, bitmaps)


def active_customers(store: TableStore) -> DataFrame:
    """Customers who ordered in each month, and in the twelve months that end with it."""
    bitmaps = store.read(CUSTOMER_MONTHS)
    monthly = distinct_ids(bitmaps, ["order_month"], "customer_count")
    # A customer of one month is active in that month and the eleven after it.
    active = F.sequence("order_month", F.add_months("order_month", 11), F.expr("INTERVAL 1 MONTH"))
    yearly = distinct_ids(
        bitmaps.select(F.explode(active).alias("order_month"), "bucket", "bitmap"),
        ["order_month"],
        "customer_count_12_months",
    )
    return monthly.join(yearly, "order_month")


def active_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers of the sales extract, then brought up to date with landed files."""
    store = TableStore(spark, shared_root(spark, "active_customers"))
    add_customer_months(store, read_parquet_table(spark, source_dir, "crm_sales_details"))
    add_customer_months(store, extract_sales_ingest(spark, source_dir))
    return active_customers(store)
