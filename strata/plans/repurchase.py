"""How likely each customer is to order again within three months.

Customers are grouped by how often and how recently they ordered.  The score is
the share of customers of the same group who came back in the three months
before the cutoff, drawn towards the overall share where a group is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTOFF = dt.date(2025, 8, 1)
MONTHS = 3
PRIOR_CUSTOMERS = 50  # weight of the overall share in a group's share


def customers_before(sales: DataFrame, cutoff: dt.date, shift_months: int = 0) -> DataFrame:
    """One row per customer who ordered before the cutoff, shifted by whole months.

    ``bought_next`` tells whether the customer ordered in the three months from there on.
    """
    start = F.add_months(F.lit(cutoff), shift_months)
    day = F.col("sls_order_dt")
    before, after = day < start, (day >= start) & (day < F.add_months(start, MONTHS))
    customers = (
        sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
        .groupBy(F.col("sls_cust_id").alias("customer_id"))
        .agg(
            F.count_distinct(F.when(before, F.col("sls_ord_num"))).alias("order_count"),
            F.max(F.when(before, day)).alias("last_order_date"),
            F.sum(F.when(before, F.col("sls_sales"))).cast("bigint").alias("total_sales"),
            F.bool_or(after).alias("bought_next"),
        )
        .where("last_order_date IS NOT NULL")
    )
    months_ago = F.datediff(start, "last_order_date") / 30
    return customers.withColumn("recency", F.floor(F.log2(1 + months_ago))).withColumn(
        "frequency", F.floor(F.log2(1 + F.col("order_count")))
    )


def customer_repurchase_score(sales: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Customers with an order before ``cutoff``, and the estimated chance of one soon after.

    Scores are learned from lines dated before the cutoff only; with no
    earlier customers to learn from, every score is 0.
    """
    past = customers_before(sales.where(F.col("sls_order_dt") < F.lit(cutoff)), cutoff, -MONTHS)
    bought = F.col("bought_next").cast("int")
    overall = F.coalesce(past.agg(F.avg(bought)).scalar(), F.lit(0.0))
    groups = past.groupBy("recency", "frequency").agg(
        F.sum(bought).alias("returned"), F.count(F.lit(1)).alias("customers")
    )
    returned, customers = (F.coalesce(c, F.lit(0)) for c in ("returned", "customers"))
    score = (returned + PRIOR_CUSTOMERS * overall) / (customers + PRIOR_CUSTOMERS)
    return (
        customers_before(sales, cutoff)
        .join(groups, ["recency", "frequency"], "left")
        .select(
            "customer_id",
            "order_count",
            "last_order_date",
            "total_sales",
            "bought_next",
            score.alias("score"),
        )
    )
