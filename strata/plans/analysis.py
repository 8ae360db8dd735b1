"""Analyses of clean sales lines and the sales fact: margins, cohorts, baskets, late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import match_key
from strata.operators.windows import validity_ranges
from strata.plans.reports import order_month


def report_category_monthly(sales: DataFrame) -> DataFrame:
    """Amount, units and lines per product category and order month; NULL is a group of its own."""
    return sales.groupBy("category", order_month().alias("order_month")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("line_count"),
    )


def sales_margin_monthly(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross margin per order month and category id, at the cost valid on the order date.

    Of versions that start on one day the one with the highest id counts.  Each
    version then holds until the day before the next one, so a line meets one
    version at most and the join never multiplies lines.
    """
    starts = (
        products.where("prd_start_dt IS NOT NULL AND prd_key IS NOT NULL")
        .groupBy(match_key("prd_key").alias("product"), F.col("prd_start_dt").alias("valid_from"))
        .agg(F.max(F.struct("prd_id", "prd_cost", "cat_id")).alias("version"))
    )
    versions = validity_ranges(starts, F.col("product"), "valid_from", [], "valid_to")
    valid = (
        (match_key("sls_prd_key") == F.col("product"))
        & (F.col("sls_order_dt") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("sls_order_dt") <= F.col("valid_to")))
    )
    costed = F.expr("version IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL")
    cost = F.col("sls_quantity").cast("bigint") * F.col("version.prd_cost")
    totals = (
        sales.join(versions, valid, "left")
        .groupBy(
            order_month("sls_order_dt").alias("order_month"),
            F.col("version.cat_id").alias("category_id"),
        )
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(costed).alias("costed_lines"),
            F.sum(F.when(costed, F.col("sls_sales"))).cast("bigint").alias("total_sales"),
            F.sum(F.when(costed, cost)).cast("bigint").alias("total_cost"),
        )
    )
    return totals.withColumn("margin", F.col("total_sales") - F.col("total_cost"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again in later months.

    Lines are summed per customer and month first, so a customer brings one
    row per month to the window that finds the first of them.
    """
    months = (
        sales.where("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
        .groupBy("sls_cust_id", order_month("sls_order_dt").alias("month"))
        .agg(F.sum("sls_sales").alias("sales"))
        .withColumn("cohort_month", F.expr("min(month) OVER (PARTITION BY sls_cust_id)"))
    )
    cohorts = months.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"), F.sum("sales").alias("total_sales"))
    return cohorts.withColumn(
        "cohort_size", F.expr("max(active_customers) OVER (PARTITION BY cohort_month)")
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_sales",
    )


def product_pairs(sales: DataFrame) -> DataFrame:
    """Products found together in an order, and how much more often than by chance (lift)."""
    baskets = (
        sales.where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")
        .select(F.col("sls_ord_num").alias("order"), match_key("sls_prd_key").alias("product"))
        .distinct()
    )
    orders = baskets.agg(F.count_distinct("order")).scalar()
    per_product = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    first = baskets.withColumnRenamed("product", "product_a")
    second = baskets.withColumnRenamed("product", "product_b")
    return (
        first.join(second, "order")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .join(per_product.toDF("product_a", "orders_a"), "product_a")
        .join(per_product.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            (F.col("pair_orders").cast("double") * orders / F.col("orders_a") / F.col("orders_b"))
            .alias("lift"),
        )
    )


def _number_months(sales: DataFrame, register: DataFrame) -> DataFrame:
    """Sales lines with the month in which their order number was issued (NULL if unknown).

    A month's numbers run up to the first number of the next one.  These ranges are
    cut at multiples of the average range, so a line is joined on the piece of the
    number line where it lies and compared with the few ranges there.
    """
    digits = F.regexp_extract(F.upper(F.trim("sls_ord_num")), r"^OD([0-9]{1,18})\z", 1)
    firsts = register.groupBy(F.col("ser_first_num").cast("bigint").alias("first_num")).agg(
        F.trunc(F.max("ser_month"), "month").alias("number_month")
    )
    width = firsts.selectExpr(
        "greatest(1, CAST(max(first_num) / count(1) - min(first_num) / count(1) AS BIGINT))"
    ).scalar()
    highest = firsts.agg(F.max("first_num")).scalar()
    # The last range has no end: numbers above its start are looked up where it starts.
    end_num = F.expr("lead(first_num) OVER (ORDER BY first_num)")
    pieces = "explode(sequence(first_num DIV width, coalesce(end_num - 1, first_num) DIV width))"
    ranges = (
        firsts.where("first_num IS NOT NULL")
        .select("number_month", "first_num", end_num.alias("end_num"))
        .withColumn("width", width)
        .withColumn("piece", F.expr(pieces))
        .drop("width")
    )
    inside = "number >= first_num AND (end_num IS NULL OR number < end_num)"
    return (
        sales.withColumn("number", F.nullif(digits, F.lit("")).cast("bigint"))
        .withColumn("number_piece", F.call_function("div", F.least("number", highest), width))
        .join(ranges, F.expr(f"number_piece = piece AND {inside}"), "left")
        .drop("number", "number_piece", "piece", "first_num", "end_num")
    )


def dq_late_sales_lines(sales: DataFrame, register: DataFrame) -> DataFrame:
    """Lines ordered in a month before the one in which their order number was issued."""
    late = F.months_between("number_month", order_month("sls_order_dt")).cast("int")
    return (
        _number_months(sales, register)
        .withColumn("months_late", late)
        .where("months_late > 0")
        .select("sls_ord_num", "sls_prd_key", "sls_order_dt", "number_month", "months_late")
    )


def late_sales_share_monthly(sales: DataFrame, register: DataFrame) -> DataFrame:
    """Late lines, all lines and their share per month in which order numbers were issued."""
    late = F.count_if(order_month("sls_order_dt") < F.col("number_month"))
    return (
        _number_months(sales, register)
        .groupBy("number_month")
        .agg(late.alias("late_lines"), F.count(F.lit(1)).alias("line_count"))
        .withColumn("late_share", F.col("late_lines") / F.col("line_count"))
    )
