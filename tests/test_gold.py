"""The sales lines without a customer or a product, and the forecast's history."""

from strata.jobs.warehouse import sales_forecast_monthly
from strata.plans.gold import unmatched_sales


def test_unmatched_sales_get_product_columns_last(spark):
    """Only rows without a match carry product columns; matched lines are dropped before."""
    sales = spark.sql(
        "SELECT n AS sls_ord_num, p AS sls_prd_key, c AS sls_cust_id, DATE'2024-01-01' AS sls_order_dt, "
        "DATE'2024-01-02' AS sls_ship_dt, DATE'2024-01-03' AS sls_due_dt, 1 AS sls_sales, "
        "1 AS sls_quantity, 1 AS sls_price "
        "FROM VALUES ('A', 'bike', 1), ('B', 'bike', 9), ('C', 'none', 1), ('D', NULL, NULL) AS t(n, p, c)"
    )
    products = spark.sql("SELECT 5L AS product_key, 'BIKE ' AS product_number, 'Bike' AS product_name")
    customers = spark.sql("SELECT 7L AS customer_key, 1 AS customer_id")
    found = unmatched_sales(sales, products, customers)
    rows = {(r.order_number, r.c_customer_id, r.p_product_name) for r in found.collect()}
    assert rows == {("B", None, "Bike"), ("C", 1, None), ("D", None, None)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("(isnull(customer_key")


def test_only_lines_with_a_lost_key_meet_the_dimensions(spark):
    """Repeated lines and repeated dimension rows still multiply what is found."""
    sales = spark.sql(
        "SELECT n AS sls_ord_num, p AS sls_prd_key, c AS sls_cust_id, DATE'2024-01-01' AS sls_order_dt, "
        "DATE'2024-01-02' AS sls_ship_dt, DATE'2024-01-03' AS sls_due_dt, 1 AS sls_sales, "
        "1 AS sls_quantity, 1 AS sls_price FROM VALUES ('A', 'bike ', 1), ('B', 'Bike', 9), "
        "('B', 'Bike', 9), ('C', 'none', 1), ('D', NULL, 1), ('E', 'bike', NULL) AS t(n, p, c)"
    )
    products = spark.sql(
        "SELECT id AS product_key, 'BIKE' AS product_number FROM range(2) UNION ALL SELECT 5, NULL"
    )
    customers = spark.sql(
        "SELECT id AS customer_key, 1 AS customer_id FROM range(3) UNION ALL SELECT 7, NULL"
    )
    found = unmatched_sales(sales, products, customers)
    rows = sorted(r.order_number for r in found.collect())
    assert rows == ["B"] * 4 + ["C"] * 3 + ["D"] * 3 + ["E"] * 2
    assert "Filter (is_lost_product" in found._jdf.queryExecution().optimizedPlan().toString()


def test_forecast_reads_a_written_history(spark, sf0001):
    """The sales lines are joined and summed once, not for every use of the history."""
    plan = sales_forecast_monthly(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "total_sales" in plan and "sls_" not in plan
