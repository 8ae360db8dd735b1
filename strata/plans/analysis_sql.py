"""Reference SQL of the sales analyses, in DuckDB dialect."""

from strata.plans.gold_sql import GOLD_CTES, REPORT_CUSTOMERS
from strata.plans.silver_sql import SILVER_CTES

REPORT_CATEGORY_MONTHLY = f"""WITH {GOLD_CTES}
SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       sum(f.sales_amount)::BIGINT AS total_sales, sum(f.quantity)::BIGINT AS total_quantity,
       count(*)::BIGINT AS line_count
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2
"""

SALES_MARGIN_MONTHLY = f"""WITH {SILVER_CTES},
lines AS (SELECT row_number() OVER () AS line, * FROM silver_sales),
costed AS (
  SELECT l.*, p.cat_id, p.prd_cost, p.prd_start_dt IS NOT NULL AS found
  FROM lines l LEFT JOIN silver_products p
    ON upper(rtrim(l.sls_prd_key)) = upper(rtrim(p.prd_key)) AND p.prd_start_dt <= l.sls_order_dt
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY p.prd_start_dt DESC NULLS LAST,
    p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST, p.cat_id DESC NULLS LAST) = 1
),
totals AS (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, cat_id AS category_id,
         count(*)::BIGINT AS line_count,
         count(*) FILTER (found AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL)::BIGINT
           AS costed_lines,
         (sum(sls_sales) FILTER (found AND sls_quantity IS NOT NULL))::BIGINT AS total_sales,
         (sum(sls_quantity * prd_cost) FILTER (found AND sls_sales IS NOT NULL))::BIGINT AS total_cost
  FROM costed GROUP BY 1, 2
)
SELECT *, total_sales - total_cost AS margin FROM totals
"""

CUSTOMER_COHORT_RETENTION = f"""WITH {SILVER_CTES},
lines AS (
  SELECT sls_cust_id, sls_sales, date_trunc('month', sls_order_dt) AS month,
         min(date_trunc('month', sls_order_dt)) OVER (PARTITION BY sls_cust_id) AS cohort
  FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
),
sizes AS (SELECT cohort, count(DISTINCT sls_cust_id) AS size FROM lines GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month,
       date_diff('month', cohort, month)::INTEGER AS months_since,
       any_value(size)::BIGINT AS cohort_size,
       count(DISTINCT sls_cust_id)::BIGINT AS active_customers,
       count(DISTINCT sls_cust_id) / any_value(size) AS retention,
       sum(sls_sales)::BIGINT AS total_sales
FROM lines JOIN sizes USING (cohort) GROUP BY cohort, month
"""

PRODUCT_PAIRS = """WITH baskets AS (
  SELECT DISTINCT sls_ord_num AS ord, upper(rtrim(sls_prd_key)) AS product
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
totals AS (SELECT product, count(*)::BIGINT AS orders FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*)::BIGINT AS pair_orders
  FROM baskets a JOIN baskets b ON a.ord = b.ord AND a.product < b.product GROUP BY 1, 2
)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders::DOUBLE * (SELECT count(DISTINCT ord) FROM baskets) / a.orders / b.orders AS lift
FROM pairs JOIN totals a ON a.product = product_a JOIN totals b ON b.product = product_b
"""

NUMBER_MONTHS = f"""{SILVER_CTES},
numbered AS (
  SELECT *, TRY_CAST(regexp_extract(upper(trim(sls_ord_num)), '^OD([0-9]{{1,18}})$', 1) AS BIGINT) AS num
  FROM silver_sales
),
issued AS (
  SELECT n.*, (SELECT CAST(date_trunc('month', arg_max(r.ser_month, (r.ser_first_num, r.ser_month))) AS DATE)
               FROM crm_ord_series r WHERE r.ser_first_num <= n.num) AS number_month
  FROM numbered n
)"""

DQ_LATE_SALES_LINES = f"""WITH {NUMBER_MONTHS}
SELECT sls_ord_num, sls_prd_key, sls_order_dt, number_month,
       date_diff('month', sls_order_dt, number_month)::INTEGER AS months_late
FROM issued WHERE date_trunc('month', sls_order_dt) < number_month
"""

LATE_SALES_SHARE_MONTHLY = f"""WITH {NUMBER_MONTHS}
SELECT number_month,
       count(*) FILTER (date_trunc('month', sls_order_dt) < number_month)::BIGINT AS late_lines,
       count(*)::BIGINT AS line_count,
       count(*) FILTER (date_trunc('month', sls_order_dt) < number_month) / count(*) AS late_share
FROM issued GROUP BY 1
"""

CUSTOMER_RFM_SCORES = f"""
SELECT customer_key, customer_id,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT
         AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
         AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales NULLS FIRST) - 1) // count(*) OVER ())::INT
         AS money_score
FROM ({REPORT_CUSTOMERS}) r WHERE last_order_date IS NOT NULL
"""
