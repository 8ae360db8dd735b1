"""Reference SQL of the star schema and the reports, in DuckDB dialect.

Built on :data:`strata.plans.silver_sql.SILVER_CTES`; text keys are compared
as ``upper(rtrim(key))``.  Surrogate keys use a global ``row_number``, which
is fine for a reference on one machine (the Spark builders avoid it).
"""

from strata.plans.silver_sql import SILVER_CTES

GOLD_CTES = f"""
{SILVER_CTES},
dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
           first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
           marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST,
           create_date ASC NULLS FIRST)::BIGINT AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
           c.cst_firstname AS first_name, c.cst_lastname AS last_name,
           l.cntry AS country, c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
    LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))) j
),
dim_products AS (
  SELECT row_number() OVER (ORDER BY product_id ASC NULLS FIRST, product_number ASC NULLS FIRST,
           product_name ASC NULLS FIRST, category_id ASC NULLS FIRST, category ASC NULLS FIRST,
           subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST, cost ASC NULLS FIRST,
           product_line ASC NULLS FIRST, start_date ASC NULLS FIRST)::BIGINT AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, k.cat AS category, k.sub_cat AS subcategory,
           k.maintenance AS maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
           p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id)) = upper(rtrim(k.id))
    WHERE p.prd_end_dt IS NULL) j
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
)
"""

DIM_CUSTOMERS = f"WITH {GOLD_CTES} SELECT * FROM dim_customers"

DIM_PRODUCTS = f"WITH {GOLD_CTES} SELECT * FROM dim_products"

FACT_SALES = f"WITH {GOLD_CTES} SELECT * FROM fact_sales"

SALES_FLAT = f"""WITH {GOLD_CTES}
SELECT f.order_number, f.order_date, f.shipping_date, f.due_date, f.sales_amount, f.quantity,
       f.price, c.customer_key, c.customer_id, c.customer_number, c.first_name, c.last_name,
       c.country, c.marital_status, c.gender, c.birthdate,
       p.product_key, p.product_id, p.product_number, p.product_name, p.category_id, p.category,
       p.subcategory, p.maintenance, p.cost, p.product_line, p.start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
"""

REPORT_SALES_MONTHLY = f"""WITH {GOLD_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_number)::BIGINT AS order_count,
       count(DISTINCT customer_key)::BIGINT AS customer_count, count(*)::BIGINT AS line_count
FROM fact_sales GROUP BY 1
"""

REPORT_CUSTOMERS = f"""WITH {GOLD_CTES}
SELECT c.customer_key, c.customer_id, c.customer_number, c.country,
       count(DISTINCT f.order_number)::BIGINT AS order_count,
       sum(f.sales_amount)::BIGINT AS total_sales, sum(f.quantity)::BIGINT AS total_quantity,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM dim_customers c LEFT JOIN fact_sales f ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_id, c.customer_number, c.country
"""

REPORT_PRODUCTS = f"""WITH {GOLD_CTES}
SELECT p.product_key, p.product_number, p.product_name, p.category,
       count(DISTINCT f.order_number)::BIGINT AS order_count,
       count(DISTINCT f.customer_key)::BIGINT AS customer_count,
       sum(f.sales_amount)::BIGINT AS total_sales, sum(f.quantity)::BIGINT AS total_quantity,
       max(f.order_date) AS last_order_date
FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
GROUP BY p.product_key, p.product_number, p.product_name, p.category
"""

SALES_BY_COUNTRY_CATEGORY = f"""WITH {GOLD_CTES}
SELECT c.country, p.category,
       sum(f.sales_amount)::BIGINT AS total_sales, sum(f.quantity)::BIGINT AS total_quantity,
       count(DISTINCT f.order_number)::BIGINT AS order_count, count(*)::BIGINT AS line_count
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY c.country, p.category
"""
