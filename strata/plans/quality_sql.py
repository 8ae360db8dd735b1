"""Reference SQL of the data-quality checks, in DuckDB dialect."""

from strata.plans.gold_sql import GOLD_CTES
from strata.plans.silver_sql import AS_OF, SILVER_CTES

DQ_CUSTOMER_ID = f"""WITH {SILVER_CTES}
SELECT cst_id, count(*)::BIGINT AS duplicate_count FROM silver_customers
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

DQ_CUSTOMER_KEY_SPACES = f"""WITH {SILVER_CTES}
SELECT cst_key FROM silver_customers WHERE rtrim(cst_key) != trim(cst_key)
"""

DQ_MARITAL_VALUES = f"""WITH {SILVER_CTES}
SELECT min(cst_marital_status) AS cst_marital_status FROM silver_customers
GROUP BY upper(rtrim(cst_marital_status))
"""

DQ_PRODUCT_ID = f"""WITH {SILVER_CTES}
SELECT prd_id, count(*)::BIGINT AS duplicate_count FROM silver_products
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

DQ_PRODUCT_NAME_SPACES = f"""WITH {SILVER_CTES}
SELECT prd_nm FROM silver_products WHERE rtrim(prd_nm) != trim(prd_nm)
"""

DQ_PRODUCT_COST = f"""WITH {SILVER_CTES}
SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL
"""

DQ_PRODUCT_LINE_VALUES = f"""WITH {SILVER_CTES}
SELECT min(prd_line) AS prd_line FROM silver_products GROUP BY upper(rtrim(prd_line))
"""

DQ_PRODUCT_DATE_ORDER = f"""WITH {SILVER_CTES}
SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt
"""

DQ_OPEN_VERSIONS = f"""WITH {SILVER_CTES}
SELECT min(prd_key) AS prd_key,
       count(*) FILTER (WHERE prd_end_dt IS NULL)::BIGINT AS open_versions,
       count(*)::BIGINT AS versions
FROM silver_products GROUP BY upper(rtrim(prd_key))
HAVING count(*) FILTER (WHERE prd_end_dt IS NULL) != 1
"""

DQ_PRODUCT_CATEGORY_ORPHANS = f"""WITH {SILVER_CTES}
SELECT prd_id, cat_id, prd_key FROM silver_products p
WHERE prd_end_dt IS NULL
  AND NOT EXISTS (SELECT 1 FROM silver_categories k
                  WHERE upper(rtrim(k.id)) = upper(rtrim(p.cat_id)))
"""

DQ_RAW_DUE_DATE = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) != 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
"""

DQ_SALES_DATE_ORDER = f"""WITH {SILVER_CTES}
SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

DQ_SALES_CONSISTENCY = f"""WITH {SILVER_CTES}
SELECT row_number() OVER (ORDER BY sls_sales ASC NULLS FIRST, sls_quantity ASC NULLS FIRST,
                          sls_price ASC NULLS FIRST)::BIGINT AS row_pos, *
FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
      WHERE sls_sales != sls_quantity * sls_price
         OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
         OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0) t
"""

DQ_BIRTHDATE_RANGE = f"""WITH {SILVER_CTES}
SELECT DISTINCT bdate FROM silver_demographics
WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF}
"""

DQ_GENDER_VALUES = f"""WITH {SILVER_CTES}
SELECT min(gen) AS gen FROM silver_demographics GROUP BY upper(rtrim(gen))
"""

DQ_COUNTRY_VALUES = f"""WITH {SILVER_CTES}
SELECT row_number() OVER (ORDER BY cntry ASC NULLS FIRST)::BIGINT AS row_pos, cntry
FROM (SELECT min(cntry) AS cntry FROM silver_locations GROUP BY upper(rtrim(cntry))) t
"""

DQ_CATEGORY_SPACES = f"""WITH {SILVER_CTES}
SELECT * FROM silver_categories
WHERE rtrim(cat) != trim(cat) OR rtrim(sub_cat) != trim(sub_cat)
   OR rtrim(maintenance) != trim(maintenance)
"""

DQ_MAINTENANCE_VALUES = f"""WITH {SILVER_CTES}
SELECT min(maintenance) AS maintenance FROM silver_categories GROUP BY upper(rtrim(maintenance))
"""

DQ_WHITESPACE_BOTH_EDGES = f"""WITH {SILVER_CTES}
SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name,
       count(*) FILTER (WHERE cst_key != trim(cst_key))::BIGINT AS offending_rows
FROM silver_customers
UNION ALL SELECT 'crm_cust_info', 'cst_firstname',
       count(*) FILTER (WHERE cst_firstname != trim(cst_firstname)) FROM silver_customers
UNION ALL SELECT 'crm_cust_info', 'cst_lastname',
       count(*) FILTER (WHERE cst_lastname != trim(cst_lastname)) FROM silver_customers
UNION ALL SELECT 'crm_prd_info', 'prd_nm',
       count(*) FILTER (WHERE prd_nm != trim(prd_nm)) FROM silver_products
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat',
       count(*) FILTER (WHERE cat != trim(cat)) FROM silver_categories
UNION ALL SELECT 'erp_px_cat_g1v2', 'sub_cat',
       count(*) FILTER (WHERE sub_cat != trim(sub_cat)) FROM silver_categories
UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance',
       count(*) FILTER (WHERE maintenance != trim(maintenance)) FROM silver_categories
"""

DQ_CUSTOMER_LOOKUP_GAPS = f"""WITH {SILVER_CTES}
SELECT * FROM (
  SELECT c.cst_id, c.cst_key,
         NOT EXISTS (SELECT 1 FROM silver_demographics d
                     WHERE upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))) AS missing_demographics,
         NOT EXISTS (SELECT 1 FROM silver_locations l
                     WHERE upper(rtrim(l.cid)) = upper(rtrim(c.cst_key))) AS missing_location
  FROM silver_customers c) t
WHERE missing_demographics OR missing_location
"""

DQ_DIM_CUSTOMER_KEY = f"""WITH {GOLD_CTES}
SELECT customer_key, count(*)::BIGINT AS duplicate_count FROM dim_customers
GROUP BY customer_key HAVING count(*) > 1
"""

DQ_DIM_PRODUCT_KEY = f"""WITH {GOLD_CTES}
SELECT product_key, count(*)::BIGINT AS duplicate_count FROM dim_products
GROUP BY product_key HAVING count(*) > 1
"""

DQ_DIM_CUSTOMER_ID_REPEATS = f"""WITH {GOLD_CTES}
SELECT customer_id, count(*)::BIGINT AS duplicate_count FROM dim_customers
GROUP BY customer_id HAVING count(*) > 1
"""

DQ_DIM_PRODUCT_NUMBER_REPEATS = f"""WITH {GOLD_CTES}
SELECT min(product_number) AS product_number, count(*)::BIGINT AS duplicate_count
FROM dim_products GROUP BY upper(rtrim(product_number)) HAVING count(*) > 1
"""

DQ_FACT_ORPHANS = f"""WITH {GOLD_CTES}
SELECT f.*,
       c.customer_key AS c_customer_key, c.customer_id AS c_customer_id,
       c.customer_number AS c_customer_number, c.first_name AS c_first_name,
       c.last_name AS c_last_name, c.country AS c_country, c.marital_status AS c_marital_status,
       c.gender AS c_gender, c.birthdate AS c_birthdate, c.create_date AS c_create_date,
       p.product_key AS p_product_key, p.product_id AS p_product_id,
       p.product_number AS p_product_number, p.product_name AS p_product_name,
       p.category_id AS p_category_id, p.category AS p_category,
       p.subcategory AS p_subcategory, p.maintenance AS p_maintenance, p.cost AS p_cost,
       p.product_line AS p_product_line, p.start_date AS p_start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
LEFT JOIN dim_products p ON p.product_key = f.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL
"""

DQ_FACT_ROW_BALANCE = f"""WITH {GOLD_CTES}
SELECT s.n AS silver_rows, f.n AS fact_rows, (f.n - s.n)::BIGINT AS extra_rows,
       f.up AS unmatched_product, f.uc AS unmatched_customer
FROM (SELECT count(*)::BIGINT AS n FROM silver_sales) s,
     (SELECT count(*)::BIGINT AS n,
             count(*) FILTER (WHERE product_key IS NULL)::BIGINT AS up,
             count(*) FILTER (WHERE customer_key IS NULL)::BIGINT AS uc FROM fact_sales) f
"""
