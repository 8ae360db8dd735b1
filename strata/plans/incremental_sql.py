"""Reference SQL of the incremental merges, in DuckDB dialect."""

from strata.plans.silver_sql import AS_OF
from strata.sources.extracts_sql import EXTRACT_CUSTOMER_INGEST, EXTRACT_SALES_INGEST

INCREMENTAL_SALES_MERGE = f"""
WITH good AS ({EXTRACT_SALES_INGEST}),
first AS (SELECT file_name, min(arrived_at) AS a FROM extract_lines
          WHERE starts_with(file_name, 'crm/sales_details/') GROUP BY file_name),
deltas AS (SELECT g.* FROM good g JOIN first f ON g.file_name = f.file_name AND g.arrived_at = f.a),
keyed AS (SELECT *, upper(rtrim(sls_ord_num)) AS k1, upper(rtrim(sls_prd_key)) AS k2 FROM deltas),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k1, k2
        ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
    FROM keyed WHERE k1 IS NOT NULL AND k2 IS NOT NULL) t WHERE rn = 1)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price
FROM crm_sales_details b
WHERE NOT EXISTS (SELECT 1 FROM winners w
                  WHERE w.k1 = upper(rtrim(b.sls_ord_num)) AND w.k2 = upper(rtrim(b.sls_prd_key)))
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price FROM winners
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price FROM keyed WHERE k1 IS NULL OR k2 IS NULL
"""

CUSTOMER_DELTA_UPSERT = f"""
WITH good AS ({EXTRACT_CUSTOMER_INGEST}),
first AS (SELECT file_name, min(arrived_at) AS a FROM extract_lines
          WHERE starts_with(file_name, 'crm/cust_info/') GROUP BY file_name),
deltas AS (SELECT g.* FROM good g JOIN first f ON g.file_name = f.file_name AND g.arrived_at = f.a),
cands AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
         cst_create_date, 0 AS from_delta, NULL::TIMESTAMP AS arrived_at, NULL::INTEGER AS line_no
  FROM crm_cust_info
  UNION ALL
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
         cst_create_date, 1, arrived_at, line_no FROM deltas),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
      from_delta DESC, arrived_at DESC NULLS LAST, line_no DESC NULLS LAST,
      cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
      cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM cands WHERE cst_id IS NOT NULL)
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date, {AS_OF} AS dwh_create_date
FROM ranked WHERE rn = 1
"""
