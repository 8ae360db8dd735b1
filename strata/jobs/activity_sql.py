"""Reference SQL of the active customers, in DuckDB dialect."""

from strata.sources.extracts_sql import EXTRACT_SALES_INGEST

ACTIVE_CUSTOMERS_MONTHLY = f"""WITH lines AS (
  SELECT sls_cust_id, sls_order_dt FROM crm_sales_details
  UNION ALL SELECT sls_cust_id, sls_order_dt FROM ({EXTRACT_SALES_INGEST}) landed
),
months AS (
  SELECT DISTINCT sls_cust_id, CAST(date_trunc('month',
    try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')) AS DATE) AS month
  FROM lines
  WHERE sls_order_dt BETWEEN 10000000 AND 99999999 AND sls_cust_id IS NOT NULL
)
SELECT m.month AS order_month,
       count(DISTINCT c.sls_cust_id) FILTER (c.month = m.month)::BIGINT AS customer_count,
       count(DISTINCT c.sls_cust_id)::BIGINT AS customer_count_12_months
FROM (SELECT DISTINCT month FROM months WHERE month IS NOT NULL) m
JOIN months c ON c.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY 1
"""
