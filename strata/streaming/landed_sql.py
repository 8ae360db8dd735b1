"""Reference SQL of the streaming results once all landed lines are processed."""

from strata.sources.extracts_sql import EXTRACT_CUSTOMER_INGEST, EXTRACT_SALES_INGEST


def _first_delivery(ingest: str, prefix: str) -> str:
    return f"""
SELECT g.* FROM ({ingest}) g
JOIN (SELECT file_name, min(arrived_at) AS a FROM extract_lines
      WHERE starts_with(file_name, '{prefix}') GROUP BY file_name) f
  ON g.file_name = f.file_name AND g.arrived_at = f.a
"""


STREAMING_SALES_INGEST = _first_delivery(EXTRACT_SALES_INGEST, "crm/sales_details/")

STREAMING_SALES_MONTHLY = f"""
SELECT CAST(date_trunc('month', CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
         THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END) AS DATE) AS order_month,
       count(*)::BIGINT AS line_count, sum(sls_quantity)::BIGINT AS total_quantity,
       sum(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                     OR sls_sales != sls_quantity * abs(sls_price)
                THEN sls_quantity * abs(sls_price) ELSE sls_sales END)::BIGINT AS total_sales
FROM ({STREAMING_SALES_INGEST}) s GROUP BY 1
"""

STREAMING_CUSTOMER_LATEST = f"""
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date, arrived_at AS dwh_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
          arrived_at DESC, line_no DESC, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
          cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST,
          cst_gndr ASC NULLS FIRST) AS rn
      FROM ({_first_delivery(EXTRACT_CUSTOMER_INGEST, "crm/cust_info/")}) d
      WHERE cst_id IS NOT NULL) t
WHERE rn = 1
"""
