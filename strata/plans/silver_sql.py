"""Reference SQL of the silver tables, in DuckDB dialect.

Each constant computes one silver table from the raw tables registered as
views under their own names.  The test suite runs them in DuckDB and
compares the results with the Spark builders in :mod:`strata.plans.silver`.
"""

# Load clock of the reference results.
AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

SILVER_CUSTOMERS = f"""
SELECT cst_id, cst_key,
       trim(cst_firstname) AS cst_firstname,
       trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       {AS_OF} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
               cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
               cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) ranked
WHERE rn = 1
"""

SILVER_PRODUCTS = f"""
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0)::BIGINT AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY upper(rtrim(prd_key))
           ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) - 1
         AS prd_end_dt,
       {AS_OF} AS dwh_create_date
FROM crm_prd_info
"""


def _sales(price: str, date_fn: str) -> str:
    def d(c: str) -> str:
        return (
            f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
            f"THEN CAST({date_fn}(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END AS {c}"
        )

    return f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {d('sls_order_dt')}, {d('sls_ship_dt')}, {d('sls_due_dt')},
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR sls_sales != sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END::INTEGER AS sls_sales,
       sls_quantity,
       ({price})::INTEGER AS sls_price,
       {AS_OF} AS dwh_create_date
FROM crm_sales_details
"""


SILVER_SALES = _sales(
    "CASE WHEN sls_price IS NULL OR sls_price <= 0 "
    "THEN sls_price // nullif(sls_quantity, 0) ELSE sls_price END",
    "strptime",
)

SILVER_SALES_DERIVED_PRICE = _sales(
    "CASE WHEN sls_price IS NULL OR sls_price = 0 THEN sls_sales // nullif(sls_quantity, 0) "
    "WHEN sls_price < 0 THEN abs(sls_price) ELSE sls_price END",
    "strptime",
)

SILVER_SALES_LENIENT_DATES = _sales(
    "CASE WHEN sls_price IS NULL OR sls_price <= 0 "
    "THEN sls_price // nullif(sls_quantity, 0) ELSE sls_price END",
    "try_strptime",
)

SILVER_DEMOGRAPHICS = f"""
SELECT CASE WHEN length(rtrim(cid)) > 10 THEN substring(trim(cid), 4) ELSE cid END AS cid,
       CASE WHEN bdate <= {AS_OF} THEN bdate END AS bdate,
       CASE upper(trim(replace(gen, chr(13), ''))) WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen,
       {AS_OF} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE upper(trim(replace(cntry, chr(13), '')))
            WHEN 'US' THEN 'United States' WHEN 'USA' THEN 'United States'
            WHEN 'UNITED STATES' THEN 'United States'
            WHEN 'DE' THEN 'Germany' WHEN 'GERMANY' THEN 'Germany'
            WHEN 'FRANCE' THEN 'France' WHEN 'AUSTRALIA' THEN 'Australia'
            WHEN 'UNITED KINGDOM' THEN 'United Kingdom' WHEN 'CANADA' THEN 'Canada'
            ELSE 'n/a' END AS cntry,
       {AS_OF} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES = f"""
SELECT id, cat, sub_cat, replace(maintenance, chr(13), '') AS maintenance,
       {AS_OF} AS dwh_create_date
FROM erp_px_cat_g1v2
"""

# Every silver table as common table expressions, for the queries built on them.
SILVER_CTES = f"""
silver_customers AS ({SILVER_CUSTOMERS}),
silver_products AS ({SILVER_PRODUCTS}),
silver_sales AS ({SILVER_SALES}),
silver_demographics AS ({SILVER_DEMOGRAPHICS}),
silver_locations AS ({SILVER_LOCATIONS}),
silver_categories AS ({SILVER_CATEGORIES})
"""
