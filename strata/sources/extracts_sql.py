"""Reference SQL of the landed-file parser and inventory, in DuckDB dialect."""


def _parsed(prefix: str, fields: list[tuple[str, str]]) -> str:
    n = len(fields)
    checks_type, checks_len, typed = [], [], []
    for i, (name, kind) in enumerate(fields, start=1):
        v = f"nullif(parts[{i}], '')"
        if kind == "string":
            checks_len.append(f"coalesce(length({v}) <= 50, true)")
            typed.append(f"{v} AS {name}")
        elif kind == "date":
            checks_type.append(
                f"coalesce(regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_strptime({v}, '%Y-%m-%d') IS NOT NULL, true)"
            )
            typed.append(f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) AS {name}")
        else:
            sql_type = "BIGINT" if kind == "bigint" else "INTEGER"
            checks_type.append(
                f"coalesce(regexp_full_match({v}, '-?[0-9]+') "
                f"AND TRY_CAST({v} AS {sql_type}) IS NOT NULL, true)"
            )
            typed.append(f"TRY_CAST({v} AS {sql_type}) AS {name}")
    return f"""
SELECT file_name, line_no, arrived_at, line,
       CASE WHEN len(parts) != {n} THEN 'field_count'
            WHEN NOT ({' AND '.join(checks_type)}) THEN 'type'
            WHEN NOT ({' AND '.join(checks_len)}) THEN 'length' END AS reason,
       {', '.join(typed)}
FROM (SELECT *, string_split(txt, ',') AS parts
      FROM (SELECT DISTINCT ON (file_name, line_no, arrived_at) file_name, line_no, arrived_at,
                   line, regexp_replace(line, '\\r$', '') AS txt
            FROM extract_lines
            WHERE starts_with(file_name, '{prefix}') AND line_no != 1) d
      WHERE txt != '') s
"""


SALES_FIELDS_SQL = [
    ("sls_ord_num", "string"),
    ("sls_prd_key", "string"),
    ("sls_cust_id", "bigint"),
    ("sls_order_dt", "int"),
    ("sls_ship_dt", "int"),
    ("sls_due_dt", "int"),
    ("sls_sales", "int"),
    ("sls_quantity", "int"),
    ("sls_price", "int"),
]

CUSTOMER_FIELDS_SQL = [
    ("cst_id", "bigint"),
    ("cst_key", "string"),
    ("cst_firstname", "string"),
    ("cst_lastname", "string"),
    ("cst_marital_status", "string"),
    ("cst_gndr", "string"),
    ("cst_create_date", "date"),
]

PARSED_SALES_LINES = _parsed("crm/sales_details/", SALES_FIELDS_SQL)
PARSED_CUSTOMER_LINES = _parsed("crm/cust_info/", CUSTOMER_FIELDS_SQL)

EXTRACT_SALES_INGEST = f"""
SELECT file_name, line_no, arrived_at, {', '.join(n for n, _ in SALES_FIELDS_SQL)}
FROM ({PARSED_SALES_LINES}) p WHERE reason IS NULL
"""

EXTRACT_SALES_REJECTS = f"""
SELECT file_name, line_no, arrived_at, line, reason
FROM ({PARSED_SALES_LINES}) p WHERE reason IS NOT NULL
"""

EXTRACT_CUSTOMER_INGEST = f"""
SELECT file_name, line_no, arrived_at, {', '.join(n for n, _ in CUSTOMER_FIELDS_SQL)}
FROM ({PARSED_CUSTOMER_LINES}) p WHERE reason IS NULL
"""

EXTRACT_CUSTOMER_REJECTS = f"""
SELECT file_name, line_no, arrived_at, line, reason
FROM ({PARSED_CUSTOMER_LINES}) p WHERE reason IS NOT NULL
"""

EXTRACT_FILE_INVENTORY = """
WITH d AS (SELECT DISTINCT ON (file_name, line_no, arrived_at) * FROM extract_lines),
per_delivery AS (
  SELECT file_name, arrived_at,
         count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') != '') AS n
  FROM d GROUP BY file_name, arrived_at),
per_file AS (
  SELECT file_name, count(*)::BIGINT AS deliveries, min(arrived_at) AS first_arrived_at,
         max(arrived_at) AS last_arrived_at, arg_min(n, arrived_at)::BIGINT AS data_lines
  FROM per_delivery GROUP BY file_name)
SELECT file_name, split_part(file_name, '/', 2) AS kind,
       CAST(try_strptime(split_part(file_name, '/', 3), '%Y-%m-%d') AS DATE) AS file_date,
       deliveries, first_arrived_at, last_arrived_at, data_lines,
       CAST(CAST(first_arrived_at AS DATE)
            - CAST(try_strptime(split_part(file_name, '/', 3), '%Y-%m-%d') AS DATE) AS INTEGER)
         AS arrival_lag_days
FROM per_file
"""
