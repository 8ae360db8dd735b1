"""Declared schemas of the raw extracts and the reader of their Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Raw (bronze) tables: the six source extracts, typed as declared by the sources.
RAW_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost BIGINT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_g1v2": "id STRING, cat STRING, sub_cat STRING, maintenance STRING",
}

# Landed delta files, one row per line of text.
EXTRACT_LINES_SCHEMA = "file_name STRING, line_no INT, line STRING, arrived_at TIMESTAMP_NTZ"

# Maximum length of every text column of the sources.
MAX_TEXT_LENGTH = 50


def schema_of(name: str) -> StructType:
    """The declared schema of a raw table as a StructType."""
    return StructType.fromDDL(RAW_SCHEMAS[name])


def read_parquet_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` projected and cast to its declared schema.

    Only the declared columns are selected, so column pruning reaches the
    scan; casts to an identical type are removed by the optimizer.
    """
    schema = StructType.fromDDL(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else None
    if name == "extract_lines":
        schema = StructType.fromDDL(EXTRACT_LINES_SCHEMA)
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
