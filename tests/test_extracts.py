"""Landed-file parsing, inventory and incremental merges against reference SQL."""

from __future__ import annotations

import pytest

from strata.jobs import incremental as jobs
from strata.plans import incremental_sql
from strata.sources import extracts_sql
from tests.oracle import assert_same

CASES = {
    "extract_sales_ingest": (jobs.extract_sales_ingest, extracts_sql.EXTRACT_SALES_INGEST),
    "extract_sales_rejects": (jobs.extract_sales_rejects, extracts_sql.EXTRACT_SALES_REJECTS),
    "extract_customer_ingest": (jobs.extract_customer_ingest, extracts_sql.EXTRACT_CUSTOMER_INGEST),
    "extract_customer_rejects": (
        jobs.extract_customer_rejects,
        extracts_sql.EXTRACT_CUSTOMER_REJECTS,
    ),
    "extract_file_inventory": (jobs.extract_file_inventory, extracts_sql.EXTRACT_FILE_INVENTORY),
    "incremental_sales_merge": (
        jobs.incremental_sales_merge,
        incremental_sql.INCREMENTAL_SALES_MERGE,
    ),
    "customer_delta_upsert": (jobs.customer_delta_upsert, incremental_sql.CUSTOMER_DELTA_UPSERT),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)


# Made up for the test: landed lines whose number or date field ends in a line break.
FIELDS = "OD1,P1,{customer},20250101,20250102,20250103,10,1,10"
BREAKS = {
    FIELDS.format(customer="1"): None,
    FIELDS.format(customer="1") + "\r": None,
    FIELDS.format(customer="1") + "\r\r": "type",
    FIELDS.format(customer="1\r"): "type",
    FIELDS.format(customer="1\n"): "type",
    FIELDS.format(customer="-1"): None,
    FIELDS.format(customer="+1"): "type",
    FIELDS.format(customer=" 1"): "type",
}
