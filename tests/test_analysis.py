"""The sales analyses match their reference SQL, on clean and odd data."""

from __future__ import annotations

import pytest

from strata.jobs import analysis
from strata.plans import analysis_sql
from strata.plans.analysis import dq_late_sales_lines, late_sales_share_monthly
from tests.oracle import assert_same

NAMES = [
    "report_category_monthly",
    "sales_margin_monthly",
    "customer_cohort_retention",
    "product_pairs",
    "dq_late_sales_lines",
    "late_sales_share_monthly",
    "customer_rfm_scores",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, odd_dir, name):
    for folder in (odd_dir, sf001):
        assert_same(getattr(analysis, name)(spark, folder), folder, getattr(analysis_sql, name.upper()))


def test_order_numbers_meet_only_nearby_months_of_a_long_register(spark):
    """Numbers are joined on their place in the register, whatever its length and gaps."""
    register = spark.sql(
        "SELECT CAST(id * id AS INT) AS ser_first_num, "
        "add_months(DATE'1000-01-01', CAST(id AS INT)) AS ser_month FROM range(3, 2000) "
        "UNION ALL SELECT 16, DATE'1000-02-01'"
    )
    sales = spark.sql(
        "SELECT concat(' od', n) AS sls_ord_num, 'P' AS sls_prd_key, DATE'1000-01-31' AS sls_order_dt "
        "FROM VALUES ('8'), ('9'), ('24'), ('25'), ('1000000'), ('999999999999999999'), ('x') AS t(n)"
    )
    late = dq_late_sales_lines(sales, register)
    found = {r["sls_ord_num"]: r["months_late"] for r in late.collect()}
    assert found == {
        " od9": 3, " od24": 4, " od25": 5, " od1000000": 1000, " od999999999999999999": 1999
    }
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert ("HashJoin" in plan or "SortMergeJoin" in plan) and "NestedLoopJoin" not in plan


def test_share_of_late_lines_with_an_empty_register(spark):
    """Without a register no line has a number month, and every line is still counted."""
    register = spark.createDataFrame([], "ser_first_num INT, ser_month DATE")
    sales = spark.sql("SELECT 'OD7' AS sls_ord_num, DATE'2020-01-01' AS sls_order_dt FROM range(4)")
    share = late_sales_share_monthly(sales, register)
    assert [tuple(r) for r in share.collect()] == [(None, 0, 4, 0.0)]
    assert "array_max" not in share._jdf.queryExecution().optimizedPlan().toString()
