"""Distinct counts kept as bitmaps equal a recount."""

from __future__ import annotations

from strata.jobs import activity, activity_sql
from strata.operators import distinct_ids, id_bitmaps
from strata.sources.storage import TableStore
from tests.oracle import assert_same


def test_active_customers_match_reference_sql(spark, sf001, odd_dir):
    for folder in (odd_dir, sf001):
        active = activity.active_customers_monthly(spark, folder)
        assert_same(active, folder, activity_sql.ACTIVE_CUSTOMERS_MONTHLY)


def test_bitmaps_hold_any_whole_number_once(spark):
    ids = [None, 0, -1, 1, 1, 32_767, 32_768, 32_769, -32_768, 2**62, -(2**62), 2**62]
    df = spark.createDataFrame([(g, i) for g in ("a", None) for i in ids], "g string, id long")
    counts = distinct_ids(id_bitmaps(df, ["g"], "id"), ["g"], "n").collect()
    assert {r.g: r.n for r in counts} == {"a": 9, None: 9}


def test_adding_the_same_lines_again_changes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    schema = "sls_cust_id long, sls_order_dt int"
    first = spark.createDataFrame([(1, 20240115), (2, 20240120), (None, 20240120), (3, 0)], schema)
    later = spark.createDataFrame([(1, 20240131), (4, 20240101), (5, 20241201), (6, None)], schema)
    for lines in (first, later, later, first):
        activity.add_customer_months(store, lines)
    rows = activity.active_customers(store).orderBy("order_month").collect()
    assert [tuple(r)[1:] for r in rows] == [(3, 3), (1, 4)]
