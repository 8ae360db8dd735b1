"""Stored loads: atomic versions, failure reporting, reject limits, idempotent merges."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.jobs import incremental, loads, warehouse
from strata.plans.model import RAW_TABLES
from strata.sources.storage import TableStore
from strata.sources.tables import read_parquet_table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_store_keeps_previous_version_until_commit(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(3))
    staged = store.stage("t", spark.range(10))
    assert store.read("t").count() == 3  # staged, not committed
    store.commit("t", staged)
    assert store.read("t").count() == 10 and store.version("t") == 2


def test_stored_tables_are_written_in_the_compact_form(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(3))
    assert all(f.endswith(".zstd.parquet") for f in store.read("t").inputFiles())


def test_leftover_of_a_stopped_run_is_not_read(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(3))
    store.stage("t", spark.range(1000))  # a run that stopped before committing
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5


def test_load_silver_logs_then_raises_on_impossible_date(spark, scratch, sf0001):
    raw = read_parquet_table(spark, sf0001, "crm_sales_details")
    bad = raw.limit(1).withColumn("sls_order_dt", F.lit(20230231))
    wh = loads.StoredWarehouse(spark, scratch, raw_dir=sf0001)
    wh.store.replace("bronze/crm_sales_details", raw.unionByName(bad))
    with pytest.raises(loads.LoadError) as err:
        loads.load_silver(wh)
    status = {r["table_name"]: r["status"] for r in err.value.log}
    assert status["crm_sales_details"] == "failed"
    assert status["crm_cust_info"] == "ok" and status["crm_prd_info"] == "ok"
    failed = wh.load_log().where("status = 'failed'").collect()
    assert [r.table_name for r in failed] == ["crm_sales_details"] and failed[0].error_message


def _write_csv(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_bronze_rejects_and_limit(spark, scratch):
    csv = os.path.join(scratch, "csv")
    header = "id,cat,sub_cat,maintenance"
    for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
                 "erp_loc_a101"):
        _write_csv(os.path.join(csv, f"{name}.csv"), ["h"])
    # Made-up category rows: two malformed lines (a missing field, a text over 50 characters).
    good = [f"C{i},Cat,Sub,Yes" for i in range(5)]
    _write_csv(os.path.join(csv, "erp_px_cat_g1v2.csv"),
               [header, *good, "X1,Cat,Sub", "X2," + "y" * 51 + ",Sub,No"])
    wh = loads.StoredWarehouse(spark, os.path.join(scratch, "wh"))
    log = {r.table_name: r for r in loads.load_bronze(wh, csv).collect()}
    assert log["erp_px_cat_g1v2"].row_count == 5 and log["erp_px_cat_g1v2"].rejected_rows == 2
    reasons = sorted(r.reason for r in wh.store.read("bronze/erp_px_cat_g1v2__rejects").collect())
    assert reasons == ["format", "length"]
    many = [header, *good] + [f"B{i},only-two" for i in range(11)]
    _write_csv(os.path.join(csv, "erp_px_cat_g1v2.csv"), many)
    with pytest.raises(loads.LoadError):
        loads.load_bronze(wh, csv)
    assert wh.store.read("bronze/erp_px_cat_g1v2").count() == 5  # previous contents kept


def test_sales_merge_rerun_changes_nothing(spark, scratch, sf001):
    store = TableStore(spark, scratch)
    incremental.bootstrap_raw_sales(store, spark, sf001)
    lines = read_parquet_table(spark, sf001, "extract_lines")
    first = incremental.apply_sales_deltas(store, lines)
    before = _rows(store.read("crm_sales_details"))
    again = incremental.apply_sales_deltas(store, lines)
    assert again == first
    assert _rows(store.read("crm_sales_details")) == before


def test_store_fact_sales_partitions_by_month(spark, sf0001):
    stored = loads.store_fact_sales_job(spark, sf0001)
    fact = warehouse.fact_sales(spark, sf0001).withColumn("order_month", F.trunc("order_date", "month"))
    assert _rows(stored.select(*fact.columns)) == _rows(fact)
    plan = stored.where(F.col("order_month") == "2020-01-01")._jdf.queryExecution()
    assert "PartitionFilters: [isnotnull(order_month" in plan.executedPlan().toString()


def test_gold_views_show_a_later_silver_load(spark, sf001, scratch):
    wh = loads.StoredWarehouse(spark, scratch, prefix="follow", raw_dir=sf001)
    loads.load_silver(wh)
    loads.publish_gold(wh)
    before = spark.table("follow_gold_fact_sales").count()
    sales = read_parquet_table(spark, sf001, "crm_sales_details")
    wh.store.replace("bronze/crm_sales_details", sales.where("sls_quantity = 1"))
    loads.load_silver(wh)
    assert 0 < spark.table("follow_gold_fact_sales").count() < before


def test_gold_views_show_a_commit_of_another_run_in_any_session(spark, sf0001, scratch):
    wh = loads.StoredWarehouse(spark, scratch, prefix="shared", raw_dir=sf0001)
    loads.load_silver(wh)
    loads.publish_gold(wh)
    model = wh.model()
    for name in ("dim_customers", "dim_products", "fact_sales"):
        assert _rows(spark.table(f"shared_gold_{name}")) == _rows(getattr(model, name))
    other = TableStore(spark, scratch)
    sales = other.read("silver/crm_sales_details")
    other.stage("silver/crm_sales_details", sales.limit(1))  # never committed, so never seen
    other.replace("silver/crm_sales_details", sales.unionByName(sales.limit(50)))
    fact = spark.newSession().table("shared_gold_fact_sales")
    assert fact.count() >= model.fact_sales.count() + 50
    assert _rows(fact) == _rows(wh.model().fact_sales)
    plan = spark.table("shared_silver_crm_sales_details")._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(folder" in plan.toString()


def test_superseded_copies_go_and_others_stay(spark, scratch):
    earlier = TableStore(spark, scratch)
    earlier.replace("t", spark.range(3))
    store = TableStore(spark, scratch)
    for n in (4, 5, 6):
        store.replace("t", spark.range(n))
    copies, freed = store.remove_superseded("t")
    assert copies == 2 and freed > 0  # the current copy and the one of the earlier run
    assert store.remove_superseded("t") == (2, 0)
    assert store.read("t").count() == 6
    store.replace("t", spark.range(7))
    assert store.read("t").count() == 7


def _extracts(path, **tables):
    """CSV extracts with a header line only, except for the given lines."""
    for name in RAW_TABLES:
        _write_csv(os.path.join(path, f"{name}.csv"), ["header", *tables.get(name, [])])
    return path


def test_load_log_keeps_failed_runs_with_their_error(spark, scratch):
    wh = loads.StoredWarehouse(spark, f"{scratch}/wh", prefix="logged")
    loads.load_layers(wh, _extracts(f"{scratch}/csv"))
    partial = f"{scratch}/partial"
    for name in RAW_TABLES[:2]:
        _write_csv(os.path.join(partial, f"{name}.csv"), ["header"])
    with pytest.raises(loads.LoadError):
        loads.load_layers(wh, partial)
    log = wh.load_log().orderBy("started_at").collect()
    assert [r.run_no for r in log] == [1] * 12 + [2] * 3
    assert [r.status for r in log] == ["ok"] * 14 + ["failed"]
    assert log[-1].table_name == RAW_TABLES[2] and log[-1].error_message
    assert log[-1].row_count is None and log[-1].rejected_rows is None


def test_declared_tables_are_typed_and_empty(spark, scratch):
    wh = loads.StoredWarehouse(spark, f"{scratch}/wh", prefix="declared")
    first = _rows(loads.declare_tables(wh))
    assert len(first) == 71
    assert first[("silver", "crm_prd_info", 7, "prd_start_dt", "date", 0)] == 1
    csv = _extracts(f"{scratch}/csv", erp_px_cat_g1v2=["A_B,Cat,Sub,Yes"])
    loads.load_layers(wh, csv)
    loads.declare_tables(wh)
    assert wh.silver("erp_px_cat_g1v2").count() == 1  # only missing tables are made
    assert _rows(loads.declare_tables(wh, reset=True)) == first
    assert wh.silver("erp_px_cat_g1v2").count() == 0
    assert spark.table("declared_gold_fact_sales").count() == 0


def test_landed_files_reach_the_published_fact(spark, scratch):
    """Made-up extracts and delta files, with the fact worked out by hand."""
    csv = _extracts(
        f"{scratch}/csv",
        crm_cust_info=["1,KD1,Ann,Bo,M,F,2020-01-01"],
        crm_prd_info=["1,AA-BB-P1,Thing,5,R,2019-01-01 00:00:00,"],
        crm_sales_details=["OD1,P1,1,20200102,20200103,20200104,10,2,5",
                           "OD2,P1,2,20200102,20200103,20200104,5,1,5"],
    )
    wh = loads.StoredWarehouse(spark, f"{scratch}/wh", prefix="landed")
    loads.load_layers(wh, csv)
    loads.publish_gold(wh)
    sales, customers = "crm/sales_details/2025-11-0{}/a.csv", "crm/cust_info/2025-11-01/a.csv"
    lines = [
        (sales.format(1), 1, "header", "2025-11-01 01:00:00"),
        (sales.format(1), 2, "OD1,P1,1,20200102,20200103,20200104,20,4,5", "2025-11-01 01:00:00"),
        (sales.format(1), 3, "too,short", "2025-11-01 01:00:00"),
        (sales.format(2), 2, "OD3,P1,2,20200102,20200103,20200104,5,1,5", "2025-11-02 01:00:00"),
        (customers, 2, "2,KD2,Cy,Di,S,M,2025-10-01", "2025-11-01 01:00:00"),
    ]
    landed = spark.createDataFrame(lines, "file_name STRING, line_no INT, line STRING, at STRING")
    landed = landed.withColumn("arrived_at", F.to_timestamp_ntz("at")).drop("at")

    def fact():
        rows = spark.table("landed_gold_fact_sales").collect()
        return sorted((r.order_number, r.product_key, r.customer_key, r.sales_amount) for r in rows)

    def restated():
        rows = loads.update_monthly_report(wh).orderBy("order_month").collect()
        return [(str(r.order_month), *tuple(r)[1:]) for r in rows]

    assert fact() == [("OD1", 1, 1, 10), ("OD2", 1, None, 5)]
    assert restated() == [("2020-01-01", 15, 3, 2, 1, 2, None, None, "new")]
    loads.apply_landed_files(wh, landed.where("arrived_at < '2025-11-02'"))
    assert restated() == [("2020-01-01", 25, 5, 2, 2, 2, 15, 2, "restated")]
    assert restated() == [("2020-01-01", 25, 5, 2, 2, 2, 25, 2, "same")]
    assert fact() == [("OD1", 1, 1, 20), ("OD2", 1, 2, 5)]
    for _ in range(2):
        loads.apply_landed_files(wh, landed)
        assert fact() == [("OD1", 1, 1, 20), ("OD2", 1, 2, 5), ("OD3", 1, 2, 5)]
    version = wh.store.version("silver/crm_sales_details")
    loads.apply_landed_files(wh, landed)
    assert wh.store.version("silver/crm_sales_details") == version
    # A full load starts over: every file is applied again.
    loads.load_layers(wh, csv)
    assert fact() == [("OD1", 1, 1, 10), ("OD2", 1, None, 5)]
    loads.apply_landed_files(wh, landed)
    assert fact() == [("OD1", 1, 1, 20), ("OD2", 1, 2, 5), ("OD3", 1, 2, 5)]
