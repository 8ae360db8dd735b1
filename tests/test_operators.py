"""Operators and column functions on small hand-built rows, odd cases included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions import int_to_date, repair_amount, repair_price
from strata.operators import add_surrogate_key, latest_per_key, validity_ranges
from strata.plans import silver


@pytest.mark.parametrize("partitions", [1, 3, 8, 40])
def test_surrogate_keys_are_one_to_n_in_order(spark, partitions):
    rows = [(k % 7 - 3 if k % 5 else None, f"v{k % 4}") for k in range(500)]
    rows += [(None, None), (2, "v1"), (2, "v1")]  # repeated and all-NULL rows
    rows += [(9, f"hot{k}") for k in range(300)] + [(k * 40_000_000, "") for k in range(-50, 50)]
    df = spark.createDataFrame(rows, "a INT, b STRING").repartition(partitions)
    keyed = add_surrogate_key(df, ["a", "b"], "sk")
    got = [(r.sk, r.a, r.b) for r in keyed.orderBy("sk").collect()]
    assert [k for k, _, _ in got] == list(range(1, len(rows) + 1))
    w = Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())
    want = df.select(F.row_number().over(w).alias("sk"), "a", "b").orderBy("sk").collect()
    assert [(r.a, r.b) for r in want] == [(a, b) for _, a, b in got]


def test_surrogate_keys_of_large_numbers_and_text(spark):
    numbers = [2**63 - 1, -(2**63), None, 0, -1, 2**40, 2**40 + 1, -(2**50)]
    texts = ["b", None, "", "abcd2", "abcd10", "é", "ab", "a"]
    for values, kind in ((numbers, "LONG"), (texts, "STRING")):
        df = spark.createDataFrame([(v,) for v in values], f"a {kind}")
        got = [r.a for r in add_surrogate_key(df, ["a"], "sk").orderBy("sk").collect()]
        assert got == [None, *sorted(v for v in values if v is not None)]


def test_building_a_dimension_runs_nothing(spark, sf0001, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from strata.jobs import warehouse

    def refuse(*args, **kwargs):
        raise AssertionError("a write was started")

    monkeypatch.setattr(DataFrameWriter, "parquet", refuse)
    assert warehouse.dim_customers(spark, sf0001).columns[0] == "customer_key"


def test_surrogate_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "a INT")
    assert add_surrogate_key(df, ["a"], "sk").count() == 0


def test_latest_per_key_prefers_newest_then_smallest(spark):
    rows = [
        (1, dt.date(2020, 1, 1), "b"),
        (1, dt.date(2020, 1, 1), "a"),
        (1, None, "0"),
        (2, None, "z"),
        (2, None, "y"),
    ]
    df = spark.createDataFrame(rows, "k INT, d DATE, v STRING")
    out = latest_per_key(df, ["k"], [F.col("d").desc_nulls_last(), F.col("v").asc_nulls_first()])
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, dt.date(2020, 1, 1), "a"),
        (2, None, "y"),
    ]


def test_validity_ranges_tied_start_ends_before_it_begins(spark):
    rows = [
        ("K1", 1, dt.datetime(2020, 1, 1)),
        ("k1 ", 2, dt.datetime(2020, 1, 1)),  # same key ignoring case and trailing space
        ("K1", 3, dt.datetime(2021, 6, 1)),
        (None, 4, dt.datetime(2020, 1, 1)),
        (None, 5, None),
    ]
    df = spark.createDataFrame(rows, "key STRING, id INT, start TIMESTAMP_NTZ")
    out = validity_ranges(df, F.upper(F.rtrim("key")), "start", ["id"], "end")
    ends = {r.id: r.end for r in out.collect()}
    assert ends == {
        1: dt.date(2019, 12, 31),
        2: dt.date(2021, 5, 31),
        3: None,
        5: dt.date(2019, 12, 31),
        4: None,
    }


def test_impossible_date_fails_or_becomes_null(spark):
    df = spark.createDataFrame([(20230231,), (20230228,), (2023022,), (-1,), (None,)], "d INT")
    lenient = [r[0] for r in df.select(int_to_date("d", "null")).collect()]
    assert lenient == [None, dt.date(2023, 2, 28), None, None, None]
    with pytest.raises(Exception):
        df.select(int_to_date("d")).collect()


def test_every_day_of_the_calendar_is_read_without_parsing_text(spark):
    """Reading dates as text took most of the time of cleaning sales lines."""
    df = spark.range(18991301, 19050101).union(spark.range(20230000, 20250000))
    days = df.select(F.col("id").cast("int").alias("d")).select("d", int_to_date("d", "null").alias("day"))
    found = {r.d: r.day for r in days.where("day IS NOT NULL").collect()}
    spans = ((dt.date(1900, 1, 1), dt.date(1905, 1, 1)), (dt.date(2023, 1, 1), dt.date(2025, 1, 1)))
    every = [a + dt.timedelta(n) for a, b in spans for n in range((b - a).days)]
    assert found == {int(day.strftime("%Y%m%d")): day for day in every}
    assert "gettimestamp" not in days._jdf.queryExecution().optimizedPlan().toString()


def test_price_rules(spark):
    rows = [(20, 2, None), (20, 2, 0), (14, 2, -7), (20, 0, -10), (None, 2, None), (30, 3, 10)]
    df = spark.createDataFrame(rows, "s INT, q INT, p INT")
    out = df.select(
        repair_price("s", "q", "p", "derive").alias("derived"),
        repair_price("s", "q", "p").alias("as_written"),
        repair_amount("s", "q", "p").alias("amount"),
    ).collect()
    assert [r.derived for r in out] == [10, 10, 7, 10, None, 10]
    assert [r.as_written for r in out] == [None, 0, -3, None, None, 10]
    assert [r.amount for r in out] == [20, 0, 14, 0, None, 30]


def test_silver_sales_fails_on_impossible_date(spark):
    raw = spark.createDataFrame(
        [("SO1", "P1", 1, 20230231, 20230301, 20230305, 10, 1, 10)],
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT",
    )
    with pytest.raises(Exception):
        silver.silver_sales(raw).collect()
    lenient = silver.silver_sales(raw, on_invalid_date="null").collect()
    assert lenient[0].sls_order_dt is None


def test_surrogate_keys_do_not_depend_on_exchange_reuse(spark):
    reuse = "spark.sql.exchange.reuse"
    sample = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(reuse, "false")
    spark.conf.set(sample, "2")
    try:
        keyed = add_surrogate_key(spark.range(5000).toDF("a").repartition(16), ["a"], "sk")
        assert [r.sk for r in keyed.orderBy("a").collect()] == list(range(1, 5001))
    finally:
        spark.conf.unset(reuse)
        spark.conf.unset(sample)


def test_no_python_in_the_plans(spark, sf001):
    from strata.jobs import warehouse

    for job in (warehouse.fact_sales, warehouse.sales_flat, warehouse.dq_sales_consistency):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_validity_ranges_with_a_hot_key_across_partitions(spark, partitions):
    # One key holds most versions and spans several years.
    rows = [("HOT", i, dt.datetime(2000, 1, 1) + dt.timedelta(days=i // 2)) for i in range(400)]
    rows += [(f"k{i % 9}", 1000 + i, dt.datetime(2001, 1, 1 + i % 20)) for i in range(60)]
    rows += [(None, 2000 + i, None if i % 3 == 0 else dt.datetime(2002, 1, 1 + i)) for i in range(9)]
    df = spark.createDataFrame(rows, "key STRING, id INT, start TIMESTAMP_NTZ")
    df = df.repartition(partitions)
    got = validity_ranges(df, F.col("key"), "start", ["id"], "end")
    w = Window.partitionBy("key").orderBy(F.col("start").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = df.withColumn("end", F.date_sub(F.lead("start").over(w).cast("date"), 1))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
