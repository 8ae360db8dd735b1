"""Repurchase scores beat the overall share and use no line after the cutoff."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans.model import SalesWarehouse
from strata.plans.repurchase import CUTOFF, customer_repurchase_score, customers_before


def test_scores_beat_the_overall_share(spark, sf001):
    sales = SalesWarehouse.from_parquet(spark, sf001).silver_sales
    found = customer_repurchase_score(sales).toPandas()
    past = customers_before(sales, CUTOFF, -3).toPandas()
    bought = found["bought_next"].astype(float)
    error = ((found["score"] - bought) ** 2).mean()
    assert error <= ((past["bought_next"].astype(float).mean() - bought) ** 2).mean()
    assert found["customer_id"].is_unique and found["score"].between(0, 1).all()

    earlier = customer_repurchase_score(sales.where(F.col("sls_order_dt") < F.lit(CUTOFF))).toPandas()
    scores = earlier.set_index("customer_id")["score"]
    assert (scores.sort_index() - found.set_index("customer_id")["score"].sort_index()).abs().max() < 1e-12


def test_nothing_to_learn_from(spark, sf001):
    sales = SalesWarehouse.from_parquet(spark, sf001).silver_sales
    assert customer_repurchase_score(sales.limit(0)).count() == 0
