"""The sales warehouse composed from the builders.

``SalesWarehouse`` holds the raw tables (or already stored silver tables)
and exposes every layer as a lazily built DataFrame, so one query plan runs
from the raw scans to its result and Catalyst prunes what a query does not
use.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.plans.clock import DEFAULT_AS_OF, AsOf
from strata.sources.tables import read_parquet_table

# In load order.
RAW_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_loc_a101",
    "erp_cust_az12",
    "erp_px_cat_g1v2",
)

# Silver table name -> (raw table it is cleaned from, builder).
SILVER_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "crm_cust_info": silver.silver_customers,
    "crm_prd_info": silver.silver_products,
    "crm_sales_details": silver.silver_sales,
    "erp_cust_az12": silver.silver_demographics,
    "erp_loc_a101": silver.silver_locations,
    "erp_px_cat_g1v2": silver.silver_categories,
}


class SalesWarehouse:
    """Every layer of the sales warehouse over one set of inputs."""

    def __init__(
        self,
        raw: Callable[[str], DataFrame],
        as_of: AsOf = DEFAULT_AS_OF,
        silver_tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self._raw = raw
        self.as_of = as_of
        self._silver = dict(silver_tables or {})

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, source_dir: str, as_of: AsOf = DEFAULT_AS_OF
    ) -> SalesWarehouse:
        """Raw tables read from ``<source_dir>/<table>.parquet``."""
        return cls(lambda name: read_parquet_table(spark, source_dir, name), as_of)

    def raw(self, name: str) -> DataFrame:
        return self._raw(name)

    def silver(self, name: str) -> DataFrame:
        """The silver table ``name``: stored if given, else built from raw."""
        if name not in self._silver:
            self._silver[name] = SILVER_BUILDERS[name](self.raw(name), self.as_of)
        return self._silver[name]

    @property
    def silver_customers(self) -> DataFrame:
        return self.silver("crm_cust_info")

    @property
    def silver_products(self) -> DataFrame:
        return self.silver("crm_prd_info")

    @property
    def silver_sales(self) -> DataFrame:
        return self.silver("crm_sales_details")

    @property
    def silver_demographics(self) -> DataFrame:
        return self.silver("erp_cust_az12")

    @property
    def silver_locations(self) -> DataFrame:
        return self.silver("erp_loc_a101")

    @property
    def silver_categories(self) -> DataFrame:
        return self.silver("erp_px_cat_g1v2")

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(
            self.silver_customers, self.silver_demographics, self.silver_locations
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver_products, self.silver_categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.silver_sales, self.dim_products, self.dim_customers)

    @cached_property
    def sales_flat(self) -> DataFrame:
        return gold.sales_flat(self.silver_sales, self.dim_products, self.dim_customers)
