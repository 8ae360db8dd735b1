"""Jobs that apply landed delta files to stored tables.

Each run reads the landed lines, keeps each file's earliest delivery, skips
files already applied, quarantines malformed lines, and replaces the target
table atomically.  The applied files and the rejects of a run are logged
under the folder that the run wrote, and count only once that folder is
committed.  So a run stopped half-way is simply redone, a rerun with the same
files changes nothing, and after a full load of the target every file is
applied again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import incremental, silver
from strata.plans.clock import DEFAULT_AS_OF, AsOf, as_of_timestamp
from strata.sources import extracts
from strata.sources.storage import TableStore, shared_root
from strata.sources.tables import read_parquet_table

APPLIED_SCHEMA = "file_name STRING, arrived_at TIMESTAMP_NTZ, folder STRING"


def applied_files(store: TableStore, target: str) -> DataFrame:
    """The files merged into ``target`` since it was last loaded in full."""
    logged = store.appended(f"{target}__applied_files", APPLIED_SCHEMA)
    commits = store.commits(target).select("version", "folder")
    full_loads = commits.join(logged, "folder", "left_anti")
    last = full_loads.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    return logged.join(commits.where(F.col("version") > last), "folder", "left_semi")


def _apply(store: TableStore, target: str, lines: DataFrame, prefix: str, parse, build) -> int:
    """Shared run of a delta application; returns the target's committed version."""
    first = extracts.first_deliveries(lines.where(F.col("file_name").startswith(prefix)))
    pending = first.join(applied_files(store, target), "file_name", "left_anti")
    files = pending.select("file_name", "arrived_at").distinct()
    if files.isEmpty():
        return store.version(target)
    # The parsed deltas feed the merge and the rejects: cut their lineage
    # once (written to the session's checkpoint folder) instead of re-parsing
    # the landed lines for every consumer.
    parsed = parse(pending).checkpoint()
    staged = store.stage(target, build(store.read(target), parsed))
    folder = F.lit(staged.folder).alias("folder")
    store.append(f"{target}__applied_files", files.select("*", folder))
    store.append(f"{target}__rejects", extracts.rejected_rows(parsed).select("*", folder))
    store.commit(target, staged)
    return staged.version


def derive(store: TableStore, target: str, source: str, build: Callable[[], DataFrame]) -> bool:
    """Replace ``target`` by ``build()`` unless it is newer than the table it comes from."""
    made = store.last_commit(target)
    if made is not None and made["committed_at"] > store.last_commit(source)["committed_at"]:
        return False
    store.replace(target, build())
    return True


def apply_sales_deltas(
    store: TableStore, lines: DataFrame, target: str = "crm_sales_details"
) -> int:
    """Merge the landed sales files into the stored raw sales table ``target``."""

    def build(base: DataFrame, parsed: DataFrame) -> DataFrame:
        deltas = extracts.good_rows(parsed, extracts.SALES_FIELDS)
        return incremental.merge_sales(base, deltas)

    return _apply(store, target, lines, extracts.SALES_PREFIX, extracts.sales_lines, build)


def apply_customer_deltas(
    store: TableStore, lines: DataFrame, target: str = "customer_state"
) -> int:
    """Merge the landed customer files into the stored customer state ``target``.

    The state keeps the winning raw row per customer id with its provenance
    (so later changes compare against it by the same rules); the clean
    table is derived from it by :func:`customer_table`.
    """

    def build(state: DataFrame, parsed: DataFrame) -> DataFrame:
        deltas = extracts.good_rows(parsed, extracts.CUSTOMER_FIELDS)
        cands = state.unionByName(incremental.customer_candidates(deltas, True))
        return incremental.newest_customers(cands)

    return _apply(store, target, lines, extracts.CUSTOMER_PREFIX, extracts.customer_lines, build)


def customer_state(raw: DataFrame) -> DataFrame:
    """The customer state of a raw customer extract, before any change."""
    return incremental.newest_customers(incremental.customer_candidates(raw, False))


def customer_table(state: DataFrame, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The clean customer table of a customer state."""
    return silver.clean_customer_columns(state, as_of_timestamp(as_of))


# ---- runnable jobs -------------------------------------------------------------


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, shared_root(spark, name))


def bootstrap_raw_sales(store: TableStore, spark: SparkSession, source_dir: str) -> None:
    """Initial full load of the stored raw sales table, when it is missing."""
    if not store.exists("crm_sales_details"):
        store.replace("crm_sales_details", read_parquet_table(spark, source_dir, "crm_sales_details"))


def bootstrap_customer_state(store: TableStore, spark: SparkSession, source_dir: str) -> None:
    """Initial customer state from the raw customer extract, when it is missing."""
    if not store.exists("customer_state"):
        raw = read_parquet_table(spark, source_dir, "crm_cust_info")
        store.replace("customer_state", customer_state(raw))


def incremental_sales_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw sales table, then merge every landed sales file into it."""
    store = _store(spark, "incremental_sales_merge")
    bootstrap_raw_sales(store, spark, source_dir)
    apply_sales_deltas(store, read_parquet_table(spark, source_dir, "extract_lines"))
    return store.read("crm_sales_details")


def customer_delta_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean customers of the raw extract and merge landed changes into them."""
    store = _store(spark, "customer_delta_upsert")
    bootstrap_customer_state(store, spark, source_dir)
    apply_customer_deltas(store, read_parquet_table(spark, source_dir, "extract_lines"))
    derive(
        store, "customers", "customer_state", lambda: customer_table(store.read("customer_state"))
    )
    return store.read("customers")


def extract_sales_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the well-formed landed sales lines, per delivery."""
    lines = read_parquet_table(spark, source_dir, "extract_lines")
    return extracts.good_rows(extracts.sales_lines(lines), extracts.SALES_FIELDS)


def extract_sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed landed sales lines with the reason."""
    lines = read_parquet_table(spark, source_dir, "extract_lines")
    return extracts.rejected_rows(extracts.sales_lines(lines))


def extract_customer_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the well-formed landed customer lines, per delivery."""
    lines = read_parquet_table(spark, source_dir, "extract_lines")
    return extracts.good_rows(extracts.customer_lines(lines), extracts.CUSTOMER_FIELDS)


def extract_customer_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed landed customer lines with the reason."""
    lines = read_parquet_table(spark, source_dir, "extract_lines")
    return extracts.rejected_rows(extracts.customer_lines(lines))


def extract_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per landed file: deliveries, arrivals, data lines and lag."""
    return extracts.file_inventory(read_parquet_table(spark, source_dir, "extract_lines"))
