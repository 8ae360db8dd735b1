"""Full-refresh loads of the stored warehouse and its quality checks.

The warehouse lives in a :class:`strata.sources.storage.TableStore`:
``bronze/<table>`` and ``silver/<table>`` are stored tables, each replaced
atomically by a load; gold is published as catalog views recomputed from the
newest silver rows on every read; check results are stored under
``checks``; every load appends to the load log.

Each load reports one row per table (layer, table, status, rows, rejected
rows, seconds).  A failing table is logged as ``failed`` with its error
before the load raises, and tables already replaced keep their new complete
contents while the others keep their previous ones, so rerunning the whole
refresh converges to the result of one clean run.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.jobs import incremental
from strata.plans import gold, quality
from strata.plans.clock import DEFAULT_AS_OF, AsOf
from strata.plans.gold_views import GOLD_VIEWS
from strata.plans.model import RAW_TABLES, SILVER_BUILDERS, SalesWarehouse
from strata.plans.reports import order_month, report_sales_monthly, restated_months
from strata.plans.shared_scan import SILVER_RULES, count_of, findings, rows_of
from strata.sources.csv import read_csv, reject_reason, split_rejects
from strata.sources.storage import TableStore, shared_root, write_once
from strata.sources.tables import read_parquet_table, schema_of

LOAD_LOG = "audit/load_log"
LOAD_LOG_SCHEMA = (
    "run_no BIGINT, layer STRING, table_name STRING, status STRING, row_count BIGINT, "
    "rejected_rows BIGINT, error_message STRING, started_at TIMESTAMP_NTZ, seconds DOUBLE"
)
REPORT_COLUMNS = ["layer", "table_name", "status", "row_count", "rejected_rows", "seconds"]

# Most rejected lines a table may have and still load.
MAX_REJECTS = 10


class LoadError(RuntimeError):
    """A table failed to load; ``log`` holds the load's log rows so far."""

    def __init__(self, message: str, log: list[dict]) -> None:
        super().__init__(message)
        self.log = log


class StoredWarehouse:
    """The stored layers of one warehouse and the names it publishes under.

    ``raw_dir`` optionally points at Parquet copies of the raw extracts to
    use as the bronze layer when no bronze table has been loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "dwh",
        as_of: AsOf = DEFAULT_AS_OF,
        raw_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.store = TableStore(spark, root)
        self.prefix = prefix
        self.as_of = as_of
        self.raw_dir = raw_dir

    def view_name(self, layer: str, name: str) -> str:
        return f"{self.prefix}_{layer}_{name}"

    def bronze(self, name: str) -> DataFrame:
        if self.raw_dir is not None and not self.store.exists(f"bronze/{name}"):
            return read_parquet_table(self.spark, self.raw_dir, name)
        return self.store.read(f"bronze/{name}")

    def silver(self, name: str) -> DataFrame:
        return self.store.read(f"silver/{name}")

    def customer_state(self) -> str:
        """Name of the stored newest row per customer, for the current bronze customers.

        Landed changes are merged into it.  A full load of the bronze table
        starts a new one.
        """
        return f"silver/customer_state_{self.store.version('bronze/crm_cust_info') or 0}"

    def source(self) -> SalesWarehouse:
        """The warehouse built from the current bronze tables and landed customer changes."""
        model = SalesWarehouse(self.bronze, self.as_of)
        state = self.customer_state()
        if self.store.exists(state):
            customers = incremental.customer_table(self.store.read(state), self.as_of)
            model = SalesWarehouse(self.bronze, self.as_of, {"crm_cust_info": customers})
        return model

    def model(self) -> SalesWarehouse:
        """The warehouse over the current silver tables."""
        silver = {name: self.silver(name) for name in RAW_TABLES}
        return SalesWarehouse(self.bronze, self.as_of, silver_tables=silver)

    def publish(self, layer: str, name: str, query: str | None = None) -> None:
        """Define the view of a table in the catalog, for every session.

        It holds ``query`` as text, by default one for the newest committed rows
        of the stored table, so it never has to follow a load.
        """
        query = query or self.store.current_rows_sql(f"{layer}/{name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name(layer, name)} AS {query}")

    def load_log(self) -> DataFrame:
        """One row per load run and table attempted, failed ones with their error."""
        return self.store.appended(LOAD_LOG, LOAD_LOG_SCHEMA)

    def next_run(self) -> int:
        """The number of a new load run: one more than the last logged."""
        return (self.load_log().agg(F.max("run_no")).first()[0] or 0) + 1


def _load_tables(
    wh: StoredWarehouse,
    layer: str,
    load: Callable[[str], tuple[int, int]],
    run_no: int | None,
) -> DataFrame:
    """Load every table of a layer and log it; stop and raise at the first failure.

    ``load`` replaces one table and returns its stored and its rejected rows.
    """
    run_no = run_no or wh.next_run()
    log: list[dict] = []
    failure = None
    for name in RAW_TABLES:
        started, t0 = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), time.monotonic()
        rows = rejected = None
        try:
            rows, rejected = load(name)
        except Exception as exc:
            failure = exc
        log.append({
            "run_no": run_no,
            "layer": layer,
            "table_name": name,
            "status": "failed" if failure else "ok",
            "row_count": rows,
            "rejected_rows": rejected,
            "error_message": (str(failure) or type(failure).__name__) if failure else None,
            "started_at": started,
            "seconds": time.monotonic() - t0,
        })
        if failure:
            break
    report = wh.spark.createDataFrame(log, LOAD_LOG_SCHEMA).coalesce(1)
    wh.store.append(LOAD_LOG, report)
    if failure:
        raise LoadError(f"{layer} {name}: {failure}", log) from failure
    return report.select(REPORT_COLUMNS)


def declare_tables(wh: StoredWarehouse, reset: bool = False) -> DataFrame:
    """Create the twelve typed tables of the bronze and silver layers, empty, where missing.

    With ``reset`` existing ones are emptied too, and the gold objects are
    published over the empty tables.  Reports one row per column, as read
    back from the store.
    """
    empty = {n: wh.spark.createDataFrame([], schema_of(n)) for n in RAW_TABLES}
    columns = []
    for layer in ("bronze", "silver"):
        for name in RAW_TABLES:
            table = f"{layer}/{name}"
            if reset or not wh.store.exists(table):
                df = empty[name]
                if layer == "silver":
                    schema = SILVER_BUILDERS[name](df, wh.as_of).schema
                    df = wh.spark.createDataFrame([], schema)
                wh.store.replace(table, df)
            stored = wh.store.read(table)
            wh.publish(layer, name)
            rows = wh.store.last_commit(table)["row_count"]
            columns += [
                (layer, name, i, column, kind, rows)
                for i, (column, kind) in enumerate(stored.dtypes, 1)
            ]
    if reset:
        publish_views(wh)
    return wh.spark.createDataFrame(
        columns,
        "layer STRING, table_name STRING, column_pos INT, column_name STRING, "
        "data_type STRING, row_count BIGINT",
    )


def remove_old_versions(wh: StoredWarehouse) -> DataFrame:
    """Delete the replaced copies of the bronze and silver tables that this run wrote.

    Reports each table's rows, the copies still stored and the bytes freed.
    More than one copy left means that earlier runs left some, which only
    the owner of the storage removes.  The load log and the rejects stay.
    """
    report = []
    for layer in ("bronze", "silver"):
        for name in RAW_TABLES:
            copies, freed = wh.store.remove_superseded(f"{layer}/{name}")
            rows = wh.store.read(f"{layer}/{name}").count()
            report.append((layer, name, rows, copies, freed))
    return wh.spark.createDataFrame(
        report,
        "layer STRING, table_name STRING, row_count BIGINT, copies_left BIGINT, "
        "bytes_freed BIGINT",
    )


# ---- bronze -------------------------------------------------------------------


def load_bronze(
    wh: StoredWarehouse,
    csv_dir: str,
    max_rejects: int = MAX_REJECTS,
    run_no: int | None = None,
) -> DataFrame:
    """Replace the six bronze tables from ``<csv_dir>/<table>.csv``.

    Good lines are written while the rejected ones are counted (one pass);
    the rejects are stored under ``bronze/<table>__rejects`` in a second
    pass only when there are any now or were any before.  A table with more
    than ``max_rejects`` rejects is not committed: it fails.  ``run_no``
    joins this load to others in the log; by default it is a run of its own.
    """

    def load(name: str) -> tuple[int, int]:
        schema = schema_of(name)
        parsed = read_csv(wh.spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema)
        obs = Observation(f"bronze_{name}_{time.time_ns()}")
        counted = parsed.observe(obs, F.count_if(reject_reason(schema).isNotNull()).alias("bad"))
        good, _ = split_rejects(counted, schema)
        staged = wh.store.stage(f"bronze/{name}", good)
        rejected = int(obs.get["bad"])
        if rejected or wh.store.exists(f"bronze/{name}__rejects"):
            _, bad = split_rejects(parsed, schema)
            wh.store.replace(f"bronze/{name}__rejects", bad)
        if rejected > max_rejects:
            raise ValueError(f"{rejected} rejected lines (max {max_rejects})")
        wh.store.commit(f"bronze/{name}", staged)
        wh.publish("bronze", name)
        return staged.row_count, rejected

    return _load_tables(wh, "bronze", load, run_no)


# ---- silver -------------------------------------------------------------------


def load_silver(wh: StoredWarehouse, run_no: int | None = None) -> DataFrame:
    """Replace the six silver tables from the current bronze tables.

    Rows are counted while written.  A table whose build fails (for
    example an impossible eight-digit sales date) is logged as failed, the
    log is stored, and the load raises.  Gold views show each new table on
    their next read.
    """
    source = wh.source()

    def load(name: str) -> tuple[int, int]:
        _, rows = wh.store.replace(f"silver/{name}", source.silver(name))
        wh.publish("silver", name)
        return rows, 0

    return _load_tables(wh, "silver", load, run_no)


def load_layers(wh: StoredWarehouse, csv_dir: str) -> DataFrame:
    """One load run of the bronze and then the silver layer; returns its report."""
    run_no = wh.next_run()
    bronze = load_bronze(wh, csv_dir, run_no=run_no)
    return bronze.unionByName(load_silver(wh, run_no))


def apply_landed_files(wh: StoredWarehouse, lines: DataFrame) -> None:
    """Bring a loaded warehouse up to date with the landed delta files in ``lines``.

    Sales files are merged into the bronze sales, customer files into the
    newest row per customer; the two silver tables that follow from them are
    replaced when they are behind, and published gold views show the result.
    Files applied since the last full load are skipped.
    """
    store, state = wh.store, wh.customer_state()
    incremental.apply_sales_deltas(store, lines, "bronze/crm_sales_details")
    if not store.exists(state):
        store.replace(state, incremental.customer_state(wh.bronze("crm_cust_info")))
    incremental.apply_customer_deltas(store, lines, state)
    source = wh.source()
    for name, origin in (
        ("crm_sales_details", "bronze/crm_sales_details"),
        ("crm_cust_info", state),
    ):
        incremental.derive(store, f"silver/{name}", origin, lambda name=name: source.silver(name))


# ---- gold ---------------------------------------------------------------------


def publish_views(wh: StoredWarehouse) -> None:
    """Define the dimensions and the fact as views over the silver views."""
    names = {name: wh.view_name("silver", name) for name in RAW_TABLES}
    for name in RAW_TABLES:
        wh.publish("silver", name)
    for name, query in GOLD_VIEWS.items():
        wh.publish("gold", name, query.format(**names))
        names[name] = wh.view_name("gold", name)


def publish_gold(wh: StoredWarehouse) -> DataFrame:
    """Publish the dimensions and the fact as views over the silver tables.

    The views stand in the catalog, where every session finds them, and each
    read computes them from the silver rows committed last, by whichever run.
    Reports the rows each view returns.
    """
    publish_views(wh)
    rows = [(name, wh.spark.table(wh.view_name("gold", name)).count()) for name in GOLD_VIEWS]
    return wh.spark.createDataFrame(rows, "object_name STRING, row_count BIGINT")


# ---- checks -------------------------------------------------------------------

CheckFn = Callable[[SalesWarehouse], DataFrame]

# (name, check) of the star-schema checks.
GOLD_CHECKS: list[tuple[str, CheckFn]] = [
    ("dq_dim_customer_key", lambda m: quality.dq_dim_customer_key(m.dim_customers)),
    ("dq_dim_product_key", lambda m: quality.dq_dim_product_key(m.dim_products)),
    ("dq_fact_orphans",
     lambda m: quality.dq_fact_orphans(m.silver_sales, m.dim_customers, m.dim_products)),
]


def quality_checks_silver(wh: StoredWarehouse) -> DataFrame:
    """Run the sixteen clean-layer checks, store what they find, report counts.

    Each table is read once for all of its checks.  :func:`silver_check_rows`
    returns the stored rows of a check.
    """
    for source in dict.fromkeys(rule.source for rule in SILVER_RULES):
        layer, name = source.split("/")
        table = wh.silver(name) if layer == "silver" else wh.bronze(name)
        rules = [rule for rule in SILVER_RULES if rule.source == source]
        found = findings(table, rules, wh.as_of)
        wh.store.replace(f"checks/{source}", found, partition_by=["check_name"])
    counts = [count_of(wh.store.read(f"checks/{r.source}"), r) for r in SILVER_RULES]
    return reduce(DataFrame.unionByName, counts)


def silver_check_rows(wh: StoredWarehouse, check: str) -> DataFrame:
    """The rows that a clean-layer check returned when it last ran."""
    rule = next(rule for rule in SILVER_RULES if rule.name == check)
    return rows_of(wh.store.read(f"checks/{rule.source}"), rule)


def quality_checks_gold(wh: StoredWarehouse) -> DataFrame:
    """Run the three star-schema checks, store each one's rows, report counts."""
    model = wh.model()
    # Written, as several checks read them.
    model.dim_customers = write_once(model.dim_customers, "dim_customers")
    model.dim_products = write_once(model.dim_products, "dim_products")
    rows = []
    for name, check in GOLD_CHECKS:
        _, n = wh.store.replace(f"checks/{name}", check(model))
        rows.append((name, n))
    return wh.spark.createDataFrame(rows, "check_name STRING, returned_rows BIGINT")


# ---- whole warehouse ----------------------------------------------------------


def full_refresh(wh: StoredWarehouse, csv_dir: str) -> DataFrame:
    """Declare, load bronze and silver, publish gold, run all checks.

    Returns the published fact.  Any failing stage raises and stops the run;
    running it again from the start converges to one clean run's result.
    """
    declare_tables(wh)
    load_layers(wh, csv_dir)
    publish_gold(wh)
    quality_checks_silver(wh)
    quality_checks_gold(wh)
    return wh.spark.table(wh.view_name("gold", "fact_sales"))


def store_gold(wh: StoredWarehouse) -> DataFrame:
    """Store both dimensions, then the fact resolved against the stored dimensions.

    The fact is partitioned by order month (NULL dates in a partition of
    their own), so month filters prune files.  Keys in the stored fact refer
    to the stored dimensions and stay consistent until the next refresh.
    """
    model = wh.model()
    wh.store.replace("gold/dim_customers", model.dim_customers)
    wh.store.replace("gold/dim_products", model.dim_products)
    customers = wh.store.read("gold/dim_customers")
    products = wh.store.read("gold/dim_products")
    fact = gold.fact_sales(model.silver_sales, products, customers)
    fact = fact.withColumn("order_month", order_month())
    # Gathers a month's rows into few files; adaptive execution splits a large month.
    fact = fact.hint("rebalance", "order_month")
    wh.store.replace("gold/fact_sales", fact, partition_by=["order_month"])
    stored = wh.store.read("gold/fact_sales")
    wh.publish("gold", "fact_sales")
    return stored


MONTHLY_REPORT = "gold/report_sales_monthly"


def update_monthly_report(wh: StoredWarehouse) -> DataFrame:
    """Bring the stored monthly sales report up to date with the published fact.

    Returns the months of the old and the new report with their status (see
    :func:`strata.plans.reports.restated_months`); at first every month is new.
    """
    report = report_sales_monthly(wh.spark.table(wh.view_name("gold", "fact_sales")))
    old = wh.store.read(MONTHLY_REPORT) if wh.store.exists(MONTHLY_REPORT) else report.limit(0)
    wh.store.replace(MONTHLY_REPORT, report)
    return restated_months(old, wh.store.read(MONTHLY_REPORT))


# ---- runnable jobs over Parquet copies of the raw extracts ---------------------


def _warehouse(spark: SparkSession, source_dir: str, name: str) -> StoredWarehouse:
    return StoredWarehouse(spark, shared_root(spark, name), raw_dir=source_dir)


def load_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the silver layer from the raw tables; return the load report."""
    return load_silver(_warehouse(spark, source_dir, "load_silver"))


def publish_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, publish the star schema; return each object's row count."""
    wh = _warehouse(spark, source_dir, "publish_gold")
    load_silver(wh)
    return publish_gold(wh)


def quality_checks_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver and run the clean-layer checks; return each check's row count."""
    wh = _warehouse(spark, source_dir, "quality_checks_silver")
    load_silver(wh)
    return quality_checks_silver(wh)


def quality_checks_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, publish gold and run the star-schema checks."""
    wh = _warehouse(spark, source_dir, "quality_checks_gold")
    load_silver(wh)
    return quality_checks_gold(wh)


def store_fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, store the dimensions and the month-partitioned fact; return the fact."""
    wh = _warehouse(spark, source_dir, "store_fact_sales")
    load_silver(wh)
    return store_gold(wh)


def report_sales_restated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and report sales, apply all landed files, and return how the report changed."""
    wh = StoredWarehouse(
        spark, shared_root(spark, "report_sales_restated"), "restated", raw_dir=source_dir
    )
    wh.store.replace("bronze/crm_sales_details", wh.bronze("crm_sales_details"))
    load_silver(wh)
    publish_views(wh)
    update_monthly_report(wh)
    apply_landed_files(wh, read_parquet_table(spark, source_dir, "extract_lines"))
    return update_monthly_report(wh)
