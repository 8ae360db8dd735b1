"""Checks that share one scan of a table against the same checks run one by one."""

from __future__ import annotations

from collections import Counter

import pytest

from strata.jobs import loads
from strata.plans import quality
from strata.plans.model import SalesWarehouse
from strata.plans.shared_scan import SILVER_RULES, findings, rows_of
from strata.sources.tables import read_parquet_table


def tables(spark, folder: str):
    """Each table that rules name, built from the raw extracts in ``folder``."""
    model = SalesWarehouse(lambda name: read_parquet_table(spark, folder, name))
    found = {}
    for source in {rule.source for rule in SILVER_RULES}:
        layer, name = source.split("/")
        found[source] = (model.silver if layer == "silver" else model.raw)(name).cache()
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_shared_scan_returns_the_rows_of_every_check(spark, folder, request):
    by_source = tables(spark, request.getfixturevalue(folder))
    returned = 0
    for source, table in by_source.items():
        rules = [rule for rule in SILVER_RULES if rule.source == source]
        found = findings(table, rules).cache()
        for rule in rules:
            rows = rows_of(found, rule)
            alone = getattr(quality, rule.name)(table)
            assert rows.columns == alone.columns, rule.name
            expected = Counter(alone.collect())
            assert Counter(rows.collect()) == expected, rule.name
            returned += bool(expected)
    assert returned > len(SILVER_RULES) / 2


def test_checks_read_each_stored_table_once(spark, sf0001, scratch):
    wh = loads.StoredWarehouse(spark, scratch, raw_dir=sf0001)
    loads.load_silver(wh)
    for source in {rule.source for rule in SILVER_RULES if rule.source.startswith("silver")}:
        rules = [rule for rule in SILVER_RULES if rule.source == source]
        plan = findings(wh.store.read(source), rules)._jdf.queryExecution().executedPlan()
        assert plan.toString().count("FileScan") == 1
    report = loads.quality_checks_silver(wh).collect()
    assert [r.check_name for r in report] == [rule.name for rule in SILVER_RULES]
    for row in report:
        assert loads.silver_check_rows(wh, row.check_name).count() == row.returned_rows
