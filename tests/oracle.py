"""Run reference SQL in DuckDB over the Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
    "double": "DOUBLE",
}


def duck_query(source_dir: str, sql: str):
    """Run ``sql`` with every ``<table>.parquet`` of ``source_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [(c, str(t)) for c, t in zip(rel.columns, rel.types)]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df: DataFrame, source_dir: str, sql: str) -> int:
    """Assert ``df`` equals the SQL result as a multiset, with the same schema."""
    cols, expected = duck_query(source_dir, sql)
    spark_cols = [(f.name, SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString()))
                  for f in df.schema.fields]
    assert [c for c, _ in spark_cols] == [c for c, _ in cols], (spark_cols, cols)
    assert [t for _, t in spark_cols] == [t for _, t in cols], (spark_cols, cols)
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
